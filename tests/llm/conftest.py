import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Documents with a column that operators must ignore; rows are (doc_id, text) or (doc_id, text, source)."""

    def make(rows):
        return spark.createDataFrame([(*r, None)[:3] + (1,) for r in rows], "doc_id long, text string, source string, size int")

    return make
