"""Compare stored bookings with the feed, and find lines past their purge date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The travel record's field with the time after which its lines must go.
PURGE_FIELD = {"own_purge_date": "purgeDateAmd"}

_PURGE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def stored_against_feed(valid: DataFrame, stored: DataFrame) -> DataFrame:
    """Per ``received_date``: valid lines, those missing from ``stored`` and rows it has beyond one per line.

    Both have ``received_date`` and ``line_id``. Only these two are shuffled, once.
    """
    rows = valid.select("received_date", "line_id", F.lit(1).alias("fed"), F.lit(0).alias("kept")).unionByName(
        stored.select("received_date", "line_id", F.lit(0).alias("fed"), F.lit(1).alias("kept")))
    lines = rows.groupBy("received_date", "line_id").agg(F.sum("fed").alias("fed"), F.sum("kept").alias("kept"))
    return lines.groupBy("received_date").agg(
        F.sum("fed").alias("n_valid"),
        F.sum(F.greatest(F.col("fed") - F.col("kept"), F.lit(0))).alias("n_missing"),
        F.sum(F.greatest(F.col("kept") - F.col("fed"), F.lit(0))).alias("n_surplus"),
    )


def purge_actions(parsed: DataFrame, as_of: str) -> DataFrame:
    """What to do with each line: ``line_id``, ``received_date``, ``purge_date`` and ``action``.

    ``parsed`` has the record's ``own_purge_date`` (``PURGE_FIELD``). All lines of a
    record go by its newest valid line that has a purge date; a line without a
    record key goes by its own. The action is ``purge`` when the date has come,
    ``keep`` when it lies ahead and ``undated`` when there is none.

    Only ids and dates are joined, and only one row per record is on the other
    side, so that a record with a large share of the feed can be split.
    """
    own = F.when(F.col("is_valid") & F.col("own_purge_date").rlike(_PURGE_TIME), F.col("own_purge_date"))
    lines = parsed.select("line_id", "received_date", "record_key", "event_timestamp", own.alias("own"))
    newest = lines.where("record_key is not null and own is not null").groupBy("record_key").agg(
        F.max_by("own", F.struct("event_timestamp", "line_id")).alias("of_record"))
    purge_date = F.when(F.col("record_key").isNull(), F.col("own")).otherwise(F.col("of_record"))
    action = F.when(F.col("purge_date").isNull(), "undated").when(F.col("purge_date") <= as_of, "purge").otherwise("keep")
    return lines.join(newest, "record_key", "left").select("line_id", "received_date", purge_date.alias("purge_date")).withColumn(
        "action", action)
