"""Labelled training documents for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def held_out() -> Column:
    """A third of all documents, whose labels no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``limit`` labelled documents that aren't held out.

    The ``limit`` bounds the model's fit, not what it scores. The rows are a
    hashed choice, the same each time; there are few enough ids to broadcast.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & ~held_out())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
