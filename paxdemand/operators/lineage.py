"""Reliable checkpoints for iterative and incremental jobs.

Iterative jobs (graph searches, rank iterations) cut their lineage with
``DataFrame.checkpoint``, which writes to the shared folder the cluster
names in ``spark.checkpoint.dir`` so that a lost executor does not force a
recomputation from the first iteration.  The setting is read from the
session; only a local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for ``DataFrame.checkpoint``.

    Raises on a cluster without ``spark.checkpoint.dir``: a machine-local
    folder there would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder for iterative jobs")
        configured = tempfile.mkdtemp(prefix="paxdemand-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return the cut frame."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own in the checkpoint folder, for a table that a job leaves to its caller."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new table and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
