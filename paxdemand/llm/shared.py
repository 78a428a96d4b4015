"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession, functions as F

#: A run of the bytes 0x20 and 0x09 to 0x0D, which separate words.
SPACES = r"[\x20\x09-\x0D]+"
#: A word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"

#: Folders of the tables that ``staged`` wrote, for ``discard``.
_WRITTEN: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or the warehouse where the session names none; every executor sees either."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    This cuts lineage in a way that survives lost executors. Shuffle files of
    the write are removed as soon as it ends, so a job of several stages needs
    the disk of its largest stage and not of all together.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that ``staged`` returned and that nothing will read again."""
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(table))
    path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join ``rows`` with the one row that ``groups`` has for each ``key``, where few keys may hold most rows.

    ``size`` is the column of ``groups`` with a group's number of rows; it isn't
    returned. Fewer than a thousand groups can hold over a thousandth of all rows.
    These are broadcast, so that their rows stay where they are; only the others'
    rows are dealt out by key. Both tables are read twice.
    """
    least = F.lit((groups.agg(F.sum(size)).first()[0] or 0) / 1000)
    large = F.broadcast(groups.where(F.col(size) > least).drop(size))
    small = groups.where(F.col(size) <= least).drop(size)
    return rows.join(large, key).unionByName(rows.join(large.select(key), key, "left_anti").join(small, key))


def exists(spark: SparkSession, folder: str) -> bool:
    """Whether a folder is there, in any file system that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``kept``; of rows that repeat a doc_id and its text, one.

    Rows without a doc_id can't be referred to and stay as they are. Columns may
    have any name and type. Only rows of a repeated doc_id are compared, so all
    other texts move at most once, to meet their doc_id.
    """
    ids = docs.groupBy("doc_id").agg((F.count("*") > 1).alias("several")).join(kept.select("doc_id"), "doc_id", "left_semi")
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(ids, "doc_id")
    several = rows.where("several").withColumn("text", F.col("row")["text"]).dropDuplicates(["doc_id", "text"])
    found = rows.where("not several").select("row").union(several.select("row"))
    return found.select("row.*").unionByName(docs.where("doc_id is null"))
