"""Table readers.

The jobs work on three inputs:

* ``booking_events`` -- the raw feed: one row per landed line with
  ``line_id, file_name, received_at, record_key, value`` where ``value`` is
  the line text exactly as received.
* ``airports`` -- the 14-column airport reference table.
* ``itineraries`` -- compact bookings ``id, flights[departure_date, origin,
  destination]``.

Stored tables are Parquet files named ``<name>.parquet`` in a data folder.
The raw forms (JSON-lines landing files, the headerless airport CSV) have
their own readers with fixed schemas so that no job depends on inference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Columns of the raw feed table, in order.
EVENT_LINE_COLUMNS = ["line_id", "file_name", "received_at", "record_key", "value"]

# The airport reference file: 14 positional columns, no header.
AIRPORT_COLUMNS_DDL = (
    "airport_id BIGINT, name STRING, city STRING, country STRING, iata STRING, "
    "icao STRING, lat DOUBLE, lon DOUBLE, alt INT, timezone STRING, dst STRING, "
    "tz STRING, airport_type STRING, source STRING"
)

ITINERARY_DDL = (
    "id STRING, flights ARRAY<STRUCT<departure_date: STRING, origin: STRING, "
    "destination: STRING>>"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the stored Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_booking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored raw feed, one row per landed line."""
    return read_table(spark, data_dir, "booking_events").select(*EVENT_LINE_COLUMNS)


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored airport reference table."""
    return read_table(spark, data_dir, "airports")


def read_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored itineraries table."""
    return read_table(spark, data_dir, "itineraries")


def raw_lines(reader, path: str) -> DataFrame:
    """Text lines with the file, the split and the landing time each comes from.

    ``reader`` is ``spark.read`` or ``spark.readStream``; ``path`` a file, a glob
    or a folder with its subfolders.
    """
    lines = reader.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return lines.select(
        "value",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_id``, the position over all files in order of their names, and
    ``line_number``, the position in the file; both start at 1.

    A split's lines follow each other in one task, so a line's place in its split
    plus the lines of the splits before it is its position. Only one row per
    split is shuffled, never the lines. ``lines`` is read twice, so persist what is
    costly to read; further columns pass through.
    """
    placed = lines.withColumn("_at", F.monotonically_increasing_id())
    split = ["file_name", "split_start"]
    sizes = placed.groupBy(*split).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *split, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_all"),
        F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_file"),
    )
    place = F.col("_at") - F.col("_first") + 1
    return placed.join(F.broadcast(starts), split).select(
        *[c for c in lines.columns if c != "split_start"],
        (place + F.col("_all")).alias("line_id"), (place + F.col("_file")).alias("line_number"),
    )


def read_event_json_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read landing files of JSON lines (a file, a glob, or a folder with its subfolders) as a feed table.

    Each text line becomes one row shaped like ``booking_events``:
    ``file_name`` is the landing file, ``received_at`` its modification time,
    ``record_key`` is unknown (null).  Lines are kept byte for byte; validation
    happens in ingest.

    ``line_id`` is unique and rises with the position in a file's split, which
    needs no look at other lines. With ``numbered``, it counts the lines from 1 in
    order of files and positions, at the price of a second read to count them.
    """
    lines = raw_lines(spark.read, path)
    lines = number_lines(lines) if numbered else lines.withColumn("line_id", F.monotonically_increasing_id())
    return lines.withColumn("record_key", F.lit(None).cast("string")).select(*EVENT_LINE_COLUMNS)


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless, quoted 14-column airport CSV with a fixed schema.

    The text ``\\N`` marks a missing value in the source.  It is kept as text
    here: the lookup treats it as missing for the code and zone columns, while
    other columns are passed through as stored.
    """
    return (
        spark.read.schema(AIRPORT_COLUMNS_DDL)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
