"""The destination report from raw files: landing files of JSON lines and an airport CSV."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdemand.operators.legs import ReportParams, is_eligible
from paxdemand.plans.context import DemandContext
from paxdemand.plans.reports import report_from_context
from paxdemand.sources.tables import read_airports_csv, read_event_json_lines


def check_date(text: str) -> str:
    """``text``, if it is a date of the form ``yyyy-MM-dd``; otherwise an error."""
    if len(text) != 10 or datetime.strptime(text, "%Y-%m-%d").strftime("%Y-%m-%d") != text:
        raise ValueError(f"not a date of the form yyyy-MM-dd: {text!r}")
    return text


def report_from_landing_files(spark: SparkSession, bookings_path: str, airports_path: str, tables_dir: str,
                              start: str = "2010-01-01", end: str = "2022-01-01", **params) -> DataFrame:
    """The destination report of the bookings in raw landing files.

    The lines are parsed once and written to the new table
    ``<tables_dir>/feed_lines``: its partition ``outcome=rejected`` holds the
    text of every line that ingest rejects, ``outcome=eligible`` the bookings
    that the report counts, with all their legs. The report reads the latter.
    For an airport code on several rows the last usable row of the file wins.
    """
    if not bookings_path.strip() or not airports_path.strip():
        raise ValueError("the paths of the bookings and of the airports must not be empty")
    settings = ReportParams(start=check_date(start), end=check_date(end), **params)
    airports = read_airports_csv(spark, airports_path).withColumn("airport_id", F.monotonically_increasing_id())
    ctx = DemandContext(spark, params=settings, events=read_event_json_lines(spark, bookings_path), airports=airports)
    outcome = F.when(~F.col("is_valid"), "rejected").when(is_eligible(ctx.home_codes, settings), "eligible")
    lines = ctx.parsed.withColumn("outcome", outcome).where("outcome is not null")
    text = F.when(F.col("outcome") == "rejected", F.col("value"))
    stored = f"{tables_dir.rstrip('/')}/feed_lines"
    lines.withColumn("value", text).drop("is_valid").write.partitionBy("outcome").parquet(stored)
    schema = lines.drop("is_valid").schema
    ctx.valid = spark.read.schema(schema).parquet(stored).where("outcome = 'eligible'")
    return report_from_context(ctx)
