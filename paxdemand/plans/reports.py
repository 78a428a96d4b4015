"""The destination report and its building blocks as complete jobs.

Each function takes ``(spark, data_dir, **params)`` and returns a DataFrame.
Building it runs only one small job on the airport table, for the home-country
codes; the feed is read when the caller acts on the result.  ``params`` are the fields of ``ReportParams``
(carrier, home_country, start, end, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdemand.functions.times import utc_instant_literal
from paxdemand.operators.ingest import LEG_FIELDS, PASSENGER_FIELDS
from paxdemand.operators.legs import ReportParams
from paxdemand.operators.lineage import new_folder, stored
from paxdemand.operators.report import REPORT_COLUMNS, destination_summary, order_report
from paxdemand.plans.context import DemandContext
from paxdemand.sources.tables import read_booking_events


#: What names a booking line in a table of bookings.
ELIGIBLE_KEY = ["line_id", "record_key", "event_timestamp"]


def _ctx(spark: SparkSession, data_dir: str, **params) -> DemandContext:
    return DemandContext(spark, data_dir, ReportParams(**params))


def eligible_bookings(spark: SparkSession, data_dir: str, store: str | None = None, **params) -> DataFrame:
    """Lines with a carrier leg from the home country departing in the period,
    with their number of home legs (in period or not).

    Writes these bookings with all their passengers and legs to the new table
    ``store``, by default in the checkpoint folder; ``report_from_bookings``
    reads such a table, so further reports don't parse the feed again.
    """
    bookings = _ctx(spark, data_dir, **params).eligible.select(
        *ELIGIBLE_KEY, "passengers", "flights", F.col("n_home_legs").cast("int").alias("n_home_legs")
    )
    return stored(bookings, store or new_folder(spark, "eligible-bookings")).select("line_id", "n_home_legs")


def report_from_bookings(spark: SparkSession, data_dir: str, store: str, exact: bool = False, **params) -> DataFrame:
    """The destination report of the bookings that ``eligible_bookings`` or ``pseudonymised_bookings`` wrote to ``store``.

    ``data_dir`` holds the airports. The report may have a shorter period than the
    stored bookings, or ask for confirmed bookings only.
    """
    ctx = _ctx(spark, data_dir, **params)
    bookings = spark.read.parquet(store)
    known = "record_key" in bookings.columns  # not in a copy without personal identifiers
    ctx.valid = bookings if known else bookings.withColumn("record_key", F.lit(None).cast("string"))
    return report_from_context(ctx, exact)


def home_leg_table(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """One row per home leg of each eligible line, with local departure,
    weekday, season and destination country."""
    t = _ctx(spark, data_dir, **params).home_leg_table
    return t.select(
        "line_id", F.col("leg_index").cast("int").alias("leg_index"), *LEG_FIELDS,
        "local_departure", "weekday", "season", "country",
    )


def unique_leg_passengers(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Distinct passenger records per leg group, pooled over all lines."""
    ctx = _ctx(spark, data_dir, **params)
    pax = ctx.home_legs.select(*LEG_FIELDS, F.inline("passengers")).distinct()
    # A group's local departure depends only on its origin and departure, so
    # the zone lookup joins the deduplicated rows (broadcast, no shuffle).
    timed = ctx.calendar(pax).where(F.col("local_departure").isNotNull())
    return timed.select(*LEG_FIELDS, *PASSENGER_FIELDS)


def leg_metrics(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Per leg group: calendar, country, distinct passengers and sums."""
    return _ctx(spark, data_dir, **params).leg_metrics


def report_from_context(ctx: DemandContext, exact: bool = False) -> DataFrame:
    return order_report(destination_summary(ctx.leg_metrics, exact=exact)).select(*REPORT_COLUMNS)


def destination_report(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Passengers on the carrier's home-country legs per destination country,
    season and local weekday, with adults, children and averages, most
    passengers first."""
    return report_from_context(_ctx(spark, data_dir, **params))


def destination_report_confirmed_only(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The report over lines whose last leg (departure order) is confirmed."""
    return destination_report(spark, data_dir, **{**params, "confirmed_only": True})


def destination_report_leg_period(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The report where the period selects legs, not whole bookings."""
    return destination_report(spark, data_dir, **{**params, "period_scope": "leg"})


def destination_report_exact_averages(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The report with true mean weight and mean known age."""
    return report_from_context(_ctx(spark, data_dir, **params), exact=True)


def destination_report_operating_airline(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The report selecting legs by operating airline."""
    return destination_report(spark, data_dir, **{**params, "airline_field": "operating_airline"})


def destination_report_by_home_airport(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The report's counts split by departure airport in the home country."""
    m = _ctx(spark, data_dir, **params).leg_metrics
    return m.groupBy("origin", "country", "season", "weekday").agg(
        F.sum("n_passengers").alias("n_passengers"),
        F.sum("adults").alias("adults"),
        F.sum("children").alias("children"),
    )


def destination_report_as_of(spark: SparkSession, data_dir: str,
                             cutoff: str = "2020-01-01 00:00:00", **params) -> DataFrame:
    """The report as a run at ``cutoff`` (UTC) would have produced it: only
    lines that had landed by then (``received_at <= cutoff``) are read.

    The cutoff is a pushed-down filter on the stored feed, so the scan skips
    row groups that landed later.
    """
    events = read_booking_events(spark, data_dir)
    sliced = events.where(F.col("received_at") <= utc_instant_literal(cutoff))
    ctx = DemandContext(spark, data_dir, ReportParams(**params), events=sliced)
    return report_from_context(ctx)
