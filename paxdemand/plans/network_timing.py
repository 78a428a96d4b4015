"""Timing views of the carrier's network: connections and booking curves.

* ``hub_connection_times`` -- how long passengers wait between an inbound
  leg and the carrier's onward leg at home-country hubs.
* ``booking_lead_bands`` -- how far ahead of departure each passenger first
  appears on a home-country flight, in bands, per route: the shape of the
  booking curve revenue teams follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdemand.functions.times import epoch_micros
from paxdemand.operators.ingest import LEG_FIELDS
from paxdemand.operators.legs import ReportParams
from paxdemand.operators.records import FLIGHT_FIELDS
from paxdemand.operators.trips import transfer_pairs
from paxdemand.plans.context import DemandContext

# Lead-time bands in days before departure, as (label, lowest day) in order.
LEAD_BANDS = [("0-7", 0), ("8-30", 8), ("31-90", 31), ("91-180", 91), ("181+", 181)]


def hub_connection_times(spark: SparkSession, data_dir: str, max_gap_hours: float = 24.0,
                         accuracy: int = 10_000, **params) -> DataFrame:
    """Per home-country hub: distinct connections onto the carrier and their
    waiting time in minutes (minimum, approximate median and 90th
    percentile, maximum).

    A connection is a pair of consecutive legs of one booking that meets at
    the hub, onward on the carrier 0 to ``max_gap_hours`` after arrival;
    pairs re-sent by later events count once.
    """
    ctx = DemandContext(spark, data_dir, ReportParams(**params))
    pairs = ctx.valid.select(
        F.explode(transfer_pairs(F.col("flights"), ctx.params.carrier, max_gap_hours)).alias("t")
    )
    hubs = ctx.home_airports.select(F.col("iata").alias("_hub"))
    pairs = pairs.join(hubs, F.col("t.onward.origin") == F.col("_hub"), "left_semi")
    distinct = pairs.select(
        *[F.col(f"t.inbound.{c}").alias(f"in_{c}") for c in FLIGHT_FIELDS],
        *[F.col(f"t.onward.{c}").alias(f"out_{c}") for c in FLIGHT_FIELDS],
    ).distinct()
    wait = (epoch_micros(F.col("out_departure_date")) - epoch_micros(F.col("in_arrival_date"))) / F.lit(60e6)
    q = F.percentile_approx(wait, [0.5, 0.9], accuracy)
    return distinct.groupBy(F.col("out_origin").alias("hub")).agg(
        F.count(F.lit(1)).alias("n_connections"),
        F.min(wait).alias("min_minutes"),
        q[0].alias("p50_minutes"),
        q[1].alias("p90_minutes"),
        F.max(wait).alias("max_minutes"),
    )


def lead_band(days: F.Column) -> F.Column:
    """Band label of a lead time in days; 'after departure' when negative."""
    expr = F.when(days < 0, F.lit("after departure"))
    for (label, low), nxt in zip(LEAD_BANDS, LEAD_BANDS[1:] + [(None, None)]):
        expr = expr.when(days < nxt[1], F.lit(label)) if nxt[1] is not None else expr.otherwise(F.lit(label))
    return expr


def booking_lead_bands(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Per home-country route and lead-time band: passengers whose first
    appearance on a flight of the route came that long before departure.

    Flights and passengers follow the report's selection (eligible lines,
    home legs, any status).  A passenger's first appearance on a flight is
    the earliest event time among the lines carrying them on it; both times
    must be strict UTC instants.  The first appearance is a partial
    aggregation per (flight, uci), so a hot flight is reduced map-side.
    """
    ctx = DemandContext(spark, data_dir, ReportParams(**params))
    legs = ctx.home_legs.select(*FLIGHT_FIELDS, "event_timestamp", F.inline("passengers"))
    first = legs.groupBy(*FLIGHT_FIELDS, "uci").agg(
        F.min(epoch_micros(F.col("event_timestamp"))).alias("first_us")
    )
    days = (epoch_micros(F.col("departure_date")) - F.col("first_us")) / F.lit(86400e6)
    timed = first.where(F.col("first_us").isNotNull()).select(
        "origin", "destination", days.alias("lead_days")
    ).where(F.col("lead_days").isNotNull())
    return timed.groupBy("origin", "destination", lead_band(F.floor("lead_days")).alias("lead_band")).agg(
        F.count(F.lit(1)).alias("n_passengers")
    )
