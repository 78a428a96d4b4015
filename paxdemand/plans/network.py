"""Route-network analyses over the legs of all valid bookings.

These are iterative: calling a job runs its rounds (each cut by a reliable
checkpoint) and returns a DataFrame over the final, checkpointed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdemand.operators.graph import connected_components, min_hops, page_rank, route_edges
from paxdemand.operators.legs import ReportParams
from paxdemand.plans.context import DemandContext


def _legs(ctx: DemandContext) -> DataFrame:
    return ctx.valid.select(F.inline("flights"))


def min_hops_from_home(spark: SparkSession, data_dir: str, carrier: str = "KL",
                       home_country: str = "Netherlands") -> DataFrame:
    """Fewest confirmed carrier legs from any home-country airport to each
    reachable airport (home airports at 0)."""
    ctx = DemandContext(spark, data_dir, ReportParams(carrier=carrier, home_country=home_country))
    legs = _legs(ctx).where((F.col("airline") == F.lit(carrier)) & (F.col("status") == F.lit("CONFIRMED")))
    sources = ctx.lookup.where(F.col("country") == F.lit(home_country)).select(F.col("iata").alias("node"))
    hops = min_hops(route_edges(legs), sources)
    return hops.select(F.col("node").alias("airport"), "hops")


def airport_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected parts of the booked route network, labelled by their
    smallest airport code."""
    ctx = DemandContext(spark, data_dir)
    comps = connected_components(route_edges(_legs(ctx)))
    return comps.select(F.col("node").alias("airport"), "component")


def airport_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of airports in the booked route network, edges weighted by legs."""
    ctx = DemandContext(spark, data_dir)
    ranks = page_rank(route_edges(_legs(ctx), weighted=True), damping=damping)
    return ranks.select(F.col("node").alias("airport"), "rank")
