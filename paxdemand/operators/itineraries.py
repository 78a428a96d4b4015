"""Lookups over compact itineraries: by booking date and by route.

An itinerary's booking date is the departure of its first *listed* leg, not
the earliest one.  Repeated ids are separate rows.  These are scans with
pushed-down projections; the route index is one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def itineraries_before(itineraries: DataFrame, ts: str) -> DataFrame:
    """Rows whose booking date sorts strictly before ``ts`` (text order),
    oldest first, ties by id."""
    dated = itineraries.select(
        "id", F.get(F.col("flights"), 0)["departure_date"].alias("booking_date")
    )
    return dated.where(F.col("booking_date") < F.lit(ts)).orderBy("booking_date", "id")


def itinerary_legs(itineraries: DataFrame) -> DataFrame:
    """One row per listed leg: id, 0-based position and the leg's fields."""
    legs = itineraries.select("id", F.posexplode("flights").alias("leg_position", "leg"))
    return legs.select(
        "id",
        F.col("leg_position").cast("int").alias("leg_position"),
        F.col("leg.origin").alias("origin"),
        F.col("leg.destination").alias("destination"),
        F.col("leg.departure_date").alias("departure_date"),
    )


def itineraries_on_route(itineraries: DataFrame, origin: str, destination: str) -> DataFrame:
    """Rows with a direct leg origin -> destination (exact codes), one row
    per matching leg, ordered by id and position."""
    legs = itinerary_legs(itineraries)
    hit = legs.where((F.col("origin") == F.lit(origin)) & (F.col("destination") == F.lit(destination)))
    return hit.select("id", "leg_position", "departure_date").orderBy("id", "leg_position")


def busiest_route(itineraries: DataFrame) -> tuple[str, str] | None:
    """Origin and destination that most legs fly, ties by code; None without legs."""
    legs = itinerary_legs(itineraries).where("origin is not null and destination is not null")
    top = legs.groupBy("origin", "destination").count().orderBy(F.desc("count"), "origin", "destination").first()
    return top and (top["origin"], top["destination"])


def route_booking_index(itineraries: DataFrame) -> DataFrame:
    """Every directed route with the sorted ids of the rows flying it.

    A route's id list grows with the data: six-letter ids take 16 bytes each in
    one row, which can't pass 2 GB and should stay far below. With more than about
    ten million legs on a route, use ``itinerary_legs``, the flat form, which
    holds the same ids as a row each.
    """
    legs = itinerary_legs(itineraries)
    return legs.groupBy("origin", "destination").agg(
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.count(F.lit(1)).alias("n_entries"),
    )
