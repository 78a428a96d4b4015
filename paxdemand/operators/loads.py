"""How full flights are: confirmed passengers against planned seats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxdemand.functions.times import utc_wall_clock

FLIGHT = ["airline", "flight_number", "flight_date"]


def passenger_flights(valid: DataFrame) -> DataFrame:
    """``FLIGHT``, ``uci``, and ``leg`` and ``record_key`` of the newest line with that passenger on that flight.

    A flight is a marketing airline, its flight number and the UTC date of
    departure; legs without one of them don't count. Of several such legs on the
    newest line the last one counts. Repeated lines and passengers change nothing,
    as only the greatest position is kept.
    """
    legs = valid.select("line_id", "event_timestamp", "record_key", "passengers.uci", F.posexplode("flights").alias("position", "leg")).select(
        "leg.airline", "leg.flight_number", F.to_date(utc_wall_clock(F.col("leg.departure_date"))).alias("flight_date"),
        F.struct("event_timestamp", "line_id", "position").alias("at"), F.struct("leg", "record_key").alias("newest"), "uci",
    ).where("flight_number is not null and flight_date is not null")
    latest = legs.withColumn("uci", F.explode("uci")).groupBy(*FLIGHT, "uci").agg(F.max_by("newest", "at").alias("newest"))
    return latest.select(*FLIGHT, "uci", "newest.*")


def confirmed_passengers(valid: DataFrame) -> DataFrame:
    """``FLIGHT`` and ``n_passengers``, those whose latest status on the flight is confirmed."""
    return passenger_flights(valid).groupBy(*FLIGHT).agg(F.count_if(F.col("leg.status") == "CONFIRMED").alias("n_passengers"))


def planned_seats(capacity: DataFrame) -> DataFrame:
    """``FLIGHT`` and ``seats`` by the newest row of the capacity plan, null if it has none."""
    return capacity.groupBy(*FLIGHT).agg(F.max_by("seats", "capacity_id").alias("seats"))


def load_factors(valid: DataFrame, capacity: DataFrame) -> DataFrame:
    """Every flight that is booked or planned, with passengers, seats and their ratio (null without seats)."""
    flights = confirmed_passengers(valid).join(planned_seats(capacity), FLIGHT, "full")
    passengers = F.coalesce("n_passengers", F.lit(0))
    return flights.select(
        *FLIGHT, passengers.alias("n_passengers"), "seats",
        F.when(F.col("seats") > 0, passengers / F.col("seats")).alias("load_factor"),
    )
