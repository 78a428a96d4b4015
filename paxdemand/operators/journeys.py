"""What each passenger flies: flights held at the same time, and flights that make one journey.

A flight is a marketing airline, its flight number and the UTC date of
departure. A passenger's place on it counts by its newest event, across all
booking records, so that a changed or cancelled flight isn't taken for a real one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxdemand.functions.times import epoch_micros
from paxdemand.operators.loads import FLIGHT, passenger_flights

HOUR = 3_600_000_000

def held_flights(valid: DataFrame) -> DataFrame:
    """Each passenger's confirmed flights with readable times, arriving after they depart.

    Returns ``uci``, ``FLIGHT``, ``departs`` and ``arrives`` (microseconds since 1970), and ``leg`` and
    ``record_key`` of the line that decides the flight's status.
    """
    flights = passenger_flights(valid).where("leg.status = 'CONFIRMED'").select(
        "uci", *FLIGHT, epoch_micros(F.col("leg.departure_date")).alias("departs"),
        epoch_micros(F.col("leg.arrival_date")).alias("arrives"), "leg", "record_key",
    )
    return flights.where("arrives > departs")


def overlapping_flights(flights: DataFrame) -> DataFrame:
    """Pairs of one passenger's flights of which each departs before the other arrives.

    The later flight departs on some day of the earlier one, so the pairs meet by
    passenger and day: a passenger number with very many flights, such as a
    placeholder, is compared day by day and not as a whole.
    """
    span = F.sequence(_day("departs"), _day("arrives"))
    first = flights.select("uci", *FLIGHT, "departs", "arrives", F.explode(span).alias("day"))
    names = {c: f"other_{c}" for c in (*FLIGHT, "departs", "arrives")}
    second = flights.select("uci", *FLIGHT, "departs", "arrives", _day("departs").alias("day")).withColumnsRenamed(names)
    order = ["departs", "airline", "flight_number"]
    earlier = F.struct(*order) < F.struct(*[F.col(f"other_{c}").alias(c) for c in order])
    pairs = first.join(second, ["uci", "day"]).where(earlier & (F.col("other_departs") < F.col("arrives")))
    minutes = (F.least("arrives", "other_arrives") - F.col("other_departs")) * 60 / HOUR
    return pairs.select("uci", *FLIGHT, *[f"other_{c}" for c in FLIGHT], minutes.alias("overlap_minutes"))


def _day(micros: str) -> Column:
    """Number of the UTC day."""
    return F.floor(F.col(micros) / (24 * HOUR))


def journeys(flights: DataFrame, max_wait_hours: int = 24) -> DataFrame:
    """Each passenger's flights joined into journeys.

    A flight goes on with the journey of the flight before it if it leaves where
    that one arrived, at most ``max_wait_hours`` later, to an airport that the
    journey hasn't touched. Returns ``uci``, ``origin``, ``destination``,
    ``departure_date``, ``arrival_date``, ``n_flights`` and ``n_records``.

    A window finds the chains of flights that connect; only a chain, not all of a
    passenger's flights, is then gone through in order.
    """
    order = ["departs", "arrives", "airline", "flight_number"]
    by_time = Window.partitionBy("uci").orderBy(*order)
    wait = F.col("departs") - F.lag("arrives").over(by_time)
    connects = (F.lag("leg.destination").over(by_time) == F.col("leg.origin")) & wait.between(0, max_wait_hours * HOUR)
    linked = flights.withColumn("starts", F.when(connects, 0).otherwise(1))
    chained = linked.withColumn("chain", F.sum("starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    flight = F.struct(*order, "leg.origin", "leg.destination", "leg.departure_date", "leg.arrival_date", "record_key")
    chains = chained.groupBy("uci", "chain").agg(F.sort_array(F.collect_list(flight)).alias("flights"))

    # Each flight gets the number of its journey in the chain and the airports that the journey has touched so far.
    def follow(state: Column, leg: Column) -> Column:
        again = F.array_contains(state["touched"], leg["destination"]) | (F.size(state["touched"]) == 0)
        touched = F.when(again, F.array(leg["origin"], leg["destination"])).otherwise(F.array_append(state["touched"], leg["destination"]))
        number = F.when(again, F.element_at(state["numbers"], -1) + 1).otherwise(F.element_at(state["numbers"], -1))
        return F.struct(touched.alias("touched"), F.array_append(state["numbers"], number).alias("numbers"))

    start = F.struct(F.array().cast("array<string>").alias("touched"), F.array(F.lit(0)).alias("numbers"))
    numbered = chains.withColumn("numbers", F.aggregate("flights", start, follow, lambda s: F.slice(s["numbers"], 2, F.size(s["numbers"]) - 1)))
    rows = numbered.select("uci", "chain", F.inline(F.arrays_zip("numbers", "flights"))).select("uci", "chain", "numbers", "flights.*")
    place = F.struct(*order)
    return rows.groupBy("uci", "chain", "numbers").agg(
        F.min_by("origin", place).alias("origin"), F.max_by("destination", place).alias("destination"),
        F.min_by("departure_date", place).alias("departure_date"), F.max_by("arrival_date", place).alias("arrival_date"),
        F.count("*").alias("n_flights"), F.count_distinct("record_key").alias("n_records"),
    ).drop("chain", "numbers")
