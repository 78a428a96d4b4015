"""Fastest journeys over the flights that were booked, waits included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxdemand.functions.times import epoch_micros
from paxdemand.operators.legs import UNKNOWN_COUNTRY
from paxdemand.operators.lineage import cut_lineage


def timed_flights(valid: DataFrame) -> DataFrame:
    """Distinct confirmed flights between two airports: ``origin``, ``destination``, ``departs`` and ``arrives`` in microseconds."""
    legs = valid.select(F.inline("flights")).where("status = 'CONFIRMED'").select(
        "origin", "destination", epoch_micros(F.col("departure_date")).alias("departs"), epoch_micros(F.col("arrival_date")).alias("arrives")
    )
    return legs.where("arrives > departs").distinct()


def latest_starts(flights: DataFrame, home: DataFrame, rounds_per_job: int = 3) -> DataFrame:
    """For each flight, the latest time to leave a home airport (``home.iata``) and still be on it.

    Returns the flights that can be reached, with ``start``: ``at``, that time, and
    ``flights``, the fewest flights since, as a negative number. Of two starts the
    greater is better, so the best way to a flight is a running maximum over what
    landed at its airport before it departs. Each round adds one more flight to
    all journeys; several rounds make one job, which ends when nothing improved.

    One airport's distinct flights are ordered in one task: a timetable, however
    many bookings there are.
    """
    own = F.struct(F.col("departs").alias("at"), F.lit(-1).alias("flights"))
    at_home = home.select(F.col("iata").alias("origin"), F.lit(True).alias("home"))
    known = cut_lineage(
        flights.join(at_home, "origin", "left").withColumn("start", F.when(F.col("home"), own)).drop("home")
    )
    landed = Window.partitionBy("airport").orderBy("time", "leaves").rowsBetween(Window.unboundedPreceding, 0)
    fields = ["origin", "destination", "departs", "arrives", "start"]
    while True:
        reached = known
        for _ in range(rounds_per_job):
            landings = reached.where("start is not null").groupBy(F.col("destination").alias("airport"), F.col("arrives").alias("time")).agg(F.max("start").alias("landed"))
            departures = reached.select(F.col("origin").alias("airport"), F.col("departs").alias("time"), F.lit(1).alias("leaves"), F.struct(*fields).alias("flight"))
            both = landings.withColumn("leaves", F.lit(0)).unionByName(departures, allowMissingColumns=True)
            best = both.withColumn("landed", F.max("landed").over(landed)).where("leaves = 1")
            onward = F.struct(F.col("landed.at").alias("at"), (F.col("landed.flights") - 1).alias("flights"))
            reached = best.select("flight.*", F.when(F.col("landed").isNotNull(), onward).alias("onward")).select(
                *fields[:-1], F.greatest("start", "onward").alias("start")
            )
        reached = cut_lineage(reached)
        sums = [t.agg(F.count("start"), F.sum(F.col("start.at").cast("decimal(38,0)")), F.sum("start.flights")).first() for t in (known, reached)]
        known = reached
        if sums[0] == sums[1]:
            return known.where("start is not null")


def fastest_connections(flights: DataFrame, lookup: DataFrame, home_country: str) -> DataFrame:
    """Shortest travel time from the home country to each airport outside it, and the fewest flights that take it."""
    reached = latest_starts(flights, lookup.where(F.col("country") == home_country))
    trip = F.struct((F.col("arrives") - F.col("start.at")).alias("time"), (-F.col("start.flights")).alias("n"))
    best = reached.groupBy(F.col("destination").alias("airport")).agg(F.min(trip).alias("trip"))
    named = best.join(lookup.select("iata", "country"), F.col("airport") == F.col("iata"), "left")
    country = F.when(F.col("iata").isNull(), UNKNOWN_COUNTRY).otherwise(F.col("country"))
    return named.where(~country.eqNullSafe(F.lit(home_country))).select(
        "airport", country.alias("country"), (F.col("trip.time") / 60e6).alias("travel_minutes"), F.col("trip.n").cast("int").alias("n_flights")
    )
