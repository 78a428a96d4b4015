"""Itinerary lookups as jobs over the stored itineraries table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paxdemand.operators import itineraries as it
from paxdemand.sources.tables import read_itineraries

# Reference SQL (DuckDB, over a view ``itineraries``) stating what each job
# returns with its default parameters; tests compare the jobs with them.
ITINERARIES_BEFORE_SQL = """
SELECT id, flights[1].departure_date AS booking_date
FROM itineraries
WHERE len(flights) > 0 AND flights[1].departure_date < '2020-12-15'
"""

ROUTE_LEGS_SQL = """
SELECT id, CAST(pos - 1 AS INTEGER) AS leg_position, f.origin AS origin,
       f.destination AS destination, f.departure_date AS departure_date
FROM (SELECT id, unnest(flights) AS f, unnest(range(1, len(flights) + 1)) AS pos
      FROM itineraries WHERE flights IS NOT NULL)
"""

ITINERARIES_ON_ROUTE_SQL = f"""
WITH legs AS ({ROUTE_LEGS_SQL}), busiest AS (
  SELECT origin, destination FROM legs WHERE origin IS NOT NULL AND destination IS NOT NULL
  GROUP BY origin, destination ORDER BY count(*) DESC, origin, destination LIMIT 1
)
SELECT id, leg_position, departure_date FROM legs JOIN busiest USING (origin, destination)
"""

ROUTE_BOOKING_INDEX_SQL = f"""
SELECT origin, destination, list_sort(list(id)) AS ids, count(*) AS n_entries
FROM ({ROUTE_LEGS_SQL}) GROUP BY origin, destination
"""


def itineraries_before(spark: SparkSession, data_dir: str, ts: str = "2020-12-15") -> DataFrame:
    """Bookings whose first listed departure is strictly before ``ts``."""
    return it.itineraries_before(read_itineraries(spark, data_dir), ts)


def itineraries_on_route(spark: SparkSession, data_dir: str, origin: str | None = None,
                         destination: str | None = None) -> DataFrame:
    """Bookings with a direct leg from ``origin`` to ``destination``; by default on the busiest route."""
    table = read_itineraries(spark, data_dir)
    if origin is None and destination is None:
        origin, destination = it.busiest_route(table) or (None, None)
    return it.itineraries_on_route(table, origin, destination)


def route_booking_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every directed route with the ids of the bookings flying it."""
    return it.route_booking_index(read_itineraries(spark, data_dir))


def route_bookings_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per itinerary leg: the flat form of the route index."""
    return it.itinerary_legs(read_itineraries(spark, data_dir))
