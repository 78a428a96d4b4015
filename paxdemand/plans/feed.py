"""Feed-level jobs: ingest, quarantine, delivery checks, replays, records.

Each function takes ``(spark, data_dir, **params)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paxdemand.operators import alerts, ingest, loads, records
from paxdemand.operators.airports import airport_lookup, airport_quality_issues as _quality
from paxdemand.operators.lineage import new_folder, stored
from paxdemand.plans.context import DemandContext
from paxdemand.sources.tables import read_airports, read_table

# Reference SQL (DuckDB, over a view ``airports``) for the airport jobs.
AIRPORT_LOOKUP_SQL = r"""
SELECT iata, arg_max(country, airport_id) AS country, arg_max(tz, airport_id) AS tz
FROM airports
WHERE iata IS NOT NULL AND iata <> '\N' AND tz IS NOT NULL AND tz <> '\N'
GROUP BY iata
"""

AIRPORT_QUALITY_ISSUES_SQL = r"""
WITH usable AS (
  SELECT iata, max(airport_id) AS winner FROM airports
  WHERE iata IS NOT NULL AND iata <> '\N' AND tz IS NOT NULL AND tz <> '\N' GROUP BY iata
)
SELECT a.airport_id, a.iata,
       CASE WHEN a.iata IS NULL OR a.iata = '\N' THEN 'no_code'
            WHEN a.tz IS NULL OR a.tz = '\N' THEN 'no_zone'
            ELSE 'superseded' END AS reason
FROM airports a LEFT JOIN usable u ON a.iata = u.iata
WHERE a.iata IS NULL OR a.iata = '\N' OR a.tz IS NULL OR a.tz = '\N' OR a.airport_id < u.winner
"""


def _ctx(spark: SparkSession, data_dir: str) -> DemandContext:
    return DemandContext(spark, data_dir)


def ingest_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bookings: one row per valid feed line, legs in departure order."""
    return ingest.bookings(_ctx(spark, data_dir).parsed)


def rejected_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of every line ingest rejects, unchanged."""
    return ingest.rejected_lines(_ctx(spark, data_dir).parsed)


def landing_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: lines, valid and rejected counts, line-id range."""
    return ingest.landing_file_summary(_ctx(spark, data_dir).parsed)


def load_airport_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport lookup: one row per usable IATA code with country and zone."""
    return airport_lookup(read_airports(spark, data_dir))


def airport_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport rows the lookup cannot use, with the reason."""
    return _quality(read_airports(spark, data_dir))


def replayed_line_removal(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """One row per distinct valid line text with its first line and copies.

    Writes the bookings of these first lines to the new table ``store``, by
    default in the checkpoint folder.
    """
    kept = stored(ingest.remove_replayed_lines(_ctx(spark, data_dir).valid), store or new_folder(spark, "bookings"))
    return kept.select("line_id", "n_copies", "record_key")


def travel_record_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state per booking record, newest event winning."""
    return records.current_state(records.record_snapshots(_ctx(spark, data_dir).valid))


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per booking record: events, distinct texts, first and last event."""
    return records.record_history(_ctx(spark, data_dir).valid)


def late_events(spark: SparkSession, data_dir: str, max_delay_hours: float = 24.0) -> DataFrame:
    """Valid events that landed more than a day after creation."""
    return records.late_events(_ctx(spark, data_dir).valid, max_delay_hours)


def group_bookings(spark: SparkSession, data_dir: str, min_passengers: int = 10) -> DataFrame:
    """Events of bookings with ten or more passengers."""
    return records.group_bookings(_ctx(spark, data_dir).valid, min_passengers)


def confirmed_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose last leg in departure order is confirmed."""
    return records.confirmed_bookings(_ctx(spark, data_dir).valid)


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leg airport codes missing from the lookup, with role counts."""
    ctx = _ctx(spark, data_dir)
    return records.unknown_airport_codes(ctx.valid, ctx.lookup)


def passenger_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status of each passenger on each flight."""
    return records.passenger_latest_status(_ctx(spark, data_dir).valid)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of status changes between consecutive events of a flight."""
    return records.status_transitions(_ctx(spark, data_dir).valid)


def record_churn_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per booking record, how often its flights switch status before departure."""
    return records.record_churn(_ctx(spark, data_dir).valid)


def flight_load_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed passengers of every flight against its planned seats."""
    return loads.load_factors(_ctx(spark, data_dir).valid, read_table(spark, data_dir, "flight_capacity"))


def feed_alerts(spark: SparkSession, data_dir: str, history_days: int = 28, deviations: float = 4.0) -> DataFrame:
    """Days on which the feed's volume, delay or share of rejected lines was unusual."""
    return alerts.feed_alerts(_ctx(spark, data_dir).parsed, history_days, deviations)
