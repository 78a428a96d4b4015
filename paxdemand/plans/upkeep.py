"""Keep the stored booking tables right: load what is missing, remove what must go.

A store is a folder of three tables in parts by the UTC day of arrival
(``streaming.tables.read_parts``): ``feed``, ``bookings`` and ``quarantine``. A
job writes new versions of the parts that it changes and leaves the others
alone. ``period`` is what a part spans: a ``day``, or a ``month`` where days are
small; it stays the same for the life of a store. Rows that it replaced stay in the folders that ``unused_folders`` lists,
until their owner deletes these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdemand.functions.strict_json import enable_duplicate_keys
from paxdemand.functions.times import utc_date
from paxdemand.operators import ingest
from paxdemand.operators.upkeep import PURGE_FIELD, purge_actions, stored_against_feed
from paxdemand.streaming.tables import newest_version, read_parts, read_version, write_parts, write_version

FEED = "received_date DATE, line_id BIGINT, file_name STRING, received_at TIMESTAMP, record_key STRING, value STRING"
BOOKINGS = (
    "received_date DATE, line_id BIGINT, event_timestamp STRING, "
    "passengers ARRAY<STRUCT<uci: STRING, category: STRING, age: INT, weight: INT>>, "
    "flights ARRAY<STRUCT<status: STRING, airline: STRING, origin: STRING, destination: STRING, "
    "departure_date: STRING, arrival_date: STRING>>"
)
QUARANTINE = "received_date DATE, line_id BIGINT, value STRING"
STORED = {"feed": FEED, "bookings": BOOKINGS, "quarantine": QUARANTINE}


def part_of(period: str) -> Column:
    """The part of a row, named by the first day of its period."""
    return F.date_trunc(period, "received_date").cast("date")


def _next(spark: SparkSession, table: str) -> int:
    return newest_version(spark, f"{table}/parts") + 1


def _parts(rows: DataFrame, period: str) -> list[str]:
    """The parts that rows fall into: as many as the feed has days at most."""
    return [r[0] for r in rows.select(part_of(period).cast("string")).distinct().collect()]


def dated(events: DataFrame) -> DataFrame:
    """Feed lines with the day they arrived."""
    return events.withColumn("received_date", utc_date(F.col("received_at")))


def backfill_bookings(events: DataFrame, store: str, period: str = "day") -> DataFrame:
    """Make the stored bookings equal to the feed's valid lines, each once.

    Returns one row per day with valid lines: ``received_date``, ``n_valid``,
    ``n_missing`` and ``n_surplus`` as they were before. Only parts that miss lines
    or have surplus rows are read again and replaced. An empty store gets all
    lines; a second run changes nothing.
    """
    spark, table = events.sparkSession, f"{store}/bookings"
    enable_duplicate_keys(spark)
    key, lines = ["received_date", "line_id"], dated(events)
    found = stored_against_feed(ingest.bookings(ingest.parse_event_lines(lines), key), read_parts(spark, table, BOOKINGS))
    run = newest_version(spark, f"{store}/backfills") + 1
    write_version(found, f"{store}/backfills", run)
    report = read_version(spark, f"{store}/backfills", run, found.schema)
    wrong = _parts(report.where("n_missing > 0 or n_surplus > 0"), period)
    if wrong:
        fresh = ingest.bookings(ingest.parse_event_lines(lines.where(part_of(period).cast("string").isin(wrong))), key)
        write_parts(fresh, table, _next(spark, table), part_of(period), wrong)
    return report.where("n_valid > 0")


def purge_expired_lines(spark: SparkSession, store: str, as_of: str = "2021-01-01T00:00:00Z", period: str = "day") -> DataFrame:
    """Remove the lines of records whose purge date has come from all three stored tables.

    Returns every line of the stored feed with its ``purge_date`` and ``action``
    (see ``operators.upkeep.purge_actions``). Running it again purges nothing.
    """
    enable_duplicate_keys(spark)
    parsed = ingest.parse_event_lines(read_parts(spark, f"{store}/feed", FEED), PURGE_FIELD).select(
        "line_id", "received_date", "record_key", "event_timestamp", "is_valid", *PURGE_FIELD
    ).persist()  # the decision reads ids and dates twice, the text is parsed once
    decided, run = purge_actions(parsed, as_of), newest_version(spark, f"{store}/purges") + 1
    write_version(decided, f"{store}/purges", run)
    parsed.unpersist()
    actions = read_version(spark, f"{store}/purges", run, decided.schema)
    purged = actions.where("action = 'purge'").select("received_date", "line_id").persist()  # ids only; four steps read them
    touched = _parts(purged, period)
    if touched:
        for name, schema in STORED.items():
            table = f"{store}/{name}"
            kept = read_parts(spark, table, schema, only=touched).join(purged, ["received_date", "line_id"], "left_anti")
            write_parts(kept, table, _next(spark, table), part_of(period), touched)
    purged.unpersist()
    return actions.select("line_id", "purge_date", "action")
