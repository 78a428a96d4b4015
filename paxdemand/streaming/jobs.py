"""Structured Streaming jobs over the booking feed.

Every job reads feed lines as a stream (``source.read_feed_stream``), keeps
its progress in a checkpoint folder and writes through ``foreachBatch`` into
write-once batch folders or versions keyed by the batch id (see
``tables``), so a query stopped at any point and restarted from its
checkpoint neither loses nor repeats lines, and never overwrites output.

``trigger_once=True`` processes what has landed and stops (Spark's
``availableNow`` trigger); otherwise the query keeps running and the caller
manages it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paxdemand.functions.strict_json import enable_duplicate_keys
from paxdemand.functions.times import utc_date, utc_instant
from paxdemand.operators import ingest
from paxdemand.operators.legs import ReportParams
from paxdemand.operators.records import current_state, record_snapshots
from paxdemand.plans.analytics import top_country_per_date
from paxdemand.sources.tables import number_lines
from paxdemand.streaming.incremental import LegMetricsStore
from paxdemand.streaming.tables import add_changes, merge_parts, read_batches, read_merged, write_batch, write_version

#: Columns of the stored tables.
RECORD_STATE = "record_key STRING, line_id BIGINT, event_timestamp STRING, n_passengers INT, n_legs INT, n_confirmed INT"
HOURLY_LINES = "window_start TIMESTAMP, n_lines BIGINT, n_valid BIGINT, n_rejected BIGINT"
EVENT_WINDOWS = "window_start TIMESTAMP, window_end TIMESTAMP, n_lines BIGINT, n_passengers BIGINT"

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           trigger_once: bool, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------------ ingest

def start_booking_ingest(spark: SparkSession, lines: DataFrame, out_root: str, checkpoint: str,
                         trigger_once: bool = True) -> StreamingQuery:
    """Append each batch's valid bookings to ``<out_root>/bookings`` and its
    rejected lines to ``<out_root>/quarantine``."""
    enable_duplicate_keys(spark)
    bookings_root = os.path.join(out_root, "bookings")
    quarantine_root = os.path.join(out_root, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_event_lines(batch).persist()
        write_batch(ingest.bookings(parsed), bookings_root, batch_id)
        write_batch(ingest.rejected_lines(parsed), quarantine_root, batch_id)
        parsed.unpersist()

    return _start(lines, handle, checkpoint, trigger_once)


def start_landing_ingest(spark: SparkSession, lines: DataFrame, landing_path: str, out_root: str, checkpoint: str,
                         trigger_once: bool = True) -> StreamingQuery:
    """Ingest raw files as they land (``source.read_landing_stream``), keeping each line's place.

    Writes ``<out_root>/bookings`` and ``<out_root>/quarantine``, both with
    ``file_name`` (below ``landing_path``) and ``line_number`` from 1. Every file
    belongs to one batch, so a restart neither loses nor repeats a line. A batch's files
    are looked up in a few tasks a core, not in one task each.
    """
    enable_duplicate_keys(spark)
    place = ["file_name", "line_number"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        below = F.substring_index("file_name", landing_path.rstrip("/") + "/", -1)
        parsed = ingest.parse_event_lines(batch.select("value", below.alias("file_name"), "split_start")).persist()
        placed = number_lines(parsed)  # the text is read and parsed once; counting reads what is kept
        write_batch(ingest.bookings(placed, place), os.path.join(out_root, "bookings"), batch_id)
        write_batch(ingest.rejected_lines(placed, place), os.path.join(out_root, "quarantine"), batch_id)
        parsed.unpersist()

    # The source reads this setting of the session for every batch.
    spark.conf.set(_LISTING_TASKS, min(int(spark.conf.get(_LISTING_TASKS)), 4 * spark.sparkContext.defaultParallelism))
    return _start(lines, handle, checkpoint, trigger_once)


# ------------------------------------------------------------------ record state

def apply_record_batch(spark: SparkSession, events: DataFrame, state_root: str, batch_id: int) -> None:
    """Merge one batch of feed lines into the record current-state table."""
    enable_duplicate_keys(spark)
    snaps = record_snapshots(ingest.valid_events(ingest.parse_event_lines(events)))
    add_changes(current_state(snaps), state_root, batch_id, RECORD_STATE, current_state)


def read_record_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The newest state of every record."""
    return read_merged(spark, state_root, RECORD_STATE, current_state)


def start_record_state(spark: SparkSession, lines: DataFrame, state_root: str, checkpoint: str,
                       trigger_once: bool = True) -> StreamingQuery:
    """Upsert each batch into the per-record current state, newest event winning."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_record_batch(spark, batch, state_root, batch_id)

    return _start(lines, handle, checkpoint, trigger_once)


# ------------------------------------------------------------------ report state

def _new_passenger_records(store: LegMetricsStore, lines: DataFrame) -> DataFrame:
    """Stream of (leg group, passenger) records never seen before.

    ``dropDuplicates`` keeps the seen records in the query's state store, so
    each micro-batch looks up only its own keys instead of re-reading all
    history; the state is restored from the checkpoint on restart. It grows with
    the feed, so it is kept on disk, unless the session names a state store.
    """
    if lines.sparkSession.conf.get(_STATE_STORE).endswith("HDFSBackedStateStoreProvider"):
        lines.sparkSession.conf.set(_STATE_STORE, _ON_DISK)
    return store.passenger_rows(lines).dropDuplicates()


def start_destination_report(spark: SparkSession, lines: DataFrame, airports: DataFrame, root: str,
                             checkpoint: str, params: ReportParams | None = None,
                             trigger_once: bool = True) -> StreamingQuery:
    """Keep the destination report current: merge each batch's new passenger
    records into the leg metrics and publish the report as version
    ``<root>/report/version=<batch id>``."""
    store = LegMetricsStore(spark, os.path.join(root, "state"), airports, params)
    report_root = os.path.join(root, "report")

    def handle(fresh: DataFrame, batch_id: int) -> None:
        store.merge_new_passengers(fresh, batch_id)
        write_version(store.report(batch_id), report_root, batch_id)

    return _start(_new_passenger_records(store, lines), handle, checkpoint, trigger_once)


def start_top_destination(spark: SparkSession, lines: DataFrame, airports: DataFrame, root: str,
                          checkpoint: str, params: ReportParams | None = None,
                          trigger_once: bool = True) -> StreamingQuery:
    """Keep the daily top destination current, published as versions under
    ``<root>/daily_top``."""
    store = LegMetricsStore(spark, os.path.join(root, "state"), airports, params)
    top_root = os.path.join(root, "daily_top")

    def handle(fresh: DataFrame, batch_id: int) -> None:
        store.merge_new_passengers(fresh, batch_id)
        write_version(top_country_per_date(store.leg_metrics(batch_id)), top_root, batch_id)

    return _start(_new_passenger_records(store, lines), handle, checkpoint, trigger_once)


# ------------------------------------------------------------------ monitoring

def _merge_windows(counts: DataFrame, root: str, batch_id: int) -> None:
    """Store updated windows, by month. Counts only grow, so the greater one is the newer."""
    key = [c for c in counts.columns if c.startswith("window_")]

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key).agg(*[F.max(c).alias(c) for c in rows.columns if c not in key])

    merge_parts(counts, root, batch_id, F.trunc(utc_date(F.col("window_start")), "month"), newest)


def start_ingest_monitor(spark: SparkSession, lines: DataFrame, root: str, checkpoint: str,
                         trigger_once: bool = True) -> StreamingQuery:
    """Lines, valid and rejected per UTC hour of arrival.

    A windowed streaming aggregation on ``received_at``; each batch's updated
    windows are merged into a table by month. Lines count whenever they come,
    so there is no watermark: the state has one row per hour of the feed.
    """
    enable_duplicate_keys(spark)
    parsed = ingest.parse_event_lines(lines).select("received_at", "is_valid")
    counts = (
        parsed.groupBy(F.window("received_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if("is_valid").alias("n_valid"))
        .select(
            F.col("window.start").alias("window_start"),
            "n_lines",
            "n_valid",
            (F.col("n_lines") - F.col("n_valid")).alias("n_rejected"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _merge_windows(batch, root, batch_id)

    return _start(counts, handle, checkpoint, trigger_once, output_mode="update")


def start_event_time_windows(spark: SparkSession, lines: DataFrame, root: str, checkpoint: str,
                             lateness: str = "1 day", trigger_once: bool = True) -> StreamingQuery:
    """Valid lines and passengers per hour of event time.

    The watermark trails the newest event time by ``lateness``; lines whose
    event time is older than the watermark when they arrive are dropped and
    their windows are final.  Updated windows are merged per batch.
    """
    enable_duplicate_keys(spark)
    valid = ingest.valid_events(ingest.parse_event_lines(lines))
    timed = valid.select(
        utc_instant(F.col("event_timestamp")).alias("event_time"),
        F.size("passengers").alias("n_pax"),
    ).where(F.col("event_time").isNotNull())
    counts = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("n_pax").cast("bigint").alias("n_passengers"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "n_lines",
            "n_passengers",
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _merge_windows(batch, root, batch_id)

    return _start(counts, handle, checkpoint, trigger_once, output_mode="update")


# ------------------------------------------------------------------ replay removal

_SEEN = "digest BINARY, received_at TIMESTAMP, day DATE"


def start_replay_dedup(spark: SparkSession, lines: DataFrame, root: str, checkpoint: str,
                       days: int = 7, trigger_once: bool = True) -> StreamingQuery:
    """Drop valid lines whose exact text arrived at most ``days`` days earlier.

    The stream comes in order of ``line_id``. Kept lines are appended to
    ``<root>/kept``. ``<root>/seen`` remembers the digest and arrival of every
    valid line by day of arrival, and a batch reads only the days that can hold a
    copy of its lines; older days may be deleted. A line counts however late it lands.
    """
    enable_duplicate_keys(spark)
    kept_root, seen_root = os.path.join(root, "kept"), os.path.join(root, "seen")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = ingest.valid_events(ingest.parse_event_lines(batch)).select(
            "line_id", "record_key", "received_at", F.unhex(F.sha2("value", 256)).alias("digest"),
            utc_date(F.col("received_at")).alias("day"),
        ).persist()
        first, last = fresh.agg(F.min("day"), F.max("day")).first()
        remembered = read_batches(spark, seen_root, _SEEN, below=batch_id).where(
            F.col("day").between(F.date_sub(F.lit(first).cast("date"), days), F.lit(last).cast("date"))
        )
        arrivals = remembered.groupBy("digest").agg(F.max("received_at").alias("stored"))
        earlier = Window.partitionBy("digest").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
        copies = fresh.withColumn("in_batch", F.max("received_at").over(earlier)).join(arrivals, "digest", "left")
        previous = F.greatest("in_batch", "stored")
        new = previous.isNull() | (F.col("received_at") > previous + F.make_dt_interval(F.lit(days)))
        write_batch(copies.where(new).select("line_id", "record_key", "received_at"), kept_root, batch_id)
        by_day = fresh.select("digest", "received_at", "day").hint("rebalance", "day")  # else every task writes a file a day
        write_batch(by_day, seen_root, batch_id, ["day"])
        fresh.unpersist()

    return _start(lines, handle, checkpoint, trigger_once)
