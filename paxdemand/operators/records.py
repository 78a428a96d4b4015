"""Record-level views of the valid feed: state, history, status, delays.

A booking record (``record_key``, the six-character locator) is re-sent on
every change, so the feed holds many events per record, out of order and
with replays.  These operators reduce that history.

A hot record (a block booking can hold a tenth of the feed) must not land
whole on one reducer: state, history, latest status and replay counts are
aggregations with a partial (map-side) step, and the ordered status history
is split into day buckets before any window orders it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxdemand.functions.times import utc_instant
from paxdemand.operators.legs import last_leg_confirmed

FLIGHT_FIELDS = ["airline", "origin", "destination", "departure_date", "arrival_date"]

STATE_COLUMNS = ["record_key", "line_id", "event_timestamp", "n_passengers", "n_legs", "n_confirmed"]


def record_snapshots(valid: DataFrame) -> DataFrame:
    """Per valid line with a record key: its ordering key and summary counts."""
    return valid.where(F.col("record_key").isNotNull()).select(
        "record_key",
        "line_id",
        "event_timestamp",
        F.size("passengers").cast("int").alias("n_passengers"),
        F.size("flights").cast("int").alias("n_legs"),
        F.size(F.filter("flights", lambda x: x["status"] == F.lit("CONFIRMED"))).cast("int").alias("n_confirmed"),
    )


def current_state(snapshots: DataFrame) -> DataFrame:
    """Newest snapshot per record: greatest event time text, then line id.

    The reduction is a max over a total order, so it is associative,
    commutative and idempotent: merging batches in any order, or one batch
    twice, gives the same table.  ``merge_current_state`` relies on that.
    """
    newest = snapshots.groupBy("record_key").agg(
        F.max_by(
            F.struct("line_id", "event_timestamp", "n_passengers", "n_legs", "n_confirmed"),
            F.struct("event_timestamp", "line_id"),
        ).alias("s")
    )
    return newest.select("record_key", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS[1:]])


def merge_current_state(state: DataFrame, batch_snapshots: DataFrame) -> DataFrame:
    """Upsert a batch into a stored state table, newest event winning."""
    return current_state(state.select(*STATE_COLUMNS).unionByName(batch_snapshots.select(*STATE_COLUMNS)))


def record_history(valid: DataFrame) -> DataFrame:
    """Per record: events, distinct texts, first/last event time and line id.

    Distinct texts are counted on the SHA-256 digest of the line, which moves
    32 bytes per line through the shuffle instead of the whole JSON.
    """
    keyed = valid.where(F.col("record_key").isNotNull())
    return keyed.groupBy("record_key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.sha2("value", 256)).alias("n_distinct_values"),
        F.min("event_timestamp").alias("first_event_timestamp"),
        F.max("event_timestamp").alias("last_event_timestamp"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )


def late_events(valid: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Valid lines that landed more than ``max_delay_hours`` after creation."""
    event_time = utc_instant(F.col("event_timestamp"))
    lag_us = F.unix_micros("received_at") - F.unix_micros(event_time)
    timed = valid.select(
        "line_id", "record_key", event_time.alias("event_time"), "received_at", lag_us.alias("lag_us")
    ).where(F.col("event_time").isNotNull())
    return timed.where(F.col("lag_us") > F.lit(int(max_delay_hours * 3600 * 1_000_000))).select(
        "line_id", "record_key", "event_time", "received_at",
        (F.col("lag_us") / F.lit(1e6)).alias("lag_seconds"),
    )


def group_bookings(valid: DataFrame, min_passengers: int = 10) -> DataFrame:
    """Events of bookings with at least ``min_passengers`` passengers."""
    return valid.where(F.size("passengers") >= min_passengers).select(
        "line_id",
        "record_key",
        F.size("passengers").cast("int").alias("n_passengers"),
        F.size("flights").cast("int").alias("n_legs"),
    )


def confirmed_bookings(valid: DataFrame) -> DataFrame:
    """Lines whose last leg in departure order has status exactly CONFIRMED."""
    return valid.where(last_leg_confirmed(F.col("flights"))).select(
        "line_id", F.element_at("flights", -1)["departure_date"].alias("last_departure_date")
    )


def unknown_airport_codes(valid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Codes used on legs that the lookup does not know, with role counts.

    Codes are counted first (partial aggregation leaves one row per code and
    task), then the few distinct codes are anti-joined to the lookup.
    """
    legs = valid.select(F.inline("flights"))
    roles = legs.select(
        F.explode(
            F.array(
                F.struct(F.col("origin").alias("code"), F.lit(1).alias("o"), F.lit(0).alias("d")),
                F.struct(F.col("destination").alias("code"), F.lit(0).alias("o"), F.lit(1).alias("d")),
            )
        ).alias("r")
    ).select("r.*")
    counts = roles.groupBy("code").agg(
        F.sum("o").cast("bigint").alias("n_as_origin"), F.sum("d").cast("bigint").alias("n_as_destination")
    )
    known = lookup.select(F.col("iata").alias("code"))
    return counts.join(known, "code", "left_anti")


def _last_of_each(ordered: str, key: Sequence[str]) -> Column:
    """Of a sorted array column, the last element of each run with equal ``key`` fields."""
    def ends(x: Column, i: Column) -> Column:
        following = F.get(ordered, i + 1)
        return ~reduce(and_, [x[c].eqNullSafe(following[c]) for c in key])

    return F.filter(ordered, ends)


def flight_passenger_rows(valid: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per (line, flight, uci) pair the line carries.

    Deduplicated inside each line, without a shuffle: a flight listed twice
    keeps its later leg in sorted order, a uci listed twice its first listing.
    Sorting brings repeats together, so a large group booking isn't compared
    pair by pair. Each row carries the line's ordering key and its ``extra`` columns.
    """
    by_flight = F.transform("flights", lambda x, i: F.struct(*[x[c].alias(c) for c in FLIGHT_FIELDS], i.alias("at"), x["status"].alias("status")))
    by_uci = F.transform("passengers", lambda p, i: F.struct(p["uci"].alias("uci"), (-i).alias("at"), *[p[c].alias(c) for c in ("category", "age", "weight")]))
    # As the output of a generator, the sorted arrays are made once per line and not again for each element.
    both = F.struct(F.array_sort(by_flight).alias("legs"), F.array_sort(by_uci).alias("pax"))
    ordered = valid.select("line_id", "event_timestamp", *extra, F.explode(F.array(both)).alias("sorted"))
    legs = ordered.select(
        "line_id", "event_timestamp", *extra, _last_of_each("sorted.pax", ["uci"]).alias("pax"),
        F.explode(_last_of_each("sorted.legs", FLIGHT_FIELDS)).alias("leg"),
    )
    rows = legs.select("line_id", "event_timestamp", *extra, "leg", F.explode("pax").alias("p"))
    return rows.select(
        "line_id", "event_timestamp", *extra,
        *[F.col(f"leg.{c}").alias(c) for c in FLIGHT_FIELDS],
        F.col("leg.status").alias("status"),
        F.col("p.uci").alias("uci"),
        F.col("p.category").alias("category"),
        F.col("p.age").alias("age"),
        F.col("p.weight").alias("weight"),
    )


def passenger_latest_status(valid: DataFrame, airline_field: str = "airline", mark: str | None = None) -> DataFrame:
    """Latest status of every passenger on every flight.

    The latest line is the greatest (event_timestamp, line_id); within it the
    later leg of a repeated flight wins, and the passenger's first listing
    gives category, age and weight.  ``n_lines`` counts lines with the pair.
    ``mark`` names a boolean column of ``valid``; it is then returned too, true
    for pairs that a marked line carries.

    Pairs are made unique per line before any shuffle, so the whole
    reduction is one aggregation of ``max_by`` and ``count``: both combine
    map-side, and a pair re-sent by thousands of events of a hot record is
    reduced in every task before it is shuffled.
    """
    src = valid
    if airline_field != "airline":
        src = valid.withColumn(
            "flights",
            F.transform("flights", lambda x: x.withField("airline", x[airline_field])),
        )
    rows = flight_passenger_rows(src, [mark] if mark else [])
    order = F.struct("event_timestamp", "line_id")
    value = F.struct("status", "category", "age", "weight")
    latest = rows.groupBy(*FLIGHT_FIELDS, "uci").agg(
        F.max_by(value, order).alias("v"),
        F.count(F.lit(1)).alias("n_lines"),
        *([F.max(mark).alias(mark)] if mark else []),
    )
    return latest.select(
        *FLIGHT_FIELDS, "uci",
        F.col("v.status").alias("status"),
        F.col("v.category").alias("category"),
        F.col("v.age").alias("age"),
        F.col("v.weight").alias("weight"),
        "n_lines",
        *([mark] if mark else []),
    )


def flight_statuses(valid: DataFrame) -> DataFrame:
    """Where the status of a record's flight changes, from one line to the next.

    A flight's status on a line is that of its first leg in sorted order; lines
    go by event time text, then line id. Returns ``record_key``, the flight,
    ``event_timestamp``, ``status`` and ``previous``, the status on the line
    before. Every change has a row; other lines may have one, and every flight
    has at least one.

    One record (a block booking) can hold a large share of the feed, so its
    history isn't ordered in one task: a first window orders each day, a second
    one only the first and last line of each day. The feed is read once.
    """
    legs = valid.where(F.col("record_key").isNotNull()).select(
        "record_key", "line_id", "event_timestamp", F.posexplode("flights").alias("pos", "leg")
    )
    group = ["record_key", *FLIGHT_FIELDS]
    flat = legs.select(
        "record_key", "line_id", "event_timestamp", "pos", "leg.status", *[F.col(f"leg.{c}").alias(c) for c in FLIGHT_FIELDS]
    )
    lines = flat.groupBy(*group, "line_id", "event_timestamp").agg(F.min_by("status", "pos").alias("status"))
    lines = lines.withColumn("bucket", F.substring("event_timestamp", 1, 10))
    order = ["event_timestamp", "line_id"]
    in_day = Window.partitionBy(*group, "bucket").orderBy(*order)
    seen = lines.select("*", F.lag("status").over(in_day).alias("before"), F.lead("line_id").over(in_day).isNull().alias("ends"))
    edge = F.col("before").isNull() | F.col("ends")
    across = Window.partitionBy(*group, F.when(~edge, F.col("bucket"))).orderBy(*order)
    return seen.where(edge | (F.col("before") != F.col("status"))).select(
        *group, "event_timestamp", "status", F.coalesce("before", F.lag("status").over(across)).alias("previous")
    )


def status_transitions(valid: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive events of a record's flight."""
    changed = flight_statuses(valid).where(F.col("previous") != F.col("status"))
    return changed.groupBy(F.col("previous").alias("from_status"), F.col("status").alias("to_status")).agg(F.count("*").alias("n"))


def record_churn(valid: DataFrame) -> DataFrame:
    """Per record, how often its flights switch status before they depart.

    A switch counts when both the event time and the departure are UTC instants.
    Records without a switch have zeros.
    """
    early = utc_instant(F.col("event_timestamp")) < utc_instant(F.col("departure_date"))
    switch = F.coalesce((F.col("previous") != F.col("status")) & early, F.lit(False))
    flights = flight_statuses(valid).groupBy("record_key", *FLIGHT_FIELDS).agg(
        F.count_if(switch).alias("n"),
        F.count_if(switch & (F.col("status") == "CONFIRMED")).alias("confirmed"),
        F.count_if(switch & (F.col("status") == "CANCELLED")).alias("cancelled"),
    )
    return flights.groupBy("record_key").agg(
        F.count("*").alias("n_flights"), F.count_if(F.col("n") > 0).alias("n_switched_flights"), F.sum("n").alias("n_switches"),
        F.sum("confirmed").alias("n_to_confirmed"), F.sum("cancelled").alias("n_to_cancelled"),
    )
