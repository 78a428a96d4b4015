"""Load factors, alerts, backfill and purge on lines made up for the tests."""

from __future__ import annotations

import json
import os
from datetime import date, timedelta

import pandas as pd
import pytest

import bruteforce as bf
from builders import FEED_DDL, T0, event, feed_df, load_events, passenger, product
from paxdemand.functions.strict_json import enable_duplicate_keys
from paxdemand.operators import ingest
from paxdemand.operators.alerts import feed_alerts
from paxdemand.operators.loads import load_factors
from paxdemand.plans import feed

CAPACITY = "capacity_id BIGINT, airline STRING, flight_number STRING, flight_date DATE, seats INT"


def _valid(spark, lines):
    enable_duplicate_keys(spark)
    return ingest.valid_events(ingest.parse_event_lines(feed_df(spark, lines)))


def test_load_factor_rules(spark):
    """Newest line wins over landing order, its last leg counts; the newest plan row counts even without seats."""
    def leg(at, status="CONFIRMED", number="7"):
        p = product(at, status=status)
        p["flight"]["marketingFlightNumber"] = number
        return p

    day = date(2019, 5, 1)
    lines = [
        event(ts="2019-01-03T00:00:00Z", passengers=[passenger("A"), passenger("B"), passenger("B")],
              products=[leg("2019-05-01T09:00:00Z", "CANCELLED"), leg("2019-05-01T10:00:00.5Z")]),
        event(ts="2019-01-02T00:00:00Z", passengers=[passenger("A")], products=[leg("2019-05-01T10:00:00Z", "CANCELLED")]),
        event(products=[leg("2019-05-01T10:00:00Z", number=7), leg("2019-05-01"), leg("2019-05-01T23:30:00+02:00")]),
        event(products=[leg("2019-05-02T10:00:00Z", "Confirmed")]),
    ]
    plan = [(1, "KL", "7", day, 1), (2, "KL", "7", day, 4), (3, "KL", "8", day, 9), (4, "KL", "8", day, None), (5, "KL", "9", day, 0)]
    got = load_factors(_valid(spark, [*lines, lines[1]]), spark.createDataFrame(plan, CAPACITY))
    assert {tuple(r) for r in got.collect()} == {
        ("KL", "7", day, 2, 4, 0.5), ("KL", "7", date(2019, 5, 2), 0, None, None), ("KL", "8", day, 0, None, None), ("KL", "9", day, 0, 0, None),
    }


def test_load_factors_of_stored_tables(spark, odd_dir):
    status, seats = {}, {}
    for e, (ts, pax, legs) in bf.valid_rows(load_events(odd_dir)):
        for i, leg in enumerate(legs):
            at = bf.local_departure(leg["departure_date"], "UTC")
            if leg["flight_number"] is not None and at is not None:
                for p in pax:
                    key = (leg["airline"], leg["flight_number"], at.date())
                    new = ((ts, e["line_id"], i), leg["status"])
                    status.setdefault(key, {})[p["uci"]] = max(status.get(key, {}).get(p["uci"], new), new)
    for r in pd.read_parquet(os.path.join(odd_dir, "flight_capacity.parquet")).sort_values("capacity_id").to_dict("records"):
        seats[r["airline"], r["flight_number"], r["flight_date"]] = None if pd.isna(r["seats"]) else int(r["seats"])
    want = {(*k, sum(s == "CONFIRMED" for _, s in status.get(k, {}).values()), seats.get(k)) for k in status.keys() | seats.keys()}
    got = feed.flight_load_factors(spark, odd_dir).collect()
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want)


def test_alerts(spark):
    """Forty days of 20 lines, then a burst, an outage, a day of junk and a day of old events."""
    rows = []
    for day in range(44):
        n = {40: 90, 41: 0}.get(day, 20)
        for i in range(n):
            at = T0 + timedelta(days=day, hours=i % 24)
            made = at - timedelta(days=5 if day == 43 else 0)
            rows.append((len(rows), "f", at, None, "junk" if day == 42 else event(ts=made.strftime("%Y-%m-%dT%H:%M:%SZ"))))
    enable_duplicate_keys(spark)
    got = feed_alerts(ingest.parse_event_lines(spark.createDataFrame(rows, FEED_DDL))).collect()
    start = date(2019, 1, 1)
    assert {((r["day"] - start).days, r["measure"], r["n_lines"]) for r in got} >= {(40, "volume", 90), (42, "rejected", 20), (43, "late", 20)}
    assert all((r["day"] - start).days >= 40 for r in got)
    quiet = spark.createDataFrame([r for r in rows if (r[2] - T0).days != 40], FEED_DDL)
    assert ((41, 0) in {((r["day"] - start).days, r["n_lines"]) for r in feed_alerts(ingest.parse_event_lines(quiet)).collect()})
    assert feed_alerts(ingest.parse_event_lines(spark.createDataFrame([], FEED_DDL))).count() == 0
