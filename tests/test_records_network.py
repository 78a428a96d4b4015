"""Record history, passenger status and route-network jobs against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

import bruteforce as bf
from builders import load_airports, load_events
from paxdemand.plans import analytics, feed, network


def test_current_state(spark, odd_dir):
    got = sorted(tuple(r) for r in feed.travel_record_current_state(spark, odd_dir).collect())
    assert got == bf.current_state(load_events(odd_dir))


def test_current_state_merge_is_order_free_and_idempotent(spark, odd_dir):
    from paxdemand.operators.ingest import parse_event_lines, valid_events
    from paxdemand.operators.records import STATE_COLUMNS, current_state, merge_current_state, record_snapshots
    from paxdemand.sources.tables import read_booking_events

    snaps = record_snapshots(valid_events(parse_event_lines(read_booking_events(spark, odd_dir))))
    late, early = snaps.where("line_id % 2 = 0"), snaps.where("line_id % 2 = 1")
    state = current_state(late)
    state = merge_current_state(state, early)
    state = merge_current_state(state, early)
    got = sorted(tuple(r) for r in state.select(*STATE_COLUMNS).collect())
    assert got == bf.current_state(load_events(odd_dir))


def test_record_history(spark, odd_dir):
    per = defaultdict(list)
    for e, (ts, _, _) in bf.valid_rows(load_events(odd_dir)):
        if e["record_key"] is not None:
            per[e["record_key"]].append((e, ts))
    expected = sorted(
        (rk, len(v), len({e["value"] for e, _ in v}), min(t for _, t in v), max(t for _, t in v),
         min(e["line_id"] for e, _ in v), max(e["line_id"] for e, _ in v))
        for rk, v in per.items()
    )
    assert sorted(tuple(r) for r in feed.record_history(spark, odd_dir).collect()) == expected


def test_late_group_confirmed(spark, odd_dir):
    events = load_events(odd_dir)
    valid = bf.valid_rows(events)
    late = set()
    for e, (ts, _, _) in valid:
        t = bf.micros(ts)
        if t is not None:
            lag = e["received_at"].value // 1000 - t
            if lag > 24 * 3600 * 1_000_000:
                late.add((e["line_id"], lag / 1e6))
    got = {(r["line_id"], r["lag_seconds"]) for r in feed.late_events(spark, odd_dir).collect()}
    assert got == late
    groups = {(e["line_id"], len(p), len(legs)) for e, (_, p, legs) in valid if len(p) >= 10}
    assert {(r["line_id"], r["n_passengers"], r["n_legs"]) for r in feed.group_bookings(spark, odd_dir).collect()} == groups
    confirmed = {(e["line_id"], legs[-1]["departure_date"]) for e, (_, _, legs) in valid if legs[-1]["status"] == "CONFIRMED"}
    assert {tuple(r) for r in feed.confirmed_bookings(spark, odd_dir).collect()} == confirmed


def test_unknown_codes(spark, odd_dir):
    lk = bf.lookup(load_airports(odd_dir))
    counts = defaultdict(lambda: [0, 0])
    for _, (_, _, legs) in bf.valid_rows(load_events(odd_dir)):
        for leg in legs:
            if leg["origin"] not in lk:
                counts[leg["origin"]][0] += 1
            if leg["destination"] not in lk:
                counts[leg["destination"]][1] += 1
    expected = {(k, a, b) for k, (a, b) in counts.items()}
    assert {tuple(r) for r in feed.unknown_airport_codes(spark, odd_dir).collect()} == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_latest_status_and_transitions(spark, data_root, folder):
    import os

    d = os.path.join(data_root, folder)
    events = load_events(d)
    expected = bf.latest_status(events)
    got = {tuple(r)[:6]: tuple(r)[6:] for r in feed.passenger_latest_status(spark, d).collect()}
    assert got == expected
    trans = {(r["from_status"], r["to_status"]): r["n"] for r in feed.status_transitions(spark, d).collect()}
    assert trans == bf.status_transitions(events)


def test_flight_loads_and_frequent_travellers(spark, odd_dir):
    latest = bf.latest_status(load_events(odd_dir))
    loads = defaultdict(lambda: [0, 0, 0])
    per_uci = defaultdict(list)
    for k, v in latest.items():
        slot = 0 if v[0] == "CONFIRMED" else 1 if v[0] == "CANCELLED" else 2
        loads[k[:5]][slot] += 1
        if k[0] == "KL" and v[0] == "CONFIRMED":
            per_uci[k[5]].append(k[3])
    assert {tuple(r) for r in analytics.flight_loads(spark, odd_dir).collect()} == {(*k, *v) for k, v in loads.items()}
    frequent = {(u, len(d), min(d), max(d)) for u, d in per_uci.items() if len(d) >= 3}
    assert {tuple(r) for r in analytics.frequent_travellers(spark, odd_dir).collect()} == frequent


def test_network_jobs(spark, sf001):
    events = load_events(sf001)
    lk = bf.lookup(load_airports(sf001))
    home = [c for c, a in lk.items() if a["country"] == "Netherlands"]
    hops = bf.min_hops(bf.route_edges(events, carrier="KL", status="CONFIRMED"), home)
    assert {r["airport"]: r["hops"] for r in network.min_hops_from_home(spark, sf001).collect()} == hops
    edges = bf.route_edges(events)
    assert {r["airport"]: r["component"] for r in network.airport_components(spark, sf001).collect()} == bf.components(edges)
    ranks = bf.page_rank(edges)
    got = {r["airport"]: r["rank"] for r in network.airport_rank(spark, sf001).collect()}
    assert set(got) == set(ranks)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k, v in ranks.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-12)


def test_heavy_hitters_and_country_flows(spark, odd_dir):
    events = load_events(odd_dir)
    edges = bf.route_edges(events)
    total = sum(edges.values())
    got = {(r["origin"], r["destination"]): r["n_legs"] for r in analytics.heavy_hitter_routes(spark, odd_dir).collect()}
    for route, n in edges.items():
        if n >= 0.01 * total:
            assert got.get(route) == n
        if n < 0.005 * total:
            assert route not in got
    lk = bf.lookup(load_airports(odd_dir))
    groups = defaultdict(set)
    for _, (_, pax, legs) in bf.valid_rows(events):
        for leg in legs:
            for p in pax:
                groups[tuple(leg[c] for c in bf.LEG)].add((p["uci"], p["category"], p["age"], p["weight"]))
    flows = defaultdict(lambda: [0, 0])

    def country(code):
        return lk[code]["country"] if code in lk else "Unknown"

    for g, people in groups.items():
        key = (country(g[2]), country(g[3]))
        flows[key][0] += len(people)
        flows[key][1] += 1
    assert {tuple(r) for r in analytics.country_flow_matrix(spark, odd_dir).collect()} == {(*k, *v) for k, v in flows.items()}


def test_transitions_across_day_buckets(spark):
    """A history spanning days and a day holding several changes."""
    from builders import event, feed_df, product
    from paxdemand.functions.strict_json import enable_duplicate_keys
    from paxdemand.operators.ingest import parse_event_lines, valid_events
    from paxdemand.operators.records import status_transitions

    statuses = [("2019-01-01T10:00:00Z", "CONFIRMED"), ("2019-01-01T11:00:00Z", "CANCELLED"),
                ("2019-01-01T12:00:00Z", "CANCELLED"), ("2019-01-03T09:00:00Z", "CONFIRMED"),
                ("2019-01-05T09:00:00Z", "WAITINGLIST"), ("2019-01-05T10:00:00Z", "CONFIRMED")]
    lines = [event(ts=ts, products=[product("2019-05-01T10:00:00Z", status=st)]) for ts, st in statuses]
    enable_duplicate_keys(spark)
    got = {(r[0], r[1]): r[2] for r in status_transitions(valid_events(parse_event_lines(feed_df(spark, lines)))).collect()}
    events = [{"line_id": i, "record_key": "ABC123", "value": v} for i, v in enumerate(lines, start=1)]
    assert got == bf.status_transitions(events)
    assert sum(got.values()) == 4


def test_latest_status_with_repeats_inside_a_line(spark):
    """A line listing one flight twice and one passenger twice."""
    from builders import event, feed_df, passenger, product
    from paxdemand.functions.strict_json import enable_duplicate_keys
    from paxdemand.operators.ingest import parse_event_lines, valid_events
    from paxdemand.operators.records import passenger_latest_status

    twice = event(
        ts="2019-01-02T00:00:00Z",
        passengers=[passenger("P1", weight=50), passenger("P2"), passenger("P1", weight=99)],
        products=[product("2019-05-01T10:00:00Z", status="CONFIRMED"),
                  product("2019-05-01T10:00:00Z", status="CANCELLED"),
                  product("2019-06-01T10:00:00Z", dest="CCC")],
    )
    older = event(ts="2019-01-01T00:00:00Z", passengers=[passenger("P1", weight=10)],
                  products=[product("2019-05-01T10:00:00Z", status="WAITINGLIST")])
    lines = [twice, older]
    enable_duplicate_keys(spark)
    got = {tuple(r)[:6]: tuple(r)[6:] for r in
           passenger_latest_status(valid_events(parse_event_lines(feed_df(spark, lines)))).collect()}
    events = [{"line_id": i, "record_key": "ABC123", "value": v} for i, v in enumerate(lines, start=1)]
    assert got == bf.latest_status(events)
    key = ("KL", "AAA", "BBB", "2019-05-01T10:00:00Z", "2019-05-01T10:00:00Z", "P1")
    assert got[key] == ("CANCELLED", "ADT", None, 50, 2)


def _plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="simple")
    return buf.getvalue()


def test_latest_status_shuffles_once(spark, odd_dir):
    """Pairs are unique per line before the shuffle: one aggregate exchange,
    with a partial aggregate below it (plus the feed's spread)."""
    plan = _plan(feed.passenger_latest_status(spark, odd_dir))
    exchanges = plan.count("Exchange hashpartitioning")
    assert exchanges <= 2
    assert plan.count("partial_max_by") == 1 or "partial_" in plan


def test_approx_distinct_has_no_exact_distinct(spark, odd_dir):
    import re

    plan = _plan(analytics.approx_distinct_passengers(spark, odd_dir))
    assert "approx_count_distinct" in plan
    # No aggregate is keyed by the passenger: the sketch sees the raw rows.
    assert not re.search(r"Aggregate\(keys=\[[^\]]*uci", plan)


def test_transitions_order_within_day_buckets(spark, odd_dir):
    """No window orders a whole (record, flight) history: the ordered window
    is partitioned by day bucket too."""
    plan = _plan(feed.status_transitions(spark, odd_dir))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    assert any("bucket" in line and "lag(status" in line for line in windows)
