"""Ingest: strict validation, typing, leg order, quarantine."""

from __future__ import annotations

import json

import pytest

import bruteforce as bf
from builders import event, feed_df, passenger, product
from builders import load_events
from paxdemand.functions.strict_json import enable_duplicate_keys
from paxdemand.operators import ingest

GOOD = event()

# Made-up lines for the test, including deliberately corrupted text.
ODD_LINES = [
    GOOD,
    "",
    "   ",
    "HEARTBEAT|2019-01-01T00:00:00Z",
    "{}",
    "\x00\x01binary\xff",
    GOOD[:-7],                                   # cut off
    GOOD + " trailing",                          # text after the object
    GOOD + "]",                                  # closing bracket after the object
    GOOD + "\n",                                 # trailing white space is fine
    "  " + GOOD,                                 # leading white space is fine
    GOOD + GOOD,                                 # two objects
    GOOD.replace('"weight": 70', '"weight": NaN'),
    GOOD.replace('"', "'"),                      # single quotes
    event(passengers=[passenger(weight="38")]),
    event(passengers=[passenger(weight=None)]),
    event(passengers=[{"uci": "P1", "passengerType": "ADT"}]),
    event(passengers=[passenger(uci=12345)]),
    event(passengers=[passenger(ptype=None)]),
    event(passengers=[]),
    event(products=[]),
    event(products=[{"bookingStatus": "CONFIRMED"}]),
    event(products=[{"bookingStatus": None, "flight": product("2019-05-01T10:00:00Z")["flight"]}]),
    event(ts=1546300800),
    json.dumps({"event": json.loads(GOOD)["event"]}),
    event(passengers=[passenger(age=18.9)]),
    event(passengers=[passenger(age="18")]),
    event(passengers=[passenger(age=None), passenger(uci="P2", age=-3.7)]),
    event(passengers=[passenger(age=True)]),
    event(passengers=[passenger(weight=38.9)]),
    event(passengers=[passenger(weight=-2.5)]),
    event(passengers=[passenger(uci="Zoë ü 東京")]),
    event(passengers=[passenger(), "not an object"]),
    event(products=[product("2019-05-02T10:00:00Z", dest="X2"), product("2019-05-01T10:00:00Z", dest="X1"),
                    product("2019-05-02T10:00:00Z", dest="X3")]),
    event(products=[product("2019-05-01T10:00:00Z", operating=None) | {"flight": {
        k: v for k, v in product("2019-05-01T10:00:00Z")["flight"].items() if k != "operatingAirline"}}]),
    '{"timestamp":"2019-01-01T00:00:00Z","timestamp":"2020-02-02T00:00:00Z",'
    + GOOD[GOOD.index('"event"'):],
    event(remarks="x" * 5000 + "é"),
]


def _spark_bookings(spark, values):
    enable_duplicate_keys(spark)
    parsed = ingest.parse_event_lines(feed_df(spark, values))
    got = {r["line_id"]: r for r in ingest.bookings(parsed).collect()}
    rejected = {r["line_id"] for r in ingest.rejected_lines(parsed).collect()}
    return got, rejected


def _as_python(row):
    return (
        row["event_timestamp"],
        [p.asDict() for p in row["passengers"]],
        [f.asDict() for f in row["flights"]],
    )


def _expected(values):
    out = {}
    for i, v in enumerate(values, start=1):
        p = bf.parse_line(v)
        if p is not None:
            ts, pax, legs = p
            out[i] = (ts, pax, [{k: leg[k] for k in bf.LEG} for leg in legs])
    return out


def test_odd_lines_match_plain_python(spark):
    got, rejected = _spark_bookings(spark, ODD_LINES)
    expected = _expected(ODD_LINES)
    assert set(got) == set(expected)
    assert set(got) | rejected == set(range(1, len(ODD_LINES) + 1))
    assert not set(got) & rejected
    for lid, row in got.items():
        assert _as_python(row) == expected[lid], lid


def test_specific_rules(spark):
    got, _ = _spark_bookings(spark, ODD_LINES)
    ages = {lid: [p["age"] for p in r["passengers"]] for lid, r in got.items()}
    weights = {lid: [p["weight"] for p in r["passengers"]] for lid, r in got.items()}
    idx = {v: i for i, v in enumerate(ODD_LINES, start=1)}
    assert ages[idx[event(passengers=[passenger(age=18.9)])]] == [18]
    assert ages[idx[event(passengers=[passenger(age="18")])]] == [None]
    assert ages[idx[event(passengers=[passenger(age=None), passenger(uci="P2", age=-3.7)])]] == [None, -3]
    assert ages[idx[event(passengers=[passenger(age=True)])]] == [None]
    assert weights[idx[event(passengers=[passenger(weight=38.9)])]] == [38]
    assert weights[idx[event(passengers=[passenger(weight=-2.5)])]] == [-2]
    three = got[idx[ODD_LINES[33]]]
    assert [f["destination"] for f in three["flights"]] == ["X1", "X2", "X3"]
    dup = got[idx[ODD_LINES[35]]]
    assert dup["event_timestamp"] == "2020-02-02T00:00:00Z"
    uni = got[idx[event(passengers=[passenger(uci="Zoë ü 東京")])]]
    assert uni["passengers"][0]["uci"] == "Zoë ü 東京"
    for bad in ["", "   ", "{}", GOOD + " trailing", GOOD + "]", GOOD + GOOD]:
        assert idx[bad] not in got
    assert idx[GOOD + "\n"] in got and idx["  " + GOOD] in got


def test_missing_operating_airline_keeps_line_valid(spark):
    enable_duplicate_keys(spark)
    parsed = ingest.parse_event_lines(feed_df(spark, [ODD_LINES[34]]))
    rows = ingest.valid_events(parsed).collect()
    assert len(rows) == 1 and rows[0]["flights"][0]["operating_airline"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_feed_matches_plain_python(spark, data_root, folder):
    import os

    from paxdemand.plans import feed

    d = os.path.join(data_root, folder)
    events = load_events(d)
    expected = {}
    for e in events:
        p = bf.parse_line(e["value"])
        if p is not None:
            ts, pax, legs = p
            expected[e["line_id"]] = (ts, pax, [{k: leg[k] for k in bf.LEG} for leg in legs])
    got = {r["line_id"]: _as_python(r) for r in feed.ingest_bookings(spark, d).collect()}
    assert got == expected
    rejected = feed.rejected_event_lines(spark, d).collect()
    assert len(rejected) + len(got) == len(events)
    values = {e["line_id"]: e["value"] for e in events}
    assert all(values[r["line_id"]] == r["value"] for r in rejected)


def test_landing_file_summary_adds_up(spark, odd_dir):
    from paxdemand.plans import feed

    rows = feed.landing_file_summary(spark, odd_dir).collect()
    events = load_events(odd_dir)
    assert sum(r["n_lines"] for r in rows) == len(events)
    valid = sum(1 for e in events if bf.parse_line(e["value"]) is not None)
    assert sum(r["n_valid"] for r in rows) == valid
    assert all(r["n_lines"] == r["n_valid"] + r["n_rejected"] for r in rows)


def test_replayed_line_removal(spark, odd_dir, tmp_path):
    from collections import defaultdict

    from paxdemand.plans import feed

    groups = defaultdict(list)
    for e in load_events(odd_dir):
        if bf.parse_line(e["value"]) is not None:
            groups[e["value"]].append(e)
    expected = sorted(
        (min(g, key=lambda e: e["line_id"])["line_id"], len(g), min(g, key=lambda e: e["line_id"])["record_key"])
        for g in groups.values()
    )
    store = str(tmp_path / "bookings")
    got = sorted(tuple(r) for r in feed.replayed_line_removal(spark, odd_dir, store=store).collect())
    assert got == expected
    every = {r["line_id"]: tuple(r) for r in feed.ingest_bookings(spark, odd_dir).collect()}
    columns = ["line_id", "event_timestamp", "passengers", "flights"]
    kept = [tuple(r) for r in spark.read.parquet(store).select(columns).collect()]
    assert sorted(r[0] for r in kept) == [e[0] for e in expected] and all(every[r[0]] == r for r in kept)


def test_parse_runs_once_per_line(spark, capsys):
    """The physical plan holds a single JSON parse, however many fields are read."""
    enable_duplicate_keys(spark)
    parsed = ingest.parse_event_lines(feed_df(spark, [GOOD]))
    parsed.where("is_valid").explain(mode="simple")
    plan = capsys.readouterr().out
    assert plan.count("parseJson") == 1


def test_json_lines_files_give_the_same_bookings(spark, odd_dir):
    """The feed written as landing files of JSON lines ingests to the same rows."""
    import os
    import tempfile

    from paxdemand.sources.tables import read_event_json_lines

    events = [e for e in load_events(odd_dir) if "\n" not in e["value"] and "\r" not in e["value"]]
    folder = tempfile.mkdtemp(prefix="landing-")
    for i in range(3):
        with open(os.path.join(folder, f"events-{i:02d}.json"), "w", encoding="utf-8") as fh:
            for e in events[i::3]:
                fh.write(e["value"] + "\n")
    enable_duplicate_keys(spark)
    lines = read_event_json_lines(spark, folder)
    assert lines.count() == len(events)
    parsed = ingest.parse_event_lines(lines)
    got = sorted((r["event_timestamp"], len(r["passengers"]), len(r["flights"]))
                 for r in ingest.valid_events(parsed).collect())
    expected = []
    for e in events:
        p = bf.parse_line(e["value"])
        if p is not None:
            expected.append((p[0], len(p[1]), len(p[2])))
    assert got == sorted(expected)
    files = {r["file_name"] for r in lines.select("file_name").distinct().collect()}
    assert len(files) == 3


def test_a_line_is_checked_once(spark, capsys):
    """One digest wraps the line, one checks it, however many fields are read."""
    enable_duplicate_keys(spark)
    ingest.parse_event_lines(feed_df(spark, [GOOD]), {"own_purge_date": "purgeDateAmd"}).explain(mode="formatted")
    assert capsys.readouterr().out.count("md5(") == 2
