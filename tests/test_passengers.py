"""Jobs on what passengers fly, against plain Python; small inputs are made up for the tests."""

from __future__ import annotations

import hashlib
import hmac
from datetime import date, datetime, timedelta, timezone

import pytest

import bruteforce as bf
from builders import HOME_AIRPORTS, airports_df, event, feed_df, load_events, product
from paxdemand.operators import connections, journeys
from paxdemand.operators.airports import airport_lookup
from paxdemand.plans.context import DemandContext

DAY = timedelta(days=1)


def moment(text):
    """A UTC instant's time, or None."""
    local = bf.local_departure(text, "UTC")
    return local and local.replace(tzinfo=timezone.utc)


def valid_lines(data_dir):
    for e in load_events(data_dir):
        if (parsed := bf.parse_line(e["value"])) is not None:
            yield e["line_id"], e["record_key"], *parsed


def held_flights(data_dir):
    """uci -> its confirmed flights as (departs, arrives, airline, number, date, origin, destination, leg, record)."""
    newest = {}
    for line, record, at, party, legs in valid_lines(data_dir):
        for i, leg in enumerate(legs):
            departs = moment(leg["departure_date"])
            if departs and leg["flight_number"] is not None:
                for uci in {p["uci"] for p in party}:
                    key = uci, leg["airline"], leg["flight_number"], departs.date()
                    newest[key] = max(newest.get(key, (("", 0, 0),)), ((at, line, i), leg, record), key=lambda x: x[0])
    held = {}
    for (uci, airline, number, day), (_, leg, record) in newest.items():
        departs, arrives = moment(leg["departure_date"]), moment(leg["arrival_date"])
        if leg["status"] == "CONFIRMED" and arrives and arrives > departs:
            held.setdefault(uci, []).append((departs, arrives, airline, number, day, leg, record))
    return {uci: sorted(flights, key=lambda f: f[:4]) for uci, flights in held.items()}


def test_three_flights_at_once(spark):
    def leg(number, dep, arr, **more):
        flight = product(f"2024-03-{dep}:00Z", f"2024-03-{arr}:00Z", **more)
        flight["flight"]["marketingFlightNumber"] = number
        return flight

    legs = [leg("1", "01T22:00", "03T02:00"), leg("2", "02T10:00", "02T11:30"), leg("3", "02T11:00", "02T12:00"), leg("4", "03T02:00", "03T03:00"),
            leg("5", "02T10:30", "02T12:00", status="CANCELLED")]
    lines = [event(products=legs[:2]), event(products=legs[2:])]
    ctx = DemandContext(spark, events=feed_df(spark, lines))
    pairs = {(r["flight_number"], r["other_flight_number"]): r["overlap_minutes"] for r in journeys.overlapping_flights(journeys.held_flights(ctx.valid)).collect()}
    assert pairs == {("1", "2"): 90.0, ("1", "3"): 60.0, ("2", "3"): 30.0}


def brute_journeys(flights):
    found, before = [], None
    for departs, arrives, _, _, _, leg, record in flights:
        goes_on = before and before[1] == leg["origin"] and timedelta(0) <= departs - before[0] <= DAY and leg["destination"] not in found[-1][0]
        if not goes_on:
            found.append(({leg["origin"]}, [], set()))
        touched, legs, records = found[-1]
        touched.add(leg["destination"])
        legs.append(leg)
        records.update({record} - {None})
        before = arrives, leg["destination"]
    return [(legs[0]["origin"], legs[-1]["destination"], legs[0]["departure_date"], legs[-1]["arrival_date"], len(legs), len(records)) for _, legs, records in found]


def test_journey_ends_where_it_would_return(spark):
    stops, start = "ABCABDA", datetime(2024, 3, 1)
    rows = [("P", "XX", str(i), date(2024, 3, 1), start + i * DAY / 4, start + i * DAY / 4 + DAY / 8, a, b) for i, (a, b) in enumerate(zip(stops, stops[1:]))]
    flights = spark.createDataFrame(rows, "uci string, airline string, flight_number string, flight_date date, d timestamp_ntz, a timestamp_ntz, o string, t string")
    micros = "unix_micros(convert_timezone(current_timezone(), 'UTC', {}) :: timestamp)"
    flights = flights.selectExpr(
        "uci", "airline", "flight_number", "flight_date", f"{micros.format('d')} as departs", f"{micros.format('a')} as arrives",
        "struct(o as origin, t as destination, string(d) as departure_date, string(a) as arrival_date) as leg", "'R' as record_key",
    )
    found = sorted((r["departure_date"], r["origin"], r["destination"], r["n_flights"]) for r in journeys.journeys(flights).collect())
    assert [f[1:] for f in found] == [("A", "C", 2), ("C", "D", 3), ("D", "A", 1)]


def brute_fastest(flights, home):
    """Goes through distinct flights by departure; each keeps its latest start and fewest flights."""
    best, starts = {}, []
    for departs, arrives, origin, destination in sorted(flights):
        options = [(departs, -1)] if origin in home else []
        options += [(at, n - 1) for landed, airport, at, n in starts if airport == origin and landed <= departs]
        if options:
            at, n = max(options)
            starts.append((arrives, destination, at, n))
            best[destination] = min(best.get(destination, (timedelta.max, 0)), (arrives - at, -n))
    return {a: (t / timedelta(minutes=1), n) for a, (t, n) in best.items() if a not in home}


def test_long_chain_of_flights(spark):
    """Ten flights after another, each landing when the next leaves; leaving later beats fewer flights."""
    hour = 3_600_000_000
    stops = ["AAA", *"QRSTUVWXY", "BBB"]
    rows = [(a, b, i * hour, (i + 1) * hour) for i, (a, b) in enumerate(zip(stops, stops[1:]))] + [("AAA", "BBB", 0, 11 * hour), ("BBB", "AAA", 0, hour)]
    flights = spark.createDataFrame(rows, "origin string, destination string, departs long, arrives long")
    lookup = airport_lookup(airports_df(spark, HOME_AIRPORTS))
    found = {r["airport"]: tuple(r)[1:] for r in connections.fastest_connections(flights, lookup, "Homeland").collect()}
    assert found["BBB"] == ("Hungary", 600.0, 10) and found["Q"] == ("Unknown", 60.0, 1) and "AAA" not in found


def brute_connections(legs):
    held = [(x["origin"], x["destination"], moment(x["departure_date"]), moment(x["arrival_date"])) for x in legs if x["status"] == "CONFIRMED"]
    return {(a[0], a[1], b[1]) for a in held for b in held if a[1] == b[0] and a[3] and b[2] and timedelta(0) <= b[2] - a[3] <= DAY}
