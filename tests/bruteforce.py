"""Plain-Python versions of the jobs, used as test oracles.

They follow the written rules line by line over lists of dicts, with the
standard ``json`` module as the strict parser.  Slow and single-threaded by
design: they only ever see the small inputs the tests build or read.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

MISSING = "\\N"
INSTANT = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$")
REPORT_SEASONS = ["Winter", "Winter", "Spring", "Spring", "Summer", "Summer",
                  "Summer", "Summer", "Fall", "Fall", "Winter", "Winter"]
LEG = ("status", "airline", "origin", "destination", "departure_date", "arrival_date")


def _reject_constant(name):
    raise ValueError(name)


def _last_wins(pairs):
    return dict(pairs)


def strict_object(text):
    """The parsed object, or None when the text is not one strict JSON object."""
    if text is None:
        return None
    try:
        v = json.loads(text, parse_constant=_reject_constant, object_pairs_hook=_last_wins)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def _is_str(x):
    return isinstance(x, str)


def _is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _trunc(x):
    if not _is_num(x) or (isinstance(x, float) and not math.isfinite(x)):
        return None
    return max(-(2**31), min(2**31 - 1, int(x)))


def parse_line(text):
    """(event_timestamp, passengers, flights) of a valid line, else None."""
    obj = strict_object(text)
    if obj is None:
        return None
    ts = obj.get("timestamp")
    try:
        rec = obj["event"]["DataElement"]["travelrecord"]
    except (KeyError, TypeError):
        return None
    if not isinstance(rec, dict) or not _is_str(ts):
        return None
    plist, prods = rec.get("passengersList"), rec.get("productsList")
    if not isinstance(plist, list) or not plist or not isinstance(prods, list) or not prods:
        return None
    pax = []
    for p in plist:
        if not isinstance(p, dict):
            return None
        uci, cat, w = p.get("uci"), p.get("passengerType"), p.get("weight")
        if not (_is_str(uci) and _is_str(cat) and _is_num(w)) or _trunc(w) is None:
            return None
        pax.append({"uci": uci, "category": cat, "age": _trunc(p.get("age")), "weight": _trunc(w)})
    legs = []
    for i, pr in enumerate(prods):
        if not isinstance(pr, dict):
            return None
        f = pr.get("flight")
        st = pr.get("bookingStatus")
        if not isinstance(f, dict) or not _is_str(st):
            return None
        vals = [f.get(k) for k in ("marketingAirline", "originAirport", "destinationAirport",
                                   "departureDate", "arrivalDate")]
        if not all(_is_str(v) for v in vals):
            return None
        op, num = f.get("operatingAirline"), f.get("marketingFlightNumber")
        legs.append((vals[3], i, {"status": st, "airline": vals[0], "origin": vals[1],
                                  "destination": vals[2], "departure_date": vals[3],
                                  "arrival_date": vals[4],
                                  "operating_airline": op if _is_str(op) else None,
                                  "flight_number": num if _is_str(num) else None}))
    legs.sort(key=lambda t: (t[0], t[1]))
    return ts, pax, [leg for _, _, leg in legs]


def lookup(airports):
    """iata -> airport row that wins the code."""
    best = {}
    for a in airports:
        if a["iata"] in (None, MISSING) or a["tz"] in (None, MISSING):
            continue
        cur = best.get(a["iata"])
        if cur is None or a["airport_id"] > cur["airport_id"]:
            best[a["iata"]] = a
    return best


def local_departure(dep, tz):
    if tz is None or not isinstance(dep, str) or not INSTANT.match(dep):
        return None
    try:
        base = datetime.strptime(dep[:19], "%Y-%m-%dT%H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None
    frac = dep[19:-1]
    if frac:
        base += timedelta(microseconds=int((frac[1:] + "000000")[:6]))
    try:
        return base.astimezone(ZoneInfo(tz)).replace(tzinfo=None)
    except Exception:
        return None


def leg_metrics(lines, airports, carrier="KL", home="Netherlands", start="2010-01-01",
                end="2022-01-01", airline_field="airline", period_scope="booking",
                confirmed_only=False, seasons=REPORT_SEASONS):
    """Leg-group metrics of the report, as a dict keyed by the six leg fields."""
    lk = lookup(airports)
    lo, hi = f"{start}T00:00:00Z", f"{end}T23:59:59Z"
    groups = defaultdict(set)
    for text in lines:
        parsed = parse_line(text)
        if parsed is None:
            continue
        _, pax, legs = parsed

        def is_home(leg):
            o = lk.get(leg["origin"])
            return leg[airline_field] == carrier and o is not None and o["country"] == home

        def in_period(leg):
            return lo <= leg["departure_date"] <= hi

        if not any(is_home(x) and in_period(x) for x in legs):
            continue
        if confirmed_only and legs[-1]["status"] != "CONFIRMED":
            continue
        for leg in legs:
            if not is_home(leg) or (period_scope == "leg" and not in_period(leg)):
                continue
            key = (leg["status"], leg[airline_field], leg["origin"], leg["destination"],
                   leg["departure_date"], leg["arrival_date"])
            for p in pax:
                groups[key].add((p["uci"], p["category"], p["age"], p["weight"]))
    out = {}
    for key, people in groups.items():
        origin, dest, dep = key[2], key[3], key[4]
        local = local_departure(dep, lk[origin]["tz"] if origin in lk else None)
        if local is None:
            continue
        country = lk[dest]["country"] if dest in lk else "Unknown"
        ages = [p[2] for p in people if p[2] is not None]
        out[key] = {
            "country": country,
            "season": seasons[local.month - 1],
            "weekday": local.strftime("%A").upper(),
            "local_departure": local,
            "n_passengers": len(people),
            "adults": sum(1 for p in people if p[1] == "ADT"),
            "children": sum(1 for p in people if p[1] == "CHD"),
            "weight_sum": sum(p[3] for p in people),
            "age_sum": sum(ages),
            "n_with_age": len(ages),
            "people": people,
        }
    return out


def _tdiv(a, b):
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def destination_report(lines, airports, exact=False, **kw):
    """Report rows as tuples in report order."""
    per_key = defaultdict(list)
    for m in leg_metrics(lines, airports, **kw).values():
        per_key[(m["country"], m["season"], m["weekday"])].append(m)
    rows = []
    for key, ms in per_key.items():
        n = sum(m["n_passengers"] for m in ms)
        w = sum(m["weight_sum"] for m in ms)
        a = sum(m["age_sum"] for m in ms)
        k = sum(m["n_with_age"] for m in ms)
        if exact:
            avg_w, avg_a = w / n, (a / k if k else None)
        else:
            d = k if len(ms) == 1 else n
            avg_w = float(_tdiv(w, n))
            avg_a = float(_tdiv(a, d)) if d else None
        rows.append((*key, n, sum(m["adults"] for m in ms), sum(m["children"] for m in ms), avg_w, avg_a))
    rows.sort(key=lambda r: (-r[3], r[0] is not None, r[0] or "", r[1], r[2]))
    return rows


# ---------------------------------------------------------------- feed views

def valid_rows(events):
    """(row dict, parsed) for each valid feed row; rows are dicts of the feed."""
    out = []
    for e in events:
        p = parse_line(e["value"])
        if p is not None:
            out.append((e, p))
    return out


def micros(text):
    if not isinstance(text, str) or not INSTANT.match(text):
        return None
    try:
        base = datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None
    frac = text[19:-1]
    us = int((frac[1:] + "000000")[:6]) if frac else 0
    return int(base.timestamp()) * 1_000_000 + us


def current_state(events):
    best = {}
    for e, (ts, pax, legs) in valid_rows(events):
        rk = e["record_key"]
        if rk is None:
            continue
        key = (ts, e["line_id"])
        if rk not in best or key > best[rk][0]:
            best[rk] = (key, (rk, e["line_id"], ts, len(pax), len(legs),
                              sum(1 for x in legs if x["status"] == "CONFIRMED")))
    return sorted(v[1] for v in best.values())


def latest_status(events, airline_field="airline"):
    """{(airline, origin, destination, dep, arr, uci): (status, cat, age, weight, n_lines)}"""
    best, lines = {}, defaultdict(set)
    for e, (ts, pax, legs) in valid_rows(events):
        for li, leg in enumerate(legs):
            f = (leg[airline_field], leg["origin"], leg["destination"], leg["departure_date"], leg["arrival_date"])
            for pi, p in enumerate(pax):
                k = (*f, p["uci"])
                lines[k].add(e["line_id"])
                order = (ts, e["line_id"], li, -pi)
                if k not in best or order > best[k][0]:
                    best[k] = (order, (leg["status"], p["category"], p["age"], p["weight"]))
    return {k: (*v[1], len(lines[k])) for k, v in best.items()}


def status_transitions(events):
    seq = defaultdict(dict)
    for e, (ts, pax, legs) in valid_rows(events):
        if e["record_key"] is None:
            continue
        for leg in legs:
            f = (e["record_key"], leg["airline"], leg["origin"], leg["destination"],
                 leg["departure_date"], leg["arrival_date"])
            seq[f].setdefault((ts, e["line_id"]), leg["status"])
    out = defaultdict(int)
    for f, per_line in seq.items():
        statuses = [per_line[k] for k in sorted(per_line)]
        for a, b in zip(statuses, statuses[1:]):
            if a != b:
                out[(a, b)] += 1
    return dict(out)


def route_edges(events, carrier=None, status=None):
    edges = defaultdict(int)
    for e, (ts, pax, legs) in valid_rows(events):
        for leg in legs:
            if carrier is not None and leg["airline"] != carrier:
                continue
            if status is not None and leg["status"] != status:
                continue
            edges[(leg["origin"], leg["destination"])] += 1
    return dict(edges)


def min_hops(edges, sources):
    adj = defaultdict(set)
    for (a, b) in edges:
        adj[a].add(b)
    dist = {s: 0 for s in sources}
    frontier = list(dist)
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    return dist


def components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def page_rank(edges, d=0.85, iters=400):
    import numpy as np

    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for (a, b), w in edges.items():
        out[idx[a]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        new = np.full(n, (1 - d) / n) + d * r[out == 0].sum() / n
        for (a, b), w in edges.items():
            new[idx[b]] += d * r[idx[a]] * w / out[idx[a]]
        r = new
    return {node: r[i] for node, i in idx.items()}


def home_leg_rows(lines_with_ids, airports, carrier="KL", home="Netherlands", start="2010-01-01",
                  end="2022-01-01"):
    """(line_id, event_timestamp, leg_index, leg, passengers, legs) per home leg of eligible lines."""
    lk = lookup(airports)
    lo, hi = f"{start}T00:00:00Z", f"{end}T23:59:59Z"
    out = []
    for lid, text in lines_with_ids:
        parsed = parse_line(text)
        if parsed is None:
            continue
        ts, pax, legs = parsed

        def is_home(leg):
            o = lk.get(leg["origin"])
            return leg["airline"] == carrier and o is not None and o["country"] == home

        if not any(is_home(x) and lo <= x["departure_date"] <= hi for x in legs):
            continue
        for i, leg in enumerate(legs):
            if is_home(leg):
                out.append((lid, ts, i, leg, pax, legs))
    return out
