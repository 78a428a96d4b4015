"""Forecast and cancellation scoring against direct computations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from builders import load_airports, load_events
from paxdemand.plans import modelling


def test_forecast_matches_direct_computation(spark):
    history = [("A", 24000 + m, float(v)) for m, v in enumerate([5, 7, 6, 9, 11, 10, 13, 12, 15, 14, 18, 17, 19])]
    history += [("B", 24010, 4.0), ("B", 24011, 0.0), ("B", 24012, 2.0)]
    df = spark.createDataFrame(history, "country STRING, month_index INT, n_passengers DOUBLE")
    got = {r["country"]: r for r in modelling.trend_forecast(df, window_months=12, alpha=0.3).collect()}
    totals = defaultdict(float)
    for _, m, v in history:
        totals[m] += v
    mean = sum(totals.values()) / len(totals)

    def season(month):
        same = [v for m, v in totals.items() if m % 12 == month % 12]
        return (sum(same) + mean) / (mean * (len(same) + 1))

    for country in ("A", "B"):
        pts = [(m, v) for c, m, v in history if c == country]
        last = max(m for m, _ in pts)
        w = np.array([0.7 ** (last - m) for m, _ in pts])
        y = np.array([v / season(m) for m, v in pts])
        assert got[country]["forecast_passengers"] == pytest.approx(float((w * y).sum() / w.sum()) * season(last + 1))
        recent = pts[-12:]
        slope = np.polyfit([m for m, _ in recent], [v for _, v in recent], 1)[0]
        assert got[country]["trend_per_month"] == pytest.approx(slope, abs=1e-9)
    assert got["A"]["forecast_month"] == "2001-02"


def test_monthly_history_fills_gaps(spark, sf001):
    from paxdemand.plans.context import DemandContext

    hist = modelling.monthly_history(DemandContext(spark, sf001).leg_metrics)
    metrics = bf.leg_metrics([e["value"] for e in load_events(sf001)], load_airports(sf001))
    per = defaultdict(int)
    for m in metrics.values():
        per[(m["country"], m["local_departure"].year * 12 + m["local_departure"].month - 1)] += m["n_passengers"]
    last = max(k[1] for k in per)
    last -= 1  # the newest month may be cut short
    per = {k: n for k, n in per.items() if k[1] <= last}
    rows = {(r["country"], r["month_index"]): r["n_passengers"] for r in hist.collect()}
    for (c, m), n in per.items():
        assert rows[(c, m)] == n
    firsts = defaultdict(lambda: 10**9)
    for c, m in per:
        firsts[c] = min(firsts[c], m)
    assert len(rows) == sum(last - f + 1 for f in firsts.values())


def test_forecast_beats_persistence_on_held_out_month(spark, sf001):
    """Hold out the last full month: the forecast beats repeating the month before."""
    from paxdemand.plans.context import DemandContext

    hist = modelling.monthly_history(DemandContext(spark, sf001).leg_metrics)
    held = hist.agg(F.max("month_index")).first()[0]
    train = hist.where(F.col("month_index") < held)
    truth = {r["country"]: r["n_passengers"] for r in hist.where(F.col("month_index") == held).collect()}
    fit = modelling.trend_forecast(train).collect()
    pred = {r["country"]: r["forecast_passengers"] for r in fit}
    persist = {r["country"]: r["last_month_passengers"] for r in fit}
    common = [c for c in truth if c in pred]
    err = sum(abs(pred[c] - truth[c]) for c in common)
    naive = sum(abs(persist[c] - truth[c]) for c in common)
    assert common and err < naive


def test_cancellation_scores_use_earlier_months(spark):
    """Made-up pairs: January is scored without knowledge, March by January and February."""
    def pair(month, uci, status):
        return ("KL", "AAA", "BBB", f"2019-{month}-05T10:00:00Z", "x", uci, status, "ADT", 1)

    rows = [pair("01", "A", "CANCELLED"), pair("02", "B", "CONFIRMED"), pair("03", "C", "CANCELLED"), pair("03", "D", "CONFIRMED")]
    ddl = "airline string, origin string, destination string, departure_date string, arrival_date string, uci string, status string, category string, n_lines long"
    got = {r["uci"]: r for r in modelling.cancellation_scores(spark.createDataFrame(rows, ddl), prior_weight=1.0).collect()}
    assert got["A"]["cancel_probability"] == 0.5 and got["A"]["segment_pairs"] == 0
    # One of one known, drawn three times towards the level above: 0.5, 0.75, 0.875, 0.9375.
    assert got["B"]["cancel_probability"] == pytest.approx(0.9375)
    assert got["C"]["cancel_probability"] == got["D"]["cancel_probability"] == pytest.approx(0.5)
    assert got["C"]["segment_pairs"] == 2


def test_cancellation_scores_beat_the_base_rate(spark, data_root):
    """On later departures, whose outcomes no score has seen."""
    scored = modelling.cancellation_propensity(spark, f"{data_root}/sf0.1").where("departure_date >= '2020'").toPandas()
    y = (scored["status"] == "CANCELLED").to_numpy(float)
    p = scored["cancel_probability"].to_numpy()
    assert np.mean((p - y) ** 2) < np.mean((y.mean() - y) ** 2)
    assert p[y == 1].mean() > 1.2 * p[y == 0].mean()
