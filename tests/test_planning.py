"""Route candidates, conflicting passenger details and status churn, on made-up bookings."""

from __future__ import annotations

import pytest

from builders import HOME_AIRPORTS, airports_df, event, feed_df, passenger, product
from paxdemand.operators.ingest import parse_event_lines, valid_events
from paxdemand.operators.records import record_churn, status_transitions
from paxdemand.plans import analytics

HOME = dict(home_country="Homeland", end="2030-12-31")


@pytest.fixture
def folder(spark, tmp_path):
    def write(values, **kw):
        feed_df(spark, values, **kw).write.parquet(str(tmp_path / "booking_events.parquet"))
        airports_df(spark, HOME_AIRPORTS).write.parquet(str(tmp_path / "airports.parquet"))
        return str(tmp_path)

    return write


def test_new_route_candidates(spark, folder):
    first = product("2019-05-01T10:00:00Z", "2019-05-01T12:00:00Z", origin="AAA", dest="BBB")
    onward = product("2019-05-01T15:00:00Z", "2019-05-01T17:00:00Z", origin="BBB", dest="EEE", airline="ZZ")
    too_soon = product("2019-05-01T11:00:00Z", "2019-05-01T17:00:00Z", origin="BBB", dest="FFF", airline="ZZ")
    data = folder([
        event(passengers=[passenger("P1"), passenger("P2")], products=[first, onward]),
        event(passengers=[passenger("P1", weight=99)], products=[first, onward]),  # the same passenger again
        event(passengers=[passenger("P3")], products=[first, too_soon]),
    ])
    got = analytics.new_route_candidates(spark, data, **HOME).collect()
    assert [tuple(r) for r in got] == [("EEE", "Newland", 2)]


def test_conflicting_passenger_details(spark, folder):
    leg, later = product("2019-05-01T10:00:00Z"), product("2019-06-01T10:00:00Z")
    data = folder([
        event(passengers=[passenger("P1", weight=70), passenger("P2")], products=[leg, later]),
        event(passengers=[passenger("P1", "Adt", weight=71, age=30), passenger("P2")], products=[leg]),
    ])
    got = analytics.conflicting_passenger_details(spark, data, **HOME).collect()
    assert [tuple(r) for r in got] == [("P1", 3, 2, 1, 2, 2, 2)]


def test_churn_counts_switches_before_departure(spark):
    def line(ts, status, dep="2019-01-03T10:00:00Z"):
        return event(ts=ts, products=[product(dep, status=status)])

    values = [
        line("2019-01-01T08:00:00.000Z", "ONREQUEST"), line("2019-01-01T09:00:00.000Z", "CONFIRMED"),
        line("2019-01-01T10:00:00.000Z", "CONFIRMED"), line("2019-01-02T08:00:00.000Z", "CANCELLED"),
        line("2019-01-04T08:00:00.000Z", "CONFIRMED"),  # after departure
        line("2019-01-01T08:00:00.000Z", "CONFIRMED", dep="soon"),
    ]
    valid = valid_events(parse_event_lines(feed_df(spark, values, record_key=["A"] * 5 + ["B"])))
    got = {r["record_key"]: tuple(r)[1:] for r in record_churn(valid).collect()}
    assert got == {"A": (1, 1, 2, 1, 1), "B": (1, 0, 0, 0, 0)}
    changes = {tuple(r) for r in status_transitions(valid).collect()}
    assert changes == {("ONREQUEST", "CONFIRMED", 1), ("CONFIRMED", "CANCELLED", 1), ("CANCELLED", "CONFIRMED", 1)}


@pytest.mark.parametrize("job", [analytics.destination_report_latest_status, analytics.destination_report_documented])
def test_latest_status_reports_parse_the_feed_once(spark, odd_dir, capsys, job):
    job(spark, odd_dir).explain(mode="formatted")
    assert capsys.readouterr().out.count("parseJson") == 1
