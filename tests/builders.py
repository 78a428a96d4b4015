"""Builders for small feed and airport inputs written by the tests.

All names, codes, locators and passenger ids here are made up for the tests.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

import pandas as pd

FEED_DDL = "line_id BIGINT, file_name STRING, received_at TIMESTAMP, record_key STRING, value STRING"
AIRPORT_DDL = (
    "airport_id BIGINT, name STRING, city STRING, country STRING, iata STRING, icao STRING, "
    "lat DOUBLE, lon DOUBLE, alt INT, timezone STRING, dst STRING, tz STRING, "
    "airport_type STRING, source STRING"
)
T0 = datetime(2019, 1, 1, tzinfo=timezone.utc)


def passenger(uci="P1", ptype="ADT", weight=70, age=None, **extra):
    p = {"uci": uci, "passengerType": ptype, "tattoo": 1, "weight": weight, "category": "P1"}
    if age is not None:
        p["age"] = age
    p.update(extra)
    return p


def product(dep, arr=None, origin="AAA", dest="BBB", airline="KL", status="CONFIRMED", operating=None):
    arr = arr or dep
    flight = {
        "marketingAirline": airline, "marketingFlightNumber": "1", "originAirport": origin,
        "destinationAirport": dest, "departureDate": dep, "arrivalDate": arr,
        "operatingAirline": operating or airline,
    }
    return {"type": "seg", "bookingStatus": status, "bookingClass": "K", "flight": flight}


def event(ts="2019-01-01T10:00:00.000Z", passengers=None, products=None, **record):
    rec = {"recordLocator": "ABC123", "passengersList": passengers if passengers is not None else [passenger()],
           "productsList": products if products is not None else [product("2019-05-01T10:00:00Z")]}
    rec.update(record)
    return json.dumps({"timestamp": ts, "event": {"DataElement": {"travelrecord": rec}}}, ensure_ascii=False)


def feed_rows(values, record_key="ABC123", start=T0, step_minutes=10):
    """Feed rows for line texts, in order: line ids 1.., arrivals every step."""
    rows = []
    for i, v in enumerate(values, start=1):
        rk = record_key[i - 1] if isinstance(record_key, list) else record_key
        rows.append((i, f"landing/f{i % 3}.json", start + timedelta(minutes=step_minutes * i), rk, v))
    return rows


def feed_df(spark, values, **kw):
    return spark.createDataFrame(feed_rows(values, **kw), FEED_DDL)


def airport(i, iata, country, tz, lat=0.0, lon=0.0):
    return (i, f"Port {i}", f"City {i}", country, iata, "\\N", lat, lon, 0, "1", "E", tz, "airport", "User")


def airports_df(spark, rows):
    return spark.createDataFrame(rows, AIRPORT_DDL)


# A small airport table: a home country with a hub and a second airport, a
# destination country, a code without zone and a superseded duplicate.
HOME_AIRPORTS = [
    airport(1, "AAA", "Homeland", "Europe/Amsterdam", 52.3, 4.76),
    airport(2, "BBB", "Hungary", "Europe/Budapest", 47.43, 19.26),
    airport(3, "CCC", "Homeland", "Europe/Amsterdam", 51.95, 4.44),
    airport(4, "DDD", "Farland", "\\N"),
    airport(5, "\\N", "Homeland", "Europe/Amsterdam"),
    airport(6, "EEE", "Oldland", "Europe/Paris"),
    airport(7, "EEE", "Newland", "Europe/Berlin", 50.0, 8.5),
    airport(8, "FFF", None, "UTC"),
]


def load_events(data_dir: str) -> list[dict]:
    return pd.read_parquet(os.path.join(data_dir, "booking_events.parquet")).to_dict("records")


def load_airports(data_dir: str) -> list[dict]:
    return pd.read_parquet(os.path.join(data_dir, "airports.parquet")).to_dict("records")
