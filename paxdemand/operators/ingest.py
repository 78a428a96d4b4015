"""Booking ingest: validate raw feed lines and type them.

A line is a valid booking event when its text is one strict JSON object with

* a string ``timestamp``;
* ``event.DataElement.travelrecord.passengersList``: a non-empty array whose
  every element has a string ``uci``, a string ``passengerType`` and a
  numeric ``weight`` (``age`` is optional);
* ``...travelrecord.productsList``: a non-empty array whose every element has
  a string ``bookingStatus`` and an object ``flight`` with string
  ``marketingAirline``, ``originAirport``, ``destinationAirport``,
  ``departureDate`` and ``arrivalDate``.

One failing element rejects the whole line.  Weight and a numeric age are
truncated toward zero; any other age is null.  Legs are sorted by departure
text, ties keeping their listed order.  Text is kept exactly as received.

Everything here is a narrow, per-line projection: one JSON parse per line,
no shuffle, so ingest scales with the number of input splits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdemand.functions.strict_json import LINE, json_int_truncated, json_string, parse_wrapped, single_object

_RECORD = f"{LINE}.event.DataElement.travelrecord"

PASSENGER_FIELDS = ["uci", "category", "age", "weight"]
LEG_FIELDS = ["status", "airline", "origin", "destination", "departure_date", "arrival_date"]

BOOKING_COLUMNS = ["line_id", "event_timestamp", "passengers", "flights"]


# Element shapes read from the record.  Every field is VARIANT so that its
# JSON type can be checked; an element that is not an object fails the cast,
# which nulls the whole array and so rejects the line.
_PASSENGER_SHAPE = "array<struct<uci: variant, passengerType: variant, age: variant, weight: variant>>"
_PRODUCT_SHAPE = (
    "array<struct<bookingStatus: variant, flight: struct<marketingAirline: variant, "
    "originAirport: variant, destinationAirport: variant, departureDate: variant, "
    "arrivalDate: variant, operatingAirline: variant, marketingFlightNumber: variant>>>"
)


def _passenger(p: Column) -> Column:
    return F.struct(
        json_string(p["uci"]).alias("uci"),
        json_string(p["passengerType"]).alias("category"),
        json_int_truncated(p["age"]).alias("age"),
        json_int_truncated(p["weight"]).alias("weight"),
    )


def _leg(product: Column, position: Column) -> Column:
    # Departure first and listed position second: sorting the structs orders
    # legs by departure text with ties in listed order.
    flight = product["flight"]
    return F.struct(
        json_string(flight["departureDate"]).alias("departure_date"),
        position.alias("position"),
        json_string(product["bookingStatus"]).alias("status"),
        json_string(flight["marketingAirline"]).alias("airline"),
        json_string(flight["originAirport"]).alias("origin"),
        json_string(flight["destinationAirport"]).alias("destination"),
        json_string(flight["arrivalDate"]).alias("arrival_date"),
        json_string(flight["operatingAirline"]).alias("operating_airline"),
        json_string(flight["marketingFlightNumber"]).alias("flight_number"),
    )


def _all(arr: Column, pred) -> Column:
    """Non-empty array whose every element satisfies ``pred`` (never null)."""
    return F.coalesce((F.size(arr) > 0) & F.forall(arr, pred), F.lit(False))


def parse_event_lines(events: DataFrame, record_texts: Mapping[str, str] = MappingProxyType({})) -> DataFrame:
    """Parse every feed line once and flag it valid or not.

    Keeps the feed columns present on ``events`` and adds ``is_valid``,
    ``event_timestamp``, ``passengers`` (listed order) and ``flights``
    (sorted by departure text, ties in listed order; each leg also carries
    ``operating_airline`` and ``flight_number``, null when missing or not a string).
    ``record_texts`` names further columns and the travel record's field that
    each is read from, null when missing or not a string.
    """
    keep = list(events.columns)
    # Each line is parsed exactly once.  ``explode(array(x))`` yields x
    # unchanged, but as the output of a Generate node it cannot be inlined:
    # without it Catalyst pushes the validity filter below the projection and
    # re-parses the JSON for every field the filter reads.
    wrapped = events.select(*keep, F.explode(F.array(parse_wrapped(F.col("value")))).alias("_w"))
    line = F.col("_w")
    passengers = F.transform(
        F.try_variant_get(line, f"{_RECORD}.passengersList", _PASSENGER_SHAPE), _passenger
    )
    legs = F.transform(F.try_variant_get(line, f"{_RECORD}.productsList", _PRODUCT_SHAPE), _leg)
    fields = F.struct(
        json_string(line, f"{LINE}.timestamp").alias("event_timestamp"),
        passengers.alias("passengers"),
        F.array_sort(legs).alias("legs"),
        *[json_string(line, f"{_RECORD}.{field}").alias(name) for name, field in record_texts.items()],
    )
    parsed = single_object(line, F.col("value"), fields)
    staged = wrapped.select(*keep, F.explode(F.array(parsed)).alias("_p"))
    p = F.col("_p")
    valid = (
        p["event_timestamp"].isNotNull()
        & _all(
            p["passengers"],
            lambda x: x["uci"].isNotNull() & x["category"].isNotNull() & x["weight"].isNotNull(),
        )
        & _all(
            p["legs"],
            lambda x: x["status"].isNotNull()
            & x["airline"].isNotNull()
            & x["origin"].isNotNull()
            & x["destination"].isNotNull()
            & x["departure_date"].isNotNull()
            & x["arrival_date"].isNotNull(),
        )
    )
    flights = F.transform(
        p["legs"],
        lambda x: F.struct(*[x[c].alias(c) for c in [*LEG_FIELDS, "operating_airline", "flight_number"]]),
    )
    return staged.select(
        *keep,
        F.coalesce(valid, F.lit(False)).alias("is_valid"),
        p["event_timestamp"].alias("event_timestamp"),
        p["passengers"].alias("passengers"),
        flights.alias("flights"),
        *[p[name].alias(name) for name in record_texts],
    )


def valid_events(parsed: DataFrame) -> DataFrame:
    """Valid lines of a parsed feed, with feed and parsed columns."""
    return parsed.where("is_valid").drop("is_valid")


def bookings(parsed: DataFrame, key: Sequence[str] = ("line_id",)) -> DataFrame:
    """The typed bookings table: one row per valid line, replays included; ``key`` names the line."""
    legs = F.transform(F.col("flights"), lambda x: F.struct(*[x[c].alias(c) for c in LEG_FIELDS]))
    return parsed.where("is_valid").select(
        *key, "event_timestamp", "passengers", legs.alias("flights")
    )


def rejected_lines(parsed: DataFrame, key: Sequence[str] = ("line_id",)) -> DataFrame:
    """Quarantine: every line ingest does not accept, unchanged.

    Valid and rejected lines partition the input exactly, because
    ``is_valid`` is never null.
    """
    return parsed.where(~F.col("is_valid")).select(*key, "value")


def landing_file_summary(parsed: DataFrame) -> DataFrame:
    """Per landing file: lines, valid events, rejected lines and line-id range."""
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("is_valid").alias("n_valid"),
        F.count_if(~F.col("is_valid")).alias("n_rejected"),
        F.min("line_id").alias("min_line_id"),
        F.max("line_id").alias("max_line_id"),
    )


def remove_replayed_lines(valid: DataFrame) -> DataFrame:
    """The bookings without replays: the first line of each distinct valid text.

    Copies are byte-for-byte equal ``value`` strings.  Lines are grouped by
    the SHA-256 digest and length of their text rather than the text itself,
    so the shuffle moves typed bookings instead of JSON.  The aggregate is
    partial per task (map-side), so replays of a hot record collapse before
    the shuffle.  Adds ``n_copies``, how often the text came.
    """
    legs = F.transform(F.col("flights"), lambda x: F.struct(*[x[c].alias(c) for c in LEG_FIELDS]))
    booking = F.struct("line_id", "record_key", "event_timestamp", "passengers", legs.alias("flights"))
    return valid.groupBy(
        F.sha2(F.col("value"), 256).alias("digest"), F.length("value").alias("n_chars")
    ).agg(
        F.min_by(booking, F.col("line_id")).alias("first"),
        F.count(F.lit(1)).alias("n_copies"),
    ).select("first.*", "n_copies")
