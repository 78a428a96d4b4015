"""Implausible content of bookings that ingest accepts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdemand.functions.times import epoch_micros


def _repeated(ucis: Column) -> Column:
    """Passengers whose uci stands earlier in the list; each uci is looked at once."""
    return F.size(ucis) - F.size(F.array_distinct(ucis))


def _odd_age(passenger: Column) -> Column:
    age, category = passenger["age"], F.upper(passenger["category"])
    odd = (age < 0) | (age > 120) | ((category == "ADT") & (age < 12)) | ((category == "CHD") & (age > 11))
    return F.coalesce(odd, F.lit(False))


def _times(leg: Column) -> tuple[Column, Column]:
    return epoch_micros(leg["departure_date"]), epoch_micros(leg["arrival_date"])


def _unreadable(leg: Column) -> Column:
    departs, arrives = _times(leg)
    return departs.isNull() | arrives.isNull()


def _no_duration(leg: Column) -> Column:
    departs, arrives = _times(leg)
    return F.coalesce(arrives <= departs, F.lit(False))


def quality_issues(valid: DataFrame) -> DataFrame:
    """``line_id``, ``issue`` and ``n``, how many passengers or flights of the line have it; only issues that occur."""
    ucis = F.transform("passengers", lambda p: p["uci"])
    counts = {
        "repeated_passenger": _repeated(ucis),
        "odd_age": F.size(F.filter("passengers", _odd_age)),
        "unreadable_time": F.size(F.filter("flights", _unreadable)),
        "no_duration": F.size(F.filter("flights", _no_duration)),
        "same_airport": F.size(F.filter("flights", lambda leg: leg["origin"] == leg["destination"])),
    }
    found = F.array(*[F.struct(F.lit(name).alias("issue"), n.cast("long").alias("n")) for name, n in counts.items()])
    return valid.select("line_id", F.inline(found)).where("n > 0")
