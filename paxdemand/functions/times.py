"""Time parsing and local-time conversion.

Feed times are ISO-8601 text.  Only the strict UTC form
``yyyy-MM-ddTHH:mm:ss[.fraction]Z`` is read as an instant: a cast would
silently drop an offset such as ``+02:00`` or accept a bare date, so other
forms give null instead of a wrong time.

Local times are ``TIMESTAMP_NTZ`` values computed with ``convert_timezone``,
which does not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"


def is_utc_instant_text(text: Column) -> Column:
    """True when ``text`` has the strict form ``yyyy-MM-ddTHH:mm:ss[.f]Z``."""
    return F.coalesce(text.rlike(UTC_INSTANT_PATTERN), F.lit(False))


def utc_wall_clock(text: Column) -> Column:
    """UTC wall-clock time (TIMESTAMP_NTZ) of a strict UTC instant text, else null."""
    return F.when(
        is_utc_instant_text(text),
        F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz"),
    )


def utc_instant(text: Column) -> Column:
    """TIMESTAMP (an instant) of a strict UTC instant text, else null."""
    return F.when(is_utc_instant_text(text), text.try_cast("timestamp"))


def utc_date(instant: Column) -> Column:
    """The UTC date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def local_wall_clock(text: Column, zone: Column) -> Column:
    """Wall-clock time in ``zone`` (with daylight saving) of a strict UTC
    instant text; null when the text has another form or the zone is null or unknown."""
    known = F.try_to_timestamp(F.concat(F.lit("2000-01-01 "), zone), F.lit("yyyy-MM-dd VV")).isNotNull()
    return F.when(known, F.convert_timezone(F.lit("UTC"), zone, utc_wall_clock(text)))


def epoch_micros(text: Column) -> Column:
    """Microseconds since the epoch of a strict UTC instant text, else null."""
    return F.unix_micros(utc_instant(text))


def utc_instant_literal(text: str) -> Column:
    """A TIMESTAMP literal for a time given as text; text without a zone is UTC.

    Accepts ``2020-01-01``, ``2020-01-01 00:00:00``, ``2020-01-01 00:00:00 UTC``,
    ``2020-01-01T00:00:00Z`` or an ISO time with an offset.  The result does not depend on the
    session time zone.
    """
    cleaned = text.strip()
    for suffix in (" UTC", "UTC"):
        if cleaned.endswith(suffix):
            cleaned = cleaned[: -len(suffix)].strip() + "+00:00"
            break
    dt = datetime.fromisoformat(cleaned.replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    micros = int(dt.timestamp()) * 1_000_000 + dt.microsecond
    return F.timestamp_micros(F.lit(micros))
