"""Calendar labels for a local departure time: season and weekday."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season per month, January to December, as the report computes it:
# Winter Nov-Feb, Spring Mar-Apr, Summer May-Aug, Fall Sep-Oct.
REPORT_SEASONS = (
    "Winter", "Winter", "Spring", "Spring", "Summer", "Summer",
    "Summer", "Summer", "Fall", "Fall", "Winter", "Winter",
)

# Meteorological seasons of the northern hemisphere, January to December:
# Winter Dec-Feb, Spring Mar-May, Summer Jun-Aug, Autumn Sep-Nov.
METEOROLOGICAL_SEASONS = (
    "Winter", "Winter", "Spring", "Spring", "Spring", "Summer",
    "Summer", "Summer", "Autumn", "Autumn", "Autumn", "Winter",
)


def season(local_ts: Column, labels: Sequence[str] = REPORT_SEASONS) -> Column:
    """Season label of a local time by its month; null for a null time."""
    if len(labels) != 12:
        raise ValueError("seasons need one label per month")
    return F.element_at(F.array(*[F.lit(s) for s in labels]), F.month(local_ts))


def weekday_upper(local_ts: Column) -> Column:
    """Upper-case English day name: MONDAY ... SUNDAY."""
    return F.upper(F.date_format(local_ts, "EEEE"))


def weekday_capitalised(local_ts: Column) -> Column:
    """Capitalised English day name: Monday ... Sunday."""
    return F.date_format(local_ts, "EEEE")
