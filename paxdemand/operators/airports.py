"""Airport lookup: IATA code to country, time zone and position.

The reference table marks missing text with ``\\N``.  A row is usable when
its ``iata`` and ``tz`` are both present; a code on several usable rows
resolves to the last in file order, the greatest ``airport_id``.  Country is
passed through as stored (it may be null).

The lookup is reference data, one row per airport code; joins leave it to Spark
to broadcast it when its size is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING = "\\N"


def is_present(c: Column) -> Column:
    """Non-null and not the missing-value marker."""
    return c.isNotNull() & (c != F.lit(MISSING))


def airport_lookup(airports: DataFrame, with_position: bool = False) -> DataFrame:
    """One row per usable code: ``iata, country, tz`` (plus ``lat, lon``)."""
    extra = ["lat", "lon"] if with_position else []
    usable = airports.where(is_present(F.col("iata")) & is_present(F.col("tz")))
    won = usable.groupBy("iata").agg(
        F.max_by(F.struct("country", "tz", *extra), F.col("airport_id")).alias("w")
    )
    return won.select("iata", *[F.col(f"w.{c}").alias(c) for c in ["country", "tz", *extra]])


def airport_quality_issues(airports: DataFrame) -> DataFrame:
    """Rows the lookup cannot use, with the reason.

    ``no_code`` (iata missing), else ``no_zone`` (tz missing), else
    ``superseded`` (a usable row with the same code has a greater id).
    """
    usable = is_present(F.col("iata")) & is_present(F.col("tz"))
    winners = (
        airports.where(usable)
        .groupBy("iata")
        .agg(F.max("airport_id").alias("winner_id"))
    )
    flagged = airports.join(winners, "iata", "left").select(
        "airport_id",
        "iata",
        F.when(~is_present(F.col("iata")), F.lit("no_code"))
        .when(~is_present(F.col("tz")), F.lit("no_zone"))
        .when(F.col("airport_id") < F.col("winner_id"), F.lit("superseded"))
        .alias("reason"),
    )
    return flagged.where(F.col("reason").isNotNull())


def home_airports(lookup: DataFrame, home_country: str) -> DataFrame:
    """Lookup codes whose country is exactly ``home_country`` (column ``iata``)."""
    return lookup.where(F.col("country") == F.lit(home_country)).select("iata")
