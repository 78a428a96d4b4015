"""Days on which the booking feed departs from what is usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxdemand.functions.times import utc_date, utc_instant

LATE_HOURS = 24


def daily_lines(parsed: DataFrame) -> DataFrame:
    """Per UTC day of arrival: ``lines``, those ``rejected`` and those ``late``, a day or more after their event.

    Days without lines have zeros, up to the last day that has some.
    """
    delay = F.unix_seconds("received_at") - F.unix_seconds(utc_instant(F.col("event_timestamp")))
    counted = parsed.groupBy(utc_date(F.col("received_at")).alias("first")).agg(
        F.count("*").alias("lines"), F.count_if(~F.col("is_valid")).alias("rejected"),
        F.count_if(F.col("is_valid") & (delay >= LATE_HOURS * 3600)).alias("late"),
    )
    last = F.coalesce(F.date_sub(F.lead("first").over(Window.orderBy("first")), 1), "first")
    days = counted.withColumn("last", last).select("*", F.explode(F.sequence("first", "last")).alias("day"))
    return days.select("day", *[F.when(F.col("day") == F.col("first"), F.col(c)).otherwise(0).alias(c)
                                for c in ("lines", "rejected", "late")])


def feed_alerts(parsed: DataFrame, history_days: int = 28, deviations: float = 4.0, least_lines: int = 3) -> DataFrame:
    """Days with an unusual number of lines, or an unusual share of rejected or late ones.

    A day is compared with the ``history_days`` before it; the first days of the
    feed have no such history and raise nothing. Returns ``day``, ``measure``
    (``volume``, ``rejected`` or ``late``), ``n_lines`` found, ``expected`` lines and ``deviations``,
    the distance in standard deviations. A difference of fewer than
    ``least_lines`` lines raises nothing, so quiet feeds stay quiet.

    The windows order days, not lines: a few thousand rows, however large the feed.
    """
    before = Window.orderBy("day").rowsBetween(-history_days, -1)
    past = {c: F.sum(c).over(before) for c in ("lines", "rejected", "late")}
    days = daily_lines(parsed).select(
        "*", F.count("*").over(before).alias("days_before"), F.var_pop("lines").over(before).alias("variance"),
        *[total.alias(f"{c}_before") for c, total in past.items()],
    ).where(F.col("days_before") == history_days)
    usual = F.col("lines_before") / history_days
    # Chance alone varies a count by its mean, and a share as if one more line of the history had been found.
    measures = [F.struct(F.lit("volume").alias("measure"), F.col("lines").alias("n_lines"), usual.alias("expected"),
                         F.greatest("variance", usual, F.lit(1.0)).alias("spread"))]
    for name in ("rejected", "late"):
        share = (F.col(f"{name}_before") + 1) / (F.col("lines_before") + 2)
        measures.append(F.struct(F.lit(name).alias("measure"), F.col(name).alias("n_lines"), (share * F.col("lines")).alias("expected"),
                                 (share * (1 - share) * F.col("lines")).alias("spread")))
    distance = F.col("n_lines") - F.col("expected")
    return days.select("day", F.inline(F.array(*measures))).where((F.col("spread") > 0) & (F.abs(distance) >= least_lines)).select(
        "day", "measure", "n_lines", "expected", (distance / F.sqrt("spread")).alias("deviations")
    ).where(F.abs("deviations") >= deviations)
