"""Destination summary: leg metrics rolled up per (country, season, weekday).

Default averages follow the report's established definition:

* ``avg_weight`` = weight sum div passengers (integer division, truncated
  toward zero), as a double;
* ``avg_age`` = age sum div d, where d is the summed known-age count when the
  key has exactly one leg group and the summed passenger count when it has
  more; null when d is 0.

``exact=True`` gives true means instead: weight sum / passengers and age sum /
known-age count (null when no age is known).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_KEY = ["country", "season", "weekday"]
REPORT_COLUMNS = [
    "country", "season", "weekday", "n_passengers", "adults", "children", "avg_weight", "avg_age",
]


def destination_summary(metrics: DataFrame, exact: bool = False, key: list[str] | None = None) -> DataFrame:
    """Sum leg metrics per report key and derive the averages."""
    key = key or REPORT_KEY
    sums = metrics.groupBy(*key).agg(
        F.sum("n_passengers").alias("n_passengers"),
        F.sum("adults").alias("adults"),
        F.sum("children").alias("children"),
        F.sum("weight_sum").alias("weight_sum"),
        F.sum("age_sum").alias("age_sum"),
        F.sum("n_with_age").alias("n_with_age"),
        F.count(F.lit(1)).alias("n_groups"),
    )
    if exact:
        avg_weight = F.col("weight_sum") / F.col("n_passengers")
        avg_age = F.col("age_sum") / F.nullif(F.col("n_with_age"), F.lit(0))
    else:
        avg_weight = F.expr("weight_sum div n_passengers")
        avg_age = F.expr(
            "age_sum div nullif(CASE WHEN n_groups = 1 THEN n_with_age ELSE n_passengers END, 0)"
        )
    return sums.select(
        *key,
        "n_passengers",
        "adults",
        "children",
        avg_weight.cast("double").alias("avg_weight"),
        avg_age.cast("double").alias("avg_age"),
    )


def order_report(report: DataFrame) -> DataFrame:
    """Most passengers first; ties broken by country, season, weekday."""
    return report.orderBy(
        F.col("n_passengers").desc(),
        F.col("country").asc_nulls_first(),
        F.col("season").asc_nulls_first(),
        F.col("weekday").asc_nulls_first(),
    )


def show_report(report: DataFrame) -> None:
    """Print every row of a report untruncated."""
    report = report.persist()
    report.show(max(1, report.count()), truncate=False)
    report.unpersist()
