"""Forecasting and scoring built on the report's data.

* ``demand_forecast_by_country`` -- next month's passengers per destination
  country: the recent level of its monthly history times the season's share.
* ``cancellation_propensity`` -- probability that a passenger's latest
  status on a flight ends cancelled, from the cancellation rates of comparable
  passengers on flights of earlier months.

Both are aggregations and joins on Spark; the driver sees no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paxdemand.operators.legs import ReportParams
from paxdemand.operators.lineage import cut_lineage
from paxdemand.operators.records import FLIGHT_FIELDS, passenger_latest_status
from paxdemand.plans.context import DemandContext


def monthly_history(metrics: DataFrame) -> DataFrame:
    """Passengers per (country, month index) of full months, with missing months as 0.

    ``month_index`` counts months since year 0; each country's series runs
    from its first month to the month before the newest one of the whole history,
    which the feed may cut short.
    """
    monthly = metrics.groupBy(
        "country",
        (F.year("local_departure") * 12 + F.month("local_departure") - 1).alias("month_index"),
    ).agg(F.sum("n_passengers").alias("n_passengers"))
    # The series end is the history's last month: the monthly aggregate is
    # checkpointed (it is small) and its last month read as one scalar.
    monthly = cut_lineage(monthly)
    last = monthly.agg(F.max("month_index")).first()[0]
    monthly = monthly.where(F.col("month_index") < last)
    spans = monthly.groupBy("country").agg(
        F.min("month_index").alias("first_index"), (F.lit(last) - 1).cast("int").alias("last_index")
    )
    grid = spans.select("country", F.explode(F.sequence("first_index", "last_index")).alias("month_index"))
    # Country may be null (an airport without one): match it null-safely.
    m = monthly.select(F.col("country").alias("m_country"), F.col("month_index").alias("m_index"), "n_passengers")
    cond = grid["country"].eqNullSafe(m["m_country"]) & (grid["month_index"] == m["m_index"])
    return grid.join(m, cond, "left").select(
        "country", "month_index", F.coalesce("n_passengers", F.lit(0)).alias("n_passengers")
    )


def trend_forecast(history: DataFrame, window_months: int = 12, alpha: float = 0.3) -> DataFrame:
    """Next month's passengers per country.

    ``forecast_passengers`` is the exponentially weighted level of the whole
    series without its season, times the season of the next month: month t counts
    with weight (1 - alpha)^(last - t). A season is the mean of all countries'
    passengers in that month of the year against the mean month, with one mean
    month added so that a short history stays near 1. The least-squares slope over
    the last ``window_months`` months is reported as ``trend_per_month``.
    """
    totals = history.groupBy("month_index").agg(F.sum("n_passengers").alias("total"))
    mean = F.avg("total").over(Window.partitionBy())
    seasons = totals.select((F.col("month_index") % 12).alias("month"), "total", mean.alias("mean")).groupBy("month").agg(
        ((F.sum("total") + F.max("mean")) / (F.max("mean") * (F.count("*") + 1))).alias("season")
    )
    history = history.withColumn("month", F.col("month_index") % 12).join(F.broadcast(seasons), "month")
    last = F.max("month_index").over(Window.partitionBy("country"))
    aged = history.withColumn("_age", last - F.col("month_index"))
    weight = F.pow(F.lit(1.0 - alpha), F.col("_age"))
    recent = F.col("_age") < window_months
    fit = aged.groupBy("country").agg(
        F.max("month_index").alias("last_index"),
        F.count(F.lit(1)).alias("n_history_months"),
        (F.sum(weight * F.col("n_passengers") / F.col("season")) / F.sum(weight)).alias("level"),
        F.regr_slope(
            F.when(recent, F.col("n_passengers")), F.when(recent, F.col("month_index"))
        ).alias("slope"),
        F.max_by("n_passengers", "month_index").alias("last_month_passengers"),
    )
    nxt = F.col("last_index") + 1
    month_text = F.format_string("%04d-%02d", F.floor(nxt / 12).cast("int"), (nxt % 12 + 1).cast("int"))
    following = F.broadcast(seasons.select(F.col("month").alias("next_month"), "season"))
    fit = fit.join(following, nxt % 12 == F.col("next_month"), "left")
    return fit.select(
        "country",
        month_text.alias("forecast_month"),
        "n_history_months",
        F.col("last_month_passengers").cast("bigint").alias("last_month_passengers"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("trend_per_month"),
        (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("forecast_passengers"),
    )


def demand_forecast_by_country(spark: SparkSession, data_dir: str, window_months: int = 12,
                               **params) -> DataFrame:
    """Forecast of next month's report passengers per destination country."""
    ctx = DemandContext(spark, data_dir, ReportParams(**params))
    return trend_forecast(monthly_history(ctx.leg_metrics), window_months)


def _activity_band(n_lines: F.Column) -> F.Column:
    return F.when(n_lines <= 1, F.lit("1")).when(n_lines <= 3, F.lit("2-3")).otherwise(F.lit("4+"))


def cancellation_scores(latest: DataFrame, prior_weight: float = 50.0) -> DataFrame:
    """Smoothed cancellation rate of comparable passengers on flights of earlier months.

    Comparable are pairs of the same activity band of ``n_lines``, airline, route
    and passenger type. Their rate is drawn towards that of the band, and that
    towards the rate of all, each as if ``prior_weight`` more pairs had it; without
    any earlier flight the score is 0.5. Only months before the flight's own
    count, so no outcome scores itself or a flight before it. Departures
    without a month in their text score 0.5 and count in no month.
    """
    rows = latest.select(
        *FLIGHT_FIELDS, "uci", "status", "category",
        _activity_band(F.col("n_lines")).alias("activity"),
        F.nullif(F.regexp_extract("departure_date", r"^\d{4}-\d\d", 0), F.lit("")).alias("month"),
        (F.col("status") == F.lit("CANCELLED")).cast("int").alias("y"),
    )
    segment = ["airline", "origin", "destination", "category", "activity"]
    monthly = rows.where("month is not null").groupBy("month", *segment).agg(F.count("*").alias("n"), F.sum("y").alias("y"))
    score = F.lit(0.5)
    for level, keys in (("all", []), ("activity", ["activity"]), ("segment", segment)):
        before = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
        sums = monthly.groupBy("month", *keys).agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
        known = sums.select(
            "month", *keys, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{level}_n"),
            F.coalesce(F.sum("y").over(before), F.lit(0)).alias(f"{level}_y"),
        )
        rows = rows.join(known, ["month", *keys], "left")
        n, y = (F.coalesce(f"{level}_{c}", F.lit(0)) for c in "ny")
        score = (y + prior_weight * score) / (n + prior_weight)
    return rows.select(
        *FLIGHT_FIELDS, "uci", "status", "category", "activity",
        F.coalesce("segment_n", F.lit(0)).alias("segment_pairs"), score.alias("cancel_probability"),
    )


def cancellation_propensity(spark: SparkSession, data_dir: str, prior_weight: float = 50.0) -> DataFrame:
    """Probability that each passenger's latest status on each flight ends cancelled."""
    ctx = DemandContext(spark, data_dir)
    return cancellation_scores(passenger_latest_status(ctx.valid), prior_weight)
