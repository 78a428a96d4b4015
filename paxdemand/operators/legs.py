"""From valid bookings to home legs, distinct leg passengers and leg metrics.

Terms:

* A *home leg* is a leg whose airline (marketing by default, optionally
  operating) equals the carrier and whose origin is an airport of the home
  country in the airport lookup.
* A line is *eligible* when one and the same leg is a home leg and departs in
  the period (text comparison of the departure with the widened bounds).  By
  default every home leg of an eligible line then counts, in period or not.
* A *leg group* is the six leg fields (status, airline, origin, destination,
  departure and arrival text).  Passengers are pooled over all lines per leg
  group and made distinct on (uci, category, age, weight).

Plan shape: eligibility and home-leg selection run inside per-line array
lambdas against the set of home airport codes (a hash-set lookup), so nothing
before the first aggregation shuffles. The codes of one country are few: there
are 17,576 three-letter codes in all.  Time-zone and country enrichment depend
only on the leg group, so they join the (small) aggregated groups to the lookup
after the passengers are deduplicated, instead of joining every raw leg.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdemand.functions.calendar import REPORT_SEASONS, season, weekday_capitalised, weekday_upper
from paxdemand.functions.times import local_wall_clock
from paxdemand.operators.ingest import LEG_FIELDS, PASSENGER_FIELDS

UNKNOWN_COUNTRY = "Unknown"


@dataclass(frozen=True)
class ReportParams:
    """Selection and labelling options of the destination report.

    ``start`` and ``end`` are ``yyyy-MM-dd`` dates (widened to the first and
    last second of the day, UTC) or full bound strings.  ``airline_field`` is
    ``"airline"`` (marketing) or ``"operating_airline"``.  ``period_scope``
    ``"booking"`` selects whole lines by the period; ``"leg"`` also drops
    home legs outside it.  ``confirmed_only`` keeps only lines whose last leg
    is confirmed.
    """

    carrier: str = "KL"
    home_country: str = "Netherlands"
    start: str = "2010-01-01"
    end: str = "2022-01-01"
    airline_field: str = "airline"
    period_scope: str = "booking"
    confirmed_only: bool = False
    seasons: Sequence[str] = field(default=REPORT_SEASONS)
    weekday_style: str = "upper"

    @property
    def lower_bound(self) -> str:
        return self.start if "T" in self.start else f"{self.start}T00:00:00Z"

    @property
    def upper_bound(self) -> str:
        return self.end if "T" in self.end else f"{self.end}T23:59:59Z"


def is_home_leg(leg: Column, codes: Sequence[str], params: ReportParams) -> Column:
    """The leg's airline is the carrier and its origin is a home airport.

    ``isin`` over the literal codes becomes a hash-set lookup (``InSet``)
    once the set is larger than a handful of codes.
    """
    if not codes:
        return F.lit(False)
    return F.coalesce(
        (leg[params.airline_field] == F.lit(params.carrier)) & leg["origin"].isin(list(codes)),
        F.lit(False),
    )


def in_period(leg: Column, params: ReportParams) -> Column:
    dep = leg["departure_date"]
    return F.coalesce(
        (dep >= F.lit(params.lower_bound)) & (dep <= F.lit(params.upper_bound)), F.lit(False)
    )


def last_leg_confirmed(flights: Column) -> Column:
    """The last leg in departure order has status exactly CONFIRMED."""
    return F.coalesce(F.get(flights, F.size(flights) - 1)["status"] == F.lit("CONFIRMED"), F.lit(False))


def is_eligible(codes: Sequence[str], params: ReportParams) -> Column:
    """The line's ``flights`` have a leg that is both a home leg and in the period."""
    hit = F.exists("flights", lambda x: is_home_leg(x, codes, params) & in_period(x, params))
    return hit & last_leg_confirmed(F.col("flights")) if params.confirmed_only else hit


def eligible_lines(valid: DataFrame, codes: Sequence[str], params: ReportParams) -> DataFrame:
    """Valid lines with a leg that is both a home leg and in the period.

    Adds ``n_home_legs``, the line's home legs in or out of the period.
    ``codes`` are the home airports.
    """
    return valid.where(is_eligible(codes, params)).withColumn(
        "n_home_legs", F.size(F.filter("flights", lambda x: is_home_leg(x, codes, params)))
    )


def home_legs(eligible: DataFrame, codes: Sequence[str], params: ReportParams, keep: Sequence[str] = ()) -> DataFrame:
    """One row per home leg of each eligible line (replays give their own rows).

    Columns: the line's feed columns, ``leg_index`` (0-based position in the
    sorted flights), the six leg fields with ``airline`` taken from
    ``params.airline_field``, ``operating_airline`` and the line's
    ``passengers`` and sorted ``flights`` (pruned by Catalyst when unused).
    ``keep`` names further columns of the line.
    """
    indexed = F.transform("flights", lambda x, i: F.struct(i.alias("leg_index"), x.alias("leg")))

    def counts(leg: Column) -> Column:
        ok = is_home_leg(leg, codes, params)
        return ok & in_period(leg, params) if params.period_scope == "leg" else ok

    chosen = F.filter(indexed, lambda s: counts(s["leg"]))
    legs = eligible.select("line_id", "record_key", "event_timestamp", "passengers", "flights", *keep, F.explode(chosen).alias("h"))
    leg = F.col("h.leg")
    return legs.select(
        "line_id",
        "record_key",
        "event_timestamp",
        F.col("h.leg_index").alias("leg_index"),
        leg["status"].alias("status"),
        leg[params.airline_field].alias("airline"),
        *[leg[c].alias(c) for c in LEG_FIELDS[2:]],
        leg["operating_airline"].alias("operating_airline"),
        "passengers",
        "flights",
        *keep,
    )


def add_calendar(df: DataFrame, lookup: DataFrame, params: ReportParams) -> DataFrame:
    """Add ``local_departure``, ``weekday``, ``season`` and ``country``.

    ``local_departure`` is the departure in the origin's lookup zone (null
    unless the departure text is a strict UTC instant and the origin is in
    the lookup).  ``country`` is the destination's lookup country,
    ``Unknown`` when the code is absent, null when its country is null.
    """
    # Both joins read the same relation, so Spark builds one broadcast and
    # reuses it for the origin and the destination side.
    o, d = lookup.alias("_o"), lookup.alias("_d")
    joined = (
        df.alias("_l")
        .join(o, F.col("_l.origin") == F.col("_o.iata"), "left")
        .join(d, F.col("_l.destination") == F.col("_d.iata"), "left")
    )
    local = local_wall_clock(F.col("_l.departure_date"), F.col("_o.tz")).alias("local_departure")
    wd = weekday_upper(local) if params.weekday_style == "upper" else weekday_capitalised(local)
    country = F.when(F.col("_d.iata").isNull(), F.lit(UNKNOWN_COUNTRY)).otherwise(F.col("_d.country"))
    keep = [F.col(f"_l.`{c}`") for c in df.columns if c not in ("local_departure", "weekday", "season", "country")]
    return joined.select(
        *keep,
        local,
        wd.alias("weekday"),
        season(local, params.seasons).alias("season"),
        country.alias("country"),
    )


def leg_passengers(legs: DataFrame) -> DataFrame:
    """Pair every leg row with every passenger of its line."""
    return legs.select(*LEG_FIELDS, F.inline("passengers"))


def distinct_leg_passengers(legs: DataFrame) -> DataFrame:
    """One row per distinct (leg group, uci, category, age, weight).

    Distinct is a partial-then-final hash aggregate: each task drops its own
    repeats before the shuffle, which is what keeps a hot record (many
    events re-sending the same passengers) from flooding one partition.
    """
    return leg_passengers(legs).select(*LEG_FIELDS, *PASSENGER_FIELDS).distinct()


def group_metrics(passengers: DataFrame) -> DataFrame:
    """Per leg group: passengers, adults, children, weight sum, age sum, known ages."""
    return passengers.groupBy(*LEG_FIELDS).agg(
        F.count(F.lit(1)).alias("n_passengers"),
        F.count_if(F.col("category") == F.lit("ADT")).alias("adults"),
        F.count_if(F.col("category") == F.lit("CHD")).alias("children"),
        F.sum(F.col("weight").cast("bigint")).alias("weight_sum"),
        F.coalesce(F.sum(F.col("age").cast("bigint")), F.lit(0).cast("bigint")).alias("age_sum"),
        F.count("age").alias("n_with_age"),
    )


LEG_METRIC_COLUMNS = [
    *LEG_FIELDS, "country", "season", "weekday", "local_departure",
    "n_passengers", "adults", "children", "weight_sum", "age_sum", "n_with_age",
]


def leg_metrics(legs: DataFrame, lookup: DataFrame, params: ReportParams) -> DataFrame:
    """Per leg group with a local departure time: calendar, country and metrics."""
    metrics = group_metrics(distinct_leg_passengers(legs))
    enriched = add_calendar(metrics, lookup, params)
    return enriched.where(F.col("local_departure").isNotNull()).select(*LEG_METRIC_COLUMNS)
