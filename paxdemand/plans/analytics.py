"""Analyses derived from the report's leg groups and passengers.

All take ``(spark, data_dir, **params)`` (``ReportParams`` fields) and return
a DataFrame.  They reuse ``DemandContext`` so that the feed is parsed and
the legs are selected by exactly the report's rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paxdemand.functions.calendar import METEOROLOGICAL_SEASONS
from paxdemand.functions.geo import haversine_km
from paxdemand.functions.times import epoch_micros
from paxdemand.operators.ingest import LEG_FIELDS, PASSENGER_FIELDS
from paxdemand.operators.lineage import cut_lineage
from paxdemand.operators.legs import UNKNOWN_COUNTRY, ReportParams, distinct_leg_passengers, in_period, is_eligible, is_home_leg
from paxdemand.operators.records import FLIGHT_FIELDS, passenger_latest_status
from paxdemand.operators.report import order_report
from paxdemand.operators.trips import transfer_pairs, trip_end_destination
from paxdemand.plans.context import DemandContext
from paxdemand.plans.reports import destination_report, unique_leg_passengers

WEEKDAYS = ["MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY", "SUNDAY"]


def _ctx(spark: SparkSession, data_dir: str, **params) -> DemandContext:
    return DemandContext(spark, data_dir, ReportParams(**params))


def _map_country(df: DataFrame, lookup_b: DataFrame, code_col: str, out: str) -> DataFrame:
    side = lookup_b.select(F.col("iata").alias(f"_{out}_iata"), F.col("country").alias(f"_{out}_c"))
    joined = df.join(side, F.col(code_col) == F.col(f"_{out}_iata"), "left")
    return joined.withColumn(
        out, F.when(F.col(f"_{out}_iata").isNull(), F.lit(UNKNOWN_COUNTRY)).otherwise(F.col(f"_{out}_c"))
    ).drop(f"_{out}_iata", f"_{out}_c")


# ---------------------------------------------------------------- report-shaped

def destination_rank_by_season_weekday(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Destination countries ranked by passengers within season and weekday
    (ties share a rank, the next rank is skipped)."""
    report = destination_report(spark, data_dir, **params)
    w = Window.partitionBy("season", "weekday").orderBy(F.col("n_passengers").desc())
    return report.select(
        "season", "weekday", F.rank().over(w).cast("int").alias("rank"), "country", "n_passengers"
    )


def daily_top_destination(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Per local departure date, the country with the most passengers
    (ties to the first country in text order, a null country last)."""
    m = _ctx(spark, data_dir, **params).leg_metrics
    return top_country_per_date(m)


def top_country_per_date(metrics: DataFrame) -> DataFrame:
    """Top country per local date from leg-group metrics (an aggregate, no sort)."""
    daily = metrics.groupBy(F.to_date("local_departure").alias("local_date"), "country").agg(
        F.sum("n_passengers").alias("n_passengers")
    )
    best = daily.groupBy("local_date").agg(
        F.min_by(
            F.struct("country", "n_passengers"),
            F.struct((-F.col("n_passengers")).alias("neg_n"), F.col("country").isNull().alias("null_last"), "country"),
        ).alias("b")
    )
    return best.select("local_date", F.col("b.country").alias("country"), F.col("b.n_passengers").alias("n_passengers"))


def weekday_pivot(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The report as one row per (country, season), a column per weekday."""
    report = destination_report(spark, data_dir, **params)
    pivoted = report.groupBy("country", "season").pivot("weekday", WEEKDAYS).agg(F.sum("n_passengers"))
    cols = [F.coalesce(F.col(d), F.lit(0)).cast("bigint").alias(d.lower()) for d in WEEKDAYS]
    out = pivoted.select("country", "season", *cols)
    return out.withColumn("total", sum((F.col(d.lower()) for d in WEEKDAYS), F.lit(0).cast("bigint")))


def season_country_share(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Each country's share of a season's passengers."""
    report = destination_report(spark, data_dir, **params)
    per = report.groupBy("season", "country").agg(F.sum("n_passengers").alias("n_passengers"))
    total = F.sum("n_passengers").over(Window.partitionBy("season"))
    return per.select("season", "country", "n_passengers", (F.col("n_passengers") / total).alias("share"))


def monthly_destination_trend(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Passengers and leg groups per destination country and local month."""
    m = _ctx(spark, data_dir, **params).leg_metrics
    return m.groupBy(F.date_format("local_departure", "yyyy-MM").alias("month"), "country").agg(
        F.sum("n_passengers").alias("n_passengers"), F.count(F.lit(1)).alias("n_leg_groups")
    )


def route_passenger_demand(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Passengers per home-country route of the carrier."""
    m = _ctx(spark, data_dir, **params).leg_metrics
    return m.groupBy("origin", "destination").agg(
        F.sum("n_passengers").alias("n_passengers"),
        F.count(F.lit(1)).alias("n_leg_groups"),
        F.coalesce(
            F.sum(F.when(F.col("status") == F.lit("CONFIRMED"), F.col("n_passengers"))), F.lit(0)
        ).cast("bigint").alias("n_confirmed_passengers"),
    )


def route_seasonality(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """How each home-country route's passengers spread over the seasons."""
    m = _ctx(spark, data_dir, **params).leg_metrics
    per = m.groupBy("origin", "destination", "season").agg(F.sum("n_passengers").alias("n_passengers"))
    total = F.sum("n_passengers").over(Window.partitionBy("origin", "destination"))
    return per.select("origin", "destination", "season", "n_passengers", (F.col("n_passengers") / total).alias("share"))


def passenger_kilometres(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Passenger kilometres on home legs per destination country."""
    ctx = _ctx(spark, data_dir, **params)
    pos = ctx.lookup_with_position.select("iata", "lat", "lon")
    o = pos.select(F.col("iata").alias("origin"), F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"))
    d = pos.select(F.col("iata").alias("destination"), F.col("lat").alias("d_lat"), F.col("lon").alias("d_lon"))
    placed = ctx.leg_metrics.join(o, "origin").join(d, "destination")
    km = haversine_km(F.col("o_lat"), F.col("o_lon"), F.col("d_lat"), F.col("d_lon"))
    return placed.groupBy("country").agg(
        F.sum("n_passengers").alias("n_passengers"),
        F.sum(F.col("n_passengers") * km).alias("passenger_km"),
    )


def _timed_passengers(ctx: DemandContext) -> DataFrame:
    """Distinct leg passengers with their group's country and calendar."""
    timed = ctx.calendar(distinct_leg_passengers(ctx.home_legs))
    return timed.where(F.col("local_departure").isNotNull())


def age_profile_by_country(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Age bands of distinct leg passengers per destination country."""
    pax = _timed_passengers(_ctx(spark, data_dir, **params))
    age = F.col("age")
    band = (
        F.when(age.isNull(), F.lit("unknown"))
        .when(age < 0, F.lit("invalid"))
        .when(age <= 1, F.lit("0-1"))
        .when(age <= 11, F.lit("2-11"))
        .when(age <= 17, F.lit("12-17"))
        .when(age <= 64, F.lit("18-64"))
        .otherwise(F.lit("65+"))
    )
    return pax.groupBy("country", band.alias("age_band")).agg(F.count(F.lit(1)).alias("n_passengers"))


def passenger_type_mix(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Passenger types (as written) per destination country."""
    pax = _timed_passengers(_ctx(spark, data_dir, **params))
    return pax.groupBy("country", "category").agg(F.count(F.lit(1)).alias("n_passengers"))


def approx_distinct_passengers(spark: SparkSession, data_dir: str, rsd: float = 0.01, **params) -> DataFrame:
    """HyperLogLog++ estimate of distinct uci per destination country.

    The sketch ignores repeats by itself, so the raw (leg, passenger) rows of
    the home legs feed it directly: the only shuffle carries one fixed-size
    partial sketch per country and task, however many passengers and replays
    there are.  ``rsd`` 0.01 keeps the error well inside a few percent.
    """
    ctx = _ctx(spark, data_dir, **params)
    rows = ctx.calendar(ctx.home_legs.select(*LEG_FIELDS, F.inline("passengers")))
    timed = rows.where(F.col("local_departure").isNotNull())
    return timed.groupBy("country").agg(F.approx_count_distinct("uci", rsd=rsd).alias("n_distinct_uci"))


def _lead_days(ctx: DemandContext) -> DataFrame:
    legs = ctx.home_leg_table
    lead = (epoch_micros(F.col("departure_date")) - epoch_micros(F.col("event_timestamp"))) / F.lit(86400e6)
    return legs.select("country", lead.alias("lead_days"))


def booking_lead_time_stats(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Minimum, mean and maximum days between booking event and departure."""
    lead = _lead_days(_ctx(spark, data_dir, **params))
    return lead.groupBy("country").agg(
        F.count("lead_days").alias("n_legs"),
        F.min("lead_days").alias("min_lead_days"),
        F.avg("lead_days").alias("avg_lead_days"),
        F.max("lead_days").alias("max_lead_days"),
    )


def lead_time_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000, **params) -> DataFrame:
    """Approximate median and 90th percentile of lead days per country.

    ``percentile_approx`` keeps a bounded quantile summary per country and
    task; ``accuracy`` 10,000 bounds the rank error at n/10,000.
    """
    lead = _lead_days(_ctx(spark, data_dir, **params))
    q = F.percentile_approx("lead_days", [0.5, 0.9], accuracy)
    return lead.groupBy("country").agg(F.count("lead_days").alias("n_legs"), q.alias("q")).select(
        "country", "n_legs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def codeshare_legs(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Operating airlines of the carrier's home legs counted by the report."""
    legs = _ctx(spark, data_dir, **params).home_legs
    return legs.groupBy("operating_airline").agg(
        F.count(F.lit(1)).alias("n_legs"),
        F.count_distinct(F.struct(*LEG_FIELDS)).alias("n_leg_groups"),
    )


def trip_destination_report(spark: SparkSession, data_dir: str, max_gap_hours: float = 24.0, **params) -> DataFrame:
    """Passengers by the final destination country of their connecting trip."""
    ctx = _ctx(spark, data_dir, **params)
    legs = ctx.home_legs.select(
        *LEG_FIELDS,
        trip_end_destination(F.col("flights"), F.col("leg_index"), max_gap_hours).alias("final_destination"),
        "passengers",
    )
    pax = legs.select(*LEG_FIELDS, "final_destination", F.inline("passengers"))
    pax = _map_country(pax, ctx.lookup, "final_destination", "final_country").drop("final_destination").distinct()
    timed = ctx.calendar(pax).where(F.col("local_departure").isNotNull())
    final = timed.drop("country").withColumnRenamed("final_country", "country")
    return final.groupBy("country", "season", "weekday").agg(F.count(F.lit(1)).alias("n_passengers"))


def hub_transfer_passengers(spark: SparkSession, data_dir: str, max_gap_hours: float = 24.0, **params) -> DataFrame:
    """Passengers connecting at home-country airports onto the carrier."""
    ctx = _ctx(spark, data_dir, **params)
    pairs = ctx.valid.select(
        F.explode(transfer_pairs(F.col("flights"), ctx.params.carrier, max_gap_hours)).alias("t"),
        "passengers",
    )
    hubs = ctx.home_airports.select(F.col("iata").alias("_hub"))
    pairs = pairs.join(hubs, F.col("t.onward.origin") == F.col("_hub"), "left_semi")
    flat = pairs.select(
        F.col("t.inbound.origin").alias("from_code"),
        *[F.col(f"t.onward.{c}").alias(c) for c in LEG_FIELDS],
        F.inline("passengers"),
    )
    # Countries depend only on codes, so they are mapped before the distinct
    # and the distinct key carries the inbound country.
    flat = _map_country(flat, ctx.lookup, "from_code", "from_country")
    flat = _map_country(flat, ctx.lookup, "destination", "to_country")
    distinct = flat.select(
        F.col("origin").alias("hub"), "from_country", "to_country", *LEG_FIELDS, *PASSENGER_FIELDS
    ).distinct()
    return distinct.groupBy("hub", "from_country", "to_country").agg(F.count(F.lit(1)).alias("n_passengers"))


# ---------------------------------------------------------------- network flows

def country_flow_matrix(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Distinct passengers between origin and destination countries over all
    airlines' legs."""
    ctx = _ctx(spark, data_dir, **params)
    legs = ctx.valid.select(F.inline("flights"), "passengers").select(*LEG_FIELDS, F.inline("passengers"))
    groups = legs.select(*LEG_FIELDS, *PASSENGER_FIELDS).distinct().groupBy(*LEG_FIELDS).agg(
        F.count(F.lit(1)).alias("n")
    )
    mapped = _map_country(groups, ctx.lookup, "origin", "origin_country")
    mapped = _map_country(mapped, ctx.lookup, "destination", "destination_country")
    return mapped.groupBy("origin_country", "destination_country").agg(
        F.sum("n").alias("n_passengers"), F.count(F.lit(1)).alias("n_leg_groups")
    )


def heavy_hitter_routes(spark: SparkSession, data_dir: str, share: float = 0.01, **params) -> DataFrame:
    """Routes carrying at least ``share`` of all booked legs.

    Route counts are exact: the count is a partial aggregation that leaves
    one row per route and task before the shuffle, which is as cheap as a
    sketch here because routes are few next to legs.  The aggregated routes
    are checkpointed, so the total is one scalar read from that small table
    rather than a second pass over the feed.
    """
    ctx = _ctx(spark, data_dir, **params)
    legs = ctx.valid.select(F.inline("flights"))
    routes = cut_lineage(legs.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("n_legs")))
    total = routes.agg(F.coalesce(F.sum("n_legs"), F.lit(0))).first()[0]
    return routes.where(F.col("n_legs") >= F.lit(share * total))


# ---------------------------------------------------------------- latest status

def _latest(ctx: DemandContext) -> DataFrame:
    return passenger_latest_status(ctx.valid, ctx.params.airline_field)


def cancellation_rate_by_route(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Share of passengers whose latest status is cancelled, per home route."""
    ctx = _ctx(spark, data_dir, **params)
    home = ctx.home_airports.select(F.col("iata").alias("origin"))
    rows = _latest(ctx).where(F.col("airline") == F.lit(ctx.params.carrier)).join(home, "origin", "left_semi")
    return rows.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("status") == F.lit("CANCELLED")).alias("n_cancelled"),
    ).withColumn("cancel_rate", F.col("n_cancelled") / F.col("n_pairs"))


def flight_loads(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Per flight: passengers whose latest status is confirmed, cancelled or other."""
    rows = _latest(_ctx(spark, data_dir, **params))
    return rows.groupBy(*FLIGHT_FIELDS).agg(
        F.count_if(F.col("status") == F.lit("CONFIRMED")).alias("n_confirmed"),
        F.count_if(F.col("status") == F.lit("CANCELLED")).alias("n_cancelled"),
        F.count_if(~F.col("status").isin("CONFIRMED", "CANCELLED")).alias("n_other"),
    )


def frequent_travellers(spark: SparkSession, data_dir: str, min_flights: int = 3, **params) -> DataFrame:
    """Passengers holding at least ``min_flights`` confirmed carrier flights."""
    ctx = _ctx(spark, data_dir, **params)
    rows = _latest(ctx).where(
        (F.col("airline") == F.lit(ctx.params.carrier)) & (F.col("status") == F.lit("CONFIRMED"))
    )
    per = rows.groupBy("uci").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.min("departure_date").alias("first_departure_date"),
        F.max("departure_date").alias("last_departure_date"),
    )
    return per.where(F.col("n_flights") >= min_flights)


def _latest_status_report(ctx: DemandContext, confirmed) -> DataFrame:
    """Confirmed passengers of the flights that are home legs of an eligible line.

    Eligible lines are marked before the latest statuses are taken, so the feed
    is read once; calendar and country are looked up once per flight.
    """
    params = ctx.params
    marked = ctx.valid.withColumn("eligible", is_eligible(ctx.home_codes, params))
    rows = passenger_latest_status(marked, params.airline_field, "eligible")
    leg = F.struct(F.col("airline").alias(params.airline_field), "origin", "departure_date")
    home = is_home_leg(leg, ctx.home_codes, params)
    rows = rows.where(home & in_period(leg, params) if params.period_scope == "leg" else home)
    counts = confirmed(F.col("status"))
    weight, age = F.when(counts, F.col("weight").cast("bigint")), F.when(counts, F.col("age").cast("bigint"))
    flights = rows.groupBy(*FLIGHT_FIELDS).agg(
        F.max("eligible").alias("eligible"),
        F.count_if(counts).alias("n"),
        F.count_if(counts & (F.col("category") == "ADT")).alias("adults"),
        F.count_if(counts & (F.col("category") == "CHD")).alias("children"),
        F.sum(weight).alias("weight"), F.sum(age).alias("age"), F.count(age).alias("n_age"),
    )
    timed = ctx.calendar(flights.where("eligible and n > 0")).where("local_departure is not null")
    return timed.groupBy("country", "season", "weekday").agg(
        F.sum("n").alias("n_passengers"), F.sum("adults").alias("adults"), F.sum("children").alias("children"),
        (F.sum("weight") / F.sum("n")).alias("avg_weight"),
        (F.sum("age") / F.nullif(F.sum("n_age"), F.lit(0))).alias("avg_age"),
    )


def destination_report_latest_status(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Report counting each passenger once per flight, only when their
    latest status is confirmed; true means."""
    ctx = _ctx(spark, data_dir, **params)
    out = _latest_status_report(ctx, lambda s: s == F.lit("CONFIRMED"))
    return order_report(out)


def destination_report_documented(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The report as documented: operating airline, latest status confirmed
    (any case), meteorological seasons, capitalised weekdays, once per
    passenger per flight, true means."""
    settings = {
        "airline_field": "operating_airline",
        "seasons": METEOROLOGICAL_SEASONS,
        "weekday_style": "capitalised",
        **params,
    }
    ctx = _ctx(spark, data_dir, **settings)
    out = _latest_status_report(ctx, lambda s: F.lower(s) == F.lit("confirmed"))
    return order_report(out)


def conflicting_passenger_details(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Passengers that the report counts more than once on a leg, as their type, age or weight changed."""
    people = unique_leg_passengers(spark, data_dir, **params).groupBy("uci").agg(
        F.count("*").alias("n_counted"),
        F.count_distinct(F.struct(*LEG_FIELDS)).alias("n_legs"),
        *[F.size(F.collect_set(F.struct(c))).cast("long").alias(n) for c, n in
          (("category", "n_categories"), ("age", "n_ages"), ("weight", "n_weights"))],
    )
    surplus = F.col("n_counted") - F.col("n_legs")
    return people.where(surplus > 0).select("uci", "n_counted", "n_legs", surplus.alias("n_surplus"), "n_categories", "n_ages", "n_weights")


def new_route_candidates(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Foreign airports that passengers from the home country reach only by connecting, most passengers first.

    A trip goes on with the next leg when that leaves from where the passenger
    is, 0 to 24 hours after arrival.
    """
    ctx = _ctx(spark, data_dir, **params)
    end = trip_end_destination(F.col("flights"), F.col("leg_index"), min_gap_hours=0)
    uses = F.array(
        F.struct(end.alias("airport"), F.lit(False).alias("direct"), F.col("passengers.uci").alias("people")),
        F.struct(F.col("destination").alias("airport"), F.lit(True).alias("direct"), F.array().cast("array<string>").alias("people")),
    )
    rows = ctx.home_legs.select("origin", "departure_date", F.explode(uses).alias("use")).select(
        "use.airport", "use.direct", "origin", "departure_date", F.explode_outer("use.people").alias("uci")
    )
    reached = rows.distinct().groupBy("airport").agg(F.max("direct").alias("direct"), F.count("uci").alias("n_passengers"))
    known = ctx.lookup.where(~F.col("country").eqNullSafe(F.lit(ctx.params.home_country)))
    found = reached.where("not direct").join(known, F.col("airport") == F.col("iata"))
    return found.select("airport", "country", "n_passengers").orderBy(F.desc("n_passengers"), "airport")
