"""Run a job from the command line and print or write its result.

    spark-submit --py-files paxdemand.zip paxdemand/cli.py destination_report \\
        --data-dir /data/bookings --param start=2019-01-01 --param end=2019-12-31 \\
        --out /warehouse/report

or, with a local Spark, ``python -m paxdemand.cli ...``.  The report can also
start from raw files, a path of JSON lines and an airport CSV; ``--tables`` names
a folder for the rejected lines and the eligible bookings:

    python -m paxdemand report_from_landing_files --bookings /landing \\
        --airports /reference/airports.csv --tables /warehouse/run-1

``--param`` values are passed as keyword arguments (text; ``true``/``false`` and
numbers are converted).  Without ``--out`` every result row is printed.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paxdemand.operators.report import show_report
from paxdemand.plans import analytics, daily, feed, itinerary_jobs, landing, modelling, network, network_timing, passengers, reports

JOBS: dict[str, Callable[..., DataFrame]] = {
    # Feed
    "ingest_bookings": feed.ingest_bookings,
    "rejected_event_lines": feed.rejected_event_lines,
    "landing_file_summary": feed.landing_file_summary,
    "replayed_line_removal": feed.replayed_line_removal,
    "travel_record_current_state": feed.travel_record_current_state,
    "record_history": feed.record_history,
    "late_events": feed.late_events,
    "group_bookings": feed.group_bookings,
    "confirmed_bookings": feed.confirmed_bookings,
    "unknown_airport_codes": feed.unknown_airport_codes,
    "passenger_latest_status": feed.passenger_latest_status,
    "status_transitions": feed.status_transitions,
    "record_churn_by_status": feed.record_churn_by_status,
    "flight_load_factors": feed.flight_load_factors,
    "feed_alerts": feed.feed_alerts,
    # Airports and itineraries
    "load_airport_lookup": feed.load_airport_lookup,
    "airport_quality_issues": feed.airport_quality_issues,
    "itineraries_before": itinerary_jobs.itineraries_before,
    "itineraries_on_route": itinerary_jobs.itineraries_on_route,
    "route_booking_index": itinerary_jobs.route_booking_index,
    "route_bookings_exploded": itinerary_jobs.route_bookings_exploded,
    # The report and its building blocks
    "destination_report": reports.destination_report,
    "daily_report_run": daily.daily_report_run,
    "eligible_bookings": reports.eligible_bookings,
    "home_leg_table": reports.home_leg_table,
    "unique_leg_passengers": reports.unique_leg_passengers,
    "leg_metrics": reports.leg_metrics,
    "destination_report_confirmed_only": reports.destination_report_confirmed_only,
    "destination_report_leg_period": reports.destination_report_leg_period,
    "destination_report_exact_averages": reports.destination_report_exact_averages,
    "destination_report_operating_airline": reports.destination_report_operating_airline,
    "destination_report_by_home_airport": reports.destination_report_by_home_airport,
    "destination_report_as_of": reports.destination_report_as_of,
    # Analyses
    "destination_rank_by_season_weekday": analytics.destination_rank_by_season_weekday,
    "daily_top_destination": analytics.daily_top_destination,
    "weekday_pivot": analytics.weekday_pivot,
    "season_country_share": analytics.season_country_share,
    "monthly_destination_trend": analytics.monthly_destination_trend,
    "route_passenger_demand": analytics.route_passenger_demand,
    "route_seasonality": analytics.route_seasonality,
    "passenger_kilometres": analytics.passenger_kilometres,
    "age_profile_by_country": analytics.age_profile_by_country,
    "passenger_type_mix": analytics.passenger_type_mix,
    "approx_distinct_passengers": analytics.approx_distinct_passengers,
    "booking_lead_time_stats": analytics.booking_lead_time_stats,
    "lead_time_quantiles": analytics.lead_time_quantiles,
    "codeshare_legs": analytics.codeshare_legs,
    "conflicting_passenger_details": analytics.conflicting_passenger_details,
    "new_route_candidates": analytics.new_route_candidates,
    "trip_destination_report": analytics.trip_destination_report,
    "hub_transfer_passengers": analytics.hub_transfer_passengers,
    "country_flow_matrix": analytics.country_flow_matrix,
    "heavy_hitter_routes": analytics.heavy_hitter_routes,
    "cancellation_rate_by_route": analytics.cancellation_rate_by_route,
    "flight_loads": analytics.flight_loads,
    "frequent_travellers": analytics.frequent_travellers,
    "destination_report_latest_status": analytics.destination_report_latest_status,
    "destination_report_documented": analytics.destination_report_documented,
    "hub_connection_times": network_timing.hub_connection_times,
    "booking_lead_bands": network_timing.booking_lead_bands,
    # Passengers
    "overlapping_flights": passengers.overlapping_flights,
    "passenger_journeys": passengers.passenger_journeys,
    "fastest_connections": passengers.fastest_connections,
    "broken_connections": passengers.broken_connections,
    "booking_quality_issues": passengers.booking_quality_issues,
    "pseudonymised_bookings": passengers.pseudonymised_bookings,
    # Network and models
    "min_hops_from_home": network.min_hops_from_home,
    "airport_components": network.airport_components,
    "airport_rank": network.airport_rank,
    "demand_forecast_by_country": modelling.demand_forecast_by_country,
    "cancellation_propensity": modelling.cancellation_propensity,
}


#: The job that reads raw files instead of stored tables.
FROM_FILES = "report_from_landing_files"

#: Jobs with a row for each line, booking, leg or passenger: too many to print.
TABLES = {
    "ingest_bookings", "rejected_event_lines", "replayed_line_removal", "late_events", "record_history", "group_bookings",
    "eligible_bookings", "confirmed_bookings", "home_leg_table", "unique_leg_passengers", "leg_metrics",
    "passenger_latest_status", "itineraries_before", "itineraries_on_route", "route_booking_index",
    "route_bookings_exploded", "flight_loads", "frequent_travellers", "cancellation_propensity", "record_churn_by_status",
    "conflicting_passenger_details", "flight_load_factors", "overlapping_flights", "passenger_journeys", "broken_connections",
    "booking_quality_issues", "pseudonymised_bookings",
}


def _value(text: str):
    low = text.lower()
    if low in ("true", "false"):
        return low == "true"
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="paxdemand.cli", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*JOBS, FROM_FILES]))
    parser.add_argument("--data-dir", help="folder holding the stored tables")
    parser.add_argument("--bookings", help="landing files of JSON lines: a file or a folder")
    parser.add_argument("--airports", help="airport CSV, 14 columns without a header")
    parser.add_argument("--tables", help="folder for the tables that a report from raw files writes")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--mode", default="errorifexists", help="save mode for --out")
    args = parser.parse_args(argv)
    needed = ["bookings", "airports", "tables"] if args.job == FROM_FILES else ["data_dir"]
    if missing := [f"--{n.replace('_', '-')}" for n in needed if not getattr(args, n)]:
        parser.error(f"{args.job} needs {', '.join(missing)}")
    if args.job in TABLES and not args.out:
        parser.error(f"{args.job} gives a table; name a folder with --out")
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key.strip()] = _value(value.strip())
    spark = SparkSession.builder.appName(f"paxdemand-{args.job}").getOrCreate()
    if args.job == FROM_FILES:
        result = landing.report_from_landing_files(spark, args.bookings, args.airports, args.tables, **params)
    else:
        result = JOBS[args.job](spark, args.data_dir, **params)
    if args.out:
        result.write.mode(args.mode).parquet(args.out)
    else:
        show_report(result)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
