"""Shared wiring of a job: inputs, parsed feed, airport lookup, home codes.

``DemandContext`` builds each intermediate DataFrame once per job (as a lazy
plan, not a cache) so that several outputs of one job share their
definitions and the home codes are read once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdemand.functions.strict_json import enable_duplicate_keys
from paxdemand.operators.airports import airport_lookup, home_airports
from paxdemand.operators.ingest import parse_event_lines, valid_events
from paxdemand.operators.legs import (
    ReportParams,
    add_calendar,
    eligible_lines,
    group_metrics,
    distinct_leg_passengers,
    home_legs,
    LEG_METRIC_COLUMNS,
)
from paxdemand.sources.tables import read_airports, read_booking_events


class DemandContext:
    """Inputs and derived frames of one report job.

    ``events`` may be given directly (a stream micro-batch, a time-sliced
    feed); otherwise the stored feed of ``data_dir`` is read.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 params: ReportParams | None = None, events: DataFrame | None = None,
                 airports: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.params = params or ReportParams()
        self._events = events
        self._airports = airports
        enable_duplicate_keys(spark)

    def with_events(self, events: DataFrame) -> "DemandContext":
        """A context over other feed lines that shares this one's airport
        lookup and home codes (computed at most once)."""
        other = DemandContext(self.spark, self.data_dir, self.params, events=events, airports=self._airports)
        for name in ("airports", "lookup", "lookup_with_position", "home_codes", "home_airports"):
            if name not in self.__dict__:
                getattr(self, name)
            other.__dict__[name] = self.__dict__[name]
        return other

    @cached_property
    def events(self) -> DataFrame:
        return self._events if self._events is not None else read_booking_events(self.spark, self.data_dir)

    @cached_property
    def airports(self) -> DataFrame:
        return self._airports if self._airports is not None else read_airports(self.spark, self.data_dir)

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_event_lines(self.events)

    @cached_property
    def valid(self) -> DataFrame:
        return valid_events(self.parsed)

    @cached_property
    def lookup(self) -> DataFrame:
        return airport_lookup(self.airports)

    @cached_property
    def lookup_with_position(self) -> DataFrame:
        return airport_lookup(self.airports, with_position=True)

    @cached_property
    def home_codes(self) -> list[str]:
        """The airport codes of the home country."""
        return sorted(r["iata"] for r in self.home_airports.collect())

    @cached_property
    def home_airports(self) -> DataFrame:
        return home_airports(self.lookup, self.params.home_country)

    @cached_property
    def eligible(self) -> DataFrame:
        return eligible_lines(self.valid, self.home_codes, self.params)

    @cached_property
    def home_legs(self) -> DataFrame:
        return home_legs(self.eligible, self.home_codes, self.params)

    def calendar(self, df: DataFrame) -> DataFrame:
        return add_calendar(df, self.lookup, self.params)

    @cached_property
    def home_leg_table(self) -> DataFrame:
        return self.calendar(self.home_legs)

    @cached_property
    def leg_metrics(self) -> DataFrame:
        metrics = group_metrics(distinct_leg_passengers(self.home_legs))
        enriched = self.calendar(metrics)
        return enriched.where(F.col("local_departure").isNotNull()).select(*LEG_METRIC_COLUMNS)
