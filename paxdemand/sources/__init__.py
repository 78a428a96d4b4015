"""Readers for the booking feed, the airport reference table and itineraries."""

from paxdemand.sources.tables import (
    AIRPORT_COLUMNS_DDL,
    EVENT_LINE_COLUMNS,
    ITINERARY_DDL,
    read_airports,
    read_airports_csv,
    read_booking_events,
    read_event_json_lines,
    read_itineraries,
    read_table,
)

__all__ = [
    "AIRPORT_COLUMNS_DDL",
    "EVENT_LINE_COLUMNS",
    "ITINERARY_DDL",
    "read_airports",
    "read_airports_csv",
    "read_booking_events",
    "read_event_json_lines",
    "read_itineraries",
    "read_table",
]
