"""Column expressions shared by the operators."""

from paxdemand.functions import calendar, geo, strict_json, times

__all__ = ["calendar", "geo", "strict_json", "times"]
