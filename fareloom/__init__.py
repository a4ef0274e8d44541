"""Airfare analytics on Spark: from landed flight offers to round trips, reports and alerts."""

from fareloom.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
