"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.functions.text import strict_cast

ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null if it is malformed or invalid."""
    return strict_cast(text, ISO_DATE_PATTERN, "date")


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: dt.date) -> Column:
    """Return a timestamp literal for the start of ``day`` in UTC."""
    return F.lit(dt.datetime.combine(day, dt.time.min, dt.timezone.utc))


def date_spine(start_date: Column, end_date: Column) -> Column:
    """Return all dates from ``start_date`` to ``end_date`` inclusive, or null if reversed."""
    return F.when(start_date <= end_date, F.sequence(start_date, end_date))


def lead_days(flight_date: Column, observed_at: Column) -> Column:
    """Return the number of days from a fare's UTC observation date to the flight date."""
    return F.datediff(flight_date, utc_date(observed_at))


def hours_between(start_ts: Column, end_ts: Column) -> Column:
    """Return the elapsed time between two timestamps in fractional hours."""
    return (F.unix_micros(end_ts) - F.unix_micros(start_ts)) / MICROS_PER_HOUR
