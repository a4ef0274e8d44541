"""Parse numeric values from the provider's free-text offer fields.

These expressions never raise. Unparseable text and values that overflow the column type are
treated as missing, so one malformed offer cannot fail the rest of its search.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.functions.text import (
    INTEGER_PATTERN,
    WHITESPACE_PATTERN,
    empty_to_null,
    extract_first_match,
    strict_cast,
)

UNKNOWN_STOPS = -1

_CLOCK_TIME_PATTERN = rf"\A(0?[1-9]|1[0-2]):([0-5][0-9]){WHITESPACE_PATTERN}([AP])M"


def _extract_unit_amount(text: Column, unit: str) -> Column:
    digits = F.regexp_extract(
        text, rf"(?<![0-9])([0-9]++){WHITESPACE_PATTERN}*+{unit}", 1
    )
    return F.coalesce(F.concat(F.lit("0"), digits).try_cast("long"), F.lit(0))


def parse_duration_hours(text: Column) -> Column:
    """Parse text like ``6 hr 25 min`` to unrounded hours; 0 if it has neither unit, null if empty."""
    return F.when(
        text != "",
        _extract_unit_amount(text, "hr") + _extract_unit_amount(text, "min") / 60,
    )


def price_amount(text: Column) -> Column:
    """Parse whole currency units from the first run of digits and commas, as in ``$1,199.99``."""
    digits = F.replace(F.regexp_extract(text, "[0-9,]++", 0), F.lit(","))
    return empty_to_null(digits).try_cast("long")


def stop_count(text: Column) -> Column:
    """Parse the stop count from text like ``1``, ``Nonstop`` or ``2 stops``; -1 if unknown."""
    return F.coalesce(
        strict_cast(text, INTEGER_PATTERN, "int"),
        F.when(text.rlike("(?i)nonstop"), 0),
        extract_first_match(text, "[0-9]++").try_cast("int"),
        F.lit(UNKNOWN_STOPS),
    )


def hour_of_day(text: Column) -> Column:
    """Parse the hour (0-23) from a leading time like ``6:05 PM``; null if there is none."""
    hour = extract_first_match(text, _CLOCK_TIME_PATTERN, 1).cast("int")
    is_pm = F.regexp_extract(text, _CLOCK_TIME_PATTERN, 3) == "P"
    return hour % 12 + F.when(is_pm, 12).otherwise(0)
