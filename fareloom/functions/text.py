"""Strict string matching and casting, for input where Spark's casts are too lenient."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
LINE_END_PATTERN = r"\r?\n"
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once even if it is reused."""
    return F.transform(F.array(value), func)[0]


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, preserving whitespace-only strings."""
    return F.nullif(text, F.lit(""))


def extract_first_match(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from the first match of ``pattern``; null if missing or empty."""
    return empty_to_null(F.regexp_extract(text, pattern, group))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches all of ``text``, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strict_cast(text: Column, pattern: str, data_type: DataType | str) -> Column:
    """Cast ``text`` to ``data_type``; null unless it fully matches ``pattern`` and fits the type."""
    return F.when(is_full_match(text, pattern), text.try_cast(data_type))


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def price_label(amount: Column) -> Column:
    """Format an amount in whole currency units, such as ``$1,234``."""
    return F.call_function("format_number", amount, F.lit("$#,##0"))
