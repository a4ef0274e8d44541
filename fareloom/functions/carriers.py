"""Carrier name helpers. A leg's ``airline`` may be a comma-separated list of carriers."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches_any_carrier(airline: Column, carriers: Sequence[str]) -> Column:
    """Check whether ``airline`` contains any of ``carriers`` as a substring, ignoring ASCII case.

    Never returns null: a null airline or an empty carrier list yields false.
    """
    escaped_carriers = [re.escape(carrier) for carrier in carriers if carrier]
    if not escaped_carriers:
        return F.lit(False)
    return F.coalesce(airline.rlike("(?i)" + "|".join(escaped_carriers)), F.lit(False))


def normalize_carrier_name(name: Column) -> Column:
    """Trim and lowercase a carrier name for comparison."""
    return F.lower(F.trim(name))
