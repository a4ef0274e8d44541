"""Operators on the ledger of completed searches, which lets an interrupted run resume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.schemas import SEARCH_KEY

OK = "ok"
EMPTY = "empty"
ERROR = "error"


def preferred_status(priority: Sequence[str]) -> Column:
    """Aggregate ``status`` to the first value in ``priority`` that occurs, or null if none does."""
    return F.coalesce(
        *[F.when(F.bool_or(F.col("status") == status), status) for status in priority]
    )


def with_sort_merge_hint(searches: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table with one row per search, so that it is not broadcast.

    Spark decides whether to broadcast from file size. A search takes about two bytes on disk but
    over a hundred in a hash table, so a few megabytes of files would cost every task a gigabyte.
    """
    return searches.hint("merge")


def filter_pending_searches(searches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows whose search is not in the ledger. Any status counts as completed."""
    completed = with_sort_merge_hint(ledger.select(*SEARCH_KEY).distinct())
    return searches.join(completed, list(SEARCH_KEY), "left_anti")


def flag_failed_searches(ledger: DataFrame) -> DataFrame:
    """Return one row per completed search, flagged ``failed`` if all its entries are errors."""
    all_failed = F.bool_and(F.col("status").eqNullSafe(ERROR))
    return with_sort_merge_hint(
        ledger.groupBy(*SEARCH_KEY).agg(all_failed.alias("failed"))
    )


def filter_new_or_recovered(outcomes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the outcomes of searches that are not in the ledger, or that failed and now succeed."""
    is_recovered = F.col("failed") & F.col("status").isin(OK, EMPTY)
    flagged = outcomes.join(flag_failed_searches(ledger), list(SEARCH_KEY), "left")
    return flagged.where(F.isnull("failed") | is_recovered).drop("failed")


def get_best_statuses(entries: DataFrame) -> DataFrame:
    """Return one row per search, with its best status across all sessions."""
    return entries.groupBy(*SEARCH_KEY).agg(
        preferred_status([OK, EMPTY, ERROR]).alias("status")
    )


def flag_new_searches(
    entries: DataFrame, previous_ledger: DataFrame, flag_name: str
) -> DataFrame:
    """Add a boolean column ``flag_name`` that is true for searches not in ``previous_ledger``."""
    existing = (
        previous_ledger.select(*SEARCH_KEY)
        .distinct()
        .withColumn(flag_name, F.lit(False))
    )
    return entries.join(
        with_sort_merge_hint(existing), list(SEARCH_KEY), "left"
    ).fillna(True, [flag_name])
