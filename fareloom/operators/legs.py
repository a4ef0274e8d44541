"""Per-search aggregation of legs, the first step of every analysis.

Partial aggregation reduces a search of any size to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.carriers import matches_any_carrier
from fareloom.functions.dates import utc_date
from fareloom.operators.grouping import (
    SortOrder,
    first_per_group,
    join_group_aggregates,
)
from fareloom.operators.offers import FREE_TEXT_COLUMNS, LEG_DEDUP_KEY
from fareloom.operators.sequences import sort_within_groups
from fareloom.schemas import LEG_EXPORT_SCHEMA, OUTBOUND, RETURN, SEARCH_KEY, SERIES_KEY

_MAX_LEG_ID = 2**63 - 1


def filter_valid_directions(legs: DataFrame) -> DataFrame:
    """Keep the legs whose direction is exactly ``outbound`` or ``return``."""
    return legs.where(F.col("direction").isin(OUTBOUND, RETURN))


def filter_priced_legs(legs: DataFrame) -> DataFrame:
    """Keep the legs with a positive price. A zero price indicates a parsing error."""
    return legs.where(F.col("price") > 0)


def exclude_carriers(legs: DataFrame, carriers: Sequence[str]) -> DataFrame:
    """Drop the legs that involve any of ``carriers``. Legs without an airline are kept."""
    return legs.where(~matches_any_carrier(F.col("airline"), carriers))


def union_stored_and_new(
    stored: DataFrame, new: DataFrame, *new_only_columns: str
) -> DataFrame:
    """Union stored and newly ingested legs, with a ``leg_id`` that sorts stored legs first.

    ``new_only_columns`` are also selected from ``new``, and are null for the stored legs.
    """

    def with_leg_id(
        legs: DataFrame, is_new: bool, id_column: str, *extra_columns: str
    ) -> DataFrame:
        leg_id = F.struct(
            F.lit(is_new).alias("is_new"), F.col(id_column).alias("number")
        )
        return legs.select(
            *LEG_EXPORT_SCHEMA.names, leg_id.alias("leg_id"), *extra_columns
        )

    return with_leg_id(stored, False, "leg_id").unionByName(
        with_leg_id(new, True, "offer_seq", *new_only_columns), allowMissingColumns=True
    )


def legs_checksum(legs: DataFrame, hash_all_columns: bool) -> Column:
    """Return an order-independent checksum aggregate over :func:`union_stored_and_new` legs.

    The legs must have a ``response_id``. The checksum changes when a leg is added or removed, and
    with ``hash_all_columns`` also when one is updated.
    """
    hashed_columns = legs.columns if hash_all_columns else ["leg_id", "response_id"]
    return F.sum(F.xxhash64(*hashed_columns).cast("decimal(20, 0)"))


def as_stored(
    new: DataFrame, responses: DataFrame, runs: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the ``new`` legs missing from ``stored``, in its schema and continuing its ids."""
    fetch_key = [*SEARCH_KEY, "saved_at"]
    fetch_times = responses.select(
        "response_id", F.col("fetched_at").alias("saved_at")
    ).distinct()
    missing = (
        new.join(fetch_times, "response_id")
        .join(runs.select("run_id", "origin"), "run_id")
        .join(stored.select(*fetch_key).distinct(), fetch_key, "left_anti")
    )
    return assign_leg_ids(missing, ["response_id", "offer_seq"], stored).select(
        *stored.columns
    )


def assign_leg_ids(legs: DataFrame, order: SortOrder, stored: DataFrame) -> DataFrame:
    """Add a sequential ``leg_id`` in ``order``: above all ``stored`` ids, or below on overflow."""
    min_id, max_id = (
        bound or 0 for bound in stored.agg(F.min("leg_id"), F.max("leg_id")).first()
    )
    numbered = sort_within_groups(legs, [], order).numbered("leg_id")
    fits_in_long = max_id < _MAX_LEG_ID // 2 or max_id + numbered.count() <= _MAX_LEG_ID
    offset = max_id if fits_in_long else min_id - numbered.count() - 1
    return numbered.withColumn("leg_id", F.col("leg_id") + offset)


def get_lowest_prices(
    legs: DataFrame, series_key: Sequence[str] = SERIES_KEY, **extra_aggregates: Column
) -> DataFrame:
    """Return the lowest ``price`` and any ``extra_aggregates`` per series, direction and day."""
    aliased = [aggregate.alias(name) for name, aggregate in extra_aggregates.items()]
    grouped = filter_valid_directions(legs).groupBy(
        *series_key, "direction", "flight_date"
    )
    return grouped.agg(F.min("price").alias("price"), *aliased)


def _cheapest_leg_aggregates(
    columns: Sequence[str], is_eligible: Column, borrow: bool
) -> list[Column]:
    sort_columns = ["price", "leg_id"]
    detail_columns = [
        name for name in columns if name not in (*SEARCH_KEY, *sort_columns)
    ]
    fill_columns = [
        name for name in detail_columns if borrow and name in FREE_TEXT_COLUMNS
    ]
    struct_columns = sort_columns + [
        name for name in detail_columns if name not in fill_columns
    ]
    cheapest = F.min(F.when(is_eligible, F.struct(*struct_columns)))
    aggregates = [cheapest[name].alias(name) for name in struct_columns]
    for name in fill_columns:
        first_non_null = F.min(
            F.when(is_eligible & F.col(name).isNotNull(), F.struct(*sort_columns, name))
        )
        aggregates.append(first_non_null[name].alias(name))
    return aggregates


def get_cheapest_legs(legs: DataFrame, borrow: bool = True) -> DataFrame:
    """Return the cheapest leg of each search with all input columns, breaking ties by ``leg_id``.

    With ``borrow``, a missing airline or time is filled from the next-cheapest leg that has one.
    """
    return (
        filter_valid_directions(legs)
        .groupBy(*SEARCH_KEY)
        .agg(*_cheapest_leg_aggregates(legs.columns, F.lit(True), borrow))
    )


def get_cheapest_legs_by_variant(
    legs: DataFrame, variants: Mapping[str, Column]
) -> DataFrame:
    """Compute :func:`get_cheapest_legs` for several named filters in a single scan and shuffle."""
    variant_structs = [
        F.struct(
            F.lit(name).alias("variant"),
            *_cheapest_leg_aggregates(legs.columns, is_eligible, borrow=True),
        )
        for name, is_eligible in variants.items()
    ]
    return (
        filter_valid_directions(legs)
        .groupBy(*SEARCH_KEY)
        .agg(F.array(*variant_structs).alias("choices"))
        .select(*SEARCH_KEY, F.inline_outer("choices"))
        .dropna(subset="price")
    )


def compact_legs(legs: DataFrame) -> DataFrame:
    """Keep only the latest fetch of each search and deduplicate its flights."""
    latest_fetches = legs.groupBy(*SEARCH_KEY).agg(F.max("saved_at").alias("saved_at"))
    deduplicated = first_per_group(legs, LEG_DEDUP_KEY, [F.desc("saved_at"), "leg_id"])
    current = join_group_aggregates(
        deduplicated, latest_fetches, [*SEARCH_KEY, "saved_at"], "left_semi"
    )
    return current.select(*legs.columns)


def compute_leg_totals(legs: DataFrame) -> DataFrame:
    """Aggregate :func:`union_stored_and_new` legs to counts by source and best price per search."""
    is_new = F.col("leg_id.is_new")
    return legs.groupBy(*SEARCH_KEY).agg(
        F.count_if(~is_new).alias("stored_count"),
        F.count_if(is_new).alias("new_count"),
        F.min("price").alias("best_price"),
    )


def with_run_date(legs: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``run_date``, the UTC start date of each leg's run. Legs of unknown runs are dropped."""
    run_dates = runs.select("run_id", utc_date(F.col("started_at")).alias("run_date"))
    return legs.join(run_dates, "run_id")


def build_run_inventory(legs: DataFrame) -> DataFrame:
    """Aggregate :func:`with_run_date` legs to a leg count, search count and price sum per run.

    A sum that overflows a long is null.
    """
    return legs.groupBy("run_date", "run_id").agg(
        F.count("*").alias("leg_count"),
        F.count_distinct("direction", "destination", "flight_date").alias(
            "search_count"
        ),
        F.sum(F.col("price").cast("decimal(19, 0)"))
        .try_cast("long")
        .alias("price_sum"),
    )
