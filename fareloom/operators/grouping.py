"""Skew-tolerant per-group operations that stay distributed when one group holds most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[str | Column]


def top_n(rows: DataFrame, group: Sequence[str], order: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each input partition contributes at most
    ``n`` rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= n)


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group. Nulls in the ``group`` columns are treated as equal."""
    return top_n(rows, group, order, 1).drop("rank")


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, group: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates back to ``rows`` in a way that lets Spark split skewed partitions.

    Adaptive query execution skips skew join optimization if the join shares its partitioning with an
    upstream or downstream aggregate or window on the same key. Adding a redundant hash column to the
    join key gives the join its own partitioning. Spark broadcasts the aggregates if they are small.
    """
    extra_key = {"_tag": F.hash(*group)}
    return (
        rows.withColumns(extra_key)
        .join(aggregates.withColumns(extra_key), [*group, *extra_key], how)
        .drop(*extra_key)
    )


def repartition_for_explode(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small DataFrame across all shuffle partitions before a step that expands it.

    Spark sizes tasks by their input, so the expansion would otherwise run in only a few tasks.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, *partition_cols)


def split_by_range(rows: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split ``rows`` into ``num_splits`` equal-width ranges of a non-null integer column.

    The splits are deterministic, and every row belongs to exactly one. The bounds are simple
    comparisons, so predicate pushdown lets each split read only the files it needs.
    """
    min_value, max_value = rows.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return [rows.limit(0)] * num_splits
    bounds = [
        min_value + (max_value - min_value) * index // num_splits
        for index in range(1, num_splits)
    ]
    lower_bounded_dfs = [rows, *[rows.where(F.col(column) > bound) for bound in bounds]]
    return [
        df.where(F.col(column) <= bound)
        for df, bound in zip(lower_bounded_dfs, [*bounds, max_value])
    ]
