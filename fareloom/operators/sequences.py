"""Skew-tolerant row numbers and running aggregates within ordered groups.

A window function sends a whole group to one task, which fails when one run or market holds a third
of a table. These operators range-partition rows by group and sort order instead, splitting a large
group into consecutive slices. Each slice is processed independently, and only one summary row per
slice is exchanged with the others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fareloom.operators.grouping import SortOrder
from fareloom.session import checkpoint, materialize_to_parquet

_SLICE_COL = "_slice"
_ROW_COL = "_row"


class RunningAggregate(NamedTuple):
    """An aggregate over the rows preceding or following the current row; null if there are none."""

    aggregate: Callable[[Column], Column]
    value: Column
    direction: Callable[[str], Column]


def agg_preceding(
    agg_func: Callable[[Column], Column], value: Column
) -> RunningAggregate:
    """Define ``F.sum``, ``F.min`` or ``F.max`` of ``value`` over strictly preceding group rows."""
    return RunningAggregate(agg_func, value, F.asc)


def agg_following(
    agg_func: Callable[[Column], Column], value: Column
) -> RunningAggregate:
    """Define ``F.sum``, ``F.min`` or ``F.max`` of ``value`` over strictly following group rows."""
    return RunningAggregate(agg_func, value, F.desc)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


_COMBINERS = {F.sum: _null_safe_add, F.min: F.least, F.max: F.greatest}


def _preceding_window(partition_cols: Sequence[str], order_by: Column) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within their groups, as returned by :func:`sort_within_groups`."""

    sliced: DataFrame
    group: tuple[str, ...]

    def rows(self) -> DataFrame:
        """Return the rows with any added columns, dropping the internal helper columns."""
        return self.sliced.drop(_SLICE_COL, _ROW_COL)

    def with_totals(self, **totals: RunningAggregate) -> OrderedGroups:
        """Add a column for each :func:`agg_preceding` or :func:`agg_following` in ``totals``."""
        columns = {}
        for name, (agg_func, value, direction) in totals.items():
            slice_agg = agg_func(value).over(
                _preceding_window([_SLICE_COL, *self.group], direction(_ROW_COL))
            )
            columns[name] = _COMBINERS[agg_func](slice_agg, F.col("_carried")[name])
        carry_ins = F.broadcast(self._carries(totals))
        aggregated = self.sliced.join(
            carry_ins, [_SLICE_COL, *self.group], "left"
        ).withColumns(columns)
        return replace(self, sliced=aggregated.select(*self.sliced.columns, *totals))

    def narrowed(self, condition: Column) -> OrderedGroups:
        """Filter by ``condition`` and checkpoint eagerly for reuse by further aggregates."""
        return replace(self, sliced=checkpoint(self.sliced.where(condition)))

    def numbered(self, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group. A single group also keeps its row order.

        The rows are shuffled again only if there are too many groups to broadcast their offsets.
        """
        slice_key = [_SLICE_COL, *self.group]
        preceding_count = F.sum("_size").over(
            _preceding_window(self.group, F.asc(_SLICE_COL))
        )
        offsets = (
            self.sliced.groupBy(*slice_key)
            .agg(F.count("*").alias("_size"), F.min(_ROW_COL).alias("_first"))
            .select(
                *slice_key,
                (F.coalesce(preceding_count, F.lit(0)) - F.col("_first")).alias(
                    "_shift"
                ),
            )
        )
        # A single group has only one offset per partition, so it is safe to broadcast.
        offsets = (
            materialize_to_parquet(offsets) if self.group else F.broadcast(offsets)
        )
        return (
            self.sliced.join(offsets, slice_key)
            .withColumn(output_col, F.col(_ROW_COL) + F.col("_shift") + 1)
            .drop(_SLICE_COL, _ROW_COL, "_shift")
        )

    def _carries(self, totals: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the aggregates carried into each slice from the other slices of its group.

        Only a partition's first and last groups can span other partitions, so the result has at
        most two rows per partition.
        """
        slice_aggs = [
            total.aggregate(total.value).alias(name) for name, total in totals.items()
        ]
        carry_in_aggs = [
            agg_func(F.col(name))
            .over(_preceding_window(self.group, direction(_SLICE_COL)))
            .alias(name)
            for name, (agg_func, _, direction) in totals.items()
        ]
        slice_count = F.count("*").over(Window.partitionBy(*self.group))
        return (
            self.sliced.groupBy(_SLICE_COL, *self.group)
            .agg(*slice_aggs)
            .withColumns(
                {"_carried": F.struct(*carry_in_aggs), "_slice_count": slice_count}
            )
            .where(F.col("_slice_count") > 1)
            .select(_SLICE_COL, *self.group, "_carried")
        )


def sort_within_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> OrderedGroups:
    """Sort ``df`` by non-null ``group_cols``, then by ``order_by``, which must be unique per group.

    This triggers a Spark job. Range bounds are sampled, so the result is checkpointed: every later
    read, including a retry after executor loss, must see the same slices.
    """
    position_cols = {
        _SLICE_COL: F.spark_partition_id(),
        _ROW_COL: F.monotonically_increasing_id(),
    }
    return OrderedGroups(
        checkpoint(df.orderBy(*group_cols, *order_by).withColumns(position_cols)),
        tuple(group_cols),
    )


def compute_exact_group_stats(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ``count``, ``mean`` and exact ``median`` of a non-null ``value_col`` per group.

    Spark's built-in median collects all distinct values of a group in one task. This uses
    cumulative counts over a histogram instead.
    """
    histogram = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("times"))
    frequency = F.col("times")
    value = F.col(value_col).cast("double")
    is_median_bin = F.abs(F.col("below") - F.col("above")) <= frequency
    return (
        sort_within_groups(histogram, group_cols, [value_col])
        .with_totals(
            below=agg_preceding(F.sum, frequency), above=agg_following(F.sum, frequency)
        )
        .rows()
        .fillna(0, ["below", "above"])
        .groupBy(*group_cols)
        .agg(
            F.sum(frequency).alias("count"),
            (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
            F.avg(F.when(is_median_bin, value)).alias("median"),
        )
    )
