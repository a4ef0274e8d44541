from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fareloom.operators.grouping import split_by_range
from fareloom.operators.sequences import (
    agg_preceding,
    compute_exact_group_stats,
    agg_following,
    sort_within_groups,
)
from fareloom.schemas import LONG, STRING, build_schema
from tests.rows import make_df, values


@pytest.fixture
def skewed(configure):
    configure({"spark.sql.shuffle.partitions": "12"})
    rng = random.Random(0)
    keys = ["hot"] * 12 + ["a", "b", "x", "y"]
    rows = [
        {"key": rng.choice(keys), "step": step, "value": rng.choice([None, *range(40)])}
        for step in rng.sample(range(10_000), 1_200)
    ]
    rows.append({"key": "lone", "step": -1, "value": 7})
    return make_df(rows, build_schema(key=STRING, step=LONG, value=LONG))


def test_hot_key_is_spread_evenly_across_partitions(skewed):
    sorted_df = sort_within_groups(skewed, ["key"], ["step"]).rows()
    partition_sizes = values(sorted_df.groupBy(F.spark_partition_id()).count(), "count")
    assert len(partition_sizes) == 12 and max(partition_sizes) < 150


def test_running_aggregates_match_window_functions(skewed):
    value = F.col("value")
    aggregated = sort_within_groups(skewed, ["key"], ["step"]).with_totals(
        total=agg_preceding(F.sum, value),
        previous=agg_preceding(F.max, F.col("step")),
        next_zero=agg_following(F.min, F.when(value == 0, F.col("step"))),
    )
    window = Window.partitionBy("key").orderBy("step")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = skewed.select(
        "*",
        F.sum(value).over(preceding_window),
        F.lag("step").over(window),
        F.min(F.when(value == 0, F.col("step"))).over(following_window),
    )
    assert values(aggregated.rows()) == values(expected_df)


@pytest.mark.parametrize("group", [["key"], []])
def test_numbering_matches_row_number(skewed, group):
    order_by = [F.asc_nulls_last("value"), "step"]
    expected_df = skewed.select(
        "*", F.row_number().over(Window.partitionBy(*group).orderBy(order_by))
    )
    assert values(sort_within_groups(skewed, group, order_by).numbered("n")) == values(
        expected_df
    )


def test_computes_exact_count_mean_and_median(skewed):
    non_null_df = skewed.dropna()
    rows = values(non_null_df, "key", "value")
    for key, count, mean, median in values(
        compute_exact_group_stats(non_null_df, ["key"], "value")
    ):
        group_values = [value for row_key, value in rows if row_key == key]
        assert (count, median) == (len(group_values), statistics.median(group_values))
        assert mean == pytest.approx(statistics.mean(group_values))


def test_split_by_range_includes_every_row_exactly_once(skewed):
    splits = [
        values(split_df, "step") for split_df in split_by_range(skewed, "step", 3)
    ]
    assert all(splits) and sum(splits, []) == values(skewed, "step")
