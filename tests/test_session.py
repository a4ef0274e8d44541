from __future__ import annotations

import pytest

from fareloom.session import (
    scratch_scope,
    materialize_to_parquet,
    get_shared_dir,
    run_concurrently,
)
from fareloom.sources.folders import exists


def is_stored(table) -> bool:
    return exists(table.sparkSession, table.inputFiles()[0])


def test_shared_dir_is_stable_across_calls(spark):
    assert get_shared_dir(spark) == get_shared_dir(spark)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    before_scope_df = materialize_to_parquet(spark.range(3))
    with scratch_scope() as keep:
        scratch_df = materialize_to_parquet(before_scope_df)
        concurrent_dfs = run_concurrently(
            spark, *[lambda: materialize_to_parquet(before_scope_df)] * 2
        )
        result_df = keep(scratch_df.union(concurrent_dfs[0]))
    after_scope_df = materialize_to_parquet(result_df)
    assert not any(map(is_stored, [scratch_df, *concurrent_dfs]))
    assert (before_scope_df.count(), result_df.count(), after_scope_df.count()) == (
        3,
        6,
        6,
    )


def test_retained_table_is_deleted_when_enclosing_scope_exits(spark):
    with scratch_scope():
        with scratch_scope() as keep:
            retained_df = keep(spark.range(3))
        assert retained_df.count() == 3
    assert not is_stored(retained_df)


def test_scratch_scope_cleans_up_and_closes_on_error(spark):
    with pytest.raises(KeyError), scratch_scope():
        scratch_df = materialize_to_parquet(spark.range(3))
        raise KeyError
    assert not is_stored(scratch_df)
    assert is_stored(materialize_to_parquet(spark.range(3)))
