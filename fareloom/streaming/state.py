"""Stateful min-per-key operator for results that depend on all the reduced rows of a group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def local_min_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the minimum row per key within each Arrow batch (a map-side combine, no shuffle)."""
    min_per_key = _make_min_per_key_fn(key_cols)

    def reduce_batches(batches):
        import pyarrow as pa

        for batch in batches:
            yield from min_per_key(pa.Table.from_batches([batch])).to_batches()

    return df.mapInArrow(reduce_batches, df.schema)


def running_min_per_key(
    df: DataFrame,
    group_cols: Sequence[str],
    subkey_cols: Sequence[str],
    bucket_exprs: Sequence[Column] = (),
) -> DataFrame:
    """Track the minimum row per subkey in each group, and emit the entire group when it changes.

    Rows are compared by their non-key columns, from left to right, and no column may be null. A
    built-in aggregation would emit only the changed subkeys, without the rest of their group.

    Each group is held in a single state store entry, so its number of subkeys must be bounded. Its
    number of input rows need not be, as each task pre-aggregates before the shuffle. Every entry
    that a batch touches costs one Python call, so small groups should share entries. Groups share
    an entry when they have equal ``bucket_exprs``, which must be functionally dependent on
    ``group_cols``. Requires pandas and PyArrow on the executors.
    """
    key_cols = [*group_cols, *subkey_cols]
    df = df.select(*key_cols, *[name for name in df.columns if name not in key_cols])
    schema = df.schema
    arrow_schema = to_arrow_schema(df.schema)
    min_per_key = _make_min_per_key_fn(key_cols)

    def update_state(_, pdf_iter, state: GroupState):
        import pyarrow as pa

        def with_is_new_flag(table, is_new: bool):
            return table.append_column("_is_new", pa.repeat(is_new, len(table)))

        # The flag sorts last, so on a tie the row already in state wins over a duplicate.
        min_tables = (
            [with_is_new_flag(pa.ipc.open_stream(state.get[0]).read_all(), False)]
            if state.exists
            else []
        )
        for pdf in pdf_iter:
            columns = [pa.array(pdf[field.name], field.type) for field in arrow_schema]
            incoming = with_is_new_flag(pa.table(columns, schema=arrow_schema), True)
            min_tables = [min_per_key(pa.concat_tables([*min_tables, incoming]))]
        [table] = min_tables
        indexed = table.append_column("_row", pa.array(np.arange(len(table))))
        groups = indexed.group_by(list(group_cols), use_threads=False)
        group_summary = groups.aggregate([("_is_new", "any"), ("_row", "list")])
        changed_indices = group_summary["_row_list"].filter(
            group_summary["_is_new_any"]
        )
        if len(changed_indices):
            table, buffer = table.select(arrow_schema.names), pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            with pa.ipc.new_stream(buffer, arrow_schema, options=options) as writer:
                writer.write_table(table)
            state.update((buffer.getvalue().to_pybytes(),))
            yield table.take(changed_indices.combine_chunks().flatten()).to_pandas(
                use_threads=False
            )

    bucket_cols = {f"_bundle_{index}": expr for index, expr in enumerate(bucket_exprs)}
    reduced = local_min_per_key(df, key_cols)
    grouped = (
        reduced.withColumns(bucket_cols).groupBy(*bucket_cols)
        if bucket_cols
        else reduced.groupBy(*group_cols)
    )
    return grouped.applyInPandasWithState(
        update_state, schema, "packed binary", "update", GroupStateTimeout.NoTimeout
    )


def _make_min_per_key_fn(key_cols: Sequence[str]) -> Callable:
    """Return a function that keeps the minimum row per key of an Arrow table.

    It is a closure so that it is pickled by value and runs on executors without this package.
    """

    def min_per_key(table):
        import pyarrow as pa
        import pyarrow.compute as pc

        sort_keys = [
            (name, "ascending") for name in table.column_names if name not in key_cols
        ]
        sorted_indices = pc.sort_indices(table, sort_keys=sort_keys)
        ranks = np.empty(len(table), np.int64)
        ranks[sorted_indices.to_numpy()] = np.arange(len(table))
        grouped = table.append_column("_rank", pa.array(ranks)).group_by(
            list(key_cols), use_threads=False
        )
        return table.take(
            sorted_indices.take(grouped.aggregate([("_rank", "min")])["_rank_min"])
        )

    return min_per_key
