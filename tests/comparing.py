"""Helpers for comparing a job's output with a DuckDB query over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run ``sql`` in DuckDB with a view for each table in ``data_dir`` and ``extra_tables``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us"))
    return column.cast(pa.string()) if pa.types.is_large_string(column.type) else column


def _to_row_counter(table: pa.Table) -> Counter:
    return Counter(
        zip(*[_normalize_column(column).to_pylist() for column in table.columns])
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same schema and rows, ignoring row order."""

    def get_schema(table: pa.Table) -> list:
        return [
            (name, _normalize_column(table[name]).type) for name in table.column_names
        ]

    def non_float_sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} != {get_schema(expected)}"
    actual_rows = _to_row_counter(actual)
    expected_rows = _to_row_counter(expected)
    extra = sorted((actual_rows - expected_rows).elements(), key=non_float_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=non_float_sort_key)
    assert len(extra) == len(missing), f"unexpected {extra[:3]}, missing {missing[:3]}"
    for left, right in zip(extra, missing):
        assert all(map(_is_close, left, right)), f"got {left}, expected {right}"
