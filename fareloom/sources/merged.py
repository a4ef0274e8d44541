"""Merged tables: all rows of a stored table, plus additional rows with newly assigned IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.sources.tables import Dataset

STORED_SOURCE = "stored"


def sync_stored_rows(
    merged: Dataset, stored_df: DataFrame, id_col: str, position_col: str
) -> None:
    """Sync ``merged`` with the current ``stored_df`` so that other rows can be appended.

    Rows are keyed by ``source``, ``source_id`` and ``position_col``. Stored rows keep any existing
    key values, so a merged table can be the input of the next merge. Missing values default to
    ``STORED_SOURCE``, the value of ``id_col`` and 0, respectively.

    If a stored row was inserted, updated or deleted since the last sync, the table is rebuilt,
    because the IDs it assigned may now collide with stored ones. Otherwise nothing is written.
    """
    source_id = F.coalesce("source_id", id_col)
    is_stored = F.col("source") == STORED_SOURCE
    keyed_df = stored_df.withColumn("source_id", source_id).fillna(
        {"source": STORED_SOURCE, position_col: 0}
    )
    existing_df = merged.read()
    join_keys = ["source", "source_id", position_col]
    if not (
        merged.exists()
        and _have_same_rows(keyed_df.where(is_stored), existing_df.where(is_stored))
        and keyed_df.where(~is_stored)
        .join(existing_df.where(~is_stored), join_keys, "left_anti")
        .isEmpty()
    ):
        merged.replace(keyed_df)


def _have_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Compare two DataFrames by the sums of their 64-bit row hashes, to avoid shuffling either."""
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    row_hash = F.xxhash64(*left_df.columns, *map(F.isnull, left_df.columns)).cast(
        "decimal(20, 0)"
    )
    signed_hashes_df = left_df.select(row_hash.alias("digest")).union(
        right_df.select(-row_hash)
    )
    return not signed_hashes_df.agg(F.sum("digest")).first()[0]
