"""Column and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.operators.grouping import top_n
from fareloom.session import materialize_to_parquet

ASCII_WHITESPACE = r"\x20\x09-\x0D"
MAX_BROADCAST_BYTES = 32 << 20
_SAMPLE_HASH_RANGE = 1 << 52


def text_or_empty(name: str = "text") -> Column:
    """Return the named text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, f"[{ASCII_WHITESPACE}]+"), "")


def make_struct(**fields: Column) -> Column:
    """Build a struct column with the given field names."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    temp_name = temp_column_name()
    with_struct_df = df.withColumn(temp_name, struct)
    field_names = with_struct_df.schema[temp_name].dataType.names
    return with_struct_df.withColumns(
        {name: F.col(temp_name)[name] for name in field_names}
    ).drop(temp_name)


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if the estimated size ``n_bytes`` is at most ``MAX_BROADCAST_BYTES``.

    Larger inputs fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return F.broadcast(df) if n_bytes <= MAX_BROADCAST_BYTES else df


def stratified_sample(
    keys_df: DataFrame, size: int, seed: int, stratum: Column
) -> DataFrame:
    """Return the ``size`` rows per ``stratum`` with the lowest ``doc_id`` hash (``draw``), ranked.

    ``keys_df`` must be narrow, with ids unique within each stratum. Rows whose hash is ten standard
    deviations above the expected cutoff are filtered out before ranking, so no task receives more
    than a few times ``size`` rows.
    """
    sample_hash = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_SAMPLE_HASH_RANGE))
    hashed_df = materialize_to_parquet(
        keys_df.withColumns({"draw": sample_hash, "stratum": stratum})
    )
    counts_df = materialize_to_parquet(hashed_df.groupBy("stratum").count())
    oversample_size = size + 10 * math.sqrt(size) + 50
    candidates_df = hashed_df.join(
        broadcast_if_small(counts_df, 128 * counts_df.count()), "stratum"
    ).where(F.col("draw") / _SAMPLE_HASH_RANGE * F.col("count") <= oversample_size)
    return top_n(candidates_df, ["stratum"], ["draw", "doc_id"], size).drop(
        "stratum", "count"
    )
