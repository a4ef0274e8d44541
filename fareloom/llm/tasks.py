"""Helpers for running vectorized Arrow code on executors in size-bounded chunks of rows."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom.llm.arrays import slice_by_size
from fareloom.llm.frames import text_or_empty, with_struct_fields

CHUNK_BYTES = 4 << 20
#: For operations that store several numbers per word and do not benefit from larger chunks.
SMALL_CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

ColumnArrays = dict[str, object]
BatchFn = Callable[[pa.RecordBatch], ColumnArrays]


def configure_workers(spark: SparkSession) -> None:
    """Add this library to the Python workers' ``PYTHONPATH`` and limit their Arrow batch size.

    A batch size already set on the session is not overridden.
    """
    worker_env = spark.sparkContext.environment
    package_root = str(Path(__file__).parents[2])
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if package_root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, package_root])
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, CHUNK_BYTES * 3 // 4)


def sanitize_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def iter_chunks(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``chunk_bytes`` of text each. A longer text gets its own chunk."""
    if "text" not in batch.schema.names:
        yield batch
        return
    for row_slice in slice_by_size(
        pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES, chunk_bytes
    ):
        yield batch[row_slice]


def to_record_batch(columns: ColumnArrays, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named arrays, casting each to its type in ``schema``."""
    return pa.record_batch(
        [pa.array(columns[f.name]).cast(f.type) for f in schema], schema=schema
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string such as ``doc_id long, text string`` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def _compute_batches(
    batches: Iterable[pa.RecordBatch],
    func: BatchFn,
    schema: pa.Schema,
    chunk_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch, chunk_bytes):
            yield to_record_batch(func(chunk), schema)
    # Workers are reused across tasks and would otherwise retain their peak memory while idle.
    pa.default_memory_pool().release_unused()


def map_chunks(
    df: DataFrame, func: BatchFn, ddl: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df`` and return the resulting rows."""
    configure_workers(df.sparkSession)
    schema = arrow_schema(ddl)
    return df.mapInArrow(
        lambda batches: _compute_batches(batches, func, schema, chunk_bytes), ddl
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[ColumnArrays]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of batches and return the resulting rows."""
    configure_workers(df.sparkSession)
    schema = arrow_schema(ddl)
    return df.mapInArrow(
        lambda batches: (to_record_batch(c, schema) for c in func(batches)), ddl
    )


def with_computed_columns(
    df: DataFrame,
    func: BatchFn,
    ddl: str,
    *input_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns returned by ``func``, which must produce one output row per input row.

    Only ``input_cols`` are sent from the JVM to the Python workers.
    """
    configure_workers(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        record_batches = map(pa.RecordBatch.from_struct_array, batches)
        for result in _compute_batches(record_batches, func, schema, chunk_bytes):
            yield result.to_struct_array()

    # Mark the UDF nondeterministic, or Spark would evaluate it again for a filter on its result.
    udf = F.arrow_udf(process_batches, ddl).asNondeterministic()
    return with_struct_fields(df, udf(F.struct(*input_cols)))
