"""Backfill streaming jobs from stored tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareloom.sources import Dataset, Inputs
from fareloom.sources.folders import exists
from fareloom.streaming.job import StreamJob

# Together these limits cap the rows per key in a micro-batch, however large the backlog is.
MAX_BATCH_FILES = 512
MAX_FILE_ROWS = 2_000_000
# By default Spark skips files over a week older than the newest, which could drop late arrivals.
_UNLIMITED_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = MAX_BATCH_FILES,
) -> DataFrame:
    """Stream existing and newly added Parquet files from ``path`` with an explicit schema."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.schema(schema).parquet(path)


def backfill(
    job: StreamJob, inputs: Inputs, num_batches: int, in_place: bool = False
) -> DataFrame:
    """Run ``job`` once over its unprocessed input rows and return its result.

    A stored table may consist of one or many files and may be rewritten as it grows, so new rows
    are detected by ID rather than by file. Rows whose ID is not in the job's staging directory
    (``inbox``) are copied there, and Spark's file source reads them in about ``num_batches``
    micro-batches. Append-only directories can instead be read ``in_place``, without a copy. A job
    cannot switch modes between runs.
    """
    spark = inputs.spark
    has_checkpoint, has_inbox = (
        exists(spark, job.work_path(name)) for name in ("checkpoint", "inbox")
    )
    if has_checkpoint and has_inbox == in_place:
        raise ValueError(
            f"{job.name} was started with in_place={not in_place} on this folder"
        )
    streams = [
        (
            read_file_stream(spark, inputs.path(name), schema)
            if in_place
            else _stage_input_stream(job, inputs, name, num_batches)
        )
        for name, schema in job.reads.items()
    ]
    job.start(*streams).awaitTermination()
    return job.result()


def _stage_input_stream(
    job: StreamJob, inputs: Inputs, table_name: str, num_batches: int
) -> DataFrame:
    spark = inputs.spark
    schema = job.reads[table_name]
    inbox = Dataset(spark, job.work_path(f"inbox/{table_name}"), schema)
    id_col = schema.names[0]
    staged_ids_df = inbox.read().select(id_col)
    new_rows_df = inputs.read(table_name, schema).join(
        staged_ids_df.distinct(), id_col, "left_anti"
    )
    num_new_rows = new_rows_df.count()
    if not num_new_rows and inbox.exists():
        return read_file_stream(spark, inbox.path, schema)
    inbox.append(
        new_rows_df,
        maxRecordsPerFile=min(math.ceil(num_new_rows / num_batches), MAX_FILE_ROWS),
    )
    num_new_files = len(inbox.read().inputFiles()) - len(staged_ids_df.inputFiles())
    return read_file_stream(
        spark,
        inbox.path,
        schema,
        min(max(num_new_files // num_batches, 1), MAX_BATCH_FILES),
    )
