"""Helpers for running a streaming job one micro-batch at a time, restarting it for each."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fareloom.streaming.backfill import read_file_stream
from tests.rows import write_parquet_file


def process_batches(job, *batches: list[dict]):
    """Write one file to each input of ``job``, process all available data and return the result."""
    streams = []
    for (name, schema), rows in zip(job.reads.items(), batches, strict=True):
        input_dir = Path(job.work_path(name))
        write_parquet_file(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", rows, schema
        )
        streams.append(read_file_stream(job.outputs.spark, str(input_dir), schema))
    job.start(*streams).awaitTermination()
    return job.result()


def crash_before_commit(job, rows: list[dict]) -> None:
    """Store a micro-batch, then fail before Spark commits it, so that it is replayed on restart."""
    original_store = job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "store", store_and_crash)
        process_batches(job, rows)
