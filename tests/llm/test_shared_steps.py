from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fareloom.llm import tasks
from fareloom.llm.__main__ import main
from fareloom.llm.frames import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    stratified_sample,
)
from fareloom.llm.token_counts import count_tokens
from fareloom.llm.token_files import read_token_files
from tests.llm.corpus import get_physical_plan, make_texts_df


def test_stratified_sample_keeps_lowest_ranked_rows_per_stratum(spark):
    keys_df = spark.range(5_000).toDF("doc_id")
    stratum = F.col("doc_id") < 3
    expected = (
        stratified_sample(keys_df, 5_000, 1, stratum).where("rank <= 10").collect()
    )
    assert len(expected) == 13
    assert sorted(stratified_sample(keys_df, 10, 1, stratum).collect()) == sorted(
        expected
    )


def test_broadcasts_only_within_size_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for n_bytes, should_broadcast in [
        (MAX_BROADCAST_BYTES, True),
        (MAX_BROADCAST_BYTES + 1, False),
    ]:
        joined_df = spark.range(9).join(
            broadcast_if_small(spark.range(3), n_bytes), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == should_broadcast


def test_iter_chunks_limits_size_and_isolates_oversized_text():
    batch = pa.record_batch(
        {"text": ["a", "b" * 5_000, "", "", "", ""], "row": np.arange(6)}
    )
    rows = [
        chunk["row"].to_pylist()
        for chunk in tasks.iter_chunks(batch, chunk_bytes=1_000)
    ]
    assert rows == [[0], [1], [2, 3, 4], [5]]


def test_invalid_utf8_decodes_to_replacement_character(
    spark, piece_model, piece_library
):
    # The invalid byte is synthetic test data.
    docs_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    result = count_tokens(docs_df, piece_model).select("n_tokens").first()
    assert result.n_tokens == len(piece_library.encode("a�b"))


def test_jobs_run_from_cli(spark, tmp_path, outputs):
    make_texts_df(spark, ["one text", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for job in ("document_fingerprints", "token_file_index"):
        main([job, "--input", str(tmp_path), "--output", outputs.folder])
        assert outputs.read(job).count() == 2
    assert read_token_files(spark, outputs.path("token_files")).count() == 2
