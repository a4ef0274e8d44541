"""Tests that labels from the 25% held-out split do not leak into model training."""

from __future__ import annotations

import zlib

import pytest

from fareloom.llm import queries
from tests.llm.corpus import collect_by_doc_id, make_docs_df, prose


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize("job", [queries.language_predictions, queries.quality_scores])
def test_held_out_labels_do_not_affect_predictions(spark, tmp_path, job):
    doc_ids = range(-40, 80)
    languages = ["aa", "bb"]
    results = []
    for flip_labels in (False, True):
        label_by_id = {n: (n + (flip_labels and is_held_out(n))) % 2 for n in doc_ids}
        rows = [
            (n, prose(n, 12, languages[n % 2]), languages[label_by_id[n]])
            for n in doc_ids
        ]
        labels = spark.createDataFrame(
            list(label_by_id.items()), "doc_id long, quality int"
        )
        make_docs_df(spark, rows).write.parquet(
            f"{tmp_path}/{flip_labels}/documents.parquet"
        )
        labels.write.parquet(f"{tmp_path}/{flip_labels}/labels.parquet")
        results.append(collect_by_doc_id(job(spark, f"{tmp_path}/{flip_labels}")))
    assert results[0] == results[1]
    assert [results[0][n]["held_out"] for n in doc_ids] == list(
        map(is_held_out, doc_ids)
    )
