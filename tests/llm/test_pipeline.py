from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from fareloom.session import materialize_to_parquet, get_shared_dir
from fareloom.sources.folders import HadoopPath
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

LANGUAGES = ["aa", "bb", "cc"]


def write_tables(spark, data_dir, rows, labels) -> str:
    make_docs_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path, piece_library):
    clean_rows = [
        (n, prose(n, 150, LANGUAGES[n % 3]), LANGUAGES[n % 3], "ab"[n > 20])
        for n in range(90)
    ]
    # The low-quality documents and near-duplicates are synthetic.
    low_quality_rows = [
        (n, prose(n).replace(" ", "$$$ "), "aa", "b") for n in range(100, 130)
    ]
    multilingual_row = (
        200,
        " ".join(prose(200, 50, language) for language in LANGUAGES),
        None,
        "b",
    )
    duplicate_rows = [
        (300, clean_rows[0][1], "aa", "b"),
        (301, clean_rows[3][1] + " ther", "aa", "b"),
    ]
    unlabeled_row = (400, prose(400, 150, "cc"), None, "a")
    rows = [
        *clean_rows,
        *low_quality_rows,
        multilingual_row,
        *duplicate_rows,
        unlabeled_row,
    ]
    labels = [
        (row[0], int(row[0] < 100)) for row in clean_rows[:70] + low_quality_rows[:20]
    ]
    data_dir = write_tables(spark, tmp_path, rows, labels)

    docs_df, stage_counts = make_docs_df(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        assert tuple(docs_df.columns) == corpus_pipeline.OUTPUT_COLUMNS
        docs_df = materialize_to_parquet(
            stage(
                spark,
                with_conflicting_columns(docs_df, "score", "copy", "kept"),
                data_dir,
            )
        )
        stage_counts.append(Counter(row.doc_id for row in docs_df.collect()))
    assert set(stage_counts[0]) == {*range(90), 200, 300, 301, 400}
    assert set(stage_counts[0] - stage_counts[1]) == {200}
    assert set(stage_counts[1] - stage_counts[2]) == {300, 301}
    assert {stage_counts[3][n] for n in range(21)} == {2, 3}
    assert {stage_counts[3][n] for n in range(21, 90)} == {0, 1}
    assert stage_counts[4] == stage_counts[3]

    encoded = docs_df.collect()
    text_by_id = {row[0]: row[1] for row in rows}
    assert all(
        piece_library.decode(row.ids) == text_by_id[row.doc_id] for row in encoded
    )
    assert len({tuple(row.ids) for row in encoded}) == len(encoded)
    assert {row.lang for row in encoded if row.doc_id == 400} == {"cc"}


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_keeps_all_rows_when_no_labels_exist(spark, tmp_path, piece_library, rows):
    shared_dir = HadoopPath.at(spark, get_shared_dir(spark))
    existing_names = set(shared_dir.names())
    with pytest.warns(UserWarning, match="No document has a"):
        encoded = corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, rows, [])
        ).collect()
    assert (
        len(
            {name for name in shared_dir.names() if name.startswith("fareloom-")}
            - existing_names
        )
        == 1
    )
    decoded = Counter((row.doc_id, piece_library.decode(row.ids)) for row in encoded)
    assert decoded == Counter((doc_id, text or "") for doc_id, text in rows)


def test_labeled_edge_case_rows_pass_through_all_stages(spark, tmp_path, piece_library):
    clean_rows = [(n, prose(n, 150), "aa", None) for n in range(100, 160)]
    # The low-quality documents are synthetic.
    low_quality_rows = [
        (n, prose(n).replace(" ", "$$$ "), "aa", None) for n in range(200, 230)
    ]
    edge_case_rows = [
        (doc_id, text, "aa" if doc_id else None, None)
        for doc_id, text in make_edge_case_rows()
    ]
    labels = [
        (row[0], int(row not in low_quality_rows))
        for row in clean_rows + low_quality_rows + edge_case_rows
    ] + [(100, None)]
    data_dir = write_tables(
        spark, tmp_path, clean_rows + low_quality_rows + edge_case_rows, labels
    )
    encoded = corpus_pipeline.run(spark, data_dir).collect()
    rows_with_letters = [
        row[:2]
        for row in clean_rows + edge_case_rows
        if any(map(str.isalpha, row[1] or ""))
    ]
    decoded = [(row.doc_id, piece_library.decode(row.ids)) for row in encoded]
    assert Counter(decoded) == Counter(rows_with_letters)


def test_too_few_labels_raise_unless_stage_is_skipped(spark, tmp_path):
    rows = [(n, prose(n), "aa", "a") for n in range(40)]
    data_dir = write_tables(spark, tmp_path, rows, [(n, n % 2) for n in range(1, 6)])
    with pytest.raises(ValueError, match="tell no documents apart"):
        corpus_pipeline.run(spark, data_dir)
    skipped_stages = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    assert corpus_pipeline.run(spark, data_dir, skip=skipped_stages).count() == len(
        rows
    )
    with pytest.raises(ValueError, match="no such stages"):
        corpus_pipeline.run(spark, data_dir, skip=["quality"])


def test_copies_are_numbered_across_batches_without_shuffle(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    docs_df = make_docs_df(spark, [(1, prose(1))] * 5 + [(2, prose(1))] * 2).coalesce(1)
    encoded_df = corpus_pipeline.encode_with_dropout(spark, docs_df, "")
    assert "Exchange" not in get_physical_plan(encoded_df)
    for rows in (encoded_df.collect(), encoded_df.select("copy", "ids").collect()):
        assert [row.copy for row in rows] == [0, 1, 2, 3, 4, 0, 1]
        assert len({tuple(row.ids) for row in rows}) == 7
