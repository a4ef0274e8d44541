from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from fareloom.llm import quality_classifier, queries
from fareloom.llm.boosting import BoostingConfig, fit_trees
from fareloom.llm.quality_classifier import (
    STATISTICS,
    compute_document_statistics,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    make_edge_case_rows,
    prose,
    make_texts_df,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_trees_learn_interaction_and_predictions_match_naive_traversal():
    rows = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    labels = (rows[:, 0] > 0.2) ^ (rows[:, 1] > -0.3)
    model = fit_trees(
        rows[:2000], labels[:2000].astype(float), BoostingConfig(n_trees=30, depth=3)
    )
    probabilities = model.predict(rows[2000:])
    assert ((probabilities > 0.5) == labels[2000:]).mean() > 0.97

    for row, probability in zip(rows[2000:2020], probabilities):
        margin = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 1
            while node < len(leaves):
                node = 2 * node + int(row[features[node]] > thresholds[node])
            margin += leaves[node - len(leaves)]
        assert probability == pytest.approx(1 / (1 + math.exp(-margin)))


@pytest.mark.parametrize("seed", range(5))
def test_histogram_split_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    rows = rng.integers(12, size=(300, 5)).astype(float)
    labels = (rng.random(300) < 0.3 + rows[:, seed] / 30).astype(float)
    model = fit_trees(rows, labels, BoostingConfig(n_trees=1, depth=1))
    prior = 1 / (1 + math.exp(-model.bias))

    def compute_gain(split: tuple[int, float]) -> float:
        left_mask = rows[:, split[0]] <= split[1]
        child_labels = labels[left_mask], labels[~left_mask]
        return sum(
            (y - prior).sum() ** 2 / (len(y) * prior * (1 - prior) + 1)
            for y in child_labels
        )

    splits = [(feature, value + 0.5) for feature in range(5) for value in range(11)]
    assert (model.features[0, 1], model.thresholds[0, 1]) == max(
        splits, key=compute_gain
    )


def test_statistics_match_hand_computed_values():
    empty_stats, stats = compute_document_statistics(
        pa.array(["", "To be é.\nTo be é.\n#1"])
    )
    assert not empty_stats.any()
    expected = {
        "capital_share": 2 / 22,
        "non_ascii_share": 4 / 22,
        "symbol_share": 1 / 22,
        "log_words": math.log(8),
        "mean_word_length": 2,
        "top_word_share": 1 / 7,
        "repeated_word_share": 3 / 7,
        "repeated_pair_share": 2 / 6,
        "repeated_triple_share": 1 / 5,
        "repeated_line_share": 1 / 3,
        "full_stop_line_share": 2 / 3,
    }
    assert {name: stats[STATISTICS.index(name)] for name in expected} == pytest.approx(
        expected
    )


def test_statistics_are_independent_of_batching():
    texts = pa.array(EDGE_CASE_TEXTS[1:])
    unbatched_stats = [
        compute_document_statistics(texts[i : i + 1])[0] for i in range(len(texts))
    ]
    np.testing.assert_array_equal(compute_document_statistics(texts), unbatched_stats)


def test_low_quality_docs_score_low_and_edge_case_rows_are_scored(spark):
    # The low-quality documents are synthetic.
    texts = [
        prose(n).replace(" ", "### ") if n % 3 == 0 else prose(n) for n in range(150)
    ]
    labels = [
        *[(n, int(n % 3 > 0)) for n in range(100)],
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, texts), "label", "quality", "score"
    )
    model = train_quality_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    scores = collect_by_doc_id(score_quality(docs_df, model))
    assert all((scores[n]["score"] >= 0.7) == (n % 3 > 0) for n in range(100, 150))

    edge_case_rows = score_quality(
        make_docs_df(spark, make_edge_case_rows()), model
    ).collect()
    assert len(edge_case_rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in edge_case_rows
    )
    assert len({row.score for row in edge_case_rows if not row.text}) == 1


def test_training_set_is_capped_at_max_examples(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "fit_trees", lambda rows, *_: len(rows))
    docs_df = make_docs_df(spark, [(n % 50, "text") for n in range(100)])
    labels_df = spark.createDataFrame([(n, 1) for n in range(500)], LABELS_SCHEMA)
    assert train_quality_model(docs_df, labels_df, max_examples=20) == 20


def test_handles_empty_tables(spark):
    empty_model = train_quality_model(
        make_docs_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        score_quality(make_texts_df(spark, ["text"]), empty_model).first().score == 0.5
    )
    assert score_quality(make_docs_df(spark, []), empty_model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = queries.quality_scores(spark, sample_dir).where("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    assert (
        len(rows) > 50
        and np.mean([row.predicted == row.quality for row in rows]) >= 0.98
    )
