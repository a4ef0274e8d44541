from __future__ import annotations

from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from fareloom.llm import crf, language, queries
from fareloom.llm.arrays import RaggedArray, lengths_to_offsets
from fareloom.llm.language import (
    LanguageTrainingConfig,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    make_docs_df,
    make_edge_case_rows,
    prose,
    make_texts_df,
    with_conflicting_columns,
)

LABELLED_DOCS = [
    (n, prose(n, 90, lang), lang) for n, lang in enumerate([*SYLLABLES] * 40)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(900, None, "xx"), (901, "1 2 3", "xx"), (902, "unlabelled", None)]
    docs = with_conflicting_columns(
        make_docs_df(spark, LABELLED_DOCS + invalid_rows), "draw", "turn", "words"
    )
    return train_language_model(docs)


@pytest.mark.parametrize("lane_steps", [2, 256])
def test_forward_backward_matches_brute_force(monkeypatch, lane_steps):
    monkeypatch.setattr(crf, "_LANE_STEPS", lane_steps)
    rng = np.random.default_rng(0)
    crf_model = crf.LinearChainCRF(rng.normal(size=(5, 3)), 2 * rng.normal(size=(3, 3)))
    sequences = RaggedArray(
        rng.integers(5, size=12), lengths_to_offsets(np.array([7, 0, 1, 4]))
    )
    batch = crf.SequenceBatch(RaggedArray(np.arange(5), np.arange(6)), sequences)
    marginals = crf_model.marginals(batch)
    transitions = crf_model.expected_transitions(batch)

    expected_marginals = np.zeros((12, 3))
    expected_transitions = np.zeros((3, 3))
    for start, sequence in zip(sequences.offsets, sequences.rows()):
        paths = list(product(range(3), repeat=len(sequence)))
        scores = [
            sum(crf_model.weights[step] for step in zip(sequence, path))
            + sum(crf_model.transitions[step] for step in pairwise(path))
            for path in paths
        ]
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            for step in enumerate(path, start):
                expected_marginals[step] += probability
            for step in pairwise(path):
                expected_transitions[step] += probability
    np.testing.assert_allclose(marginals, expected_marginals)
    np.testing.assert_allclose(transitions, expected_transitions)


def test_learned_transitions_favour_same_language(model):
    assert model.languages == sorted(SYLLABLES)
    assert model.chain.transitions.argmax(axis=1).tolist() == [0, 1, 2, 3]


def test_code_switched_text_is_labelled_in_spans(spark, model):
    mixed = " ".join(
        [prose(500, 10, "bb"), "42 ---", prose(501, 30, "cc"), prose(502, 10, "aa")]
    )
    late_majority = prose(503, 3000, "aa") + " " + prose(504, 4000, "dd")
    result = collect_by_doc_id(
        identify_languages(make_texts_df(spark, [mixed, late_majority]), model)
    )
    spans = [tuple(span.values()) for span in result[0]["spans"]]
    assert spans == [("bb", 0, 9), ("cc", 12, 41), ("aa", 42, 51)]
    assert (result[0]["lang_pred"], result[0]["score"]) == (
        "cc",
        pytest.approx(0.6, abs=0.02),
    )
    assert result[1]["lang_pred"] == "dd"


def test_predictions_match_brute_force(spark, model):
    texts = ["st", "on ue", "ch st ll er", "ver ge ou ко ja", "ther 12 lich"]
    result = collect_by_doc_id(identify_languages(make_texts_df(spark, texts), model))
    for doc_id, text in enumerate(texts):
        word_letters = [
            language._extract_word_letters(pa.array([w]))[0]
            for w in text.split()
            if w.isalpha()
        ]
        word_features = [
            language._extract_features(letters, model.lexicons).values
            for letters in word_letters
        ]
        emissions, votes = [
            model.chain.weights[features].sum(axis=0) for features in word_features
        ], np.zeros(4)
        for path in product(range(4), repeat=len(emissions)):
            path_score = sum(
                float(emission[label]) for emission, label in zip(emissions, path)
            )
            path_score += sum(model.chain.transitions[step] for step in pairwise(path))
            votes += np.exp(path_score) * np.bincount(path, minlength=4)
        assert result[doc_id]["lang_pred"] == model.languages[votes.argmax()]
        assert result[doc_id]["score"] == pytest.approx(
            votes.max() / votes.sum(), abs=1e-4
        )


def test_ties_resolve_to_first_language(spark, model):
    uniform_crf = crf.LinearChainCRF(
        0 * model.chain.weights, 0 * model.chain.transitions
    )
    row = identify_languages(
        make_texts_df(spark, ["ко ст"]), replace(model, chain=uniform_crf)
    ).first()
    assert (row.lang_pred, row.score) == ("aa", 0.25)


def test_unspaced_script_is_weighted_by_length(spark):
    def make_cjk_text(seed: int, length: int) -> str:
        return "".join(
            map(chr, np.random.default_rng(seed).integers(0x4E00, 0x4F00, length))
        )

    cjk_docs = [(1_000 + n, make_cjk_text(n, 300), "zh") for n in range(40)]
    model = train_language_model(make_docs_df(spark, LABELLED_DOCS + cjk_docs))
    texts = [
        f"{make_cjk_text(99, 2_000)} {prose(1, 4)}",
        f"{prose(1, 60)} {make_cjk_text(99, 20)}",
    ]
    result = collect_by_doc_id(identify_languages(make_texts_df(spark, texts), model))
    assert (result[0]["lang_pred"], result[1]["lang_pred"]) == ("zh", "aa")
    assert result[0]["score"] == pytest.approx(1_000 / 1_004, abs=0.02)
    assert [tuple(span.values()) for span in result[1]["spans"]] == [
        ("aa", 0, 59),
        ("zh", 60, 60),
    ]


def test_sample_size_limit_drops_rows_without_truncating_texts(spark):
    rows = [(n, f"{prose(n, 500)} {'long' * 100}", "ab"[n % 2]) for n in range(20)]
    config = LanguageTrainingConfig(max_bytes=14_000)
    sample = language._sample_training_documents(make_docs_df(spark, rows), config)
    texts = [row.text for row in sample.collect()]
    assert sorted(row.lang for row in sample.collect()) == ["a", "a", "b", "b"]
    assert set(texts) < {text for _, text, _ in rows}
    segments = [
        row.text for row in language._build_shuffled_segments(sample, config).collect()
    ]
    assert sorted(" ".join(segments).split()) == sorted(" ".join(texts).split())


def test_trains_on_numeric_text_with_single_letter(spark):
    assert train_language_model(
        make_docs_df(spark, [(1, "1 " * 5_000 + "x", "aa")])
    ).languages == ["aa"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        make_docs_df(spark, make_edge_case_rows()), "lang_pred", "score", "spans"
    )
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in (
        rows + identify_languages(make_texts_df(spark, [None, "1"]), model).collect()
    ):
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0.25 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])


def test_training_is_invariant_to_partitioning_and_duplicate_rows(spark):
    config = LanguageTrainingConfig(documents_per_language=10)
    baseline_model = train_language_model(make_docs_df(spark, LABELLED_DOCS), config)
    model_with_duplicates = train_language_model(
        make_docs_df(spark, LABELLED_DOCS * 2).repartition(3), config
    )
    np.testing.assert_array_equal(
        baseline_model.chain.weights, model_with_duplicates.chain.weights
    )


def test_handles_empty_input(spark, model):
    assert identify_languages(make_docs_df(spark, []), model).collect() == []
    empty_model = train_language_model(make_docs_df(spark, []))
    assert (
        identify_languages(make_texts_df(spark, ["words"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions = queries.language_predictions(spark, sample_dir).where("held_out")
    rows = predictions.join(
        queries.read_documents(spark, sample_dir), "doc_id"
    ).collect()
    assert (
        len(rows) > 100 and np.mean([row.lang_pred == row.lang for row in rows]) >= 0.99
    )
