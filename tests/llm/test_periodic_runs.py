from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm.arrays import RaggedArray, lengths_to_offsets
from fareloom.llm.periodic_runs import (
    RepetitionConfig,
    find_periodic_runs,
    find_sequence_runs,
)
from fareloom.llm.suffixes import SuffixIndex, WaveletTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    make_edge_case_rows,
    get_physical_plan,
    make_texts_df,
    with_conflicting_columns,
)


def brute_force_runs(
    words: list, config: RepetitionConfig = RepetitionConfig()
) -> list[tuple]:
    """Return ``(start, length, period)`` for each run, found by checking every period."""
    word_ids = {word: i for i, word in enumerate(words)}
    symbols = np.array([word_ids[word] for word in words])
    periods = {}
    for period in range(1, len(words) // config.min_repeats + 1):
        is_match = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        spans = np.flatnonzero(np.diff(is_match)).reshape(-1, 2) + [0, period]
        long_enough = np.diff(spans)[:, 0] >= max(
            config.min_words, config.min_repeats * period
        )
        for start, end in spans[long_enough].tolist():
            periods.setdefault((start, end - start), period)
    return sorted(
        [(*span, period) for span, period in periods.items()], key=lambda r: r[::2]
    )


def reference_collapse_runs(words: list[str], runs: list[tuple]) -> str:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def split(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def make_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate a random sequence of nested repeats that can start and end mid-period."""
    if not depth:
        return rng.choices(range(2), k=rng.randint(1, 3))
    pattern = make_nested_repeats(rng, depth - 1) + make_nested_repeats(
        rng, rng.randrange(depth)
    )
    start = rng.randrange(len(pattern))
    length = int(len(pattern) * rng.uniform(1, 5.5))
    return (pattern * 7)[start : start + min(length, 600)]


def to_ragged(sequences: list[list[int]]) -> RaggedArray:
    lengths = np.array(list(map(len, sequences)), np.int64)
    return RaggedArray(
        np.array(sum(sequences, []), np.int64), lengths_to_offsets(lengths)
    )


def assert_all_runs_found(sequences: list[list[int]], config: RepetitionConfig) -> None:
    actual = list(
        zip(
            *[
                column.tolist()
                for column in find_sequence_runs(to_ragged(sequences), config)
            ]
        )
    )
    assert actual == [
        (sequence_idx, *run)
        for sequence_idx, sequence in enumerate(sequences)
        for run in brute_force_runs(sequence, config)
    ]


def test_range_successor_matches_linear_scan():
    rng = np.random.default_rng(0)
    values = rng.integers(64, size=300).astype(np.int32)
    low, high = np.sort(rng.integers(301, size=(2, 2_000)), axis=0).astype(np.int32)
    bounds = rng.integers(200, size=2_000)
    expected = [
        min(values[a:b][values[a:b] >= bound], default=-1)
        for a, b, bound in zip(low, high, bounds)
    ]
    assert WaveletTree(values).successor(low, high, bounds).tolist() == expected


def test_next_occurrence_does_not_cross_sequence_boundaries():
    index = SuffixIndex(to_ragged([[1, 2, 3, 1, 2], [1, 2, 1, 2]]))
    blocks = index.dyadic_blocks(level=1, min_occurrences=2)
    assert blocks.at.tolist() == [0, 6, 8]
    assert index.next_occurrence(blocks, 1).clip(-1).tolist() == [3, 2, -1]


@pytest.mark.parametrize(
    "rule", [RepetitionConfig(), RepetitionConfig(1, 3), RepetitionConfig(12, 5)]
)
def test_runs_in_nested_repeats_match_brute_force(rule):
    rng = random.Random(1)
    for _ in range(60):
        assert_all_runs_found(
            [make_nested_repeats(rng, rng.randint(0, 4)) for _ in range(9)], rule
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.integers(0, 1), max_size=60), max_size=4))
def test_runs_in_arbitrary_sequences_match_brute_force(sequences):
    assert_all_runs_found(sequences, RepetitionConfig(1, 3))


def test_finds_period_containing_shorter_run_at_every_alignment():
    assert_all_runs_found(
        [[2] * shift + ([0] * 40 + [1]) * 4 for shift in range(64)], RepetitionConfig()
    )


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="three times"):
        RepetitionConfig(min_repeats=2)


def test_runs_and_collapsed_text_match_hand_computed_values(spark):
    texts = [
        "so no\tno no\nno no no  way",
        "no " * 5,
        "a b " * 4 + "a",
        "Ha ha " * 3 + "ha ha",
    ]
    result = collect_by_doc_id(find_periodic_runs(make_texts_df(spark, texts)))
    assert [[tuple(run.values()) for run in result[i]["runs"]] for i in range(4)] == [
        [(1, 6, 1)],
        [],
        [(0, 9, 2)],
        [],
    ]
    assert [result[i]["collapsed"] for i in (0, 2)] == ["so no way", "a b"]
    assert (result[0]["n_words"], result[0]["n_dropped"]) == (8, 5)


def test_long_run_is_not_truncated(spark):
    pattern = " ".join(f"w{number}" for number in range(50_001))
    [row] = collect_by_doc_id(
        find_periodic_runs(make_texts_df(spark, [f"x {f'{pattern} ' * 4}y"]))
    ).values()
    assert row["runs"] == [{"start": 1, "length": 200_004, "period": 50_001}]
    assert row["collapsed"] == f"x {pattern} y"


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    repetitive_rows = [
        (100 + i, f"{text} " * 7) for i, text in enumerate(EDGE_CASE_TEXTS[:-1])
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, make_edge_case_rows() + repetitive_rows),
        "runs",
        "collapsed",
        "n_words",
    )
    result_df = find_periodic_runs(docs_df)
    rows = result_df.toArrow().to_pylist()
    assert len(rows) == docs_df.count() and "Exchange" not in get_physical_plan(
        result_df
    )
    for row in rows:
        words = split(row["text"])
        runs = brute_force_runs(words)
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert (row["collapsed"], row["a.b"]) == (
            reference_collapse_runs(words, runs),
            "clash",
        )
    assert (
        collect_by_doc_id(find_periodic_runs(make_texts_df(spark, [None])))[0][
            "collapsed"
        ]
        == ""
    )
    assert find_periodic_runs(make_docs_df(spark, [])).count() == 0
