"""Find and collapse runs of periodically repeated words.

A run is a maximal span of words that repeats with some smallest period. If it has at least three
repetitions, it contains a dyadic block of the largest size not exceeding the period, and the same
block occurs again one period later. Each dyadic block is therefore looked up in the window that
follows it, and only the distances to those occurrences are tested as periods. This finds all runs
of every period, using exact word comparisons and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fareloom.llm.arrays import RaggedArray, split_words
from fareloom.llm.suffixes import SuffixIndex
from fareloom.llm.tasks import (
    SMALL_CHUNK_BYTES,
    ColumnArrays,
    sanitize_text,
    with_computed_columns,
)

_OUTPUT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string, "
    "n_words long, n_dropped long"
)


@dataclass(frozen=True)
class RepetitionConfig:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` repetitions."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("A run must hold its period at least three times")


class PeriodicRuns(NamedTuple):
    """Runs sorted by sequence index (``owner``), ``start`` within the sequence, and ``period``."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def find_periodic_runs(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Add ``runs``, ``collapsed``, ``n_words`` and ``n_dropped`` columns for each document.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Runs may overlap or be
    nested, and are sorted by ``start``, then ``period``. The collapsed text omits every word that
    falls after the first period of any run, and joins the rest with single spaces. Null or empty
    text has no runs and collapses to an empty string. The result depends only on the text, which is
    not truncated, and duplicate rows are preserved. Existing columns with the output names are
    overwritten and all others are preserved. Empty input produces empty output.
    """

    def process_chunk(chunk: pa.RecordBatch) -> ColumnArrays:
        vocabulary, word_ids = split_words(chunk["text"])
        runs = find_sequence_runs(word_ids, config)
        retained_ids = word_ids.where(~_mark_repeated_words(word_ids, runs))
        run_structs = pa.StructArray.from_arrays(runs[1:], PeriodicRuns._fields[1:])
        offsets = np.searchsorted(runs.owner, np.arange(len(chunk) + 1))
        retained_words = retained_ids.having(
            vocabulary.take(retained_ids.values)
        ).as_lists()
        return {
            "runs": pa.LargeListArray.from_arrays(offsets, run_structs),
            "collapsed": pc.binary_join(
                retained_words, pa.scalar(" ", vocabulary.type)
            ),
            "n_words": word_ids.lengths,
            "n_dropped": word_ids.lengths - retained_ids.lengths,
        }

    return with_computed_columns(
        docs,
        process_chunk,
        _OUTPUT_SCHEMA,
        sanitize_text(),
        chunk_bytes=SMALL_CHUNK_BYTES,
    )


def find_sequence_runs(
    sequences: RaggedArray, config: RepetitionConfig = RepetitionConfig()
) -> PeriodicRuns:
    """Find the periodic runs in sequences of non-negative integers."""
    index = SuffixIndex(sequences)
    runs_by_level = [np.zeros((3, 0), np.int64)]
    for level in index.levels:
        positions, period = _find_candidate_periods(index, level, config)
        if len(positions):
            start, end = _extend_run(index, positions, period)
            min_length = np.maximum(config.min_words, config.min_repeats * period)
            runs_by_level.append(
                np.stack([start, period, end])[:, end - start >= min_length]
            )
    start, period, end = np.concatenate(runs_by_level, axis=1)
    # Deduplicate: a span is found from several blocks, possibly with multiples of its period too.
    order = np.lexsort([period, start])
    _, first_indices = np.unique(
        (start * len(index.owners) + end)[order], return_index=True
    )
    start, period, end = (
        column[order[np.sort(first_indices)]] for column in (start, period, end)
    )
    sequence_ids = index.owners[start]
    return PeriodicRuns(
        sequence_ids, start - index.starts[sequence_ids], end - start, period
    )


def _find_candidate_periods(
    index: SuffixIndex, level: int, config: RepetitionConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return dyadic block positions and their candidate periods of one to two block sizes.

    A block's occurrences in such a short window form an arithmetic progression. A single occurrence
    gives the candidate period directly. With several, the block and its occurrences lie in two
    spans that repeat at the progression's step, and only a period that aligns the starts or the
    ends of both spans is possible.
    """
    block_size = 1 << level
    min_repeats = config.min_repeats
    min_occurrences = min_repeats - 1 if level else max(config.min_words, min_repeats)
    blocks = index.dyadic_blocks(level, min_occurrences)
    if not len(blocks.at):
        return blocks.at, blocks.at

    def in_window(distance: np.ndarray) -> np.ndarray:
        return (distance >= block_size) & (distance < 2 * block_size)

    first_offset = index.next_occurrence(blocks, block_size)
    blocks = blocks.where(in_window(first_offset))
    first_offset = first_offset[in_window(first_offset)]
    if not len(first_offset):
        return blocks.at, first_offset
    second_offset = index.next_occurrence(blocks, first_offset + 1)
    has_multiple = in_window(second_offset)
    multi_positions = blocks.at[has_multiple]
    step = (second_offset - first_offset)[has_multiple]
    boundary_offsets = np.subtract(
        _extend_run(index, multi_positions + first_offset[has_multiple], step),
        _extend_run(index, multi_positions, step),
    )
    positions = np.concatenate(
        [blocks.at[~has_multiple], multi_positions, multi_positions]
    )
    periods = np.concatenate([first_offset[~has_multiple], *boundary_offsets])
    return positions[in_window(periods)], periods[in_window(periods)]


def _extend_run(
    index: SuffixIndex, positions: np.ndarray, period: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start and end of the maximal span repeating ``period`` symbols at each position."""
    next_positions = np.minimum(positions + period, len(index.owners) - 1)
    return positions - index.agreeing_before(
        positions, next_positions
    ), next_positions + index.agreeing_after(positions, next_positions)


def _mark_repeated_words(word_ids: RaggedArray, runs: PeriodicRuns) -> np.ndarray:
    """Return a mask of the words that fall after the first period of any run."""
    start = word_ids.offsets[runs.owner] + runs.start
    n_bins = len(word_ids.values) + 1
    start_counts = np.bincount(start + runs.period, minlength=n_bins)
    end_counts = np.bincount(start + runs.length, minlength=n_bins)
    return np.cumsum(start_counts - end_counts)[:-1] > 0
