"""Internal pattern matching: find where a block of a sequence recurs within a window of it.

All sequences in a chunk share one index, and every query is vectorized over many positions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fareloom.llm.arrays import RaggedArray


class WaveletTree:
    """Wavelet tree over non-negative integers, with one bit and one flat array per level."""

    def __init__(self, values: np.ndarray) -> None:
        self._bits = int(values.max(initial=0) + 1).bit_length()
        # Per-level prefix counts of the values that have a 0 in that level's bit.
        self._zeros_before = np.zeros((self._bits, len(values) + 1), np.int32)
        for bit, zeros_before in self._levels():
            is_zero = (values & (1 << bit)) == 0
            np.cumsum(is_zero, out=zeros_before[1:])
            values = np.concatenate(
                [values.compress(is_zero), values.compress(~is_zero)]
            )

    def _levels(self):
        return zip(range(self._bits - 1, -1, -1), self._zeros_before)

    def count_below(
        self, low: np.ndarray, high: np.ndarray, bound: np.ndarray
    ) -> np.ndarray:
        """Count the elements of ``values[low:high]`` that are less than ``bound``."""
        bound = np.minimum(bound, (1 << self._bits) - 1)
        count = np.zeros_like(low)
        for bit, zeros_before in self._levels():
            go_right = ((bound >> bit) & 1).astype(low.dtype)
            zero_ranks = zeros_before.take(low), zeros_before.take(high)
            count += go_right * (zero_ranks[1] - zero_ranks[0])
            low, high = _child_range(low, high, zero_ranks, zeros_before[-1], go_right)
        return count

    def smallest(
        self, low: np.ndarray, high: np.ndarray, rank: np.ndarray
    ) -> np.ndarray:
        """Return ``sorted(values[low:high])[rank]``. ``rank`` must be in range."""
        result = np.zeros_like(low)
        for bit, zeros_before in self._levels():
            zero_ranks = zeros_before.take(low), zeros_before.take(high)
            go_right = (rank >= zero_ranks[1] - zero_ranks[0]).astype(low.dtype)
            result |= go_right << bit
            rank = rank - go_right * (zero_ranks[1] - zero_ranks[0])
            low, high = _child_range(low, high, zero_ranks, zeros_before[-1], go_right)
        return result

    def successor(
        self, low: np.ndarray, high: np.ndarray, bound: np.ndarray
    ) -> np.ndarray:
        """Return the smallest of ``values[low:high]`` that is at least ``bound``, or -1 if none."""
        rank = self.count_below(low, high, bound)
        result = np.full_like(low, -1)
        valid_idx = np.flatnonzero(rank < high - low)
        result[valid_idx] = self.smallest(
            low[valid_idx], high[valid_idx], rank[valid_idx]
        )
        return result


def _child_range(low, high, zero_ranks, total_zeros, go_right) -> list[np.ndarray]:
    return [
        left + go_right * (total_zeros + end - 2 * left)
        for end, left in zip((low, high), zero_ranks)
    ]


class SuffixBlocks(NamedTuple):
    """Blocks starting at positions ``at``, each with the range of suffixes it is a prefix of."""

    at: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, mask: np.ndarray) -> SuffixBlocks:
        """Return the blocks selected by ``mask``."""
        return SuffixBlocks(*[column[mask] for column in self])


class SuffixIndex:
    """Suffix arrays of several sequences, built by prefix doubling and sharing one wavelet tree.

    Positions index the concatenated sequences. Each sequence ends with a unique sentinel, so
    matches never cross a sequence boundary. ``owners`` maps each position to its sequence, and
    ``starts`` holds the first position of each sequence.
    """

    def __init__(self, sequences: RaggedArray) -> None:
        self.starts = sequences.offsets + np.arange(len(sequences.offsets))
        symbols = np.insert(
            sequences.values.astype(np.int64) + 1, sequences.offsets[1:], 0
        )
        self.owners = RaggedArray(symbols, self.starts).owners()
        # For level k and each position, the rank of the first suffix with the same 2 ** k prefix.
        self._names: list[np.ndarray] = []
        suffix_array = self._sort(self.owners * (symbols.max(initial=0) + 1) + symbols)
        self._tree = WaveletTree(
            (suffix_array - self.starts[self.owners]).astype(np.int32)
        )

    def _sort(self, keys: np.ndarray) -> np.ndarray:
        """Sort the suffixes, doubling the prefix length each round and re-sorting only ties."""
        size = len(keys)
        suffix_array = np.arange(size)
        tied = np.arange(size)
        ranks = np.zeros(size, np.int32)
        while len(tied):
            order = np.argsort(keys)
            positions = suffix_array[tied[order]]
            keys = keys[order]
            is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            suffix_array[tied], ranks = positions, ranks.copy()
            ranks[positions] = np.maximum.accumulate(tied * is_boundary[:-1])
            step = 1 << len(self._names)
            self._names.append(ranks)
            still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
            tied = tied[still_tied]
            positions = positions[still_tied]
            keys = ranks[positions].astype(np.int64) * size + ranks[positions + step]
        return suffix_array

    @property
    def levels(self) -> range:
        """The levels ``k`` at which some block of ``2 ** k`` symbols repeats in its sequence."""
        return range(len(self._names) - 1)

    def dyadic_blocks(self, level: int, min_occurrences: int) -> SuffixBlocks:
        """Return aligned blocks of ``2 ** level`` symbols with at least ``min_occurrences``."""
        ranks = self._names[level]
        low = ranks[:: 1 << level]
        occurrences = np.bincount(ranks)[low].astype(np.int32)
        frequent = np.flatnonzero(occurrences >= min_occurrences)
        return SuffixBlocks(
            frequent << level, low[frequent], low[frequent] + occurrences[frequent]
        )

    def next_occurrence(
        self, blocks: SuffixBlocks, min_distance: np.ndarray | int
    ) -> np.ndarray:
        """Return the distance to each block's next occurrence at least ``min_distance`` ahead.

        The result is negative if there is no such occurrence.
        """
        local_pos = blocks.at - self.starts[self.owners[blocks.at]]
        return (
            self._tree.successor(blocks.low, blocks.high, local_pos + min_distance)
            - local_pos
        )

    def agreeing_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix starting at two distinct positions."""
        length = np.zeros(len(left), np.int64)
        for level in reversed(self.levels):
            ranks = self._names[level]
            length += (ranks[left + length] == ranks[right + length]) << level
        return length

    def agreeing_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common suffix ending just before two positions.

        ``left`` must precede ``right``.
        """
        length = np.zeros(len(left), np.int64)
        for level in reversed(self.levels):
            ranks = self._names[level]
            lookback = length + (1 << level)
            is_match = ranks.take(left - lookback, mode="clip") == ranks.take(
                right - lookback, mode="clip"
            )
            length += (is_match & (lookback <= left)) << level
        return length
