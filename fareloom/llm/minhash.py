"""Executor-side near-duplicate detection: shingling, MinHash, LSH Forest scans and verification."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from fareloom.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    lengths_to_offsets,
    splitmix64,
    slice_by_size,
    split_words,
)

_SHINGLES_PER_CHUNK = 1 << 16
_COLUMNS_PER_CHUNK = 1 << 11


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity threshold and LSH Forest parameters for near-duplicate detection."""

    #: Minimum Jaccard similarity of near duplicates, in percent.
    min_percent: int = 80
    shingle_words: int = 5
    trees: int = 32
    #: Number of labels in a document's path in each tree. Each label is one byte of a MinHash.
    depth: int = 12
    #: Maximum number of documents in a region before it is split on the next label.
    region_size: int = 4
    #: Maximum false negative rate for pairs at the threshold. It is lower for more similar pairs.
    max_miss_chance: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or not 0 < self.trees <= 256
            or self.least_depth < 1
        ):
            raise ValueError(
                "Needs a similarity of 1 to 100 and enough trees for it, 256 at most"
            )

    @property
    def least_depth(self) -> int:
        """The longest prefix near duplicates share in some tree, subject to ``max_miss_chance``."""
        if self.min_percent == 100:
            return self.depth
        per_tree_recall = 1 - self.max_miss_chance ** (1 / self.trees)
        return min(
            self.depth, math.floor(math.log(per_tree_recall, self.min_percent / 100))
        )

    def links(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of sets meets the Jaccard similarity threshold."""
        return 100 * intersection_sizes >= self.min_percent * (
            size_sums - intersection_sizes
        )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return each text's distinct word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
    """
    vocab, word_ids = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocab.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
        word_ids.values
    ]
    lengths = word_ids.lengths
    padding = np.where(lengths > 0, np.maximum(shingle_words - lengths, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(word_ids.offsets[1:], padding), 0)
    shingle_hashes = np.zeros(len(word_hashes), np.uint64)
    for shift in range(shingle_words):
        shingle_hashes = shingle_hashes * GOLDEN_GAMMA + np.roll(word_hashes, -shift)

    starts = lengths_to_offsets(lengths + padding)
    sizes = np.maximum(lengths + padding - shingle_words + 1, 0)
    rows = [
        np.sort(shingle_hashes[start : start + size])
        for start, size in zip(starts, sizes)
    ]
    sorted_shingles = RaggedArray(
        np.concatenate([shingle_hashes[:0], *rows]), lengths_to_offsets(sizes)
    )
    is_first_occurrence = sorted_shingles.values != np.roll(sorted_shingles.values, 1)
    is_first_occurrence[sorted_shingles.offsets[:-1][sizes > 0]] = True
    return sorted_shingles.where(is_first_occurrence)


def compute_set_digests(sets: RaggedArray) -> list[bytes]:
    """Return a 128-bit digest of each set. Equal sets have equal digests."""
    return list(map(xxhash.xxh3_128_digest, sets.rows()))


def compute_tree_paths(sets: RaggedArray, config: LSHForestConfig) -> np.ndarray:
    """Return each set's path in each tree: the tree index followed by the MinHash labels."""
    n_sets = len(sets.lengths)
    n_hashes = config.trees * config.depth
    seeds = np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA + np.uint64(
        config.seed
    )
    multipliers = splitmix64(seeds).astype(np.uint32) | 1
    shingles = splitmix64(sets.values).astype(np.uint32)
    minhashes = np.zeros((n_hashes, n_sets), np.uint32)
    nonempty_rows = np.flatnonzero(sets.lengths)
    for chunk in slice_by_size(sets.lengths[nonempty_rows], _SHINGLES_PER_CHUNK):
        rows = nonempty_rows[chunk]
        starts = sets.offsets[rows]
        chunk_shingles, starts = (
            shingles[starts[0] : sets.offsets[rows[-1] + 1]],
            starts - starts[0],
        )
        minhashes[:, rows] = [
            np.minimum.reduceat(chunk_shingles * factor, starts)
            for factor in multipliers
        ]
    labels = splitmix64(minhashes.T.astype(np.uint64)).astype(np.uint8)
    labels_by_tree = labels.reshape(n_sets, config.trees, config.depth)
    return np.insert(labels_by_tree, 0, np.arange(config.trees), axis=2)


def scan_trees(
    doc_ids: np.ndarray, paths: np.ndarray, config: LSHForestConfig
) -> dict[str, object]:
    """Find near-duplicate candidates in sorted paths covering a contiguous range of tree leaves.

    A document's region is the subtree under its shortest prefix that has at least ``least_depth``
    labels and at most ``region_size`` documents; ``depth`` is the length of that prefix.
    ``partners`` lists the other documents in the region and the neighbours with the longest common
    prefix. ``crowd`` is the bucket key of the document's subtree at ``least_depth``, or null if the
    region is known to cover that entire subtree. Documents with no ``partners`` and a null
    ``crowd`` are omitted.
    """
    n = len(paths)
    radius = config.region_size
    min_depth = config.least_depth
    # Longest common prefix (LCP) of each path and the next, in labels; -1 at tree boundaries.
    adjacent_lcp = (
        np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1
    )
    lcp_windows = sliding_window_view(
        np.pad(adjacent_lcp, radius, constant_values=-1), radius
    )
    max_oversized_depth = sliding_window_view(lcp_windows.min(axis=1), radius + 1).max(
        axis=1
    )
    depth = np.maximum(max_oversized_depth + 1, min_depth)

    backward_lcp = np.minimum.accumulate(lcp_windows[:n, ::-1], axis=1)
    forward_lcp = np.minimum.accumulate(lcp_windows[radius:], axis=1)
    neighbour_lcp = np.hstack([backward_lcp, forward_lcp])
    required_lcp = np.clip(neighbour_lcp.max(axis=1), min_depth, depth)
    is_candidate = neighbour_lcp >= required_lcp[:, None]

    subtree_ids = lengths_to_offsets(adjacent_lcp < min_depth)
    needs_bucket = (
        (depth > min_depth) | (subtree_ids == 0) | (subtree_ids == subtree_ids[-1])
    )
    output_rows = np.flatnonzero(needs_bucket | is_candidate.any(axis=1))
    rows, columns = np.nonzero(is_candidate[output_rows])
    neighbour_offsets = np.concatenate(
        [-np.arange(1, radius + 1), np.arange(1, radius + 1)]
    )
    candidates = RaggedArray(
        doc_ids[output_rows[rows] + neighbour_offsets[columns]],
        lengths_to_offsets(is_candidate[output_rows].sum(axis=1)),
    )
    return {
        "doc_id": doc_ids[output_rows],
        "depth": depth[output_rows],
        "partners": candidates.as_lists(),
        "crowd": pc.if_else(
            needs_bucket[output_rows],
            as_binaries(paths[output_rows, : min_depth + 1]),
            None,
        ),
    }


def as_binaries(rows: np.ndarray) -> pa.Array:
    """Convert each row of a byte array to a single Arrow binary value."""
    offsets = np.arange(len(rows) + 1) * math.prod(rows.shape[1:])
    return RaggedArray(rows.ravel(), offsets).as_binaries()


def compute_intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the row-wise intersection sizes of the sets in ``left`` and ``right``."""
    pairs = zip(left.rows(), right.rows())
    return np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs])


def merge_similar_sets(
    sets: RaggedArray, labels: np.ndarray, config: LSHForestConfig
) -> np.ndarray:
    """Compare all pairs of ``sets`` exactly and give each its connected component's minimum label."""
    _, columns, doc_freqs = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    # Shingles that occur in only one set cannot contribute to an intersection.
    is_shared = doc_freqs[columns] > 1
    rows = sets.owners()[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[columns[is_shared]]
    intersection_sizes = np.zeros((len(labels), len(labels)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_CHUNK):
        in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_CHUNK)
        incidence = np.zeros(
            (len(labels), columns[in_chunk].max() - start + 1), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    adjacency = config.links(intersection_sizes, sets.lengths[:, None] + sets.lengths)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels
