"""A SentencePiece BPE tokenizer that stores its vocabulary as arrays and vectorizes the merges."""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from fareloom.llm.arrays import (
    DictionaryEncodedTokens,
    RaggedArray,
    to_code_points,
    lengths_to_offsets,
)

SPACE_MARKER = "▁"

#: Takes the left symbols' positions and the merged piece ids; returns a mask of merges to skip.
MergeSkipFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Pre-tokens are bucketed by length and merged in batches; longer ones are merged individually.
_BUCKET_WIDTHS = (2, 3, 4, 6, 8, 11, 15, 22, 32, 64)
# Small enough to fit in the CPU cache.
_PAIRS_PER_CHUNK = 1 << 15
_SLOT_BITS = 6
_NO_MERGE = 1 << 24
_REMOVED_SYMBOL = -1


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def split_at_byte_boundaries(
    texts: RaggedArray, separable: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split UTF-8 rows between adjacent bytes ``a`` and ``b`` wherever ``separable[a, b]`` is true.

    Returns a flat array of segments and each row's offset into it.
    """
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), _PAIRS_PER_CHUNK):
        chunk = data[start : start + _PAIRS_PER_CHUNK + 1].astype(np.uint16)
        is_boundary[start + 1 : start + len(chunk)] = separable.ravel().take(
            chunk[:-1] * 256 + chunk[1:]
        )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(data, boundaries).as_strings(), np.searchsorted(
        boundaries, texts.offsets
    )


class SentencePieceModel:
    """A BPE model with byte fallback and no normalization. Other models raise ``ValueError``.

    A pre-token is a span of text whose boundaries no piece can cross, so it can be encoded
    independently.
    """

    def __init__(self, path: str) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = processor.vocab_size()
        self._unknown = processor.unk_id()
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in special_checks)
        }
        self.spellings = pa.array(list(vocab), pa.large_string())
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32
        )
        self._read_characters(vocab)
        self._read_merges(
            vocab,
            np.array([processor.get_score(piece_id) for piece_id in range(self.size)]),
        )

        test_text = "".join(vocab) + "  \tﬁ\n\U0010fffd "
        if self.encode(pa.array([test_text])).values.tolist() != processor.encode(
            test_text
        ):
            raise ValueError(
                f"{path} is not an unnormalised BPE model with byte fallback"
            )

    def _read_characters(self, vocab: dict[str, int]) -> None:
        code_point_to_id = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        self._character_ids = np.full(
            max(code_point_to_id) + 2, self._unknown, np.int32
        )
        self._character_ids[list(code_point_to_id)] = list(code_point_to_id.values())

        piece_bytes = [b""] * self.size
        for byte, piece_id in enumerate(self._byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        for text, piece_id in vocab.items():
            piece_bytes[piece_id] = text.encode()
        self._surfaces = RaggedArray.of_bytes(pa.array(piece_bytes, pa.binary()))
        data = self._surfaces.values
        inner_positions = np.flatnonzero(self._surfaces.places())
        self._separable = np.ones((256, 256), bool)
        self._separable[data[inner_positions - 1], data[inner_positions]] = False
        self._separable[:, 0x80:0xC0] = False

    def _read_merges(self, vocab: dict[str, int], scores: np.ndarray) -> None:
        merges = {
            vocab[text[:split]] * self.size + vocab[text[split:]]: piece_id
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        ranks = np.unique(-scores, return_inverse=True)[1]
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        # Append a sentinel entry for pairs that are not found (index -1).
        self._products = np.array([*merges.values(), _REMOVED_SYMBOL], np.int32)
        self._ranks = np.append(ranks[self._products[:-1]], _NO_MERGE).astype(np.int32)

    def pretokens(self, texts: pa.Array) -> DictionaryEncodedTokens:
        """Split texts into pre-tokens, treating a literal ▁ as a space like SentencePiece does."""
        prefixed = _add_leading_space(pc.replace_substring(texts, SPACE_MARKER, " "))
        return DictionaryEncodedTokens.of(
            *split_at_byte_boundaries(prefixed, self._separable)
        )

    def encode_each(
        self, pretokens: pa.Array, skip_fn: MergeSkipFn | None = None
    ) -> RaggedArray:
        """Encode each pre-token, applying the highest-scoring merge first (leftmost on ties)."""
        code_points = to_code_points(pretokens)
        symbols = self._character_ids.take(code_points.values, mode="clip")
        starts = code_points.offsets[:-1]
        lengths = code_points.lengths
        for prev_width, width in zip((1, *_BUCKET_WIDTHS), _BUCKET_WIDTHS):
            if (
                bucket := np.flatnonzero((lengths > prev_width) & (lengths <= width))
            ).size:
                self._merge_together(
                    symbols, starts[bucket], lengths[bucket], width, skip_fn
                )
        for index in np.flatnonzero(lengths > _BUCKET_WIDTHS[-1]):
            self._merge_alone(symbols, starts[index], lengths[index], skip_fn)
        return self._with_byte_fallback(code_points, symbols)

    def encode(
        self,
        texts: pa.Array,
        skip_factory: Callable[[np.ndarray], MergeSkipFn] | None = None,
    ) -> RaggedArray:
        """Encode each text. ``skip_factory`` builds the skip function from per-text symbol counts."""
        prefixed = _add_leading_space(texts)
        pretokens, offsets = split_at_byte_boundaries(prefixed, self._separable)
        skip_fn = skip_factory and skip_factory(
            pc.utf8_length(prefixed.as_strings()).to_numpy()
        )
        ids = self.encode_each(pretokens, skip_fn)
        return RaggedArray(ids.values, ids.offsets[offsets])

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids to bytes. Special and out-of-range ids produce no output."""
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < self.size), ids.values, self._unknown
        )
        piece_bytes = self._surfaces.take(valid_ids.astype(np.intp))
        texts = RaggedArray(piece_bytes.values, piece_bytes.offsets[ids.offsets])
        row_starts = texts.offsets[:-1][texts.lengths > 0]
        leading_spaces = row_starts[texts.values[row_starts] == ord(" ")]
        shift = np.searchsorted(leading_spaces, texts.offsets)
        return RaggedArray(
            np.delete(texts.values, leading_spaces), texts.offsets - shift
        ).as_binaries()

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) * self.size + right)

    def _merge_together(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        width: int,
        skip_fn,
    ) -> None:
        """Apply BPE merges in place to a batch of pre-tokens, one per column of a grid.

        The grid has a padding row at the top and bottom, and is addressed by flat cell index.
        """
        n = len(starts)
        slots = np.arange(-1, width + 1, dtype=np.int32)[:, None]
        used_cells = np.flatnonzero((slots >= 0) & (slots < lengths))
        positions = (starts + slots).ravel()
        cell_slots = np.repeat(slots, n)
        grid = np.full(positions.size, self._unknown, np.int32)
        grid[used_cells] = symbols[positions[used_cells]]
        next_cell = np.arange(n, grid.size + n)
        prev_cell = np.arange(-n, grid.size - n)
        priorities = np.full(grid.size, _NO_MERGE << _SLOT_BITS, np.int32)
        merged_ids = np.empty(grid.size, np.int32)

        def add_candidates(
            cells: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> None:
            valid = np.flatnonzero((left != self._unknown) & (right != self._unknown))
            cells = cells[valid]
            merge_indices = self._find(left[valid], right[valid])
            priorities[cells] = (self._ranks[merge_indices] << _SLOT_BITS) | cell_slots[
                cells
            ]
            merged_ids[cells] = self._products[merge_indices]

        add_candidates(used_cells, grid[used_cells], grid[used_cells + n])
        while True:
            best = priorities.reshape(-1, n)[1:width].min(axis=0)
            columns = np.flatnonzero(best < _NO_MERGE << _SLOT_BITS)
            if not columns.size:
                break
            left = ((best[columns] & ((1 << _SLOT_BITS) - 1)) + 1).astype(
                np.intp
            ) * n + columns
            priorities[left] = _NO_MERGE << _SLOT_BITS
            if skip_fn:
                left = left[~skip_fn(positions[left], merged_ids[left])]
            merged, right, preceding = (
                merged_ids[left],
                next_cell[left],
                prev_cell[left],
            )
            following = next_cell[right]
            grid[left], grid[right], priorities[right] = (
                merged,
                _REMOVED_SYMBOL,
                _NO_MERGE << _SLOT_BITS,
            )
            next_cell[left], prev_cell[following] = following, left
            add_candidates(preceding, grid[preceding], merged)
            add_candidates(left, merged, grid[following])
        symbols[positions[used_cells]] = grid[used_cells]

    @cached_property
    def _merges(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(
                self._pairs.tolist(), zip(self._ranks.tolist(), self._products.tolist())
            )
        )

    def _merge_alone(
        self, symbols: np.ndarray, start: int, length: int, skip_fn
    ) -> None:
        """Merge one long pre-token in place using a heap, so the cost depends only on its length."""
        row = [self._unknown, *symbols[start : start + length].tolist(), self._unknown]
        next_cell = list(range(1, length + 3))
        prev_cell = list(range(-1, length + 1))
        heap: list[tuple[int, ...]] = []

        def add_candidate(cell: int) -> None:
            left, right = row[cell], row[next_cell[cell]]
            if merge := self._merges.get(left * self.size + right):
                heapq.heappush(heap, (merge[0], cell, left, right, merge[1]))

        for cell in range(1, length):
            add_candidate(cell)
        while heap:
            _, cell, left, right, merged_id = heapq.heappop(heap)
            if row[cell] != left or row[next_cell[cell]] != right:
                continue
            if (
                skip_fn
                and skip_fn(np.array([start + cell - 1]), np.array([merged_id]))[0]
            ):
                continue
            row[cell], row[next_cell[cell]] = merged_id, _REMOVED_SYMBOL
            next_cell[cell] = next_cell[next_cell[cell]]
            prev_cell[next_cell[cell]] = cell
            add_candidate(prev_cell[cell])
            add_candidate(cell)
        symbols[start : start + length] = row[1:-1]

    def _with_byte_fallback(
        self, code_points: RaggedArray, symbols: np.ndarray
    ) -> RaggedArray:
        """Drop removed symbols and replace each unknown character with its UTF-8 byte pieces."""
        remaining = code_points.having(symbols).where(symbols != _REMOVED_SYMBOL)
        unknown_chars = code_points.values[symbols == self._unknown]
        n_bytes = 1 + np.searchsorted([0x80, 0x800, 0x10000], unknown_chars, "right")
        insert_positions = np.repeat(
            np.flatnonzero(remaining.values == self._unknown), n_bytes - 1
        )
        ids = np.insert(remaining.values, insert_positions, self._unknown)
        utf8_bytes = unknown_chars.tobytes().decode("utf-32-le").encode()
        ids[ids == self._unknown] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return RaggedArray(
            ids,
            remaining.offsets + np.searchsorted(insert_positions, remaining.offsets),
        )


def _add_leading_space(texts: pa.Array) -> RaggedArray:
    """Return each text's bytes with a space prepended (the dummy prefix). Empty texts stay empty."""
    data = RaggedArray.of_bytes(texts)
    non_empty = data.lengths > 0
    prefixed = np.insert(data.values, data.offsets[:-1][non_empty], ord(" "))
    return RaggedArray(prefixed, lengths_to_offsets(data.lengths + non_empty))
