"""Array helpers for the work inside tasks, where a chunk of texts is handled all at once."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers: the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose ``sizes`` add up to ``limit`` at most; a larger item goes alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


class RaggedArray(NamedTuple):
    """Rows of different lengths, stored end to end."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """From an Arrow array of lists of numbers; a null list is empty."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """The bytes of an Arrow array of strings or binaries without nulls, not copied."""
        wide = strings.cast(pa.large_binary())
        _, offsets, data = wide.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            wide.offset : wide.offset + len(wide) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        """A view of each row."""
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return np.arange(self.offsets[-1]) - np.repeat(self.offsets[:-1], self.lengths)

    def having(self, values: np.ndarray) -> RaggedArray:
        """Other values in the same rows."""
        return RaggedArray(values, self.offsets)

    def where(self, keep: np.ndarray) -> RaggedArray:
        """The same rows with only the values marked in ``keep``."""
        kept = np.flatnonzero(keep)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.offsets))

    def take(self, rows: np.ndarray) -> RaggedArray:
        """The given rows, in that order."""
        lengths = self.lengths.take(rows)
        offsets = lengths_to_offsets(lengths)
        shifts = np.repeat(self.offsets.take(rows) - offsets[:-1], lengths)
        return RaggedArray(
            self.values.take(np.arange(offsets[-1]) + shifts, axis=0), offsets
        )

    def reduce(self, operation: np.ufunc = np.add) -> np.ndarray:
        """Each row's values combined, by default into their sum; 0 for an empty row."""
        filled = np.flatnonzero(self.lengths)
        combined = operation.reduceat(self.values, self.offsets[filled])
        result = np.zeros((len(self.offsets) - 1, *combined.shape[1:]), combined.dtype)
        result[filled] = combined
        return result

    def as_lists(self) -> pa.Array:
        """An Arrow array with a list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_binaries(self) -> pa.Array:
        """An Arrow array with the bytes of each row's values, not copied."""
        offsets = self.offsets * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def as_strings(self) -> pa.Array:
        """An Arrow array with a string per row of UTF-8 bytes, not copied."""
        return self.as_binaries().view(pa.large_string())


class DictionaryEncodedTokens(NamedTuple):
    """Texts cut into strings: each ``distinct`` string once, and each text's ``indices``."""

    distinct: pa.Array
    indices: RaggedArray

    @classmethod
    def of(cls, strings: pa.Array, offsets: np.ndarray) -> DictionaryEncodedTokens:
        """From all texts' strings end to end."""
        encoded = strings.dictionary_encode()
        return cls(
            encoded.dictionary,
            RaggedArray(encoded.indices.to_numpy().astype(np.intp), offsets),
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> DictionaryEncodedTokens:
        """From a list of strings per text, leaving out empty strings."""
        offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
        distinct, indices = cls.of(lists.flatten(), offsets)
        return cls(
            distinct, indices.where(indices.values != distinct.index("").as_py())
        )


def split_words(texts: pa.Array) -> DictionaryEncodedTokens:
    """The runs of characters between ASCII white space."""
    return DictionaryEncodedTokens.of_lists(pc.ascii_split_whitespace(texts))


def to_code_points(strings: pa.Array) -> RaggedArray:
    """The characters of each string as numbers."""
    wide = RaggedArray.of_bytes(strings).values.tobytes().decode().encode("utf-32-le")
    return RaggedArray(
        np.frombuffer(wide, "<u4"),
        lengths_to_offsets(pc.utf8_length(strings).to_numpy()),
    )
