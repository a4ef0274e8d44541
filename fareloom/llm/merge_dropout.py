"""SentencePiece encoding with seeded BPE-dropout (Provilkov et al., 2020), and decoding.

When a merge reaches the top of a word's priority queue, a hash of the seed, document key, text
position and merged piece determines whether it is skipped. Each occurrence of a word can therefore
be segmented differently, while reruns and task retries produce the same token ids regardless of
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    lengths_to_offsets,
    splitmix64,
)
from fareloom.llm.piece_model import SentencePieceModel, MergeSkipFn
from fareloom.llm.tasks import ColumnArrays, sanitize_text, with_computed_columns

# Keep chunks small so the merge queues have good CPU cache locality.
_DROPOUT_CHUNK_BYTES = 1 << 20


def make_merge_skip_fn(
    keys: np.ndarray, n_symbols: np.ndarray, dropout: float
) -> MergeSkipFn:
    """Build a predicate that skips merges with probability ``dropout`` in concatenated texts."""
    starts = lengths_to_offsets(n_symbols)[:-1].astype(np.uint64)
    base_keys = np.repeat(keys.astype(np.uint64) - starts, n_symbols)
    threshold = np.uint64(round(dropout * 2**32))

    def should_skip(positions: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        merge_keys = (
            base_keys[positions]
            + positions.astype(np.uint64)
            + piece_ids.astype(np.uint64) * GOLDEN_GAMMA
        )
        return splitmix64(merge_keys) >> np.uint64(32) < threshold

    return should_skip


class _DuplicateCounter:
    """Numbers consecutive rows with the same key from 0, keeping state across a task's chunks."""

    def __init__(self) -> None:
        self._last_key, self._last_number = None, 0

    def next(self, keys: np.ndarray) -> np.ndarray:
        copy_indices = np.zeros(len(keys), np.int64)
        for i, key in enumerate(keys.tolist()):
            copy_indices[i] = self._last_number + 1 if key == self._last_key else 0
            self._last_key, self._last_number = key, copy_indices[i]
        return copy_indices


def encode_documents(
    docs: DataFrame,
    model: SentencePieceModel,
    dropout: float = 0.1,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id",),
    vary_copies: bool = False,
) -> DataFrame:
    """Tokenize each text and add its token ``ids`` and ``n_tokens``, without BOS or EOS tokens.

    Rows with the same ``key_cols`` values and text, including nulls, get the same ids; changing
    ``seed`` gives different ones. With zero dropout the ids match the SentencePiece library, except
    that a literal U+2581 is encoded as bytes so that it round-trips. Null and empty texts get an
    empty array, and long texts are never truncated. Existing columns with the output names are
    overwritten and all others are kept. Empty input produces empty output.

    With ``vary_copies``, consecutive rows with the same key in a partition, such as upsampled rows
    in a data mix, get a zero-based ``copy`` index and are each segmented independently. This does
    not require a shuffle.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a share between 0 and 1")

    duplicate_counter = _DuplicateCounter()

    def encode_chunk(chunk: pa.RecordBatch) -> ColumnArrays:
        keys = chunk["key"].to_numpy()
        copy_indices = (
            duplicate_counter.next(keys) if vary_copies else np.zeros_like(keys)
        )
        keys = keys ^ splitmix64(copy_indices.view(np.uint64)).view(np.int64)
        ids = model.encode(
            chunk["text"],
            lambda n_symbols: make_merge_skip_fn(keys, n_symbols, dropout),
        )
        return {"ids": ids.as_lists(), "n_tokens": ids.lengths, "copy": copy_indices}

    schema = "ids array<int>, n_tokens long" + (", copy int" if vary_copies else "")
    key_hash = F.xxhash64(F.lit(seed), *key_cols).alias("key")
    return with_computed_columns(
        docs,
        encode_chunk,
        schema,
        sanitize_text(),
        key_hash,
        chunk_bytes=_DROPOUT_CHUNK_BYTES,
    )


def decode_documents(encoded_df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Losslessly decode each row's token ``ids`` into a ``decoded`` text column.

    Null and empty arrays decode to an empty string. Special, null and unknown ids are skipped, and
    byte pieces that are not valid UTF-8 become U+FFFD. Duplicate rows are preserved. An existing
    ``decoded`` column is overwritten and all others are kept. Empty input produces empty output.
    """

    def decode_chunk(chunk: pa.RecordBatch) -> ColumnArrays:
        return {"decoded": model.decode(RaggedArray.of_lists(chunk["ids"]))}

    decoded_df = with_computed_columns(
        encoded_df, decode_chunk, "decoded binary", F.col("ids")
    )
    return decoded_df.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )
