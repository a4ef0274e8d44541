"""Exact token counting that skips tokenizer merges where possible.

Before the job starts, each vocabulary string is encoded on its own. A pre-token matching a string
that encodes to a single token counts as 1 without merging. Vocabulary membership alone is not
enough, because the merge order can make an entry unreachable. The remaining pre-tokens are
deduplicated within each chunk of texts and encoded once. No shuffle is required.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fareloom.llm.json_tokenizer import JsonTokenizer
from fareloom.llm.piece_model import SentencePieceModel
from fareloom.llm.tasks import ColumnArrays, sanitize_text, with_computed_columns

Vocabulary = JsonTokenizer | SentencePieceModel


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` file if ``path`` ends in ``.json``, otherwise a SentencePiece model."""
    return JsonTokenizer(path) if path.endswith(".json") else SentencePieceModel(path)


def get_single_token_strings(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token on their own."""
    token_strings = vocabulary.spellings
    return token_strings.filter(vocabulary.encode_each(token_strings).lengths == 1)


def count_tokens(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, ``n_bytes`` (UTF-8) and ``n_whole_tokens`` for each text.

    ``n_tokens`` matches the tokenizer library's count without BOS, EOS or padding tokens.
    ``n_whole_tokens`` is the number of those tokens that needed no merging. All three are 0 for
    null or empty text. Rows are processed independently, so duplicates are preserved, and long
    texts are never truncated. Existing columns with these names are overwritten and the rest are
    kept. Empty input gives empty output.
    """
    single_token_strings = get_single_token_strings(vocabulary)

    def count_chunk(chunk: pa.RecordBatch) -> ColumnArrays:
        unique_pretokens, indices = vocabulary.pretokens(chunk["text"])
        is_single_token = pc.is_in(
            unique_pretokens, value_set=single_token_strings
        ).to_numpy(zero_copy_only=False)
        token_counts = np.ones(len(unique_pretokens), np.int64)
        token_counts[~is_single_token] = vocabulary.encode_each(
            unique_pretokens.filter(~is_single_token)
        ).lengths
        return {
            "n_bytes": pc.binary_length(chunk["text"]),
            "n_tokens": indices.having(token_counts[indices.values]).reduce(),
            "n_whole_tokens": indices.having(is_single_token[indices.values]).reduce(),
        }

    ddl = "n_bytes long, n_tokens long, n_whole_tokens long"
    return with_computed_columns(docs_df, count_chunk, ddl, sanitize_text())
