"""A wrapper for Hugging Face ``tokenizers`` that encodes only distinct pre-tokens."""

from __future__ import annotations

import json
import string
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, decoders, pre_tokenizers

from fareloom.llm.arrays import DictionaryEncodedTokens, RaggedArray, lengths_to_offsets
from fareloom.llm.piece_model import split_at_byte_boundaries

# Normalisers and split pattern used by lowercasing tokenizers with an end-of-word suffix.
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_ASCII_FOLD_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\n".encode(), f"{string.ascii_lowercase} ".encode()
)
_WORDS_PER_CALL = 256
_TRAILING_PUNCTUATION = ".,;:!?"
# End of the Latin, Greek and Cyrillic blocks, whose letters never compose with the preceding one.
_SIMPLE_SCRIPTS_END = 0x530


@lru_cache(maxsize=2)
def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@lru_cache(maxsize=2)
def _build_merges_only_tokenizer(definition: str) -> Tokenizer:
    """Build a tokenizer with the same model for already normalised, split and byte-encoded words."""
    tokenizer = Tokenizer(_load_tokenizer(definition).model)
    tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
    return tokenizer


def _build_letter_encodings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each simple-script letter that does not split a word to its pre-tokenized form."""
    encodings = {}
    for letter in filter(str.isalpha, map(chr, range(_SIMPLE_SCRIPTS_END))):
        word = tokenizer.normalizer.normalize_str(f"a{letter}a")
        (encoded, _), *extra_pretokens = tokenizer.pre_tokenizer.pre_tokenize_str(word)
        if not extra_pretokens and encoded[0] == encoded[-1] == "a":
            encodings[ord(letter)] = encoded[1:-1]
    return encodings


def _build_word_boundary_table() -> np.ndarray:
    """Build a lookup table of byte pairs that the word pattern splits regardless of context."""
    letters = string.ascii_letters
    digits = string.digits
    punctuation = string.punctuation
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, list(f" {digits}".encode())] = True
    # An apostrophe may start a contraction.
    pairs = [
        (letters, punctuation),
        (punctuation.replace("'", ""), letters),
        (digits, letters + punctuation),
    ]
    for before, after in pairs:
        is_boundary[np.ix_(list(before.encode()), list(after.encode()))] = True
    return is_boundary


class JsonTokenizer:
    """Produces the same ids as ``tokenizers``, without added special tokens, padding or truncation.

    Texts are split only where the tokenizer's own pattern is known to split. If the pattern is not
    recognised, each text is treated as a single pre-token.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        vocabulary = _load_tokenizer(self._definition).get_vocab()
        self.size = max(vocabulary.values()) + 1
        self._specials = [token["content"].encode() for token in config["added_tokens"]]
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        word_end_ids = [
            i for token, i in vocabulary.items() if token.endswith(self._word_end)
        ]
        self._ends_word = np.isin(np.arange(self.size), word_end_ids)

        pre_tokenizer = config["pre_tokenizer"] or {}
        normaliser = config["normalizer"] or {}
        self._by_words = (
            bool(self._word_end)
            and normaliser.get("normalizers") == _WORD_NORMALISERS
            and pre_tokenizer.get("pretokenizers", [])[:1] == [_WORD_PRE_TOKENIZER]
        )
        is_byte_level = (
            not normaliser
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
        )
        self._separable = np.zeros((256, 256), bool)
        self._letters: dict[int, str] = {}
        if self._by_words:
            self._separable = _build_word_boundary_table()
            self._letters = _build_letter_encodings(_load_tokenizer(self._definition))
        elif is_byte_level and not any(
            token["rstrip"] for token in config["added_tokens"]
        ):
            self._separable[ord("!") : ord("~") + 1, ord(" ")] = True
        for special_token in self._specials:
            for case_variant in (
                special_token,
                special_token.lower(),
                special_token.upper(),
            ):
                self._separable[list(case_variant[:-1]), list(case_variant[1:])] = False
            if special_token.decode().strip().isalpha():
                self._letters = {}

    @property
    def spellings(self) -> pa.Array:
        """The distinct vocabulary entries, decoded as they would appear in text."""
        decode = decoders.ByteLevel().decode
        tokens = sorted(
            _load_tokenizer(self._definition).get_vocab(with_added_tokens=False)
        )
        texts = [decode([token.removesuffix(self._word_end)]) for token in tokens]
        space_prefixed = [f" {text}" for text in texts if self._by_words]
        return pa.array(texts + space_prefixed, pa.large_string()).unique()

    def pretokens(self, texts: pa.Array) -> DictionaryEncodedTokens:
        """Split each text into pre-tokens whose concatenated ids equal those of the full text."""
        text_bytes = RaggedArray.of_bytes(texts)
        if self._by_words:
            # Early case folding yields fewer distinct words, but special tokens are case-sensitive.
            folded = text_bytes.values.tobytes().translate(_ASCII_FOLD_TABLE)
            if not any(
                token.translate(_ASCII_FOLD_TABLE) in folded for token in self._specials
            ):
                text_bytes = text_bytes.having(np.frombuffer(folded, np.uint8))
        return DictionaryEncodedTokens.of(
            *split_at_byte_boundaries(text_bytes, self._separable)
        )

    def encode_each(self, pretokens: pa.Array) -> RaggedArray:
        """Return the token ids of each pre-token."""
        texts = pretokens.to_numpy(zero_copy_only=False)
        is_simple_word = np.zeros(len(texts), bool)
        if self._letters:
            word_pattern = (
                f"^ ?[{''.join(map(chr, self._letters))}]+[{_TRAILING_PUNCTUATION}]?$"
            )
            is_simple_word = pc.match_substring_regex(pretokens, word_pattern).to_numpy(
                False
            )
        word_idx = np.flatnonzero(is_simple_word)
        other_idx = np.flatnonzero(~is_simple_word)
        encoded_batches = [
            self._encode_words(texts[word_idx[start : start + _WORDS_PER_CALL]])
            for start in range(0, len(word_idx), _WORDS_PER_CALL)
        ]
        ids, lengths = map(
            np.concatenate, zip(*encoded_batches, self._encode_singly(texts[other_idx]))
        )
        return RaggedArray(ids, lengths_to_offsets(lengths)).take(
            np.argsort(np.concatenate([word_idx, other_idx]))
        )

    def _encode_singly(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        encode = _load_tokenizer(self._definition).encode_batch_fast
        # Single-text batches avoid spawning threads beyond the cores Spark allocated to this task.
        ids_per_text = [
            encode([text], add_special_tokens=False)[0].ids for text in texts
        ]
        ids = np.fromiter(chain.from_iterable(ids_per_text), np.int32)
        return ids, np.fromiter(map(len, ids_per_text), np.int64)

    def _encode_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode simple-script words in one call, then split the ids at end-of-word tokens.

        The model treats trailing punctuation as a separate word with its own end-of-word token.
        """
        translated_words = (
            word if word.isascii() else word.translate(self._letters) for word in words
        )
        line = " ".join(translated_words).encode().translate(_ASCII_FOLD_TABLE).decode()
        for mark in _TRAILING_PUNCTUATION:
            line = line.replace(mark, f" {mark}")
        ids = np.array(
            _build_merges_only_tokenizer(self._definition)
            .encode_batch_fast([line])[0]
            .ids,
            np.int32,
        )
        end_positions = np.flatnonzero(self._ends_word[ids])
        cumulative_end_counts = np.cumsum(
            [1 + (word[-1] in _TRAILING_PUNCTUATION) for word in words]
        )
        if len(end_positions) != cumulative_end_counts[-1]:
            return self._encode_singly(words)
        return ids, np.diff(end_positions[cumulative_end_counts - 1], prepend=-1)
