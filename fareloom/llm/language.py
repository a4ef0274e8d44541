"""Word-level language identification that labels code-switched text in spans.

A linear-chain conditional random field (CRF) scores each word using its affixes, character n-grams
and lexicon membership, and learns transition weights between languages. Documents have only one
label each, so training builds synthetic code-switched sequences by concatenating segments from
different documents. A document's language is the one with the highest expected word count. In
scripts written without spaces, every two letters count as a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    to_code_points,
    lengths_to_offsets,
    splitmix64,
    slice_by_size,
    split_words,
)
from fareloom.llm.crf import SequenceBatch, LinearChainCRF, fit_crf
from fareloom.llm.frames import ASCII_WHITESPACE, stratified_sample
from fareloom.llm.tasks import ColumnArrays, sanitize_text, with_computed_columns

UNDETERMINED_LANGUAGE = "und"
_FEATURE_BITS = 17
_MAX_NGRAM_SIZE = 3
_LETTERS_PER_CHUNK = 1 << 16
# Memory usage scales with text size times the number of languages.
_LABELLING_CHUNK_BYTES = 8 << 20
_SEGMENTS_PER_SEQUENCE = 4
_SEGMENTS_PER_BATCH = 256
_BATCH_COUNT_RANGE = (8, 32)
# Inclusive code point ranges for Thai, Lao and Tibetan, Myanmar, Khmer, kana and Han ideographs.
_UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x0FFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3000, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
]
_UNSPACED_WORD_LENGTH = 2
_SPANS_SCHEMA = "spans array<struct<lang: string, first_word: long, last_word: long>>"
_MODEL_SCHEMA = (
    "lang string, lexicon array<long>, weights array<float>, transitions array<double>"
)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling limits and training settings. Sampled texts are never truncated."""

    documents_per_language: int = 1000
    max_documents: int = 50_000
    #: Sampling stops once the total text size reaches this limit.
    max_bytes: int = 32 << 20
    #: Mean length, in words, of the segments used to build training sequences.
    words_per_run: int = 40
    #: Number of most frequent words to keep in each language's lexicon.
    lexicon_size: int = 1000
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: sorted language labels, their lexicons as word hashes, and the CRF."""

    languages: list[str]
    lexicons: list[np.ndarray]
    chain: LinearChainCRF


def train_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a language identification model on a bounded sample stratified by language.

    Only rows with a ``doc_id``, a ``lang`` and at least one letter of text are used, and duplicate
    rows count once. Returns an empty model if no rows qualify.
    """
    segments = _build_shuffled_segments(
        _sample_training_documents(docs, config), config
    ).toArrow()
    if not len(segments):
        return _create_empty_model()
    languages = sorted(segments["lang"].unique().to_pylist())
    n_batches = np.clip(len(segments) // _SEGMENTS_PER_BATCH, *_BATCH_COUNT_RANGE)
    batch_size = max(-(-len(segments) // n_batches), _SEGMENTS_PER_SEQUENCE)

    def iter_labelled_words() -> Iterator[tuple[RaggedArray, RaggedArray, np.ndarray]]:
        for start in range(0, len(segments), batch_size):
            batch = segments.slice(start, batch_size)
            letters, word_ids, _ = _extract_word_letters(batch["text"].combine_chunks())
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            yield letters, word_ids, np.repeat(labels, word_ids.lengths)

    def iter_batches() -> Iterator[tuple[SequenceBatch, np.ndarray]]:
        for letters, (values, offsets), labels in iter_labelled_words():
            sequences = RaggedArray(
                values, np.append(offsets[::_SEGMENTS_PER_SEQUENCE], offsets[-1])
            )
            yield SequenceBatch(_extract_features(letters, lexicons), sequences), labels

    lexicons = _build_lexicons(
        iter_labelled_words(), len(languages), config.lexicon_size
    )
    crf = fit_crf(iter_batches, (1 << _FEATURE_BITS) + len(languages), len(languages))
    return LanguageModel(languages, lexicons, crf)


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save the model for reuse as Parquet, one row per language. ``path`` must not exist."""
    lexicons = [lexicon.view(np.int64).tolist() for lexicon in model.lexicons]
    weights = model.chain.weights.T.tolist()
    transitions = model.chain.transitions.tolist()
    rows = list(zip(model.languages, lexicons, weights, transitions))
    spark.createDataFrame(rows, _MODEL_SCHEMA, verifySchema=False).write.parquet(path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by :func:`save_language_model`."""
    rows = spark.read.schema(_MODEL_SCHEMA).parquet(path).orderBy("lang").collect()
    if not rows:
        return _create_empty_model()
    languages, lexicons, weights, transitions = zip(*rows)
    lexicon_hashes = [
        np.array(lexicon, np.int64).view(np.uint64) for lexicon in lexicons
    ]
    crf = LinearChainCRF(
        np.column_stack(weights).astype(np.float32), np.array(transitions)
    )
    return LanguageModel(list(languages), lexicon_hashes, crf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each document's predicted language ``lang_pred``, ``score`` and monolingual ``spans``.

    ``score`` is the expected fraction of words in the predicted language; ties go to the first
    language. Span positions are zero-based indices of whitespace-delimited words. Words without
    letters are not labelled. Null texts and texts without letters get ``und``, a score of 0 and no
    spans, as do all texts if the model is empty.

    Predictions depend only on the text, which is never truncated. Duplicate rows are preserved.
    Existing columns with the output names are overwritten and all others are kept. Empty input
    produces empty output.
    """

    def predict_chunk(chunk: pa.RecordBatch) -> ColumnArrays:
        n = len(chunk)
        if not model.languages:
            return {
                "lang_pred": [UNDETERMINED_LANGUAGE] * n,
                "score": np.zeros(n),
                "spans": [[]] * n,
            }
        letters, word_ids, positions = _extract_word_letters(chunk["text"])
        probs = model.chain.marginals(
            SequenceBatch(_extract_features(letters, model.lexicons), word_ids)
        )
        scores = (
            word_ids.having(probs.astype(float)).reduce()
            / word_ids.lengths.clip(1)[:, None]
        )
        lang_codes = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
        doc_labels = np.where(
            word_ids.lengths > 0, scores.argmax(axis=1), len(model.languages)
        )

        word_labels = probs.argmax(axis=1)
        bounds = np.union1d(word_ids.offsets, np.flatnonzero(np.diff(word_labels)) + 1)
        fields = [
            lang_codes.take(word_labels[bounds[:-1]]),
            positions[bounds[:-1]],
            positions[bounds[1:] - 1],
        ]
        spans = pa.StructArray.from_arrays(fields, ["lang", "first_word", "last_word"])
        return {
            "lang_pred": lang_codes.take(doc_labels),
            "score": scores.max(axis=1).round(4),
            "spans": pa.LargeListArray.from_arrays(
                np.searchsorted(bounds, word_ids.offsets), spans
            ),
        }

    schema = f"lang_pred string, score double, {_SPANS_SCHEMA}"
    chunk_bytes = _LABELLING_CHUNK_BYTES // max(len(model.languages), 4)
    return with_computed_columns(
        docs, predict_chunk, schema, sanitize_text(), chunk_bytes=chunk_bytes
    )


def _create_empty_model() -> LanguageModel:
    return LanguageModel(
        [], [], LinearChainCRF(np.zeros((0, 0), np.float32), np.zeros((0, 0)))
    )


def _sample_training_documents(
    docs: DataFrame, config: LanguageTrainingConfig
) -> DataFrame:
    """Sample documents using only their keys and sizes, so only the sampled texts are shuffled."""
    valid_df = (
        docs.select("doc_id", "lang", "text")
        .dropna()
        .where(F.col("text").rlike(r"\p{L}"))
    )
    keys_df = valid_df.groupBy("doc_id", "lang").agg(
        F.max(F.octet_length("text")).alias("n_bytes")
    )
    ranked_df = stratified_sample(
        keys_df, config.documents_per_language, config.seed, F.col("lang")
    )
    round_robin_order = ["rank", "lang"]
    sampled_keys_df = (
        ranked_df.orderBy(*round_robin_order)
        .limit(config.max_documents)
        .withColumn(
            "held",
            F.sum("n_bytes").over(Window.orderBy(*round_robin_order))
            - F.col("n_bytes"),
        )
        .where(F.col("held") < config.max_bytes)
    )
    return (
        valid_df.join(F.broadcast(sampled_keys_df), ["doc_id", "lang"])
        .groupBy("lang", "draw")
        .agg(F.min(sanitize_text()).alias("text"))
    )


def _build_shuffled_segments(
    sample_df: DataFrame, config: LanguageTrainingConfig
) -> DataFrame:
    """Split the sampled texts into segments of pseudorandom length, in pseudorandom order."""
    segment_length = (
        1 + config.words_per_run // 2 + F.col("draw") % config.words_per_run
    )
    pattern = F.format_string(
        f"(?:[^{ASCII_WHITESPACE}]++[{ASCII_WHITESPACE}]*+){{1,%d}}", segment_length
    )
    segments = F.posexplode(F.regexp_extract_all("text", pattern, 0)).alias(
        "place", "text"
    )
    return (
        sample_df.select("lang", "draw", segments)
        .orderBy(F.xxhash64("lang", "draw", "place"))
        .select("lang", "text")
    )


@cache
def _build_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))


@cache
def _build_unspaced_script_mask() -> np.ndarray:
    mask = np.zeros(0x110000, bool)
    for first, last in _UNSPACED_SCRIPT_RANGES:
        mask[first : last + 1] = True
    return mask


def _extract_word_letters(
    texts: pa.Array,
) -> tuple[RaggedArray, RaggedArray, np.ndarray]:
    """Return the lowercase letters per vocabulary word, word ids per text, and word positions.

    Words split from the same token of an unspaced script all share that token's position.
    """
    vocab, token_ids = split_words(texts)
    code_points = to_code_points(pc.utf8_lower(vocab))
    letters = code_points.where(_build_letter_mask()[code_points.values])
    is_unspaced = _build_unspaced_script_mask()[letters.values]
    positions = letters.places()
    is_boundary = (is_unspaced != np.roll(is_unspaced, 1)) | (
        is_unspaced & (positions % _UNSPACED_WORD_LENGTH == 0)
    )
    word_starts = np.flatnonzero((positions == 0) | is_boundary)
    words_by_token = RaggedArray(
        np.arange(len(word_starts)), np.searchsorted(word_starts, letters.offsets)
    )
    word_ids = words_by_token.take(token_ids.values)
    return (
        RaggedArray(letters.values, np.append(word_starts, len(positions))),
        RaggedArray(word_ids.values, word_ids.offsets[token_ids.offsets]),
        np.repeat(token_ids.places(), word_ids.lengths),
    )


def _hash_words(letters: RaggedArray) -> np.ndarray:
    positional_keys = letters.values + letters.places().astype(np.uint64) * GOLDEN_GAMMA
    return letters.having(splitmix64(positional_keys)).reduce()


def _build_lexicons(
    labelled_words: Iterator[tuple], n_languages: int, lexicon_size: int
) -> list[np.ndarray]:
    """Return the hashes of each language's most frequent words, excluding words seen only once."""
    word_counts = [(np.zeros(0, np.uint64), np.zeros(0))] * n_languages
    for letters, word_ids, labels in labelled_words:
        hashes = _hash_words(letters)[word_ids.values]
        for label, (vocab, counts) in enumerate(word_counts):
            batch_hashes = hashes[labels == label]
            unique_hashes, inverse = np.unique(
                np.append(vocab, batch_hashes), return_inverse=True
            )
            word_counts[label] = unique_hashes, np.bincount(
                inverse, np.append(counts, np.ones(len(batch_hashes)))
            )
    return [
        unique_hashes[
            np.argsort(-counts, kind="stable")[: min(lexicon_size, (counts > 1).sum())]
        ]
        for unique_hashes, counts in word_counts
    ]


def _iter_feature_groups(
    letters: RaggedArray, lexicons: list[np.ndarray]
) -> Iterator[tuple]:
    """Yield ``(word ids, feature ids)`` for each feature type."""
    word_ids = letters.owners()
    positions = letters.places()
    hashes = _hash_words(letters)
    is_first = positions == 0
    n_remaining = np.repeat(letters.lengths, letters.lengths) - positions

    def hash_features(keys: np.ndarray, feature_type: int) -> np.ndarray:
        hashed = splitmix64(keys * GOLDEN_GAMMA + np.uint64(feature_type))
        return (hashed >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)

    yield np.arange(len(hashes)), hash_features(hashes, 0)
    ngrams = np.zeros(len(word_ids), np.uint64)
    for n in range(1, _MAX_NGRAM_SIZE + 1):
        ngrams = (ngrams << np.uint64(21)) | np.roll(letters.values, 1 - n)
        is_ngram = n_remaining >= n
        is_prefix = (n_remaining >= n) & is_first
        is_suffix = n_remaining == n
        for feature_type, mask in enumerate((is_ngram, is_prefix, is_suffix), 1):
            yield word_ids[mask], hash_features(ngrams[mask], feature_type)
    for label, lexicon in enumerate(lexicons):
        in_lexicon = pc.is_in(hashes, pa.array(lexicon)).to_numpy(zero_copy_only=False)
        yield np.flatnonzero(in_lexicon), (1 << _FEATURE_BITS) + label


def _extract_features(letters: RaggedArray, lexicons: list[np.ndarray]) -> RaggedArray:
    """Return each word's feature ids: word hash, n-grams, affixes and lexicon membership."""
    feature_ids = [np.zeros(0, np.int32)]
    counts = [np.zeros(0, np.int64)]
    for chunk in slice_by_size(letters.lengths, _LETTERS_PER_CHUNK):
        groups = _iter_feature_groups(
            letters.take(np.arange(chunk.start, chunk.stop)), lexicons
        )
        packed_pairs = np.sort(
            np.concatenate(
                [word_id << 32 | feature_id for word_id, feature_id in groups]
            )
        )
        feature_ids.append(packed_pairs.astype(np.int32))
        counts.append(np.bincount(packed_pairs >> 32))
    return RaggedArray(
        np.concatenate(feature_ids), lengths_to_offsets(np.concatenate(counts))
    )
