"""Quality classifier: gradient-boosted trees over document-level text statistics.

The features measure composition and repetition rather than vocabulary, so one model covers all
languages. They are computed on the executors for both training and scoring.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.llm.arrays import (
    GOLDEN_GAMMA,
    DictionaryEncodedTokens,
    RaggedArray,
    lengths_to_offsets,
    splitmix64,
    split_words,
)
from fareloom.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from fareloom.llm.frames import stratified_sample
from fareloom.llm.tasks import (
    SMALL_CHUNK_BYTES,
    ColumnArrays,
    map_chunks,
    sanitize_text,
    with_computed_columns,
)

_BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase.encode(),
    "small_letter_share": string.ascii_lowercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "pause_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#*$%&|<>=+^~_\\{}[]",
    "non_ascii_share": bytes(range(0x80, 0x100)),
}
STATISTICS = (
    *_BYTE_CLASSES,
    "log_words",
    "mean_word_length",
    "word_length_spread",
    "short_word_share",
    "long_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_triple_share",
    "repeated_line_share",
    "log_words_per_line",
    "full_stop_line_share",
)
_ROW_BITS = 16
_MODEL_SCHEMA = (
    "statistics array<string>, bias double, features array<array<long>>, "
    "thresholds array<array<double>>, leaves array<array<double>>"
)


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text in a chunk. Empty texts yield all zeros."""
    text_bytes, (distinct_words, words) = RaggedArray.of_bytes(texts), split_words(
        texts
    )
    distinct_lines, lines = DictionaryEncodedTokens.of_lists(
        pc.split_pattern(texts, "\n")
    )

    def row_mean(rows: RaggedArray, lookup: np.ndarray) -> np.ndarray:
        return rows.having(lookup.take(rows.values)).reduce() / np.maximum(
            rows.lengths, 1
        )

    byte_counts = np.array(
        [np.bincount(row, None, 256) for row in text_bytes.rows()]
    ).reshape(-1, 256)
    columns = {
        name: byte_counts[:, list(class_bytes)].sum(axis=1)
        / np.maximum(text_bytes.lengths, 1)
        for name, class_bytes in _BYTE_CLASSES.items()
    }
    word_lengths = pc.utf8_length(distinct_words).to_numpy().astype(float)
    n_words = words.lengths
    frequencies = _frequencies(words, 1)
    mean_length = row_mean(words, word_lengths)
    ends_sentence = pc.match_substring_regex(distinct_lines, r"[.?!]\s*$").to_numpy(
        zero_copy_only=False
    )
    columns |= {
        "log_words": np.log1p(n_words),
        "mean_word_length": mean_length,
        "word_length_spread": np.sqrt(
            np.abs(row_mean(words, word_lengths**2) - mean_length**2)
        ),
        "short_word_share": row_mean(words, word_lengths <= 3),
        "long_word_share": row_mean(words, word_lengths >= 15),
        "top_word_share": (frequencies.reduce(np.maximum) - 1).clip(0)
        / np.maximum(n_words, 1),
        "repeated_word_share": _repetition_ratio(frequencies),
        "repeated_pair_share": _repetition_ratio(_frequencies(words, 2)),
        "repeated_triple_share": _repetition_ratio(_frequencies(words, 3)),
        "repeated_line_share": _repetition_ratio(_frequencies(lines, 1)),
        "log_words_per_line": np.log1p(n_words / np.maximum(lines.lengths, 1)),
        "full_stop_line_share": row_mean(lines, ends_sentence),
    }
    return np.column_stack([columns[name] for name in STATISTICS])


def _frequencies(items: RaggedArray, size: int) -> RaggedArray:
    """Count the occurrences of each distinct n-gram of ``size`` items in each row."""
    keys = np.zeros(len(items.values), np.uint64)
    for shift in range(size):
        keys = keys * GOLDEN_GAMMA + np.roll(items.values, shift).astype(np.uint64)
    row_prefixes = items.owners().astype(np.uint64) << np.uint64(64 - _ROW_BITS)
    sorted_keys = np.sort(
        (row_prefixes | splitmix64(keys) >> np.uint64(_ROW_BITS))[
            items.places() >= size - 1
        ]
    )
    offsets = lengths_to_offsets(np.maximum(items.lengths - size + 1, 0))
    is_boundary = np.ones(len(sorted_keys) + 1, bool)
    is_boundary[1:-1] = sorted_keys[1:] != sorted_keys[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(np.diff(boundaries), np.searchsorted(boundaries, offsets))


def _repetition_ratio(frequencies: RaggedArray) -> np.ndarray:
    totals = frequencies.reduce()
    return (totals - frequencies.lengths) / np.maximum(totals, 1)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    boosting_config: BoostingConfig = BoostingConfig(),
    seed: int = 0,
) -> BoostedTrees:
    """Train on at most ``max_examples`` documents with a ``quality`` of 0 or 1 in ``labels``.

    Only their statistics are collected to the driver. Null labels and labels with no matching
    document are ignored, conflicting labels are averaged, and documents are deduplicated by
    ``doc_id``. With no training examples, every score is 0.5.
    """
    mean_labels = (
        labels.dropna(subset="quality")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = stratified_sample(
        matched_labels, max_examples, seed, stratum=F.lit(0)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", sanitize_text())
    )

    def extract_features(chunk: pa.RecordBatch) -> ColumnArrays:
        statistics = list(compute_document_statistics(chunk["text"]))
        return {
            "doc_id": chunk["doc_id"],
            "label": chunk["label"],
            "statistics": statistics,
        }

    schema = "doc_id long, label double, statistics array<double>"
    training_table = (
        map_chunks(examples, extract_features, schema, SMALL_CHUNK_BYTES)
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        pc.list_flatten(training_table["statistics"])
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_trees(features, training_table["label"].to_numpy(), boosting_config)


def save_quality_model(spark: SparkSession, model: BoostedTrees, path: str) -> None:
    """Save the model as Parquet for reuse on other corpora. ``path`` must not already exist."""
    trees = [
        array.tolist() for array in (model.features, model.thresholds, model.leaves)
    ]
    spark.createDataFrame(
        [(STATISTICS, model.bias, *trees)], _MODEL_SCHEMA
    ).write.parquet(path)


def load_quality_model(spark: SparkSession, path: str) -> BoostedTrees:
    """The saved model. One that was fitted to other statistics raises ``ValueError``."""
    statistics, bias, *trees = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    if statistics != list(STATISTICS):
        raise ValueError(f"The model in {path} was fitted to other statistics")
    return BoostedTrees(bias, *map(np.array, trees))


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a ``score`` column with the probability that each document is high quality.

    Null text is scored as an empty string. The score depends only on the full, untruncated text,
    so duplicate rows are preserved and texts with equal statistics get equal scores. An existing
    ``score`` column is replaced and other columns are preserved. Empty input yields empty output.
    """

    def score_chunk(chunk: pa.RecordBatch) -> ColumnArrays:
        return {"score": model.predict(compute_document_statistics(chunk["text"]))}

    return with_computed_columns(
        docs,
        score_chunk,
        "score double",
        sanitize_text(),
        chunk_bytes=SMALL_CHUNK_BYTES,
    )
