"""Corpus pipeline from raw documents to training token ids: filter, deduplicate, mix and encode.

Each stage takes a session, the previous stage's output and the input table directory. All stages
except the last return rows with the ``documents`` schema.

Every stage drops extra columns regardless of name, processes texts without truncation, treats
duplicate rows consistently and returns an empty result for empty input.
"""

from __future__ import annotations

import warnings
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.llm import (
    language,
    merge_dropout,
    mixing,
    near_duplicates,
    quality_classifier,
    queries,
)
from fareloom.llm.piece_model import SentencePieceModel, get_tokenizer_path
from fareloom.session import scratch_scope

#: Minimum fraction of a document's words that must be in a single known language.
MIN_LANGUAGE_SHARE = 0.5
OUTPUT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels table.

    Null text is scored as empty text, and the threshold is inclusive. Raises ``ValueError`` if the
    labels are too few or too uniform, since a constant model would keep or drop the entire corpus.
    If no document is labeled, warns and keeps all documents.
    """
    docs = docs.select(*OUTPUT_COLUMNS)
    labels = queries.read_training_labels(spark, sf_dir)
    if labels.dropna(subset="quality").join(docs, "doc_id", "left_semi").isEmpty():
        warnings.warn(
            "No document has a quality label, so none is dropped for its quality"
        )
        return docs
    model = quality_classifier.train_quality_model(docs, labels)
    if model.is_constant:
        raise ValueError(
            "The quality labels tell no documents apart: label more good and bad ones, "
            "or run with skip=['quality_classifier']"
        )
    scored_df = quality_classifier.score_quality(docs, model)
    return scored_df.where(F.col("score") >= queries.MIN_QUALITY).select(
        *OUTPUT_COLUMNS
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or lack a dominant language; impute null ``lang``.

    The model is trained on the documents' own ``lang`` column. If no text containing a letter is
    labeled, warns and keeps all documents. A text that is exactly half in one language is kept.
    """
    docs = docs.select(*OUTPUT_COLUMNS)
    model = language.train_language_model(docs.where(~queries.held_out()))
    if not model.languages:
        warnings.warn("No document has a language, so none is dropped for its language")
        return docs
    return (
        language.identify_languages(docs, model)
        .where(F.col("score") >= MIN_LANGUAGE_SHARE)
        .withColumn("lang", F.coalesce("lang", "lang_pred"))
        .select(*OUTPUT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id in each cluster.

    Rows with no words or a null id never match and are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs.select(*OUTPUT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to match its target weight.

    Upsampled copies keep the original document id.
    """
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_documents(docs.select(*OUTPUT_COLUMNS), weights).select(
        *OUTPUT_COLUMNS
    )


def encode_with_dropout(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode rows as token ids. Upsampled rows are numbered in ``copy`` and segmented differently.

    Copies are detected by adjacency to avoid shuffling text, so numbering restarts when an input
    split separates them. Null and empty texts produce no token ids.
    """
    model = SentencePieceModel(get_tokenizer_path(queries.PIECE_VOCABULARY_FILE))
    encoded_df = merge_dropout.encode_documents(
        docs.select(*OUTPUT_COLUMNS), model, vary_copies=True
    )
    return encoded_df.select("doc_id", "copy", "lang", "source", "ids", "n_tokens")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_with_dropout),
]


def run(spark: SparkSession, sf_dir: str, skip: Collection[str] = ()) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in shared storage.

    A stage's output and intermediate tables are deleted once they are no longer needed, so at most
    two versions of the corpus are stored at a time. Stages named in ``skip`` are not run.
    """
    if unknown_stages := set(skip) - dict(STAGES).keys():
        raise ValueError(f"There are no such stages to skip: {sorted(unknown_stages)}")
    stages = [stage for name, stage in STAGES if name not in skip]

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return queries.read_documents(spark, sf_dir)
        stage = stages[n_stages - 1]
        with scratch_scope() as materialize:
            return materialize(stage(spark, run_stages(n_stages - 1), sf_dir))

    return run_stages(len(stages))
