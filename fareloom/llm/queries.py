"""Jobs that each apply one corpus operator to a full table in an input directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.llm import (
    embedding_duplicates,
    fingerprints,
    language,
    licenses,
    merge_dropout,
    mixing,
    near_duplicates,
    periodic_runs,
    quality_classifier,
    quality_rules,
    token_counts,
    token_files,
    whitening,
)
from fareloom.llm.frames import broadcast_if_small, text_or_empty
from fareloom.llm.json_tokenizer import JsonTokenizer
from fareloom.llm.minhash import LSHForestConfig
from fareloom.llm.piece_model import SentencePieceModel, get_tokenizer_path
from fareloom.llm.vectors import is_finite
from fareloom.session import new_scratch_path, scratch_scope, materialize_to_parquet

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.7
GRID_STEPS = 256
WHITENED_COMPONENTS = 4


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with one row per document."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, with one ``embedding`` per ``vec_id``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def held_out() -> Column:
    """Return whether a document is in the 25% holdout split, which is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels of the documents that are not held out."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and a sketch for comparison with later versions."""
    fingerprints_df = fingerprints.fingerprint_documents(
        read_documents(spark, data_dir)
    )
    return fingerprints_df.select("doc_id", "fingerprint", "sketch")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (85% shingle similarity) and whether it is kept."""
    return near_duplicates.find_near_duplicate_groups(
        read_documents(spark, data_dir), LSHForestConfig(min_percent=85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, capped at three epochs."""
    size = mixing.word_count().alias("size")
    sizes = materialize_to_parquet(
        read_documents(spark, data_dir).select("doc_id", "source", size)
    )
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    targets = plan.select(F.col("source").alias("planned"), "source_size", "target")
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return (
        mixing.with_copy_counts(sizes, plan, F.col("size"))
        .join(
            broadcast_if_small(targets, 256 * plan.count()),
            F.expr("source <=> planned"),
        )
        .select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
        )
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its per-language spans."""
    docs = read_documents(spark, data_dir)
    model = language.train_language_model(docs.where(~held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def token_file_index(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the corpus to ``path`` as token files, then read them back and return their index."""
    path = path or new_scratch_path(spark)
    tokenizer = JsonTokenizer(get_tokenizer_path(WORD_VOCABULARY_FILE))
    token_files.write_token_files(
        read_documents(spark, data_dir), path, tokenizer, EOS_TOKEN_ID
    )
    return token_files.read_token_files(spark, path, with_ids=False)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and outlier test."""
    return quality_rules.apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
        "judged_by",
    )


def dropout_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids under BPE dropout and whether they round-trip to its text."""
    model = SentencePieceModel(get_tokenizer_path(PIECE_VOCABULARY_FILE))
    encoded = merge_dropout.encode_documents(read_documents(spark, data_dir), model)
    return merge_dropout.decode_documents(encoded, model).select(
        "doc_id",
        "ids",
        "n_tokens",
        (F.col("decoded") == text_or_empty()).alias("lossless"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    model = SentencePieceModel(get_tokenizer_path(PIECE_VOCABULARY_FILE))
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return token_counts.count_tokens(read_documents(spark, data_dir), model).select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and return each document's score and predicted label."""
    docs = read_documents(spark, data_dir)
    model = quality_classifier.train_quality_model(
        docs, read_training_labels(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and their positions."""
    return licenses.scan_licenses(read_documents(spark, data_dir))


def repeated_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic word runs and its text with each collapsed to one period."""
    runs_df = periodic_runs.find_periodic_runs(read_documents(spark, data_dir))
    return runs_df.select("doc_id", "n_words", "n_dropped", "runs", "collapsed")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (cosine >= 0.95), its duplicate group and whether it is kept."""
    return embedding_duplicates.find_embedding_duplicate_groups(
        read_embeddings(spark, data_dir)
    )


@scratch_scope()
def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite vector's leading whitened coordinates, with one row per component.

    Vectors are quantized by rounding down to a grid and deduplicated before fitting, so duplicates
    cannot bias the components. ``deviation`` is the squared distance from the mean times ``n``
    squared, which is an integer; it is null on overflow.
    """
    quantized = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * GRID_STEPS)
    )
    finite_df = read_embeddings(spark, data_dir).where(is_finite(F.col("embedding")))
    quantized_df = finite_df.select("vec_id", quantized.alias("embedding"))
    distinct_df = materialize_to_parquet(quantized_df.select("embedding").distinct())
    model = whitening.fit_whitening(distinct_df, WHITENED_COMPONENTS)
    # Safe to collect: one row per dimension, and the fit has already bounded the dimension count.
    sums = (
        distinct_df.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.try_sum("col"))
        .collect()
    )

    def center_and_scale(value: Column, total: Column) -> Column:
        return F.try_subtract(F.try_multiply(F.coalesce(value, F.lit(0)), n), total)

    def add_square(acc: Column, value: Column) -> Column:
        return F.try_add(acc, F.try_multiply(value, value))

    n = F.lit(model.count).cast("long")
    totals = [total for _, total in sorted(sums)]
    centered = F.zip_with(
        "embedding", F.lit(totals).cast("array<long>"), center_and_scale
    )
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        whitening.whiten(quantized_df, model)
        .withColumn(
            "deviation", F.aggregate(centered, F.lit(0).cast("long"), add_square)
        )
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            explained[F.col("place")].alias("explained"),
            F.lit(whitening.identity_error(distinct_df, model)).alias("identity_error"),
        )
    )
