"""Mix sources to target weights, with a cap on how often each source is repeated.

The word budget is allocated in proportion to weight by water-filling: a source that would exceed
its maximum number of epochs is capped, and the excess is redistributed among the others until none
exceeds its cap. Each document is then emitted once per full epoch of its source, and a seeded
sample is emitted once more for the partial epoch.

The plan is computed from a per-source histogram over size classes and hash buckets, so a skewed
source is reduced to a few thousand rows within each task, and only two sums per water-filling
iteration are collected to the driver. Only the bucket in which a source's sample ends is then
processed at document level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.llm.frames import (
    ASCII_WHITESPACE,
    broadcast_if_small,
    text_or_empty,
    temp_column_name,
)
from fareloom.llm.tasks import configure_workers
from fareloom.operators.sequences import agg_preceding, sort_within_groups
from fareloom.session import materialize_to_parquet

_NUM_BUCKETS = 256
_HASHES_PER_BUCKET = 2**62 // _NUM_BUCKETS
_NUM_SIZE_CLASSES = 64
_BUCKET_KEY_COLUMNS = ["key", "size_class", "lot"]


@dataclass(frozen=True)
class MixConfig:
    """Word budget, epoch cap and sampling seed for a mix."""

    #: Word budget of the mix, as a fraction of the total input word count.
    budget_share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0


def word_count() -> Column:
    """Return the number of words in a document, or 0 for null or empty text."""
    return F.regexp_count(text_or_empty(), F.lit(f"[^{ASCII_WHITESPACE}]+")).cast(
        "long"
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    order = [F.asc_nulls_last("source")]
    sources = sort_within_groups(docs.select("source").distinct(), [], order).numbered(
        "place"
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        (F.col("place") - 1) % len(weight_cycle)
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build a sampling plan per ``source`` from rows of ``doc_id``, ``source`` and ``size``.

    The plan contains the ``source_size``, the ``target`` in words and in ``epochs``, and the hash
    ``cutoffs`` that select the documents of the final partial epoch, to within one document of the
    target. Null is treated as a regular source. A source with a missing, null or non-positive
    weight gets a target of zero, and multiple weights for one source are summed. If the sources
    cannot fill the budget, each contributes its maximum. ``sizes`` is read several times.
    """
    hashed_docs = sizes.select(
        _source_join_key(),
        _size_class(F.col("size")).alias("size_class"),
        _sampling_hash(config).alias("draw"),
        F.coalesce("size", F.lit(0)).alias("words"),
    ).withColumn("lot", F.expr(f"draw div {_HASHES_PER_BUCKET}"))
    histogram = materialize_to_parquet(
        hashed_docs.groupBy(*_BUCKET_KEY_COLUMNS).agg(F.sum("words").alias("words"))
    )
    weight = F.sum("weight").alias("weight")
    source_weights = weights.where("weight > 0").groupBy(_source_join_key()).agg(weight)
    sources = materialize_to_parquet(
        histogram.groupBy("key")
        .agg(F.sum("words").alias("source_size"))
        .join(source_weights, "key", "left")
        .withColumn("weight", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)))
    )
    size = F.col("source_size")
    cap = F.col("source_size") * float(config.max_epochs)
    allocation = F.col("weight") * _solve_words_per_weight(sources, cap, config)
    epochs = (
        F.when(size == 0, 0.0)
        .when(allocation >= cap, config.max_epochs)
        .otherwise(allocation / size)
    )
    targets = sources.select(
        "key", size, F.least(allocation, cap).alias("target"), epochs.alias("epochs")
    )

    def compute_cutoffs(group: pa.Table) -> pa.Table:
        word_counts = np.zeros((_NUM_SIZE_CLASSES, _NUM_BUCKETS), np.int64)
        word_counts[group["size_class"].to_numpy(), group["lot"].to_numpy()] = group[
            "words"
        ].to_numpy()
        fraction = group["epochs"][0].as_py() % 1
        bucket_counts, size_class, remaining_words = _choose_partial_bucket(
            word_counts, _choose_bucket_counts(word_counts, fraction), fraction
        )
        cutoff_columns = {
            "cutoffs": [bucket_counts * _HASHES_PER_BUCKET],
            "size_class": [size_class],
            "lot": [bucket_counts[size_class]],
            "wanted": [remaining_words],
        }
        return pa.table(
            {name: group[name][:1] for name in summary_columns} | cutoff_columns
        )

    configure_workers(sizes.sparkSession)
    summary_columns = ["source", "source_size", "target", "epochs"]
    source_type = sizes.schema["source"].dataType.simpleString()
    schema = (
        f"source {source_type}, source_size long, target double, epochs double, "
        "cutoffs array<long>, size_class long, lot long, wanted double"
    )
    coarse_plan = materialize_to_parquet(
        histogram.join(targets, "key")
        .withColumn("source", F.col("key.source"))
        .drop("key")
        .groupBy("source")
        .applyInArrow(compute_cutoffs, schema)
    ).withColumn("key", _source_join_key())

    def refine_cutoff(cutoff: Column, size_class: Column) -> Column:
        return F.coalesce(
            F.when(size_class == F.col("size_class"), F.col("last_draw") + 1), cutoff
        )

    joined = coarse_plan.join(
        _find_hash_cutoffs(
            hashed_docs, coarse_plan.select(*_BUCKET_KEY_COLUMNS, "wanted")
        ),
        "key",
        "left",
    )
    return materialize_to_parquet(
        joined.select(
            *summary_columns, F.transform("cutoffs", refine_cutoff).alias("cutoffs")
        )
    )


def with_copy_counts(
    docs: DataFrame, plan: DataFrame, size: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add ``copies``, the number of times each row appears in the mix, given its ``size``."""
    plan_column_name = temp_column_name()
    plan_structs = plan.select(
        F.struct("source", "epochs", "cutoffs").alias(plan_column_name)
    )
    source_plan = F.col(plan_column_name)
    in_partial_epoch = (
        _sampling_hash(config) < source_plan["cutoffs"][_size_class(size)]
    )
    joined = docs.join(
        broadcast_if_small(plan_structs, 1024 * plan.count()),
        F.col("source").eqNullSafe(source_plan["source"]),
        "left",
    )
    copies = F.coalesce(
        F.floor(source_plan["epochs"]) + in_partial_epoch.cast("long"), F.lit(0)
    )
    return joined.withColumn("copies", copies).drop(plan_column_name)


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Resample rows to the target mix, adding a ``copies`` count and a zero-based ``copy`` index.

    ``weights`` has ``source`` and ``weight`` columns; see :func:`plan_mix`. Sampling depends only
    on the seed, the id and the length, so it is deterministic, and rows that match on these are
    selected or dropped together. Null and empty texts count as zero words and are sampled at the
    same rate as the rest of their source, or never if the source has no words. Long texts are never
    truncated. Existing columns with the output names are overwritten and all others are preserved.
    Empty input produces empty output.
    """
    sizes = materialize_to_parquet(
        docs.select("doc_id", "source", word_count().alias("size"))
    )
    plan = plan_mix(sizes, weights, config)
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    return with_copy_counts(docs, plan, word_count(), config).withColumn(
        "copy", F.explode(copy_indices)
    )


def _source_join_key() -> Column:
    """Return a null-safe join key: structs wrapping a null source compare equal in a join."""
    return F.struct("source").alias("key")


def _size_class(size: Column) -> Column:
    """Return the bit length of ``size``, referencing it only once since it may scan the text."""
    return F.length(F.bin(2 * F.coalesce(size, F.lit(0)) + 1)) - 1


def _sampling_hash(config: MixConfig) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id"), 2)


def _find_hash_cutoffs(hashed_docs: DataFrame, partial_buckets: DataFrame) -> DataFrame:
    """Find the hash cutoff in each source's partial bucket that best matches ``wanted`` words."""
    words_per_hash = (
        hashed_docs.join(
            broadcast_if_small(partial_buckets, 256 * partial_buckets.count()),
            _BUCKET_KEY_COLUMNS,
        )
        .groupBy("key", "wanted", "draw")
        .agg(F.sum("words").alias("words"))
    )
    return (
        sort_within_groups(words_per_hash, ["key"], ["draw"])
        .with_totals(before=agg_preceding(F.sum, F.col("words")))
        .rows()
        .where(F.coalesce("before", F.lit(0)) + F.col("words") / 2 < F.col("wanted"))
        .groupBy("key")
        .agg(F.max("draw").alias("last_draw"))
    )


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, config: MixConfig
) -> float:
    """Compute the words per unit of weight allocated to uncapped sources, by water-filling.

    Each iteration caps the sources whose allocation has reached their limit and redistributes the
    remaining budget. The rate only increases, so the loop ends once no further source is capped.
    """
    words_per_weight, weight = 0.0, F.col("weight")
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining_words, remaining_weight = sources.agg(
            F.sum("source_size") * config.budget_share
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not remaining_weight
            or remaining_words / remaining_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = remaining_words / remaining_weight


def _choose_bucket_counts(word_counts: np.ndarray, fraction: float) -> np.ndarray:
    """Choose how many buckets to select per size class to sample ``fraction`` of all words.

    Classes are processed from longest to shortest, and each compensates for the accumulated error.
    This preserves the source's length distribution and ends within about one bucket of short
    documents of the target. Keeping the target reachable takes priority over minimising the error.
    """
    target_words = fraction * word_counts.sum()
    seen_words = 0
    selected_words = 0
    cutoffs = np.full(len(word_counts), round(fraction * _NUM_BUCKETS), np.int64)
    for size_class in np.flatnonzero(word_counts.any(axis=1))[::-1]:
        candidate_totals = selected_words + np.concatenate(
            [[0], np.cumsum(word_counts[size_class])]
        )
        seen_words += word_counts[size_class].sum()
        infeasibility = np.maximum(
            candidate_totals - target_words,
            target_words - candidate_totals - (word_counts.sum() - seen_words),
        )
        cutoff = np.lexsort(
            [np.abs(candidate_totals - fraction * seen_words), infeasibility.clip(0)]
        )[0]
        cutoffs[size_class], selected_words = cutoff, candidate_totals[cutoff]
    return cutoffs


def _choose_partial_bucket(
    word_counts: np.ndarray, bucket_counts: np.ndarray, fraction: float
) -> tuple[np.ndarray, int, float]:
    """Choose a partial bucket in the shortest size class that can absorb the remaining error.

    Returns the number of full buckets per class, the chosen class, and the number of words needed
    from its next bucket.
    """
    cumulative_words = np.cumsum(np.pad(word_counts, ((0, 0), (1, 0))), axis=1)
    selected_words = cumulative_words[np.arange(len(word_counts)), bucket_counts]
    target_words = selected_words + fraction * word_counts.sum() - selected_words.sum()
    size_class = int(
        np.argmin(
            np.maximum(-target_words, target_words - cumulative_words[:, -1]).clip(0)
        )
    )
    if target_words[size_class] != selected_words[size_class]:
        bucket_counts = bucket_counts.copy()
        bucket_counts[size_class] = np.searchsorted(
            cumulative_words[size_class, 1:], target_words[size_class], "right"
        )
    return (
        bucket_counts,
        size_class,
        float(
            target_words[size_class]
            - cumulative_words[size_class, bucket_counts[size_class]]
        ),
    )
