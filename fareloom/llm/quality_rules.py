"""Quality rules: reject documents whose statistics are unusual for their language and source.

Two fixed rules remove texts that are too short or mostly repetition. The rest are compared with a
robust estimate of their own group, which junk cannot drag towards itself. Only built-in
expressions are used, and the texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.text import bind
from fareloom.llm import robust
from fareloom.llm.frames import (
    ASCII_WHITESPACE,
    broadcast_if_small,
    make_struct,
    text_or_empty,
    words,
)
from fareloom.session import materialize_to_parquet

_SYMBOLS_PATTERN = "[#*$%&|<>]+"
_UPPERCASE_PATTERN = r"\p{Lu}+"
_REPEAT_WINDOW_WORDS = 3
_POSITION_BITS = 30
_GLOBAL_GROUP_ID = 0


@dataclass(frozen=True)
class QualityRules:
    """Limits of the fixed rules and of the outlier test."""

    min_words: int = 50
    max_repeat_percent: int = 50
    #: The share of a group taken to be sound. More junk than the rest can hide itself.
    support: float = 0.75
    #: The share of normally distributed documents that would be kept.
    confidence: float = 0.9999
    #: A smaller group is compared with its language, and a smaller language with the whole corpus.
    min_group_size: int = 50
    #: Differences that never matter: in log word length, then in the angular shares of symbols,
    #: capitals, repeated lines and repeated words. Most sound texts have none of some of these.
    least_spreads: tuple[float, ...] = (0.05, 0.04, 0.05, 0.15, 0.15)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, ``lang`` and ``source`` with counts over its whole text.

    They are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words`` (words in a three-word window that occurs more than
    once), ``n_lines`` (with a word) and ``n_capitals``. All are 0 for a null or empty text.
    """
    text, lines = F.col("text"), F.col("lines")
    worded = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{ASCII_WHITESPACE}]")
    )

    def n_matching(pattern: str) -> Column:
        return F.length(F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), ""))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": n_matching(_SYMBOLS_PATTERN),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size(lines),
        "n_capitals": n_matching(_UPPERCASE_PATTERN),
    }
    keys = ["doc_id", "lang", "source"]
    return (
        docs.select(*keys, text_or_empty().alias("text"))
        .withColumns({"words": words(text), "lines": worded})
        .select(
            *keys, *[count.cast("long").alias(name) for name, count in counts.items()]
        )
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """One verdict per row: :func:`text_statistics`, ``base_failed``, ``distance`` and ``kept``.

    ``distance`` is the Mahalanobis distance from the rows of the same language and source that
    pass the fixed rules; null is a language or source like any other. If those rows are too few,
    the whole language stands in for them, or else the whole corpus. It is null, and the fixed
    rules alone decide, if even the whole corpus is too small for an estimate. ``judged_by`` says
    which it was: ``group``, ``language``, ``corpus`` or null. Null and empty texts fail the fixed
    rules. Repeated rows each count and get the same verdict. A text exactly on a limit is kept, and
    long texts are counted whole. Other input columns are ignored, and no rows give no rows.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    measured = materialize_to_parquet(compute_text_statistics(docs)).withColumn(
        "base_failed", base_failed
    )
    own_group = F.xxhash64(F.to_json(F.struct("lang", "source")))
    # The tag tells a whole language from its rows without a source, as JSON leaves nulls out.
    language = F.xxhash64(F.lit("language"), F.to_json(F.struct("lang")))
    placed = measured.withColumns(
        {"group": own_group, "language": language, "point": _build_feature_vector()}
    )
    points = placed.where(~F.col("base_failed")).select(
        F.explode(F.array("group", "language", F.lit(_GLOBAL_GROUP_ID))).alias("group"),
        "point",
    )
    estimates = materialize_to_parquet(
        robust.estimate_robust_covariance(
            points, rules.least_spreads, rules.support
        ).where(F.col("n") >= rules.min_group_size)
    )
    n_bytes = 512 * estimates.count()
    of_languages = estimates.select(
        F.col("group").alias("language"), F.col("estimate").alias("of_language")
    )
    of_corpus = (
        estimates.where(F.col("group") == _GLOBAL_GROUP_ID).select("estimate").scalar()
    )
    dimensions = len(rules.least_spreads)
    squared = robust.squared_mahalanobis_distance(
        F.col("point"), F.col("estimate"), dimensions
    )
    unusual = F.col("distance") ** 2 > robust.chi_square_quantile(
        rules.confidence, dimensions
    )
    judged_by = (
        F.when(F.isnotnull("estimate"), "group")
        .when(F.isnotnull("of_language"), "language")
        .when(F.isnotnull("of_corpus"), "corpus")
    )
    nearest = F.coalesce("estimate", "of_language", "of_corpus")
    return (
        placed.join(broadcast_if_small(estimates, n_bytes), "group", "left")
        .join(broadcast_if_small(of_languages, n_bytes), "language", "left")
        .withColumn("of_corpus", of_corpus)
        .withColumns({"estimate": nearest, "judged_by": judged_by})
        .select(
            *measured.columns, F.sqrt(F.abs(squared)).alias("distance"), "judged_by"
        )
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(unusual, F.lit(False)))
    )


def _build_feature_vector() -> Column:
    """The statistics, transformed so that their spread hardly depends on their level."""

    def angle(part: str, whole: str) -> Column:
        return F.asin(F.sqrt(F.col(part) / F.greatest(whole, F.lit(1))))

    coordinates = [
        F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)),
        angle("n_symbols", "word_chars"),
        angle("n_capitals", "word_chars"),
        angle("n_dup_lines", "n_lines"),
        angle("n_repeat_words", "n_words"),
    ]
    return F.array(*map(robust.on_grid, coordinates))


def _filter_repeated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their ``key``, by which they sort, with another."""

    def beside_a_twin(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, at: key(item).isin(
                key(F.get(ordered, at - 1)), key(F.get(ordered, at + 1))
            ),
        )

    return bind(F.sort_array(items), beside_a_twin)


def _count_repeated_words(tokens: Column) -> Column:
    """Sorting numbers finds the windows whose hashes recur; only those are compared as text."""

    def window(place: Column) -> list[Column]:
        return [tokens[place + step] for step in range(_REPEAT_WINDOW_WORDS)]

    def hash_and_place(_: Column, place: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(place)), _POSITION_BITS).bitwiseOR(place)

    def spelled_out(packed: Column) -> Column:
        place = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return make_struct(window=F.concat_ws(" ", *window(place)), place=place)

    hashed = F.transform(
        F.slice(tokens, _REPEAT_WINDOW_WORDS, F.size(tokens)), hash_and_place
    )
    suspects = _filter_repeated_items(
        hashed, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    repeats = _filter_repeated_items(
        F.transform(suspects, spelled_out), lambda suspect: suspect["window"]
    )
    covered = F.transform(
        repeats["place"],
        lambda place: F.sequence(place, place + _REPEAT_WINDOW_WORDS - 1),
    )
    return F.size(F.array_distinct(F.flatten(covered)))
