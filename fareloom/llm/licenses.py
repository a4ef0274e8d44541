"""Fuzzy detection of license notices anywhere in a document.

Texts and templates are split into overlapping windows of word shingles. When a text window shares
a MinHash band with a template window, that template becomes a candidate for that region of the
text. Candidates are verified by exact containment: the fraction of the template's shingles found
in the passage. The cost per word is independent of the number of templates. Only built-in Spark
expressions are used.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.functions.text import bind
from fareloom.llm.frames import broadcast_if_small, make_struct, text_or_empty
from fareloom.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from fareloom.session import materialize_to_parquet


@dataclass(frozen=True)
class LicenseScanConfig:
    """Match threshold and MinHash LSH parameters for candidate retrieval."""

    min_containment: float = 0.8
    shingle_words: int = 3
    #: Window size and stride between consecutive text windows, both in shingles.
    window: int = 4
    stride: int = 3
    #: MinHashes per band. Use one for short notices and more for long templates.
    band_rows: int = 1
    max_miss_chance: float = 1e-4

    def __post_init__(self) -> None:
        if not 0 < self.stride < self.window:
            raise ValueError(
                "Windows must overlap: the stride lies between 0 and the window"
            )

    def least_similarity(self, n_shingles: int) -> float:
        """Return a lower bound on the Jaccard similarity of the best window pair in any match.

        Each edit costs a shingle, so the limited number of edits leaves one run of shingles
        intact. Because windows overlap, the start of that run falls within a single window.
        """
        n_required = math.ceil(self.min_containment * n_shingles - 1e-9)
        intact_run_length = math.ceil(n_required / (n_shingles - n_required + 1))
        n_shared = min(intact_run_length, self.window - self.stride + 1)
        return n_shared / (self.window + min(self.window, n_shingles) - n_shared)

    def bands(self, template_sizes: Sequence[int]) -> int:
        """Return the minimum number of bands that meets ``max_miss_chance`` for every template."""
        collision_prob = (
            min(map(self.least_similarity, template_sizes)) ** self.band_rows
        )
        return math.ceil(
            math.log(self.max_miss_chance) / math.log(max(1 - collision_prob, 1e-12))
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, the sorted ``licenses`` in its text and their ``matches``.

    Each match contains the passage's ``first_word`` and ``last_word`` (zero-based indices of
    alphanumeric tokens), its ``license`` and its ``containment``. A template can match any number
    of times, but every match must include all its required phrases (``essentials``).

    Overlapping passages are ranked by whether they follow the template's order, then by matched
    minus missing shingles, then by least padding. This prevents a notice from being merged with an
    adjacent one or also reported as a similar license, even one whose full text it contains. Only
    selected matches suppress other passages.

    Null or empty texts and null ids get empty arrays. Rows with the same id are treated as one
    document and share its matches. Long texts are never truncated. Other columns are ignored.
    Empty input produces empty output.
    """
    templates_df = _build_template_table(docs.sparkSession, templates, config)
    template_sizes = templates_df.agg(F.collect_set(F.size("shingles"))).first()[0]
    if not template_sizes or min(template_sizes) == 0:
        raise ValueError(
            f"Give at least one template, each of {config.shingle_words} words or more"
        )
    n_bands = config.bands(template_sizes)
    index_df = materialize_to_parquet(
        _compute_band_keys(templates_df, 1, n_bands, config)
        .select("key", "template", "reach")
        .distinct()
    )

    texts_df = docs.select("doc_id", "text")
    hits_df = materialize_to_parquet(
        _compute_band_keys(
            texts_df.select("doc_id", _tokenize().alias("tokens")),
            config.stride,
            n_bands,
            config,
        )
        .join(broadcast_if_small(index_df, 32 * index_df.count()), "key")
        .select(
            "doc_id",
            "template",
            "reach",
            F.expr("int(start div reach)").alias("region"),
        )
        .distinct()
    )
    doc_hits_df = hits_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("template", "reach", "region")).alias("spots")
    )
    template_bytes = sum(
        16 * config.shingle_words * len(template.text) for template in templates
    )
    candidates_df = (
        texts_df.join(broadcast_if_small(doc_hits_df, 80 * hits_df.count()), "doc_id")
        .select("doc_id", F.inline(bind(_tokenize(), _extract_excerpts)))
        .join(
            broadcast_if_small(templates_df.drop("tokens"), template_bytes), "template"
        )
    )
    matches = F.coalesce("matches", F.array())
    return (
        docs.select("doc_id")
        .join(
            _select_best_matches(_verify_candidates(candidates_df, config)),
            "doc_id",
            "left",
        )
        .select(
            "doc_id",
            F.sort_array(F.array_distinct(matches["license"])).alias("licenses"),
            matches.alias("matches"),
        )
    )


def _tokenize(text: Column | None = None) -> Column:
    text = text_or_empty() if text is None else text
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _build_shingles(tokens: Column, config: LicenseScanConfig) -> Column:
    return F.transform(
        F.slice(tokens, config.shingle_words, F.size(tokens)),
        lambda _, i: F.array_join(F.slice(tokens, i + 1, config.shingle_words), " "),
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], config: LicenseScanConfig
) -> DataFrame:
    """Build a table of template ``tokens``, ordered shingles (``wording``) and distinct ``shingles``.

    ``essential`` holds the positions in ``wording`` that a match must include. A match of up to
    ``reach`` words always fits within a single excerpt.
    """
    template_array = F.from_json(
        F.lit(json.dumps([template._asdict() for template in templates])),
        "array<struct<license: string, text: string, essentials: array<string>>>",
    )
    required_positions = F.transform(
        F.flatten(
            F.transform(
                "essentials", lambda phrase: _build_shingles(_tokenize(phrase), config)
            )
        ),
        lambda shingle: F.array_position("wording", shingle).cast("int"),
    )
    return materialize_to_parquet(
        spark.range(1, numPartitions=1)
        .select(F.posexplode(template_array).alias("template", "given"))
        .select("template", "given.*")
        .withColumn("tokens", _tokenize())
        .withColumn("wording", _build_shingles(F.col("tokens"), config))
        .withColumn("shingles", F.array_distinct("wording"))
        .withColumn("reach", 2 * F.size("tokens") + config.window)
        .withColumn("essential", required_positions)
        .drop("text", "essentials")
    )


def _compute_band_keys(
    df: DataFrame, stride: int, n_bands: int, config: LicenseScanConfig
) -> DataFrame:
    """Explode ``tokens`` into one row per window ``start`` and band, with the LSH band ``key``.

    Using scalar columns instead of higher-order functions keeps this in whole-stage codegen, so
    the exploded rows are never materialized. Slots past the last token repeat the last shingle.
    """
    tokens = F.col("tokens")
    last_shingle = F.greatest(F.size(tokens) - config.shingle_words, F.lit(0))
    last_start = F.greatest(last_shingle - config.window + stride, F.lit(0))

    def hash_shingle(slot: int) -> Column:
        position = F.least(F.col("start") + slot, last_shingle)
        return F.xxhash64(
            *[F.get(tokens, position + i) for i in range(config.shingle_words)]
        )

    shingle_cols = {
        f"shingle_{slot}": hash_shingle(slot) for slot in range(config.window)
    }

    def compute_minhash(band_row: int) -> Column:
        seed = F.col("band") * config.band_rows + band_row
        return F.least(
            *[F.xxhash64(F.col(name).bitwiseXOR(seed)) for name in shingle_cols]
        )

    return (
        df.withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(stride)))
        )
        .withColumns(shingle_cols)
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1))))
        .withColumn("key", F.xxhash64(*map(compute_minhash, range(config.band_rows))))
    )


def _extract_excerpts(tokens: Column) -> Column:
    """Slice out each hit's region plus one on each side, to avoid copying the full text per row."""

    def build_excerpt(hit: Column) -> Column:
        offset = F.greatest((hit["region"] - 1) * hit["reach"], F.lit(0))
        excerpt_tokens = F.slice(tokens, offset + 1, 3 * hit["reach"])
        return make_struct(
            template=hit["template"], offset=offset, tokens=excerpt_tokens
        )

    return F.transform("spots", build_excerpt)


def _verify_candidates(
    candidates_df: DataFrame, config: LicenseScanConfig
) -> DataFrame:
    """Return the passages in the candidate excerpts that meet the containment threshold.

    A passage starts at the beginning of a run of template shingles and ends on a template shingle
    it has not yet seen. If the next word would improve it, the longer passage is used instead.
    """
    ranks, remaining_ranks, lengths, length = map(
        F.col, ("ranks", "ahead", "lengths", "length")
    )

    def meets_threshold(n_shared: Column) -> Column:
        return n_shared / F.size("shingles") >= config.min_containment

    def mark_run_start(rank: Column, i: Column) -> Column:
        prev_rank = F.coalesce(F.get(ranks, i - 1), F.lit(0))
        return F.when((rank > 0) & ~prev_rank.between(1, rank - 1), i)

    # A rank is the 1-based position of a shingle's first occurrence in the template, or 0 if absent.
    shingle_ranks = F.transform(
        "nearby", lambda shingle: F.array_position("wording", shingle).cast("int")
    )
    matched_ranks = F.array_remove(F.array_distinct(remaining_ranks), 0)
    n_shared = F.col("at") + 1
    first_word = F.col("offset") + F.col("start")
    is_extendable = F.get(lengths, n_shared).eqNullSafe(length + 1) & (
        length != F.col("ordered_length")
    )
    missing_required = F.array_except(
        "essential", F.slice(remaining_ranks, 1, length.cast("int"))
    )
    # Name-only templates must match contiguously, not as fragments of two other license names.
    is_fragmented = (F.size("essential") == F.size("wording")) & (
        length > F.size("wording")
    )
    return (
        candidates_df.withColumn("nearby", _build_shingles(F.col("tokens"), config))
        .where(meets_threshold(F.size(F.array_intersect("shingles", "nearby"))))
        .withColumn("ranks", shingle_ranks)
        .withColumn(
            "start", F.explode(F.array_compact(F.transform(ranks, mark_run_start)))
        )
        .withColumn("ahead", F.slice(ranks, F.col("start") + 1, F.size(ranks)))
        .withColumn(
            "lengths",
            F.transform(
                matched_ranks, lambda rank: F.array_position(remaining_ranks, rank)
            ),
        )
        .where(meets_threshold(F.size(matched_ranks)))
        .withColumn(
            "ordered_length", _ordered_prefix_length(remaining_ranks, F.col("wording"))
        )
        .select("*", F.posexplode(lengths).alias("at", "length"))
        .where(
            meets_threshold(n_shared)
            & ~is_extendable
            & (F.size(missing_required) == 0)
            & ~is_fragmented
        )
        .select(
            "doc_id",
            "template",
            "license",
            (n_shared / F.size("shingles")).alias("containment"),
            (2 * n_shared - F.size("shingles")).alias("evidence"),
            F.greatest(length - F.size("wording"), F.lit(0)).alias("padding"),
            (length <= F.col("ordered_length")).alias("in_order"),
            first_word.cast("long").alias("first_word"),
            (first_word + length + config.shingle_words - 2).alias("last_word"),
        )
    )


def _ordered_prefix_length(ranks: Column, template_shingles: Column) -> Column:
    """Return the length of the longest prefix of ``ranks`` that follows the template's order."""

    def advance(acc: Column, rank: Column) -> Column:
        position = acc["place"]
        remaining = F.slice(template_shingles, position + 1, F.size(template_shingles))
        step = F.nullif(
            F.array_position(remaining, F.get(template_shingles, rank - 1)).cast("int"),
            F.lit(0),
        )
        next_position = (
            F.when(rank == 0, position)
            .when(rank > position, rank)
            .otherwise(position + step)
        )
        return make_struct(
            place=next_position,
            length=acc["length"] + next_position.isNotNull().cast("int"),
        )

    return F.aggregate(ranks, make_struct(place=F.lit(0), length=F.lit(0)), advance)[
        "length"
    ]


def _select_best_matches(verified_df: DataFrame) -> DataFrame:
    """Return each document's non-overlapping ``matches``, sorted by position.

    The end of one notice and the start of the next can together contain a full template, so
    out-of-order passages are considered only if they do not overlap a selected in-order passage.
    """
    first = F.col("first_word")
    last = F.col("last_word")
    in_order = F.col("in_order")
    doc_window = Window.partitionBy("doc_id")
    prev_match_end = F.max(F.when(in_order, last)).over(doc_window.orderBy(first))
    next_match_start = F.min(F.when(in_order, first)).over(
        doc_window.orderBy(first.desc())
    )
    passages_df = materialize_to_parquet(verified_df)
    remaining_df = (
        _resolve_overlaps(passages_df.where(in_order))
        .unionByName(passages_df.where(~in_order))
        .withColumn("taken", (prev_match_end >= first) | (next_match_start <= last))
        .where(in_order | ~F.coalesce("taken", F.lit(False)))
        .drop("taken")
    )
    match = F.struct("first_word", "last_word", "license", "containment")
    return (
        _resolve_overlaps(remaining_df)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )


def _resolve_overlaps(passages_df: DataFrame) -> DataFrame:
    """Greedily select passages by priority, skipping any that overlap one already selected.

    Each group of transitively overlapping passages is resolved independently, so passages in
    different groups are never compared.
    """
    first = F.col("first_word")
    last = F.col("last_word")
    position_window = Window.partitionBy("doc_id").orderBy(first)
    prev_max_end = F.max(last).over(
        position_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    priority = make_struct(
        evidence=F.col("evidence"),
        tightness=-F.col("padding"),
        containment=F.col("containment"),
        brevity=first - last,
        earliness=-first,
        precedence=-F.col("template"),
    )
    passage = F.struct(*passages_df.drop("doc_id").columns)
    ranked_passages = F.sort_array(
        F.collect_set(make_struct(merit=priority, passage=passage)), asc=False
    )

    def append_if_disjoint(selected: Column, candidate: Column) -> Column:
        has_overlap = F.exists(
            selected,
            lambda other: (other["first_word"] <= candidate["last_word"])
            & (candidate["first_word"] <= other["last_word"]),
        )
        return F.when(has_overlap, selected).otherwise(
            F.array_append(selected, candidate)
        )

    return (
        passages_df.withColumn(
            "opening", F.when(first > F.coalesce(prev_max_end, F.lit(-1)), first)
        )
        .withColumn("chain", F.max("opening").over(position_window))
        .groupBy("doc_id", "chain")
        .agg(ranked_passages["passage"].alias("rivals"))
        .select(
            "doc_id",
            F.inline(
                F.aggregate("rivals", F.slice("rivals", 1, 1), append_if_disjoint)
            ),
        )
    )
