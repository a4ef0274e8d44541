"""Find groups of near-duplicate documents with an LSH forest (Bawa et al., 2005).

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative has a path of MinHash labels in every tree. Sorting the paths orders the
   leaves, and a scan proposes the neighbours with the longest common prefix as candidates. Dense
   clusters (the ``crowd`` column) are split on longer prefixes, so each document has few
   candidates regardless of how many copies exist.
3. Candidate pairs are verified on the full shingle sets, and the resulting edges are grouped into
   connected components.
4. Splitting on longer prefixes loses no recall. In a cluster that still spans several components,
   shingle counts first prune documents with too much unique content to match, such as pages that
   only share boilerplate. The rest are compared exactly, in tiles of bounded size that return
   only the edges that merge components.

Any two documents that share the minimum-length prefix in any tree are therefore either compared or
already connected. Sets are compared by 64-bit shingle hashes. Every step is materialized to shared
storage, and all intermediates except the signatures are deleted once the groups are computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.llm import minhash
from fareloom.llm.arrays import RaggedArray
from fareloom.llm.components import connected_components
from fareloom.llm.frames import broadcast_if_small
from fareloom.llm.minhash import LSHForestConfig
from fareloom.llm.tasks import (
    SMALL_CHUNK_BYTES,
    ColumnArrays,
    map_chunks,
    sanitize_text,
)
from fareloom.operators.grouping import join_group_aggregates
from fareloom.session import scratch_scope, materialize_to_parquet

#: Approximate shingles per block, including per-document overhead. A tile compares two blocks.
BLOCK_SHINGLES = 1 << 17
_SHINGLE_OVERHEAD_PER_DOCUMENT = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    forest: LSHForestConfig = LSHForestConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. A
    text that is null or has no words matches nothing. Neither does a row with a null id, which is
    kept and has a null component. Duplicate rows get the same result. The similarity threshold is
    inclusive, and long texts are not truncated. Other columns are ignored, and empty input produces
    empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = materialize_to_parquet(_compute_signatures(texts, forest))
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    with scratch_scope() as retain:
        duplicate_sets = retain(
            _find_duplicate_sets(
                texts, signatures.where(is_linkable), forest, block_shingles
            )
        )
    component = F.coalesce(F.when(is_linkable, F.col("label")), "doc_id")
    return signatures.join(
        _maybe_broadcast(duplicate_sets, 64), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` keeps, with all their columns.

    Rows with the same id are treated as one document and are kept or dropped together.
    """
    dropped_ids = materialize_to_parquet(
        find_near_duplicate_groups(docs, forest).where("not kept").select("doc_id")
    )
    return docs.join(
        _maybe_broadcast(dropped_ids, 16),
        docs["doc_id"] == dropped_ids["doc_id"],
        "left_anti",
    )


def _find_duplicate_sets(
    texts: DataFrame,
    signatures: DataFrame,
    forest: LSHForestConfig,
    block_shingles: int,
) -> DataFrame:
    """Return the ``digest`` and component ``label`` of each shingle set with a document to drop."""
    representatives = materialize_to_parquet(
        signatures.groupBy("digest", "n_shingles", "paths").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies")
        )
    )
    leaves = materialize_to_parquet(_scan_forest(representatives, forest))
    clusters = materialize_to_parquet(_group_clusters_by_hub(leaves))
    pairs = materialize_to_parquet(_candidate_pairs(leaves, clusters))
    sets = materialize_to_parquet(_build_candidate_shingle_sets(texts, pairs, forest))
    components = connected_components(_verify_pairs(pairs, sets, forest))
    labelled = _relabel(
        representatives.withColumn("label", F.col("doc_id")), components
    )
    unresolved_members = materialize_to_parquet(
        _find_multi_component_clusters(clusters, sets, components)
    )
    if not unresolved_members.isEmpty():
        linkable_members = materialize_to_parquet(
            _prune_unlinkable_members(unresolved_members, sets, forest)
        )
        extra_edges = _links_within_crowds(
            linkable_members, sets, forest, block_shingles
        )
        labelled = _relabel(labelled, connected_components(extra_edges))
    has_duplicate = (F.col("n_copies") > 1) | (F.col("label") != F.col("doc_id"))
    return labelled.where(has_duplicate).select("digest", "label")


def _maybe_broadcast(materialized_df: DataFrame, row_bytes: int) -> DataFrame:
    return broadcast_if_small(materialized_df, row_bytes * materialized_df.count())


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``label`` with its component id, if it has one."""
    component_lookup = _maybe_broadcast(
        components.withColumnRenamed("node", "label"), 32
    )
    joined = df.join(component_lookup, "label", "left")
    return joined.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )


def _compute_signatures(texts: DataFrame, forest: LSHForestConfig) -> DataFrame:
    def compute_chunk_signatures(chunk: pa.RecordBatch) -> ColumnArrays:
        sets = minhash.build_shingle_sets(chunk["text"], forest.shingle_words)
        return {
            "doc_id": chunk["doc_id"],
            "n_shingles": sets.lengths,
            "digest": minhash.compute_set_digests(sets),
            "paths": minhash.as_binaries(minhash.compute_tree_paths(sets, forest)),
        }

    schema = "doc_id long, n_shingles long, digest binary, paths binary"
    return map_chunks(
        texts.select("doc_id", sanitize_text()),
        compute_chunk_signatures,
        schema,
        SMALL_CHUNK_BYTES,
    )


def _scan_forest(representatives: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Sort and scan all tree paths. The sort key includes the id, so a cluster may span tasks."""
    path_width = forest.depth + 1

    def scan_chunk(chunk: pa.RecordBatch) -> ColumnArrays:
        paths = RaggedArray.of_bytes(chunk["path"]).values.reshape(-1, path_width)
        return minhash.scan_trees(chunk["doc_id"].to_numpy(), paths, forest)

    paths = [
        F.substring("paths", tree * path_width + 1, path_width)
        for tree in range(forest.trees)
    ]
    leaves = representatives.select(F.explode(F.array(*paths)).alias("path"), "doc_id")
    schema = "doc_id long, depth int, partners array<long>, crowd binary"
    return map_chunks(leaves.orderBy("path", "doc_id"), scan_chunk, schema)


def _group_clusters_by_hub(leaves: DataFrame) -> DataFrame:
    """Map each cluster's other members to its ``hub``, the member with the greatest total depth.

    The hub is the text that the others are variants of, so clusters of the same near-duplicates in
    different trees usually share a hub and are merged here.
    """
    members = leaves.where(F.col("crowd").isNotNull()).select(
        "crowd", "doc_id", "depth"
    )
    estimated_bytes = 64 * members.count()
    total_depths = members.groupBy("doc_id").agg(F.sum("depth").alias("all_depths"))
    hubs = (
        members.join(broadcast_if_small(total_depths, estimated_bytes), "doc_id")
        .groupBy("crowd")
        .agg(F.max_by("doc_id", F.struct("all_depths", "doc_id")).alias("hub"))
    )
    return (
        join_group_aggregates(
            members, broadcast_if_small(hubs, estimated_bytes), ["crowd"]
        )
        .where(F.col("doc_id") != F.col("hub"))
        .select("doc_id", "hub")
        .distinct()
    )


def _candidate_pairs(leaves: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the distinct candidate pairs to verify.

    Outside dense clusters, a document is paired with all of its ``partners``. Within them, it is
    paired only with those at its deepest prefix, and with its hubs.
    """
    sparse_partners = leaves.where(F.col("crowd").isNull()).select("doc_id", "partners")
    deepest_partners = (
        leaves.where(F.col("crowd").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.struct("depth", "partners"))["partners"].alias("partners"))
    )
    neighbours = sparse_partners.union(deepest_partners).select(
        "doc_id", F.explode("partners").alias("partner")
    )
    pair_columns = [
        F.greatest("doc_id", "partner").alias("a"),
        F.least("doc_id", "partner").alias("b"),
    ]
    return neighbours.select(*pair_columns).union(clusters).distinct()


def _build_candidate_shingle_sets(
    texts: DataFrame, pairs: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Recompute shingle sets for candidate documents only, as sets are larger than their texts."""

    def shingle_chunk(chunk: pa.RecordBatch) -> ColumnArrays:
        sets = minhash.build_shingle_sets(chunk["text"], forest.shingle_words)
        return {
            "doc_id": chunk["doc_id"],
            "n_shingles": sets.lengths,
            "shingles": sets.as_binaries(),
        }

    candidate_ids = materialize_to_parquet(
        pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    )
    candidate_texts = texts.join(
        _maybe_broadcast(candidate_ids, 16), "doc_id", "left_semi"
    ).select("doc_id", sanitize_text())
    schema = "doc_id long, n_shingles long, shingles binary"
    return map_chunks(candidate_texts, shingle_chunk, schema, SMALL_CHUNK_BYTES)


def _unpack_shingles(shingles: pa.Array) -> RaggedArray:
    data, offsets = RaggedArray.of_bytes(shingles)
    return RaggedArray(data.view(np.uint64), offsets // 8)


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return the pairs that meet the similarity threshold.

    Hubs are the hot join keys. They are on side ``b``, which is joined last.
    """

    def verify_chunk(chunk: pa.RecordBatch) -> ColumnArrays:
        left = _unpack_shingles(chunk["a_shingles"])
        right = _unpack_shingles(chunk["b_shingles"])
        is_match = forest.links(
            minhash.compute_intersection_sizes(left, right),
            left.lengths + right.lengths,
        )
        return {"a": chunk["a"].filter(is_match), "b": chunk["b"].filter(is_match)}

    for side in ("a", "b"):
        side_columns = [
            F.col("doc_id").alias(side),
            F.col("shingles").alias(f"{side}_shingles"),
        ]
        pairs = pairs.join(
            sets.where("n_shingles > 0").select(*side_columns).hint("merge"), side
        )
    return map_chunks(pairs, verify_chunk, "a long, b long")


def _find_multi_component_clusters(
    clusters: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Return members of clusters that span several components, with the component as ``label``."""
    labelled = _relabel(clusters.withColumn("label", F.col("doc_id")), components)
    members = labelled.join(
        _maybe_broadcast(sets.select("doc_id", "n_shingles"), 32), "doc_id"
    )
    multi_component_hubs = materialize_to_parquet(
        members.groupBy("hub")
        .agg(
            F.min("n_shingles").alias("smallest"),
            (F.min("label") < F.max("label")).alias("split"),
        )
        .where("split")
        .drop("split")
    )
    return members.join(_maybe_broadcast(multi_component_hubs, 32), "hub")


def _prune_unlinkable_members(
    members: DataFrame, sets: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Drop members that cannot reach the threshold with any document in another component.

    The overlap is bounded by the shingles that occur in more than one component. These are counted
    using only aggregations, so a shingle present in every document costs no more than a rare one.
    """

    def explode_shingles(chunk: pa.RecordBatch) -> ColumnArrays:
        shingle_sets = _unpack_shingles(chunk["shingles"])
        return {
            "label": chunk["label"].take(shingle_sets.owners()),
            "shingle": shingle_sets.values.view(np.int64),
        }

    labels = materialize_to_parquet(members.select("doc_id", "label").distinct())
    labelled_sets = sets.join(_maybe_broadcast(labels, 32), "doc_id").select(
        "label", "shingles"
    )
    component_shingles = map_chunks(
        labelled_sets, explode_shingles, "label long, shingle long"
    ).distinct()
    shingle_counts = component_shingles.groupBy("shingle").agg(
        F.min("label").alias("label"), F.count("*").alias("n")
    )
    shared_counts = (
        component_shingles.select("label", F.lit(1).alias("change"))
        .union(shingle_counts.where("n = 1").select("label", F.lit(-1)))
        .groupBy("label")
        .agg(F.sum("change").alias("n_common"))
    )
    max_overlap = F.least("n_common", "n_shingles")
    combined_size = F.col("n_shingles") + F.greatest("smallest", max_overlap)
    members_with_counts = members.join(
        _maybe_broadcast(materialize_to_parquet(shared_counts), 32), "label"
    )
    return members_with_counts.where(forest.links(max_overlap, combined_size)).select(
        "hub", "doc_id", "label", "n_shingles"
    )


def _links_within_crowds(
    members: DataFrame, sets: DataFrame, forest: LSHForestConfig, block_shingles: int
) -> DataFrame:
    """Find edges between the remaining components of each dense cluster.

    A cluster's largest (main) component and its other (minor) components are hash-partitioned into
    separate blocks. Each minor block is compared with every block, but the main component is never
    compared with itself.
    """
    block_counts = materialize_to_parquet(
        members.groupBy("hub", "label")
        .agg(
            F.sum(F.col("n_shingles") + _SHINGLE_OVERHEAD_PER_DOCUMENT).alias("weight")
        )
        .groupBy("hub")
        .agg(
            F.max_by("label", F.struct("weight", "label")).alias("largest"),
            F.ceil(F.max("weight") / block_shingles).alias("main_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
                "stray_blocks"
            ),
        )
        .where("stray_blocks > 0")
    )
    n_minor_blocks = F.col("stray_blocks")
    n_main_blocks = F.col("main_blocks")
    doc_hash = F.xxhash64("doc_id")
    is_minor = F.col("label") != F.col("largest")
    block = F.when(is_minor, F.pmod(doc_hash, n_minor_blocks)).otherwise(
        n_minor_blocks + F.pmod(doc_hash, n_main_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_minor, n_minor_blocks + n_main_blocks).otherwise(n_minor_blocks) - 1,
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        merged_labels = minhash.merge_similar_sets(
            _unpack_shingles(tile["shingles"].combine_chunks()), labels, forest
        )
        return pa.table({"a": labels, "b": merged_labels}).filter(
            labels != merged_labels
        )

    return (
        members.join(_maybe_broadcast(block_counts, 48), "hub")
        .withColumn("met", F.explode(paired_blocks))
        .withColumns({"row": F.least(block, "met"), "column": F.greatest(block, "met")})
        .join(sets.where("n_shingles > 0").hint("merge"), "doc_id")
        .select("hub", "row", "column", "label", "shingles")
        .groupBy("hub", "row", "column")
        .applyInArrow(compare_tile, "a long, b long")
    )
