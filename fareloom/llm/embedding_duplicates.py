"""Near-duplicate detection on embeddings, grouping vectors linked by high cosine similarity.

Identical vectors are deduplicated into one node. NN-descent finds each node's neighbours, and edges
at or above the threshold are kept. Recall is then audited by comparing a sample of nodes with all
others. If it is too low, the number of orderings is doubled and NN-descent runs again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.llm.components import connected_components
from fareloom.llm.crowds import count_links_within_clusters
from fareloom.llm.frames import temp_column_name
from fareloom.llm.neighbour_graph import NNDescentConfig, NeighbourGraph, build_graph
from fareloom.llm.tasks import ColumnArrays, map_partitions
from fareloom.llm.vectors import to_unit_vectors, is_finite
from fareloom.operators.grouping import join_group_aggregates
from fareloom.session import scratch_scope, materialize_to_parquet

_DIGEST_COLUMNS = ["digest_1", "digest_2"]
_MAX_AUDITS = 6


def find_embedding_duplicate_groups(
    df: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each ``vec_id``.

    Cosine similarity of ``embedding`` is computed in double precision, and pairs below the
    threshold are never linked. Each component is identified by its smallest id, which is the one
    kept. Every row includes ``audited_recall``: the mean fraction of true links found, over audited
    vectors that have any. Raises ``RuntimeError`` if recall stays below ``min_recall``.

    Vectors that are null, empty or zero, or contain a null or non-finite entry, have no links.
    Shorter vectors are zero-padded. Identical vectors are linked to each other. Rows are
    deduplicated by id, using one of their valid vectors, and rows with a null id are dropped.
    Other columns are ignored, and empty input produces empty output.
    """
    vector = F.col("embedding")
    is_valid = is_finite(vector) & (
        (F.array_max(vector) != 0) | (F.array_min(vector) != 0)
    )
    digests = [
        F.when(is_valid, F.xxhash64(F.lit(name), vector)).alias(name)
        for name in _DIGEST_COLUMNS
    ]
    hashed_df = df.select(
        F.col("vec_id").cast("long"), vector.alias("vector"), *digests
    )
    with scratch_scope() as persist_result:
        id_digests_df = materialize_to_parquet(
            hashed_df.dropna(subset="vec_id")
            .groupBy("vec_id")
            .agg(
                *[
                    F.max_by(name, _DIGEST_COLUMNS[0]).alias(name)
                    for name in _DIGEST_COLUMNS
                ]
            )
        )
        exact_groups_df = id_digests_df.groupBy(*_DIGEST_COLUMNS).agg(
            F.min("vec_id").alias("node"), F.count("*").alias("weight")
        )
        distinct_df = hashed_df.drop("vec_id").dropDuplicates(_DIGEST_COLUMNS)
        points_df = materialize_to_parquet(
            distinct_df.join(exact_groups_df, _DIGEST_COLUMNS)
        )
        links_df, recall = _link_nodes_with_recall_audit(
            points_df.drop(*_DIGEST_COLUMNS), config
        )
        node_stats_df = points_df.drop("vector").join(links_df, "node", "left")
        component_id = F.coalesce("component", "node", "vec_id")
        return persist_result(
            join_group_aggregates(id_digests_df, node_stats_df, _DIGEST_COLUMNS, "left")
            .fillna({"links": 0, "weight": 1})
            .select(
                "vec_id",
                (F.col("links") + F.col("weight") - 1).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("vec_id")).alias("kept"),
                F.lit(recall).alias("audited_recall"),
            )
        )


def drop_embedding_duplicates(
    df: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Drop rows whose id :func:`find_embedding_duplicate_groups` marks as a duplicate.

    All columns are preserved. Rows with a null id are retained, as are all rows sharing a kept id.
    """
    join_key = temp_column_name()
    groups_df = find_embedding_duplicate_groups(df, config)
    duplicate_ids_df = groups_df.where(~F.col("kept")).select(
        F.col("vec_id").alias(join_key)
    )
    return df.join(duplicate_ids_df, F.col("vec_id") == F.col(join_key), "left_anti")


def _link_nodes_with_recall_audit(
    points_df: DataFrame, config: NNDescentConfig
) -> tuple[DataFrame, float]:
    """Return ``links`` and ``component`` for each linked node, along with the audited recall."""
    n_nodes, graph = points_df.count(), None
    orderings = range(config.orders_for(n_nodes))
    for _ in range(_MAX_AUDITS):
        graph = build_graph(points_df.drop("weight"), orderings, config, graph)
        links_df = materialize_to_parquet(
            _compute_links_and_components(points_df, graph, config)
        )
        sample_hash = F.pmod(
            F.xxhash64("node", F.lit(config.seed), F.lit(orderings.stop)), n_nodes or 1
        )
        recall = _estimate_recall(
            points_df.where(sample_hash < config.audit_size),
            points_df,
            links_df,
            config,
        )
        if recall >= config.min_recall:
            return links_df, recall
        orderings = range(orderings.stop, 2 * orderings.stop)
    raise RuntimeError(
        f"The recall is only {recall:.3f}: use longer lists or larger leaves"
    )


def _compute_links_and_components(
    points_df: DataFrame, graph: NeighbourGraph, config: NNDescentConfig
) -> DataFrame:
    """Compute each node's weighted link count and connected component.

    A link with an endpoint that is not ``crowded`` appears in that endpoint's neighbour list. All
    other links lie within a dense cluster and are counted separately.
    """
    components_df = connected_components(graph.ties.toDF("a", "b"))
    endpoints = F.sort_array(F.array("node", "other")).alias("ends")
    edges_df = graph.lists.where(
        ~F.col("crowded") & (F.col("cosine") >= config.min_cosine)
    )
    partial_counts_df = (
        edges_df.select(endpoints)
        .distinct()
        .select("ends", F.posexplode("ends").alias("side", "node"))
        .select("node", F.col("ends")[1 - F.col("side")].alias("other"))
        .join(points_df.select(F.col("node").alias("other"), "weight"), "other")
        .select("node", F.col("weight").alias("links"))
    )
    dense_nodes_df = (
        graph.lists.where("crowded AND rank = 1")
        .join(points_df, "node")
        .join(components_df, "node", "left")
        .select(
            F.coalesce("component", "node").alias("crowd"), "node", "weight", "vector"
        )
    )
    if not graph.lists.where("crowded").isEmpty():
        members_df = materialize_to_parquet(dense_nodes_df)
        partial_counts_df = partial_counts_df.union(
            count_links_within_clusters(members_df, config.min_cosine, config.leaf_size)
        )
    totals_df = partial_counts_df.groupBy("node").agg(F.sum("links").alias("links"))
    return totals_df.join(components_df, "node", "left")


def _estimate_recall(
    sample_df: DataFrame,
    points_df: DataFrame,
    links_df: DataFrame,
    config: NNDescentConfig,
) -> float:
    """Estimate recall by comparing the sample with all points, one block at a time.

    Returns 1 if the sample has no true links.
    """
    queries = sample_df.limit(2 * config.audit_size).toArrow()
    broadcast_queries = points_df.sparkSession.sparkContext.broadcast(
        (
            queries["node"].to_numpy(),
            to_unit_vectors(queries["vector"].combine_chunks()),
        )
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        query_ids, query_vectors = broadcast_queries.value
        links = np.zeros(len(query_ids), np.int64)
        for batch in batches:
            for start in range(0, len(batch), config.leaf_size):
                block = batch.slice(start, config.leaf_size)
                block_vectors = to_unit_vectors(block["vector"])[
                    :, : query_vectors.shape[1]
                ]
                cosines = query_vectors[:, : block_vectors.shape[1]] @ block_vectors.T
                query_idx, match_idx = np.nonzero(cosines >= config.min_cosine)
                is_other_node = (
                    query_ids[query_idx] != block["node"].to_numpy()[match_idx]
                )
                np.add.at(
                    links,
                    query_idx,
                    block["weight"].to_numpy()[match_idx] * is_other_node,
                )
        yield {"node": query_ids[links > 0], "true_links": links[links > 0]}

    node_recall = F.coalesce("links", F.lit(0)) / F.col("true_links")
    return (
        map_partitions(points_df, count_links, "node long, true_links long")
        .groupBy("node")
        .agg(F.sum("true_links").alias("true_links"))
        .join(links_df, "node", "left")
        .agg(F.coalesce(F.avg(node_recall), F.lit(1.0)))
        .first()[0]
    )
