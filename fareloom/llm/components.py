"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.llm.frames import broadcast_if_small, make_struct
from fareloom.operators.grouping import join_group_aggregates
from fareloom.session import materialize_to_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its smallest reachable node, ``component``.

    The smallest node of each component is omitted. The number of iterations is logarithmic in
    component size. Neighbors are only aggregated to their minimum, so node degree is unbounded.
    Each iteration is materialized in shared storage.
    """
    endpoint_cols = [
        F.greatest("a", "b").alias("node"),
        F.least("a", "b").alias("parent"),
    ]
    edges = materialize_to_parquet(
        input_edges.where(F.col("a") != F.col("b")).select(*endpoint_cols).distinct()
    )
    while True:
        n_nodes, converged = _check_convergence(edges)
        if converged:
            return edges.withColumnRenamed("parent", "component")
        edges = materialize_to_parquet(
            _small_star(_large_star(edges, n_nodes), n_nodes)
        )


def _check_convergence(edges: DataFrame) -> tuple[int, bool]:
    """Return the node count and whether every node is a root or a leaf with a single parent."""
    endpoints = F.array(
        make_struct(node=F.col("node"), parents=F.lit(1)),
        make_struct(node=F.col("parent"), parents=F.lit(0)),
    )
    in_star = (F.sum("parents") == 0) | (F.count("*") == 1)
    nodes = (
        edges.select(F.inline(endpoints)).groupBy("node").agg(in_star.alias("in_star"))
    )
    n_nodes, n_in_stars = nodes.agg(F.count("*"), F.count_if("in_star")).first()
    return n_nodes, n_nodes == n_in_stars


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )


def _large_star(edges: DataFrame, n_nodes: int) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of its neighborhood."""
    min_parents = broadcast_if_small(_get_min_parents(edges, "parent"), 32 * n_nodes)
    return join_group_aggregates(edges, min_parents, ["parent"], "left").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame, n_nodes: int) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_parents = broadcast_if_small(_get_min_parents(edges, "node"), 32 * n_nodes)
    child_node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        join_group_aggregates(edges, min_parents, ["node"])
        .select(child_node.alias("node"), F.col("lowest").alias("parent"))
        .distinct()
    )
