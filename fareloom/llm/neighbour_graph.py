"""Build a cosine nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

Every node keeps a short list of the best neighbours found so far. The lists are seeded by comparing
nodes within the leaves of a few random-hyperplane orderings, which are sorted without the vectors.
Each later iteration runs a local join that compares a node's neighbours with each other, since a
neighbour's neighbour is likely to be a neighbour too.

A link is a pair whose cosine is at least ``min_cosine``. A list that contains only links is
saturated and may be missing more, so its capacity is doubled. A node that saturates the maximum
capacity is flagged as ``crowded``, and its links are counted by :mod:`.crowds` instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.llm.tasks import (
    ColumnArrays,
    map_chunks,
    map_partitions,
    with_computed_columns,
)
from fareloom.llm.vectors import to_unit_vectors
from fareloom.operators.grouping import top_n
from fareloom.session import materialize_to_parquet

_PLANES_PER_WORD = 64
_SKETCH_COLUMNS = ["sketch_0", "sketch_1"]
_SKETCH_PLANES = _PLANES_PER_WORD * len(_SKETCH_COLUMNS)
_MAX_STD_DEVIATIONS = 5
_COMPARISONS_SCHEMA = "node long, other long, cosine double"


@dataclass(frozen=True)
class NNDescentConfig:
    """Similarity threshold and search parameters for NN-descent."""

    min_cosine: float = 0.95
    #: Initial capacity of a neighbour list, and the maximum it can be doubled to.
    neighbours: int = 8
    max_neighbours: int = 32
    #: Maximum neighbour angle as a multiple of the link angle. Farther neighbours lead to no links.
    reach: float = 3.0
    leaf_size: int = 1024
    #: Probability that a pair at the threshold shares some leaf. Sets the number of orderings.
    seed_chance: float = 0.98
    #: Iteration stops once at most this fraction of entries is new and no new entry is a link.
    settled_share: float = 0.01
    #: Approximate number of vectors audited by brute force, and the recall they must reach.
    audit_size: int = 1000
    min_recall: float = 0.95
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_cosine < 1
            or not 0 < self.neighbours <= self.max_neighbours
        ):
            raise ValueError(
                "Need 0 < min_cosine < 1 and 0 < neighbours <= max_neighbours"
            )

    @property
    def floor(self) -> float:
        """The minimum cosine similarity for an entry in a neighbour list."""
        return math.cos(min(self.reach * math.acos(self.min_cosine), math.pi))

    @property
    def max_differing_sides(self) -> float:
        """The Hamming distance that the sketches of two linked vectors almost never exceed."""
        expected_distance = _SKETCH_PLANES * math.acos(self.min_cosine) / math.pi
        return expected_distance + _MAX_STD_DEVIATIONS * math.sqrt(
            expected_distance * (1 - expected_distance / _SKETCH_PLANES) + 1
        )

    def orders_for(self, n_nodes: int) -> int:
        """Return the number of orderings needed to reach ``seed_chance`` for ``n_nodes`` nodes."""
        n_splits = 1 + math.log2(max(n_nodes / self.leaf_size, 1))
        collision_probability = (1 - math.acos(self.min_cosine) / math.pi) ** n_splits
        return max(
            1,
            math.ceil(
                math.log1p(-self.seed_chance) / math.log1p(-collision_probability)
            ),
        )


class NeighbourGraph(NamedTuple):
    """Neighbour ``lists`` of ``(node, other)`` entries, plus connectivity edges in ``ties``.

    The edges preserve the connectivity of every link found, including links that fit in no list.
    """

    lists: DataFrame
    ties: DataFrame


def build_graph(
    points: DataFrame,
    orders: range,
    descent: NNDescentConfig,
    graph: NeighbourGraph | None = None,
) -> NeighbourGraph:
    """Seed or extend a graph of ``(node, vector)`` rows from ``orders``; iterate to convergence."""
    candidates = _assign_leaves(points, orders, descent)
    while True:
        graph = _update_graph(
            graph,
            _run_local_joins(materialize_to_parquet(candidates), points, descent),
            descent,
        )
        is_new_link = F.col("fresh") & (F.col("cosine") >= descent.min_cosine)
        has_many_updates = F.avg(F.col("fresh").cast("int")) > descent.settled_share
        if not graph.lists.agg(F.bool_or(is_new_link) | has_many_updates).first()[0]:
            return graph
        candidates = _around_hubs(graph.lists, descent)


def _assign_leaves(
    points: DataFrame, orders: range, descent: NNDescentConfig
) -> DataFrame:
    """Sort nodes by random-hyperplane hash and split each ordering into leaves of candidates.

    Leaves have equal size, so their depth adapts to the local density and a large cluster of
    duplicates cannot skew one task. A node is skipped if its sketch rules out a link with every
    other node in its leaf.
    """
    path_columns = [f"path_{order}" for order in orders]

    def compute_signatures(chunk: pa.RecordBatch) -> ColumnArrays:
        unit_vectors = to_unit_vectors(chunk["vector"])
        signatures = {}
        for column_index, name in enumerate(_SKETCH_COLUMNS + path_columns):
            rng = np.random.default_rng([descent.seed, orders.start, column_index])
            sign_bits = (
                unit_vectors
                @ rng.standard_normal((unit_vectors.shape[1], _PLANES_PER_WORD))
                > 0
            )
            signatures[name] = np.packbits(sign_bits).view(">i8").astype(np.int64)
        return signatures

    def select_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for leaf in _iter_leaves(batches, descent.leaf_size):
            sketches = np.column_stack(
                [leaf[name].to_numpy() for name in _SKETCH_COLUMNS]
            )
            signs = np.unpackbits(sketches.view(np.uint8), axis=1) * np.float32(2) - 1
            agreement = signs @ signs.T
            np.fill_diagonal(agreement, -np.inf)
            min_hamming_distance = (_SKETCH_PLANES - agreement.max(axis=1)) / 2
            candidates = leaf.filter(
                min_hamming_distance <= descent.max_differing_sides
            )
            leaf_ids = np.full(len(candidates), leaf["node"][0].as_py())
            yield {
                "order": candidates["order"],
                "leaf": leaf_ids,
                "node": candidates["node"],
            }

    schema = ", ".join(f"{name} long" for name in _SKETCH_COLUMNS + path_columns)
    # Materialize first: a sort reads its input twice, once to sample the partition boundaries.
    sorted_nodes = (
        materialize_to_parquet(
            with_computed_columns(
                points, compute_signatures, schema, F.col("vector")
            ).drop("vector")
        )
        .select(
            "node",
            *_SKETCH_COLUMNS,
            F.posexplode(F.array(*path_columns)).alias("order", "path"),
        )
        .orderBy("order", "path", F.xxhash64("node", "path", "order"))
    )
    leaf_assignments = map_partitions(
        sorted_nodes.drop("path"), select_candidates, "order int, leaf long, node long"
    )
    return leaf_assignments.withColumn("bar", F.lit(descent.floor))


def _iter_leaves(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield leaves of up to ``size`` consecutive rows of one ordering, overlapping by one row.

    Without the overlap, nodes that share a leaf in every ordering would form a disconnected
    component that NN-descent could never expand beyond.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        orders, start = rows["order"].to_numpy(), 0
        while start < len(rows):
            end = min(start + size, np.searchsorted(orders, orders[start], "right"))
            if end == len(rows):
                break
            yield rows[start:end]
            start = max(end - int(orders[end] == orders[start]), start + 1)
        pending = [rows[start:]]
    yield from pending


def _around_hubs(lists: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return each hub's neighbours and a sample of its reverse neighbours, if any is new."""
    is_active = ~F.col("crowded")
    forward_neighbours = lists.select(
        F.col("node").alias("hub"), "other", "fresh", is_active, F.lit(True)
    )
    reverse_neighbours = lists.where(is_active).select(
        "other", "node", "fresh", is_active, F.lit(False)
    )
    flags = ["fresh", "seeking", "listed"]
    neighbourhoods = (
        forward_neighbours.union(reverse_neighbours)
        .toDF("hub", "node", *flags)
        .groupBy("hub", "node")
        .agg(*[F.bool_or(flag).alias(flag) for flag in flags])
    )
    priority_order = [F.desc("listed"), F.desc("fresh"), F.xxhash64("hub", "node")]
    hub_window = Window.partitionBy("hub")
    needs_local_join = F.bool_or("fresh").over(hub_window) & F.bool_or("seeking").over(
        hub_window
    )
    return (
        top_n(neighbourhoods, ["hub"], priority_order, 2 * descent.max_neighbours)
        .withColumn(
            "worthwhile", needs_local_join & (F.count("*").over(hub_window) > 1)
        )
        .where("worthwhile")
        .join(lists.where("rank = 1").select("node", "bar"), "node", "left")
        .select("hub", "node", F.coalesce("bar", F.lit(descent.floor)).alias("bar"))
    )


def _run_local_joins(
    candidates: DataFrame, points: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Compare vectors pairwise within each group of ``candidates``.

    Each row has a ``node`` and its cosine threshold ``bar``. The other columns form the group key.
    """

    def compare_groups(chunk: pa.RecordBatch) -> ColumnArrays:
        members = pa.RecordBatch.from_struct_array(chunk["guests"].values)
        nodes = members["node"].to_numpy()
        thresholds = members["bar"].to_numpy()
        unit_vectors = to_unit_vectors(members["vector"])
        group_slices = [
            slice(*bounds) for bounds in pairwise(chunk["guests"].offsets.to_pylist())
        ]
        return _to_deduplicated_columns(
            _compare_nodes(nodes[s], unit_vectors[s], thresholds[s], descent)
            for s in group_slices
        )

    group_members = F.collect_list(F.struct("node", "bar", "vector")).alias("guests")
    groups = (
        candidates.join(points, "node")
        .groupBy(*candidates.drop("node", "bar").columns)
        .agg(group_members)
    )
    return materialize_to_parquet(
        map_chunks(groups, compare_groups, _COMPARISONS_SCHEMA)
    )


def _compare_nodes(
    nodes: np.ndarray,
    unit_vectors: np.ndarray,
    thresholds: np.ndarray,
    descent: NNDescentConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare a small group of nodes pairwise and return ``(node, other, cosine)`` arrays.

    Each node's top neighbours above its threshold come first, followed by connectivity edges with
    a NaN cosine.
    """
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    max_cosines = cosines.max(axis=1)

    improvable = np.flatnonzero(max_cosines > thresholds)
    k = min(descent.max_neighbours, len(nodes))
    top_indices = np.argpartition(
        -cosines[improvable], [min(descent.neighbours, k) - 1, k - 1], axis=1
    )
    top_indices = top_indices[:, :k]
    top_cosines = cosines[improvable[:, None], top_indices]
    is_eligible = (np.arange(k) < descent.neighbours) | (
        top_cosines >= descent.min_cosine
    )
    rows, cols = np.nonzero(is_eligible & (top_cosines > thresholds[improvable, None]))

    linked = np.flatnonzero(max_cosines >= descent.min_cosine)
    linked = linked[np.argsort(nodes[linked])]
    roots = linked[
        _find_component_roots(cosines[np.ix_(linked, linked)] >= descent.min_cosine)
    ]
    is_non_root = roots != linked
    return (
        nodes[np.concatenate([improvable[rows], linked[is_non_root]])],
        nodes[np.concatenate([top_indices[rows, cols], roots[is_non_root]])],
        np.concatenate([top_cosines[rows, cols], np.full(is_non_root.sum(), np.nan)]),
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index reachable from each row of a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(
            axis=1, initial=len(labels)
        )
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _to_deduplicated_columns(comparisons: Iterable[tuple]) -> ColumnArrays:
    """Concatenate and deduplicate results, as a pair is compared via most of its common neighbours."""
    node, other, cosine = map(np.concatenate, zip(*comparisons))
    table = pa.table(
        {"node": node, "other": other, "cosine": pa.array(cosine, from_pandas=True)}
    )
    grouped = table.append_column("tie", [np.isnan(cosine)]).group_by(
        ["node", "other", "tie"], False
    )
    deduplicated = grouped.aggregate([("cosine", "max")]).rename_columns(
        {"cosine_max": "cosine"}
    )
    return {name: deduplicated[name].combine_chunks() for name in table.column_names}


def _update_graph(
    graph: NeighbourGraph | None, comparisons: DataFrame, descent: NNDescentConfig
) -> NeighbourGraph:
    """Merge comparisons into the neighbour lists. ``bar`` is the cosine a new entry must exceed."""
    entries = comparisons.dropna().withColumn("fresh", F.lit(True))
    connectivity_edges = comparisons.where(F.isnull("cosine")).select("node", "other")
    if graph:
        entries = entries.union(
            graph.lists.select("node", "other", "cosine", F.lit(False))
        )
        connectivity_edges = connectivity_edges.union(graph.ties)
    merged = entries.groupBy("node", "other").agg(
        F.max("cosine").alias("cosine"), F.bool_and("fresh").alias("fresh")
    )
    node_window = Window.partitionBy("node")
    is_saturated = F.col("links") >= descent.max_neighbours
    kth_cosine = F.max(F.when(F.col("rank") == F.col("room"), F.col("cosine"))).over(
        node_window
    )
    threshold = F.when(is_saturated, math.inf).otherwise(
        F.coalesce(kth_cosine, F.lit(descent.floor))
    )
    lists = (
        top_n(
            merged,
            ["node"],
            [F.desc("cosine"), "fresh", "other"],
            descent.max_neighbours,
        )
        .withColumn(
            "links", F.count_if(F.col("cosine") >= descent.min_cosine).over(node_window)
        )
        .withColumn("room", _neighbour_list_capacity(F.col("links"), descent))
        .where(F.col("rank") <= F.col("room"))
        .withColumns({"crowded": is_saturated, "bar": threshold})
    )
    return NeighbourGraph(
        materialize_to_parquet(lists.drop("links")), connectivity_edges
    )


def _neighbour_list_capacity(links: Column, descent: NNDescentConfig) -> Column:
    """Return a list's capacity, doubled until it exceeds ``links`` or reaches the maximum."""
    capacity = F.lit(descent.neighbours)
    length = descent.neighbours
    while length < descent.max_neighbours:
        capacity = F.when(
            links >= length, min(2 * length, descent.max_neighbours)
        ).otherwise(capacity)
        length *= 2
    return capacity
