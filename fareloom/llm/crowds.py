"""Exact link counts for dense vector clusters with too many links to enumerate.

Centroids are selected from a sample of each cluster (the ``crowd`` column), and every member is
assigned to the nearest one. Members within half the threshold angle form the centroid's core cell,
and the rest form its shell cell. Each cell is bounded by a ball, so the triangle inequality often
proves that two cells are fully linked (as a core is with itself) or not linked at all. Such pairs
are counted without comparing any members, regardless of cell size. Only the remaining cell pairs
are compared, in tiles, and each tile returns counts rather than pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.llm.arrays import RaggedArray, lengths_to_offsets
from fareloom.llm.tasks import ColumnArrays, map_chunks, with_computed_columns
from fareloom.llm.vectors import to_unit_vectors, to_list_array
from fareloom.operators.grouping import (
    join_group_aggregates,
    repartition_for_explode,
    top_n,
)
from fareloom.session import materialize_to_parquet

# Counts are exact for any centroids; good ones only save comparisons. Also caps the centroid count.
_CENTROID_SAMPLE_SIZE = 64
_MAX_CELLS = 2 * _CENTROID_SAMPLE_SIZE
# An angle near zero has only half the significant digits of its cosine.
_ROUNDING_TOLERANCE = 1e-6
_CELLS_SCHEMA = (
    "crowd long, cell int, n_blocks long, certain long, in_itself boolean, "
    "rivals array<struct<rival: int, rival_blocks: long>>"
)


def count_links_within_clusters(
    members: DataFrame, min_cosine: float, tile_size: int
) -> DataFrame:
    """Return partial ``links`` counts for each ``node`` within its cluster.

    ``members`` must have ``crowd``, ``node``, ``weight`` and ``vector`` columns. Summing a node's
    output rows gives the total weight of the other nodes it is linked to in its cluster.
    """
    max_angle = math.acos(min_cosine)
    centres = materialize_to_parquet(_compute_centroids(members, max_angle, tile_size))
    assigned_df = materialize_to_parquet(_assign_cells(members, centres, max_angle))
    cells_df = materialize_to_parquet(
        _find_neighbour_cells(assigned_df, centres, max_angle, tile_size)
    )
    joined_df = join_group_aggregates(assigned_df, cells_df, ["crowd", "cell"])
    self_weight = F.col("weight") * F.col("in_itself").cast("long")
    return _compared(joined_df, min_cosine).union(
        joined_df.select("node", F.col("certain") - self_weight)
    )


def _normalize_vector_lists(lists: pa.Array) -> RaggedArray:
    return RaggedArray(
        to_unit_vectors(lists.flatten()),
        lengths_to_offsets(lists.value_lengths().to_numpy()),
    )


def _compute_centroids(
    members: DataFrame, max_angle: float, tile_size: int
) -> DataFrame:
    """Compute each cluster's ``centres``, capped at its block count as each cell takes a block."""

    def select_centroids(batch: pa.RecordBatch) -> ColumnArrays:
        clusters = zip(
            _normalize_vector_lists(batch["sample"]).rows(),
            batch["n_blocks"].to_pylist(),
        )
        selected = [
            _select_covering_centroids(sample, max_angle, n_blocks)
            for sample, n_blocks in clusters
        ]
        offsets = lengths_to_offsets(list(map(len, selected)))
        centres = to_list_array(np.concatenate(selected))
        return {
            "crowd": batch["crowd"],
            "centres": pa.LargeListArray.from_arrays(offsets, centres),
        }

    with_counts_df = join_group_aggregates(
        members, members.groupBy("crowd").count(), ["crowd"]
    )
    # Downsample first, or a large cluster's task would receive a full sample from every partition.
    downsampled_df = with_counts_df.where(
        F.pmod(F.xxhash64("node"), "count") < 2 * _CENTROID_SAMPLE_SIZE
    )
    samples_df = (
        top_n(
            downsampled_df,
            ["crowd"],
            [F.xxhash64("node"), "node"],
            _CENTROID_SAMPLE_SIZE,
        )
        .groupBy("crowd", F.ceil(F.col("count") / tile_size).alias("n_blocks"))
        .agg(F.sort_array(F.collect_list("vector")).alias("sample"))
    )
    return map_chunks(
        samples_df, select_centroids, "crowd long, centres array<array<double>>"
    )


def _select_covering_centroids(
    sample: np.ndarray, max_angle: float, max_centroids: int
) -> np.ndarray:
    """Greedily select the neighbourhood means whose cores best cover the remaining vectors.

    Candidates are scored by the total margin of those vectors inside the core, not by their count,
    so two tight subclusters each get a centroid instead of sharing one between them.
    """
    cosines = sample @ sample.T
    np.fill_diagonal(cosines, 1)
    means = (
        np.concatenate(
            [cosines >= math.cos(max_angle), cosines >= math.cos(max_angle / 2)]
        )
        @ sample
    )
    means /= np.linalg.norm(means, axis=1, keepdims=True)
    margins = (max_angle / 2 - _cosines_to_angles(means @ sample.T)).clip(min=0)
    selected = []
    # An isolated vector scores max_angle / 2 in its own core, which does not justify a centroid.
    while not selected or (
        len(selected) < max_centroids and margins.sum(axis=1).max() > 0.75 * max_angle
    ):
        selected.append(margins.sum(axis=1).argmax())
        margins = margins[:, margins[selected[-1]] == 0]
    return means[selected]


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))


def _assign_cells(
    members: DataFrame, centres: DataFrame, max_angle: float
) -> DataFrame:
    """Add ``cell`` (even for cores, odd for shells) and ``offset`` (angle to nearest centroid)."""

    def assign_batch(batch: pa.RecordBatch) -> ColumnArrays:
        candidates = _normalize_vector_lists(batch["centres"])
        vectors = to_unit_vectors(batch["vector"])[
            candidates.owners(), : candidates.values.shape[1]
        ]
        cosines = np.full((len(batch), candidates.lengths.max()), -np.inf)
        products = vectors * candidates.values[:, : vectors.shape[1]]
        cosines[candidates.owners(), candidates.places()] = products.sum(axis=1)
        offset = _cosines_to_angles(cosines.max(axis=1))
        in_shell = offset > max_angle / 2 - _ROUNDING_TOLERANCE
        return {"cell": 2 * cosines.argmax(axis=1) + in_shell, "offset": offset}

    joined_df = join_group_aggregates(members, centres, ["crowd"])
    inputs = F.col("vector"), F.col("centres")
    return with_computed_columns(
        joined_df, assign_batch, "cell int, offset double", *inputs
    ).drop("centres")


def _find_neighbour_cells(
    assigned_df: DataFrame, centres: DataFrame, max_angle: float, tile_size: int
) -> DataFrame:
    """Return each cell's guaranteed link weight (``certain``) and cells to compare (``rivals``)."""

    def classify_cell_pairs(batch: pa.RecordBatch) -> ColumnArrays:
        rows, clusters = [], batch.select(["crowd", "cells"]).to_pylist()
        for cluster, centroids in zip(
            clusters, _normalize_vector_lists(batch["centres"]).rows()
        ):
            cell_stats = zip(*[cell.values() for cell in cluster["cells"]])
            cell_ids, n_blocks, weights, radii = map(np.array, cell_stats)
            cell_centroids = centroids[cell_ids // 2]
            angles = _cosines_to_angles(cell_centroids @ cell_centroids.T)
            # Symmetrise so that both cells of a pair classify it the same way despite rounding.
            excess_angles = np.maximum(angles, angles.T) - max_angle
            uncertainty = np.add.outer(radii, radii) + _ROUNDING_TOLERANCE
            rows += [
                {
                    "crowd": cluster["crowd"],
                    "cell": cell_ids[i],
                    "n_blocks": n_blocks[i],
                    "certain": weights[fully_linked].sum(),
                    "in_itself": fully_linked[i],
                    "rivals": [
                        {"rival": cell_ids[j], "rival_blocks": n_blocks[j]}
                        for j in np.flatnonzero(
                            np.abs(excess_angles[i]) <= uncertainty[i]
                        )
                    ],
                }
                for i, fully_linked in enumerate(excess_angles < -uncertainty)
            ]
        return {name: [row[name] for row in rows] for name in rows[0]}

    stats_df = assigned_df.groupBy("crowd", "cell").agg(
        F.ceil(F.count("*") / tile_size).alias("n_blocks"),
        F.sum("weight").alias("weight"),
        F.max("offset").alias("radius"),
    )
    cells = F.collect_list(F.struct("cell", "n_blocks", "weight", "radius")).alias(
        "cells"
    )
    return map_chunks(
        stats_df.groupBy("crowd").agg(cells).join(centres, "crowd"),
        classify_cell_pairs,
        _CELLS_SCHEMA,
    )


def _compared(members: DataFrame, min_cosine: float) -> DataFrame:
    """Count links by pairwise comparison for cell pairs that the bounds leave undecided.

    Each tile compares one block of a cell with itself or with another block from its ``rivals``.
    """

    def count_tile_links(tile: pa.Table) -> pa.Table:
        nodes, weights, block_ids = (
            tile[name].to_numpy() for name in ("node", "weight", "block")
        )
        unit_vectors = to_unit_vectors(tile["vector"].combine_chunks())
        left, right = (block_ids == tile[side][0].as_py() for side in ("row", "column"))
        linked = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        linked &= nodes[left, None] != nodes[right]
        links = np.zeros(len(tile), np.int64)
        links[left], links[right] = linked @ weights[right], weights[left] @ linked
        return pa.table({"node": nodes, "links": links}).filter(links > 0)

    block_id = F.pmod(F.xxhash64("node"), F.col("n_blocks")) * _MAX_CELLS + F.col(
        "cell"
    )
    other_block_id = F.col("part") * _MAX_CELLS + F.col("rival")
    tile_columns = {
        "block": block_id,
        "row": F.least(block_id, other_block_id),
        "column": F.greatest(block_id, other_block_id),
    }
    exploded_df = (
        members.select("*", F.inline("rivals"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("rival_blocks") - 1)))
        .withColumns(tile_columns)
        .select("crowd", "node", "weight", "vector", *tile_columns)
    )
    tile_keys = ["crowd", "row", "column"]
    return (
        repartition_for_explode(exploded_df, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(count_tile_links, "node long, links long")
    )
