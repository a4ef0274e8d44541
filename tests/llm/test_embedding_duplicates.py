from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest

from fareloom.llm import crowds, embedding_duplicates, neighbour_graph
from fareloom.llm.crowds import count_links_within_clusters
from fareloom.llm.embedding_duplicates import (
    drop_embedding_duplicates,
    find_embedding_duplicate_groups,
)
from fareloom.llm.neighbour_graph import NNDescentConfig, build_graph
from tests.llm.corpus import (
    INVALID_VECTORS,
    EMBEDDINGS_SCHEMA,
    make_embeddings_df,
    with_conflicting_columns,
)

# Few seeding passes with tiny leaves, so NN-Descent has to find most of the links.
SPARSELY_SEEDED_DESCENT = NNDescentConfig(leaf_size=8, seed_chance=0.4)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vector_cluster(
    seed: int, size: int, noise: float, width: int = 24
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return l2_normalize(rng.standard_normal(width)) + noise * rng.standard_normal(
        (size, width)
    )


def brute_force_components(vectors: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each vector's link count and connected component ID by comparing all pairs."""
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    labels = np.arange(len(vectors))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return (adjacency.sum(axis=1) - 1).tolist(), labels.tolist()


def find_duplicate_groups(
    spark, vectors, config: NNDescentConfig = NNDescentConfig()
) -> dict[str, list]:
    result = find_embedding_duplicate_groups(make_embeddings_df(spark, vectors), config)
    return result.toArrow().sort_by("vec_id").to_pydict()


def build_graph_from_vectors(spark, vectors: np.ndarray, config: NNDescentConfig):
    points = make_embeddings_df(spark, vectors.tolist()).toDF("node", "vector")
    return build_graph(points, range(2), config)


def test_matches_brute_force_across_cluster_sizes(spark):
    sizes_and_noise = [
        (2, 0.02),
        (9, 0.02),
        (20, 0.04),
        (33, 0.01),
        (400, 0.02),
        (300, 0.045),
    ]
    clusters = [
        make_vector_cluster(seed, *params)
        for seed, params in enumerate(sizes_and_noise)
    ]
    duplicates = [make_vector_cluster(9, 200, 0), clusters[-1][:5], 3 * clusters[0]]
    vectors = np.concatenate([*clusters, *duplicates, make_vector_cluster(10, 600, 5)])
    vectors = np.random.default_rng(0).permutation(vectors)
    result = find_duplicate_groups(
        spark, vectors.tolist(), NNDescentConfig(leaf_size=128, seed_chance=0.9999)
    )
    assert (result["n_links"], result["component_id"]) == brute_force_components(
        vectors
    )
    assert result["kept"] == [
        vec_id == component_id
        for vec_id, component_id in enumerate(result["component_id"])
    ]
    assert set(result["audited_recall"]) == {1.0}


def test_links_two_dense_clusters_with_saturated_neighbour_lists(spark):
    angle = np.arccos(0.96)
    centres = np.repeat([[1, 0, 0], [np.cos(angle), np.sin(angle), 0]], 100, axis=0)
    vectors = centres + 1e-4 * np.random.default_rng(0).standard_normal(centres.shape)
    result = find_duplicate_groups(spark, vectors.tolist())
    assert set(zip(result["n_links"], result["component_id"])) == {(199, 0)}


def test_cosine_threshold_uses_double_precision(spark):
    cosines = [1, 0.95 + 1e-12, 0.95 - 1e-12]
    vectors = [
        [c, sign * float(np.sqrt(1 - c * c))] for c, sign in zip(cosines, [0, 1, -1])
    ]
    assert find_duplicate_groups(spark, np.array(vectors).tolist())["n_links"] == [
        1,
        1,
        0,
    ]


@pytest.mark.parametrize("min_cosine", [0.5, 0.8, 0.95, 0.99, 0.9999])
def test_sketch_filter_false_negative_rate_is_negligible(min_cosine):
    flip_prob = math.acos(min_cosine) / math.pi
    rejected_distances = range(
        math.floor(NNDescentConfig(min_cosine).max_differing_sides) + 1, 129
    )
    assert (
        sum(
            math.comb(128, n) * flip_prob**n * (1 - flip_prob) ** (128 - n)
            for n in rejected_distances
        )
        < 1e-5
    )


def test_nn_descent_finds_links_missed_by_seeding(spark, monkeypatch):
    unit_vectors = l2_normalize(np.random.default_rng(0).standard_normal((1_000, 4)))
    true_link_count = sum(brute_force_components(unit_vectors)[0])
    neighbour_lists = build_graph_from_vectors(
        spark, unit_vectors, replace(SPARSELY_SEEDED_DESCENT, leaf_size=4)
    ).lists
    assert true_link_count > 6 * len(unit_vectors)
    assert neighbour_lists.where("cosine >= 0.95").count() > 0.99 * true_link_count

    original_around_hubs = neighbour_graph._around_hubs
    monkeypatch.setattr(
        neighbour_graph,
        "_around_hubs",
        lambda *args: original_around_hubs(*args).limit(0),
    )
    seed_lists = build_graph_from_vectors(
        spark, unit_vectors, replace(SPARSELY_SEEDED_DESCENT, leaf_size=4)
    ).lists
    assert seed_lists.where("cosine >= 0.95").count() < 0.6 * true_link_count


def test_saturated_neighbour_lists_double_up_to_max_capacity(spark):
    sizes = [8, 9, 17, 32, 33]
    vectors = np.concatenate(
        [make_vector_cluster(size, size, 0.001, width=64) for size in sizes]
    )
    neighbour_lists = build_graph_from_vectors(spark, vectors, NNDescentConfig()).lists
    result = (
        neighbour_lists.groupBy("node", "room", "crowded")
        .count()
        .drop("node")
        .distinct()
        .collect()
    )
    assert sorted(map(tuple, result)) == [
        (8, False, 7),
        (16, False, 8),
        (32, False, 16),
        (32, False, 31),
        (32, True, 32),
    ]


def test_failed_recall_audit_adds_seeding_passes_or_raises(spark, monkeypatch):
    # Isolated pairs in high dimensions share no neighbour, so NN-Descent cannot discover them.
    vectors = np.concatenate(
        [make_vector_cluster(seed, 2, 0.017, width=128) for seed in range(150)]
    )
    config = replace(SPARSELY_SEEDED_DESCENT, seed_chance=0.6, min_recall=0.9)
    result = find_duplicate_groups(spark, vectors.tolist(), config)
    recall = sum(result["n_links"]) / sum(brute_force_components(vectors)[0])
    assert 0.9 <= recall == pytest.approx(result["audited_recall"][0])

    monkeypatch.setattr(embedding_duplicates, "_MAX_AUDITS", 1)
    with pytest.raises(RuntimeError, match="recall is only"):
        find_duplicate_groups(spark, vectors.tolist(), config)


def test_cluster_link_counts_are_exact_across_many_tiles(spark):
    vectors = make_vector_cluster(0, 120, 0.04)
    weights = np.arange(120) % 3 + 1
    rows = [
        (i % 2, i, int(weights[i]), vector) for i, vector in enumerate(vectors.tolist())
    ]
    members = spark.createDataFrame(rows, ["crowd", "node", "weight", "vector"])
    link_counts = dict(
        count_links_within_clusters(members, 0.95, 16)
        .groupBy("node")
        .sum("links")
        .collect()
    )
    same_cluster = np.add.outer(range(120), range(120)) % 2 == 0
    expected = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & same_cluster
    ) @ weights - weights
    assert [link_counts.get(node, 0) for node in range(120)] == expected.tolist()


def make_points_on_circle(degrees: np.ndarray) -> np.ndarray:
    angles = np.radians(degrees)
    noise = np.random.default_rng(0).standard_normal((len(degrees), 3))
    return np.column_stack([np.cos(angles), np.sin(angles), 0 * angles]) + 1e-4 * noise


@pytest.mark.parametrize(
    "degrees, max_share",
    [
        (np.repeat([0, 15, 30], [400, 1, 400]), 0.01),
        (np.repeat([0, 16], [700, 100]), 0),
        (np.repeat([0, 15, 30, 45, 60], 160), 0),
        (np.linspace(0, 359, 800), 0.35),
    ],
    ids=["bridged families", "unequal families", "chained families", "ring"],
)
def test_prunes_most_pairwise_comparisons_across_subclusters(
    spark, monkeypatch, degrees, max_share
):
    def compare_spy(members, min_cosine):
        cells = members.groupBy("cell", "rivals.rival").count().collect()
        cell_sizes = {cell: size for cell, _, size in cells}
        pair_counts.extend(
            size * cell_sizes[candidate]
            for _, candidates, size in cells
            for candidate in candidates
        )
        return original_compare(members, min_cosine)

    pair_counts = []
    original_compare = crowds._compared
    vectors = make_points_on_circle(degrees)
    monkeypatch.setattr(crowds, "_compared", compare_spy)
    rows = [(0, i, 2, vector) for i, vector in enumerate(vectors.tolist())]
    members = spark.createDataFrame(rows, ["crowd", "node", "weight", "vector"])
    link_counts = dict(
        count_links_within_clusters(members, 0.95, 32)
        .groupBy("node")
        .sum("links")
        .collect()
    )
    assert [
        link_counts[node] / 2 for node in range(len(vectors))
    ] == brute_force_components(vectors)[0]
    assert sum(pair_counts) <= max_share * len(vectors) ** 2


def test_handles_edge_case_vectors_duplicate_rows_and_conflicting_columns(spark):
    similar = [
        [1.0, 0.0],
        [1.0, -0.0],
        [2.0],
        [1e-300, 0.0],
        [1e300, 1e298],
        [1.0] + [0.0] * 999,
    ]
    unlinked = [*INVALID_VECTORS * 2, [], [], [0.0, 0.0], [0.0, 0.0], [-1.0, 0.0]]
    rows = [
        *enumerate(similar + unlinked),
        (0, similar[0]),
        (1, None),
        (None, similar[0]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA),
        "node",
        "vector",
        "n_links",
        "kept",
    )
    result = find_embedding_duplicate_groups(df).toArrow().sort_by("vec_id").to_pydict()
    assert result["n_links"] == [5] * 6 + [0] * len(unlinked)
    assert result["component_id"] == [0] * 6 + list(range(6, 6 + len(unlinked)))
    deduplicated = drop_embedding_duplicates(df)
    assert (deduplicated.columns, deduplicated.count()) == (
        df.columns,
        len(unlinked) + 3,
    )


@pytest.mark.parametrize("vectors", [[], [None], [[1.0]]])
def test_handles_empty_and_single_row_input(spark, vectors):
    assert find_duplicate_groups(spark, vectors)["kept"] == [True] * len(vectors)
