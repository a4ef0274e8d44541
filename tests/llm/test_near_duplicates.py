from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fareloom.llm import frames, minhash, near_duplicates, queries, queries_sql
from fareloom.llm.components import connected_components
from fareloom.llm.minhash import LSHForestConfig
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    make_edge_case_rows,
    make_texts_df,
    with_conflicting_columns,
)


def make_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts: dict[int, str], min_percent: int) -> dict[int, int]:
    shingle_sets = [(doc_id, make_shingles(text)) for doc_id, text in texts.items()]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x and 100 * len(x & y) >= min_percent * (len(x) + len(y) - len(x & y))
    ]
    return find_connected_components(texts, edges)


def numbered(prefix: str, start: int, stop: int) -> list[str]:
    return [f"{prefix}{number}" for number in range(start, stop)]


def replace_words_at(words: list[str], positions, prefix: object) -> str:
    return " ".join(
        f"{prefix}_{i}" if i in positions else word for i, word in enumerate(words)
    )


def test_shingle_sets_contain_distinct_shingles_per_text():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c d e a b c d e a",
        "A B c",
        "a b C",
    ]
    shingle_sets = minhash.build_shingle_sets(pa.array(texts), 5)
    assert shingle_sets.lengths.tolist() == [len(make_shingles(text)) for text in texts]
    assert shingle_sets.rows()[-1] == shingle_sets.rows()[-2]


@pytest.mark.parametrize("percent", [80, 85])
def test_prefix_collision_rate_at_similarity_threshold_matches_theory(percent):
    config = LSHForestConfig(min_percent=percent)
    texts = []
    for pair in range(500):
        texts += [" ".join(numbered(f"p{pair}w", 0, n + 4)) for n in (100, percent)]
    paths = minhash.compute_tree_paths(
        minhash.build_shingle_sets(pa.array(texts), 5), config
    )
    collisions = (paths[::2] == paths[1::2])[:, :, : config.least_depth + 1].all(axis=2)
    collision_prob = (percent / 100) ** config.least_depth
    assert collisions.mean() == pytest.approx(collision_prob, abs=0.02)
    assert collisions.any(axis=1).all()
    assert (1 - collision_prob) ** config.trees <= config.max_miss_chance


def test_oversized_regions_are_split_at_greater_depth():
    config = LSHForestConfig(min_percent=10, trees=200, depth=4, region_size=3)
    rng = np.random.default_rng(0)
    labels = np.column_stack([rng.geometric(0.1, 300), rng.integers(3, size=(300, 3))])
    paths = np.array(sorted((0, *row) for row in labels), np.uint8)
    result = minhash.scan_trees(np.arange(300), paths, config)
    candidates = dict(zip(result["doc_id"], result["partners"].to_pylist()))

    def get_subtree_docs(doc_id: int, depth: int) -> set[int]:
        return set(
            np.flatnonzero(
                (paths[:, : depth + 1] == paths[doc_id, : depth + 1]).all(axis=1)
            )
        )

    assert config.least_depth == 1 and len(set(result["depth"])) > 2
    assert all(
        doc_id in candidates or len(get_subtree_docs(doc_id, 1)) == 1
        for doc_id in range(300)
    )
    for doc_id, depth, oversized_bucket in zip(
        result["doc_id"], result["depth"], result["crowd"].to_pylist()
    ):
        assert depth == next(
            (d for d in range(1, 5) if len(get_subtree_docs(doc_id, d)) <= 3), 5
        )
        assert set(candidates[doc_id]) <= get_subtree_docs(doc_id, 1) - {doc_id}
        assert depth == 5 or get_subtree_docs(doc_id, depth) - {doc_id} <= set(
            candidates[doc_id]
        )
        assert oversized_bucket or set(candidates[doc_id]) == get_subtree_docs(
            doc_id, 1
        ) - {doc_id}


def test_groups_match_brute_force_on_edge_cases_chains_and_borderline_pairs(spark):
    base_words = numbered("w", 0, 104)
    texts = [
        *[" ".join(base_words[:length]) for length in (104, 89)],
        *[" ".join(numbered("v", 0, length)) for length in (104, 88)],
        *[
            " ".join(numbered("chain", start, start + 104))
            for start in range(120, -1, -6)
        ],
        *["Many Copies of one text"] * 40,
        "many copies\nOF one   text",
        LONG_TEXT + " and a new end",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows), "kept", "digest", "label", "n_shingles"
    )
    result = near_duplicates.find_near_duplicate_groups(
        docs_df, LSHForestConfig(min_percent=85)
    ).collect()
    expected = brute_force_clusters(
        {doc_id: text for doc_id, text in rows if doc_id is not None}, 85
    )
    assert (expected[101], expected[103], expected[124]) == (100, 103, 104)
    assert sorted(map(tuple, result), key=repr) == sorted(
        (
            (i, len(make_shingles(text)), expected.get(i), expected.get(i) == i)
            for i, text in rows
        ),
        key=repr,
    )


def test_finds_all_edges_in_dense_cluster_of_near_threshold_texts(spark, monkeypatch):
    rng = random.Random(2)
    base_words = numbered("w", 0, 154)
    positions = range(5, 150, 3)
    texts = [
        replace_words_at(base_words, rng.sample(positions, 2), number)
        for number in range(150)
    ]
    expected = brute_force_clusters(dict(enumerate(texts)), 85)
    assert 10 < len(set(expected.values())) < 140

    # Limit candidates to hub pairs so the exact comparison has to find nearly every edge.
    monkeypatch.setattr(
        near_duplicates, "_candidate_pairs", lambda _, hubs_df: hubs_df.toDF("a", "b")
    )
    config = LSHForestConfig(min_percent=85, region_size=1)
    result_df = near_duplicates.find_near_duplicate_groups(
        make_texts_df(spark, texts), config, 20_000
    )
    assert {
        i: row["component_id"] for i, row in collect_by_doc_id(result_df).items()
    } == expected


def test_pages_sharing_only_boilerplate_skip_tiled_comparison(spark, monkeypatch):
    member_counts = []
    original_fn = near_duplicates._links_within_crowds

    def spy(members_df, *args):
        member_counts.append(members_df.count())
        return original_fn(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_links_within_crowds", spy)
    pages = [
        " ".join(numbered("menu", 0, 84) + numbered(f"p{n}w", 0, 20))
        for n in range(300)
    ]
    duplicates = [f"{page} more" for page in pages[:100]]
    result = collect_by_doc_id(
        near_duplicates.find_near_duplicate_groups(
            make_texts_df(spark, pages + duplicates)
        )
    )
    assert [result[n]["component_id"] for n in range(400)] == [*range(300), *range(100)]
    assert member_counts == [0]


def test_deduplication_keeps_first_doc_per_group_and_all_columns(
    spark, monkeypatch, configure
):
    # Disable broadcast joins to simulate a corpus too large to broadcast.
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    base_words = numbered("w", 0, 200)
    variants = [replace_words_at(base_words, {pos}, "x") for pos in range(200)]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, [None, None, *variants, "another text"]), "kept"
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_by_doc_id(deduplicated_df)) == [0, 1, 2, 202]


def test_empty_input_returns_no_groups(spark):
    assert (
        near_duplicates.find_near_duplicate_groups(make_docs_df(spark, [])).collect()
        == []
    )


def test_connected_components_on_long_path_star_and_self_loops(spark):
    path_nodes = random.Random(3).sample(range(-50, 50), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(900, leaf) for leaf in range(100, 300)],
        (7, 7),
        (555, 555),
    ]
    result = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(result) == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }


def test_sample_corpus_groups_match_reference_sql(spark, sample_dir):
    result = queries.duplicate_groups(spark, sample_dir).toArrow()
    assert_same_rows(result, run_sql(queries_sql.DUPLICATE_GROUPS_SQL, sample_dir))


def test_sample_corpus_groups_match_reference_sql_at_default_threshold(
    spark, sample_dir
):
    result = near_duplicates.find_near_duplicate_groups(
        queries.read_documents(spark, sample_dir)
    ).toArrow()
    reference_sql = queries_sql.DUPLICATE_GROUPS_SQL.replace(
        ">= 85 *", f">= {LSHForestConfig().min_percent} *"
    )
    assert_same_rows(result, run_sql(reference_sql, sample_dir))
