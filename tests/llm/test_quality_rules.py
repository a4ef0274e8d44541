from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from fareloom.llm import queries, queries_sql, robust
from fareloom.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    compute_text_statistics,
)
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    make_edge_case_rows,
    get_physical_plan,
    prose,
    make_texts_df,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_counts(text: str) -> tuple[int, ...]:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark):
    repetitive_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "a b c A b c",
        "z " * 30_000,
    ]
    texts = EDGE_CASE_TEXTS + repetitive_texts
    stats_df = compute_text_statistics(make_texts_df(spark, texts))
    actual = [
        tuple(row[name] for name in COUNT_COLUMNS)
        for _, row in sorted(collect_by_doc_id(stats_df).items())
    ]
    assert actual == [brute_force_counts(text or "") for text in texts]
    assert not any(
        operator in get_physical_plan(stats_df)
        for operator in ("Exchange", "EvalPython")
    )


def test_chi_square_quantiles_match_published_values():
    assert robust.chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert robust.chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def collect_estimates(spark, groups: dict[int, np.ndarray]) -> dict:
    rows = [
        (group, point) for group, points in groups.items() for point in points.tolist()
    ]
    points_df = spark.createDataFrame(rows, "group long, point array<double>").coalesce(
        2
    )
    result = robust.estimate_robust_covariance(points_df, [0.01, 0.01]).collect()
    return {row.group: row.estimate for row in result}


def test_estimates_ignore_outlier_cluster_and_match_exhaustive_search(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    inliers = rng.multivariate_normal([3, -2], covariance, 3000)
    contaminated = np.vstack([inliers, rng.normal([6, -5], 0.2, (700, 2))])
    small_sample = np.vstack([inliers[:9], [[9, 9], [-9, 0], [4, -12]]])
    estimates = collect_estimates(
        spark, {1: contaminated, 2: small_sample, 3: np.ones((5, 2))}
    )

    np.testing.assert_allclose(estimates[1].centre, [3, -2], atol=0.06)
    np.testing.assert_allclose(
        np.linalg.inv(estimates[1].precision), covariance, atol=0.15
    )
    mcd_subset = min(
        combinations(small_sample, 9),
        key=lambda subset: np.linalg.det(np.cov(subset, rowvar=False)),
    )
    np.testing.assert_allclose(estimates[2].centre, np.mean(mcd_subset, axis=0))
    np.testing.assert_allclose(estimates[3].precision, 1e4 * np.eye(2))


def tabular(seed: int) -> str:
    return prose(seed).replace(" ", " | ")


def test_outliers_are_detected_per_language_and_source(spark):
    rows = [
        *[(n, prose(n), "aa", None) for n in range(200)],
        *[(n, tabular(n), "aa", None) for n in range(200, 210)],
        *[(n, tabular(n), None, "aa") for n in range(300, 350)],
        (400, prose(400), None, "aa"),
        (500, prose(500), "aa", "rare"),
        (501, prose(501).upper(), "aa", "rare"),
        (600, prose(600, 49), "aa", None),
        (601, prose(601, 50), "aa", None),
    ]
    result = collect_by_doc_id(apply_quality_rules(make_docs_df(spark, rows)))
    assert {n for n, row in result.items() if not row["kept"]} == {
        *range(200, 210),
        400,
        501,
        600,
    }
    assert {n for n, row in result.items() if row["base_failed"]} == {600}


def test_small_group_falls_back_to_language_then_corpus(spark):
    rows = [
        *[(n, prose(n), "aa", "web") for n in range(400)],
        *[(n, tabular(n), "bb", [None, "web", "wiki"][n % 3]) for n in range(400, 460)],
        (500, prose(500), "bb", "web"),
        (600, prose(600), "cc", "web"),
        *[(n, tabular(n), "cc", None) for n in range(601, 631)],
    ]
    result = collect_by_doc_id(apply_quality_rules(make_docs_df(spark, rows)))
    assert {n for n, row in result.items() if not row["kept"]} == {
        500,
        *range(601, 631),
    }
    assert [result[n]["judged_by"] for n in (0, 400, 600)] == [
        "group",
        "language",
        "corpus",
    ]


def test_distances_and_kept_flags_match_exhaustive_search(spark):
    texts = [*map(prose, range(12)), *map(tabular, range(3)), prose(20).upper()]
    rules, points = QualityRules(min_group_size=16), []
    for text in texts:
        n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words = brute_force_counts(
            text
        )
        n_uppercase = sum(map(str.isupper, text))
        n_lines = text.count("\n") + 1
        ratios = [
            n_symbols / n_chars,
            n_uppercase / n_chars,
            n_dup_lines / n_lines,
            n_repeat_words / n_words,
        ]
        points.append(
            [np.log((n_chars + 1) / (n_words + 1)), *np.arcsin(np.sqrt(ratios))]
        )
    points = np.rint(256 * np.array(points)) / 256

    def estimate_covariance(subset, support_fraction: float) -> np.ndarray:
        consistency_factor = (
            robust.chi_square_cdf(robust.chi_square_quantile(support_fraction, 5), 7)
            / support_fraction
        )
        return (
            np.cov(subset, rowvar=False, bias=True) / consistency_factor
            + np.diag(rules.least_spreads) ** 2
        )

    def squared_mahalanobis(subset, support_fraction: float) -> np.ndarray:
        centered = points - np.mean(subset, axis=0)
        return (
            centered
            @ np.linalg.inv(estimate_covariance(subset, support_fraction))
            * centered
        ).sum(axis=1)

    mcd_subset = min(
        combinations(points, 12),
        key=lambda subset: np.linalg.det(estimate_covariance(subset, 0.75)),
    )
    inliers = points[
        squared_mahalanobis(mcd_subset, 0.75) <= robust.chi_square_quantile(0.975, 5)
    ]
    expected = squared_mahalanobis(inliers, 0.975)
    result = (
        apply_quality_rules(make_texts_df(spark, texts), rules)
        .toArrow()
        .sort_by("doc_id")
    )
    assert result["distance"].to_numpy() ** 2 == pytest.approx(expected)
    assert result["kept"].to_pylist() == list(
        expected <= robust.chi_square_quantile(0.9999, 5)
    )
    assert result["kept"].to_pylist() == [True] * 12 + [False] * 4


def test_only_base_rules_apply_to_small_edge_case_corpus(spark):
    half_repeated = " ".join(f"w{n % 25 if n < 50 else n}" for n in range(100))
    rows = [
        *make_edge_case_rows(),
        (100, half_repeated),
        (101, half_repeated.rpartition(" ")[0]),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows), "kept", "words", "group", "point", "n_words"
    )
    result = apply_quality_rules(docs_df).collect()
    assert len(result) == len(rows) and {row.distance for row in result} == {None}
    assert {row.doc_id for row in result if row.kept} == {len(EDGE_CASE_TEXTS) - 1, 100}


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_docs_df(spark, [])).collect() == []


def test_sample_corpus_results_match_reference_sql_and_labels(spark, sample_dir):
    result = queries.quality_verdicts(spark, sample_dir).toArrow()
    expected_stats = run_sql(queries_sql.TEXT_STATISTICS_SQL, sample_dir)
    assert_same_rows(result.select(expected_stats.column_names), expected_stats)
    agreement_sql = """SELECT avg((kept = (quality = 1))::int) FROM verdicts JOIN labels USING (doc_id)
                   WHERE NOT base_failed"""
    assert run_sql(agreement_sql, sample_dir, verdicts=result)[0][0].as_py() >= 0.99
