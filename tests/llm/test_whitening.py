from __future__ import annotations

import math

import numpy as np
import pytest

from fareloom.llm import queries, whitening
from fareloom.llm.eigen import TridiagonalMatrix, compute_top_eigenpairs, tridiagonalise
from tests.llm.corpus import (
    INVALID_VECTORS,
    get_physical_plan,
    make_embeddings_df,
    with_conflicting_columns,
)

SPECTRA = {
    "distinct": np.linspace(1, 2, 24),
    "repeated": np.repeat([0.0, 1.0, 3.0], 8),
    "clustered": 1 + 1e-13 * np.arange(24),
    "graded": 10.0 ** -np.arange(24),
    "rank one": np.eye(24)[0],
    "zero": np.zeros(24),
    "one dimension": np.ones(1),
}


def make_matrix_with_spectrum(
    eigenvalues: np.ndarray, rotate: bool = True
) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal((len(eigenvalues),) * 2)
    )[0]
    matrix = (basis * eigenvalues) @ basis.T if rotate else np.diag(eigenvalues)
    return (matrix + matrix.T) / 2


def make_correlated_vectors(n: int, dim: int = 8) -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.standard_normal((n, dim)) @ rng.standard_normal((dim, dim))


def collect_whitened_vectors(df) -> list:
    return (
        df.select("vec_id", "whitened")
        .toArrow()
        .sort_by("vec_id")["whitened"]
        .to_pylist()
    )


def test_sturm_counts_match_eigenvalues_after_tridiagonalisation():
    tridiagonal, _ = tridiagonalise(make_matrix_with_spectrum(np.arange(10.0)))
    assert tridiagonal.count_below(np.arange(11) - 0.5).tolist() == list(range(11))


def test_solve_shifted_handles_zero_pivot():
    tridiagonal = TridiagonalMatrix(
        np.array([2.0, 2.0, 5.0, 1.0]), np.array([1.0, 3.0, -2.0])
    )
    matrix = (
        np.diag(tridiagonal.diagonal - 2)
        + np.diag(tridiagonal.beside, 1)
        + np.diag(tridiagonal.beside, -1)
    )
    assert matrix @ tridiagonal.solve_shifted(2.0, np.arange(4.0)) == pytest.approx(
        np.arange(4.0)
    )


@pytest.mark.parametrize("scale", [1e-100, 1.0, 1e100])
@pytest.mark.parametrize("turned", [True, False])
@pytest.mark.parametrize("spectrum", SPECTRA)
def test_top_eigenpairs_match_full_decomposition(spectrum, turned, scale):
    matrix = make_matrix_with_spectrum(SPECTRA[spectrum], turned)
    eigenvalues, eigenvectors = compute_top_eigenpairs(matrix * scale, 20)
    assert eigenvalues / scale == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1][:20], abs=1e-13
    )
    assert eigenvectors @ eigenvectors.T == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-12
    )
    assert eigenvectors @ matrix == pytest.approx(
        eigenvectors * (eigenvalues / scale)[:, None], abs=1e-12
    )


def test_whitening_matches_numpy_with_large_mean(spark):
    vectors = make_correlated_vectors(500) + 1e7
    df = make_embeddings_df(spark, vectors.tolist())
    model = whitening.fit_whitening(df, 3)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(vectors.T, bias=True))
    expected = ((vectors - vectors.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :-4:-1
    ]
    result_df = whitening.whiten(df, model)
    actual = np.array(collect_whitened_vectors(result_df))
    assert actual == pytest.approx(
        expected * np.sign(actual[0] * expected[0]), abs=1e-7
    )
    assert model.explained == pytest.approx(eigenvalues[:-4:-1] / eigenvalues.sum())
    assert whitening.identity_error(df, model) < 1e-9
    assert "Exchange" not in get_physical_plan(result_df)

    doubled_df = make_embeddings_df(spark, (2 * vectors).tolist())
    assert whitening.identity_error(doubled_df, model) == pytest.approx(3)


def test_handles_ragged_invalid_and_duplicate_vectors_and_conflicting_columns(spark):
    valid_vectors = [
        [3.0, 0.0],
        [3.0, 0.0],
        [-3.0],
        [-3.0],
        [0.0, 1.0],
        [0.0, -1.0],
        [],
    ]
    df = with_conflicting_columns(
        make_embeddings_df(spark, valid_vectors + INVALID_VECTORS), "whitened", "vector"
    )
    model = whitening.fit_whitening(df, 5)
    assert (model.count, model.variances) == (7, pytest.approx([36 / 7, 2 / 7]))
    result_df = whitening.whiten(df, model)
    actual = collect_whitened_vectors(result_df)
    assert result_df.columns == df.columns and actual[7:] == [None] * len(
        INVALID_VECTORS
    )
    assert actual[2] == pytest.approx([-math.sqrt(7) / 2, 0]) and actual[6] == [0, 0]
    extra_dim_df = whitening.whiten(make_embeddings_df(spark, [[3.0, 0.0, 9.0]]), model)
    assert collect_whitened_vectors(extra_dim_df) == actual[:1]


@pytest.mark.parametrize(
    "vectors, rank", [([[0.1, 0.7]] * 3, 0), ([[1.0, 2.0], [3.0, 6.0]], 1)]
)
def test_components_without_variance_are_zero(spark, vectors, rank):
    df = make_embeddings_df(spark, vectors)
    model = whitening.fit_whitening(df, 2)
    assert np.abs(
        collect_whitened_vectors(whitening.whiten(df, model))[0]
    ) == pytest.approx([rank, 0])
    assert whitening.identity_error(df, model) < 1e-12


def test_rejects_too_many_dimensions(spark):
    with pytest.raises(ValueError, match="dimensions"):
        whitening.compute_moments(
            make_embeddings_df(spark, [[1.0] * (whitening.MAX_DIMENSIONS + 1)])
        )


def test_oversized_vector_does_not_pad_other_rows(spark):
    # Padded into one dense matrix, these rows would take 72 GB.
    embedding_expr = (
        "array_repeat(double(id % 2), if(id = 8999, 1000000, 1)) AS embedding"
    )
    df = spark.range(9_000, numPartitions=1).selectExpr("id AS vec_id", embedding_expr)
    model = whitening.fit_whitening(df.where("vec_id < 2"), 1)
    assert np.ravel(
        collect_whitened_vectors(whitening.whiten(df, model))
    ) == pytest.approx([-1, 1] * 4_500)
    with pytest.raises(ValueError, match="dimensions"):
        whitening.compute_moments(df)


def test_rejects_values_that_overflow_when_squared(spark):
    with pytest.raises(ValueError, match="too large"):
        whitening.fit_whitening(
            make_embeddings_df(spark, [[1e200, 1.0], [-1e200, 2.0]]), 2
        )


@pytest.mark.parametrize("n", [0, 30])
def test_reloaded_model_produces_same_output(spark, tmp_path, n):
    df = make_embeddings_df(spark, make_correlated_vectors(n).tolist())
    path = str(tmp_path / "model")
    model = whitening.fit_whitening(df, 3)
    whitening.save_whitening(spark, model, path)
    actual_df = whitening.whiten(df, whitening.load_whitening(spark, path))
    assert collect_whitened_vectors(actual_df) == collect_whitened_vectors(
        whitening.whiten(df, model)
    )


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS])
def test_job_returns_no_rows_without_valid_vectors(spark, tmp_path, vectors):
    make_embeddings_df(spark, vectors).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_job_fits_on_deduplicated_quantised_vectors(spark, tmp_path):
    vectors = np.concatenate(
        [make_correlated_vectors(200), make_correlated_vectors(200)[[0] * 100] + 1e-9]
    )
    df = make_embeddings_df(spark, vectors.tolist() + INVALID_VECTORS)
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    result_df = queries.whitened_embeddings(spark, str(tmp_path)).orderBy(
        "vec_id", "component"
    )
    actual = {
        name: np.reshape(column, (300, 4))
        for name, column in result_df.toArrow().to_pydict().items()
    }

    quantised = np.floor(256 * vectors).astype(np.int64)
    distinct = np.unique(quantised, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (quantised - distinct.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )[:, :-5:-1]
    assert (actual["n"] == 200).all() and (actual["component"] == [1, 2, 3, 4]).all()
    assert (
        actual["deviation"].T
        == ((200 * quantised - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    signs = np.sign(actual["whitened"][0] * expected[0])
    assert actual["whitened"] == pytest.approx(expected * signs, abs=1e-10)
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:-5:-1] / eigenvalues.sum()
    )
    assert actual["identity_error"].max() < 1e-12
