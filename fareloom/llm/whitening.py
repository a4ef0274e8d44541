"""PCA whitening: project embeddings onto their top principal components with unit variance.

The mean and the covariance of the centred vectors are computed in two passes, so a large mean does
not cause precision loss. Each task emits one partial sum, and only the aggregated result is
collected to the driver. The projection is broadcast, so applying it requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.llm.arrays import RaggedArray
from fareloom.llm.eigen import compute_top_eigenpairs
from fareloom.llm.tasks import ColumnArrays, map_partitions, with_computed_columns
from fareloom.llm.vectors import to_matrix, to_list_array, is_finite

#: Limits the covariance matrix in each task and on the driver, and hence the broadcast, to 128 MB.
MAX_DIMENSIONS = 4096
# Components below this fraction of the total variance are indistinguishable from rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-13
_MODEL_SCHEMA = (
    "count long, mean array<double>, components array<array<double>>, variances array<double>, "
    "total_variance double"
)


class Moments(NamedTuple):
    """The ``count``, ``mean`` and population ``covariance`` of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """PCA whitening model fitted on ``count`` vectors.

    The rows of ``components`` are unit vectors, sorted by descending ``variances``.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is 0."""
        return self.variances / (self.total_variance or 1)

    @property
    def projection(self) -> np.ndarray:
        """The whitening matrix for centred rows. Zero-variance components map to 0."""
        return self.components.T / np.sqrt(
            np.where(self.variances > 0, self.variances, np.inf)
        )


def compute_moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all non-null vectors that have only finite entries.

    Duplicate rows are each counted. Vectors are zero-padded to the length of the longest. Raises
    ``ValueError`` if a vector has more than ``MAX_DIMENSIONS`` entries or if squaring the entries
    overflows a double. If there are no valid vectors, the result has zero dimensions.
    """
    vectors = df.select(F.col(column).alias("vector")).where(is_finite(F.col("vector")))
    totals = _sum_batch_summaries(vectors, _compute_count_and_sums)
    count = int(totals[:1].sum())
    mean = totals[1:] / max(count, 1)
    n_dims = len(mean)
    if n_dims > MAX_DIMENSIONS:
        raise ValueError(f"A vector has more than {MAX_DIMENSIONS} dimensions")

    def sum_cross_products(batch: pa.Array) -> np.ndarray:
        centred = to_matrix(batch, n_dims) - mean
        return (centred.T @ centred)[np.tri(n_dims, dtype=bool)]

    lower_triangle = np.zeros((n_dims, n_dims))
    lower_triangle[np.tri(n_dims, dtype=bool)] = _sum_batch_summaries(
        vectors, sum_cross_products
    ) / max(count, 1)
    if not np.isfinite(np.trace(lower_triangle) + mean @ mean):
        raise ValueError(
            "Some entries are too large to be squared: scale the vectors down"
        )
    return Moments(count, mean, lower_triangle + np.tril(lower_triangle, -1).T)


def fit_whitening(
    df: DataFrame, n_components: int, column: str = "embedding"
) -> WhiteningModel:
    """Fit the top principal components from :func:`compute_moments`, at most one per dimension.

    Components with equal variance form an arbitrary orthonormal basis of their eigenspace.
    Components beyond the rank of the data have variance 0.
    """
    count, mean, covariance = compute_moments(df, column)
    variances, components = compute_top_eigenpairs(covariance, n_components)
    total_variance = float(np.trace(covariance))
    tolerance = (
        _ZERO_VARIANCE_TOLERANCE * total_variance
        + _ZERO_VARIANCE_TOLERANCE**2 * (mean @ mean)
    )
    return WhiteningModel(
        count,
        mean,
        components,
        np.where(variances > tolerance, variances, 0),
        total_variance,
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: each centred vector's principal component scores, in standard deviations.

    The result is null if the vector is null or has a null or non-finite entry. Short and empty
    vectors are zero-padded, and entries beyond the model's dimensions are ignored. Duplicate rows
    are preserved. An existing ``whitened`` column is overwritten and the rest are kept. Empty input
    gives empty output.
    """
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (model.mean, model.projection)
    )

    def project(chunk: pa.RecordBatch) -> ColumnArrays:
        (mean, projection), vectors = broadcast_params.value, chunk["vector"]
        whitened = to_list_array((to_matrix(vectors, len(mean)) - mean) @ projection)
        return {"whitened": pc.if_else(vectors.is_valid(), whitened, None)}

    valid_vector = F.when(is_finite(F.col(column)), F.col(column)).alias("vector")
    return with_computed_columns(df, project, "whitened array<double>", valid_vector)


def identity_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute deviation of the whitened covariance from the identity matrix.

    On the training data this is rounding error; on other data it measures drift. Zero-variance
    components are expected to stay 0. Returns 0 if there are no valid rows.
    """
    moments = compute_moments(whiten(df.select(column), model, column), "whitened")
    if not moments.count:
        return 0.0
    return float(
        np.abs(moments.covariance - np.diag(model.variances > 0)).max(initial=0)
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save the model as Parquet in the new directory ``path``, for reuse on later vectors."""
    arrays = [
        array.tolist() for array in (model.mean, model.components, model.variances)
    ]
    model_df = spark.createDataFrame(
        [(model.count, *arrays, model.total_variance)], _MODEL_SCHEMA
    )
    model_df.write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by :func:`save_whitening`."""
    count, mean, components, variances, total_variance = spark.read.parquet(
        path
    ).first()
    component_matrix = np.reshape(components, (len(variances), len(mean)))
    return WhiteningModel(
        count, np.array(mean), component_matrix, np.array(variances), total_variance
    )


def _compute_count_and_sums(vectors: pa.Array) -> np.ndarray:
    """Return the vector count followed by the per-dimension sums.

    Avoids a dense matrix, in which one oversized vector would force padding of all the others.
    """
    entries = RaggedArray.of_lists(vectors)
    sums = np.bincount(entries.places(), entries.values)
    return np.append(float(len(vectors)), sums[: MAX_DIMENSIONS + 1])


def _sum_batch_summaries(
    vectors: DataFrame, summary_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Sum the per-batch results of ``summary_fn`` element-wise, per partition and then globally."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        total = np.zeros(0)
        for batch in batches:
            shorter, total = sorted([total, summary_fn(batch["vector"])], key=len)
            total[: len(shorter)] += shorter
        yield {"cell": np.arange(len(total)), "value": total}

    partial_sums_df = map_partitions(vectors, sum_partition, "cell int, value double")
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    return totals.sort_by("cell")["value"].to_numpy()
