"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The MCD estimate is the mean and covariance of the fixed-fraction subset of a group's points whose
covariance has the smallest determinant. It is found with concentration steps (C-steps; Rousseeuw
and Van Driessen, 1999): select the points closest to the current estimate, refit, and repeat. Each
step aggregates moments by group and narrow distance bin, so partial aggregation reduces a skewed
group to a few thousand rows per task. Matrices are inverted with column expressions, so no group
is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.llm.frames import broadcast_if_small, make_struct
from fareloom.session import materialize_to_parquet

_GRID_RESOLUTION = 256
_BINS_PER_LOG_UNIT = 128
_REWEIGHTING_QUANTILE = 0.975
_MIN_IMPROVEMENT = 1e-2


def on_grid(value: Column) -> Column:
    """Quantize a coordinate so that sums are exact in any order and medians need little memory."""
    return F.rint(value * _GRID_RESOLUTION) / _GRID_RESOLUTION


def chi_square_cdf(threshold: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, threshold / 2
    orders = range(int(x + 10 * math.sqrt(x)) + 40)
    return sum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in orders
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the squared distance within which a normal sample falls with ``probability``."""
    low, high = 0.0, 200.0 + 4 * dof
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def squared_mahalanobis_distance(
    point: Column, estimate: Column, n_dims: int
) -> Column:
    """Return the squared Mahalanobis distance of a coordinate array from an estimate."""
    deltas = [point[i] - estimate["centre"][i] for i in range(n_dims)]
    return sum(
        deltas[i] * deltas[j] * estimate["precision"][i][j] * (1 if i == j else 2)
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )


def estimate_robust_covariance(
    points_df: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float = 0.75,
    max_steps: int = 20,
) -> DataFrame:
    """Return one row per ``group`` with its size ``n`` and its reweighted MCD ``estimate``.

    ``points_df`` must have a non-null long ``group`` and an array ``point`` of :func:`on_grid`
    coordinates. An estimate is a struct of ``centre``, ``precision`` matrix and
    ``log_determinant``, fitted to ``support_fraction`` of the group; all points tied at the cutoff
    are included. The squares of ``min_stddevs`` are added to the variances, so constant coordinates
    do not make the covariance singular. C-steps start from both the median and the classical
    estimate, and run until no group's determinant decreases by more than one percent, or for
    ``max_steps`` iterations. The candidate with the lower determinant is selected.
    """
    n_dims = len(min_stddevs)
    moments = _build_moment_columns(n_dims)
    moment_aggs = [F.sum(value).alias(name) for name, value in moments.items()]
    distance = squared_mahalanobis_distance(F.col("point"), F.col("estimate"), n_dims)

    candidates_df = materialize_to_parquet(
        _compute_initial_estimates(points_df, moment_aggs, min_stddevs)
    )
    n_bytes = candidates_df.count() * 8 * (n_dims + 4) ** 2
    candidate_keys = ["group", "n", "start", "last_determinant"]
    distance_bin = F.floor(F.log1p(distance) * _BINS_PER_LOG_UNIT).alias("shell")
    n_closer = F.sum("count").over(
        Window.partitionBy(*candidate_keys).orderBy("shell")
    ) - F.col("count")
    updated_estimate = _estimate_from_moments(min_stddevs, support_fraction).alias(
        "estimate"
    )
    log_det = F.col("estimate.log_determinant")
    for _ in range(max_steps):
        previous_df = candidates_df.withColumn("last_determinant", log_det)
        candidates_df = materialize_to_parquet(
            points_df.join(broadcast_if_small(previous_df, n_bytes), "group")
            .groupBy(*candidate_keys, distance_bin)
            .agg(*moment_aggs)
            .withColumn("nearer", n_closer)
            .where(F.col("nearer") < support_fraction * F.col("n"))
            .groupBy(*candidate_keys)
            .agg(*[F.sum(name).alias(name) for name in moments])
            .select(*candidate_keys, updated_estimate)
        )
        if candidates_df.where(
            F.col("last_determinant") - log_det > _MIN_IMPROVEMENT
        ).isEmpty():
            break

    best_estimate = F.min_by("estimate", F.struct(log_det, "start")).alias("estimate")
    best_df = candidates_df.groupBy("group", "n").agg(best_estimate)
    return (
        points_df.join(broadcast_if_small(best_df, n_bytes), "group")
        .where(distance <= chi_square_quantile(_REWEIGHTING_QUANTILE, n_dims))
        .groupBy("group", "n")
        .agg(*moment_aggs)
        .select(
            "group",
            "n",
            _estimate_from_moments(min_stddevs, _REWEIGHTING_QUANTILE).alias(
                "estimate"
            ),
        )
    )


def _build_moment_columns(n_dims: int) -> dict[str, Column]:
    point, axes = F.col("point"), range(n_dims)
    axis_pairs = combinations_with_replacement(axes, 2)
    return {
        "count": F.lit(1),
        **{f"sum_{i}": point[i] for i in axes},
        **{f"sum_{i}_{j}": point[i] * point[j] for i, j in axis_pairs},
    }


def _compute_initial_estimates(
    points_df: DataFrame, moment_aggs: list[Column], min_stddevs: Sequence[float]
) -> DataFrame:
    """Return the median-based and classical initial estimates for each group.

    Neither is fitted to a subset yet, so both get an infinite log-determinant that any C-step
    improves on.
    """
    axes = range(len(min_stddevs))
    medians = F.array(*[F.median(F.col("point")[i]) for i in axes]).alias("medians")
    diagonal_precision = [
        [float(i == j) / min_stddevs[i] ** 2 for j in axes] for i in axes
    ]
    initial_log_det = F.lit(math.inf)
    initial_estimates = F.array(
        make_struct(
            centre=F.col("medians"),
            precision=F.lit(diagonal_precision),
            log_determinant=initial_log_det,
        ),
        _estimate_from_moments(min_stddevs, 1.0).withField(
            "log_determinant", initial_log_det
        ),
    )
    return (
        points_df.groupBy("group")
        .agg(medians, *moment_aggs)
        .select(
            "group",
            F.col("count").alias("n"),
            F.posexplode(initial_estimates).alias("start", "estimate"),
        )
    )


def _estimate_from_moments(min_stddevs: Sequence[float], fraction: float) -> Column:
    """Build an estimate from the moment columns of the innermost ``fraction`` of a group."""
    n_dims = len(min_stddevs)
    # Trimming the outer points shrinks the covariance of normal data by this factor.
    shrinkage = (
        chi_square_cdf(chi_square_quantile(fraction, n_dims), n_dims + 2) / fraction
    )
    mean = [F.col(f"sum_{i}") / F.col("count") for i in range(n_dims)]

    def covariance(i: int, j: int) -> Column:
        second_moment = F.col(f"sum_{min(i, j)}_{max(i, j)}") / F.col("count")
        return (second_moment - mean[i] * mean[j]) / shrinkage + (i == j) * min_stddevs[
            i
        ] ** 2

    def to_estimate(state: Column) -> Column:
        precision = F.transform(
            state["matrix"], lambda row: F.transform(row, lambda cell: -cell)
        )
        return make_struct(
            centre=F.array(*mean),
            precision=precision,
            log_determinant=state["log_determinant"],
        )

    covariance_rows = [
        F.array(*[covariance(i, j) for j in range(n_dims)]) for i in range(n_dims)
    ]
    initial_state = make_struct(
        matrix=F.array(*covariance_rows), log_determinant=F.lit(0.0)
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(n_dims - 1)), initial_state, _sweep, to_estimate
    )


def _sweep(state: Column, k: Column) -> Column:
    """Sweep a symmetric matrix on pivot ``k``. Sweeping every pivot yields its negated inverse."""
    matrix = state["matrix"]
    pivot = matrix[k][k]

    def sweep_row(row: Column, i: Column) -> Column:
        return F.transform(
            row,
            lambda cell, j: F.when((i == k) & (j == k), -1 / pivot)
            .when((i == k) | (j == k), cell / pivot)
            .otherwise(cell - row[k] * matrix[k][j] / pivot),
        )

    return make_struct(
        matrix=F.transform(matrix, sweep_row),
        log_determinant=state["log_determinant"] + F.log(pivot),
    )
