"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for ensemble size and regularization."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    min_leaf_rows: int = 3
    l2: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of equal depth, one per row. Node ``i`` has children ``2i`` and ``2i + 1``.

    A sample goes to the right child if its feature value exceeds the node's threshold. Unsplit
    nodes have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @property
    def is_constant(self) -> bool:
        """Whether no tree has a split, so every sample gets the same probability."""
        return bool(np.isinf(self.thresholds).all())

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1, traversing all trees together one level at a time."""
        n_trees, n_leaves = self.leaves.shape
        tree_offsets = np.arange(n_trees) * n_leaves
        nodes = np.ones((len(samples), n_trees), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(
                samples, self.features.take(tree_offsets + nodes), axis=1
            )
            nodes = 2 * nodes + (values > self.thresholds.take(tree_offsets + nodes))
        return _sigmoid(
            self.bias + self.leaves.take(tree_offsets + nodes - n_leaves).sum(axis=1)
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margin / 2))


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin indices. Half the edges are quantiles; the rest are uniform to separate outliers."""
    if not len(column):
        return np.zeros(0, np.intp)
    fractions = np.linspace(0, 1, n_bins // 2 + 1)[1:-1]
    edges = np.union1d(
        np.quantile(column, fractions), column.min() + fractions * np.ptp(column)
    )
    return np.searchsorted(edges, column)


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Fit trees by minimizing logistic loss with Newton steps. With no samples, predicts 0.5."""
    n_leaves = 1 << config.depth
    binned = [_compute_bin_edges(column, config.bins) for column in samples.T]
    shape = (config.n_trees, n_leaves)
    bias = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    model = BoostedTrees(
        bias, np.zeros(shape, np.intp), np.full(shape, np.inf), np.zeros(shape)
    )
    margin = np.full(len(samples), bias)
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        probs = _sigmoid(margin)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.ones(len(samples), np.intp)
        for level in range(config.depth):
            first_node = 1 << level
            gains = _compute_split_gains(
                binned, nodes - first_node, first_node, residuals, hessians, config
            )
            for node, gain in enumerate(gains, first_node):
                if gain.max() > 1e-6:
                    feature, split_bin = np.unravel_index(gain.argmax(), gain.shape)
                    values = samples[nodes == node, feature]
                    left_mask = binned[feature][nodes == node] <= split_bin
                    features[node] = feature
                    thresholds[node] = (
                        values[left_mask].max() + values[~left_mask].min()
                    ) / 2
            nodes = 2 * nodes + (
                samples[np.arange(len(samples)), features[nodes]] > thresholds[nodes]
            )
        residual_sum, hessian_sum = (
            np.bincount(nodes - n_leaves, w, n_leaves) for w in (residuals, hessians)
        )
        leaves[:] = config.learning_rate * residual_sum / (hessian_sum + config.l2)
        margin += leaves[nodes - n_leaves]
    return model


def _compute_split_gains(
    binned: list[np.ndarray],
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> np.ndarray:
    """Return the gain from splitting after each bin, indexed by node, feature and bin."""
    flat_indices = [nodes * config.bins + column for column in binned]

    def build_cumulative_histogram(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, n_nodes * config.bins)
            for indices in flat_indices
        ]
        return (
            np.reshape(histograms, (len(flat_indices), n_nodes, -1))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + config.l2)

    left_residual, left_hessian, left_count = map(
        build_cumulative_histogram, (residuals, hessians, None)
    )
    total_residual = left_residual[..., -1:]
    total_hessian = left_hessian[..., -1:]
    split_score = score_leaf(left_residual, left_hessian) + score_leaf(
        total_residual - left_residual, total_hessian - left_hessian
    )
    is_valid_split = np.minimum(left_count, left_count[..., -1:] - left_count) >= max(
        config.min_leaf_rows, 1
    )
    return np.where(
        is_valid_split, split_score - score_leaf(total_residual, total_hessian), 0
    )
