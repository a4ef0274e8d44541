"""A linear-chain conditional random field over hashed features (Lafferty et al., 2001)."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fareloom.llm.arrays import RaggedArray

_LANE_STEPS = 256
_MIN_LOG_ODDS = -50


class SequenceBatch(NamedTuple):
    """A batch of sequences: ``features`` per distinct item and ``items`` indices per sequence."""

    features: RaggedArray
    items: RaggedArray


@dataclass
class LinearChainCRF:
    """A CRF with emission ``weights`` per feature and label, and ``transitions`` between labels."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, sequences: SequenceBatch) -> np.ndarray:
        """Compute each item's marginal label probabilities with the forward-backward algorithm."""
        joint, _, beta = self._forward_backward(sequences)
        joint *= beta
        return joint / (joint @ np.ones((joint.shape[1], 1), joint.dtype))

    def expected_transitions(self, sequences: SequenceBatch) -> np.ndarray:
        """Compute the expected transition count for each pair of labels."""
        alpha, evidence, beta = self._forward_backward(sequences)
        next_indices = np.flatnonzero(sequences.items.places())
        potentials = np.exp(self.transitions)
        prev_alpha = alpha[next_indices - 1]
        weighted_beta = evidence[next_indices] * beta[next_indices]
        return (
            prev_alpha.T
            @ (
                weighted_beta
                / (prev_alpha @ potentials * weighted_beta).sum(axis=1, keepdims=True)
            )
            * potentials
        )

    def _forward_backward(
        self, sequences: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the forward (alpha), emission and backward (beta) scores per item and label."""
        features, items = sequences
        scores = features.having(self.weights.take(features.values, axis=0)).reduce()
        # Clamp the log-odds to avoid slow arithmetic on subnormal floats.
        odds = np.exp(
            np.maximum(scores - scores.max(axis=1, keepdims=True), _MIN_LOG_ODDS)
        )
        evidence = odds.take(items.values, axis=0)
        potentials = np.exp(self.transitions, dtype=odds.dtype)
        is_boundary = np.zeros(len(evidence) + 1, bool)
        is_boundary[items.offsets] = True
        alpha = (
            _compute_forward_messages(evidence, is_boundary[:-1], potentials) * evidence
        )
        return (
            alpha,
            evidence,
            _compute_forward_messages(evidence[::-1], is_boundary[:0:-1], potentials.T)[
                ::-1
            ],
        )


def _compute_forward_messages(
    evidence: np.ndarray, is_start: np.ndarray, potentials: np.ndarray
) -> np.ndarray:
    """Compute the unnormalized forward message into each item from the items preceding it.

    The concatenated sequences are split into equal-length lanes that are processed in lockstep, so
    a long text takes no more steps than a short one. Each pass feeds every lane's final message
    into the next lane. Once these converge, usually after two passes, the result matches a
    sequential scan.
    """
    n_items, n_labels = evidence.shape
    n_lanes = max(1, -(-n_items // _LANE_STEPS))
    padding = n_lanes * _LANE_STEPS - n_items
    evidence_by_step = np.pad(evidence, ((0, padding), (0, 0)), constant_values=1)
    evidence_by_step = np.ascontiguousarray(
        evidence_by_step.reshape(n_lanes, _LANE_STEPS, n_labels).swapaxes(0, 1)
    )
    reset_lanes = [
        np.flatnonzero(row)
        for row in np.pad(is_start, (0, padding)).reshape(n_lanes, -1).T
    ]
    messages = np.empty_like(evidence_by_step)
    initial_messages = np.ones_like(evidence_by_step[0])
    ones = np.ones_like(potentials)
    while True:
        message = initial_messages.copy()
        for step, step_evidence in enumerate(evidence_by_step):
            message[reset_lanes[step]] = 1
            messages[step] = message
            belief = message * step_evidence
            message = (belief @ potentials) / (belief @ ones)
        if np.allclose(
            message[:-1],
            initial_messages[1:],
            rtol=100 * np.finfo(potentials.dtype).eps,
            atol=0,
        ):
            return messages.swapaxes(0, 1).reshape(-1, n_labels)[:n_items]
        initial_messages[1:] = message[:-1]


def fit_crf(
    batches: Callable[[], Iterable[tuple[SequenceBatch, np.ndarray]]],
    n_features: int,
    n_labels: int,
    epochs: int = 3,
    learning_rate: float = 0.25,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the conditional likelihood of each batch's labels with AdaGrad.

    ``batches`` is called once per epoch, so only one batch is in memory at a time. Updates are
    damped for rarely seen features, which keeps their weights near 0.
    """
    model = LinearChainCRF(
        np.zeros((n_features, n_labels), np.float32), np.zeros((n_labels,) * 2)
    )
    weight_accumulator = np.full_like(model.weights, 16)
    transition_accumulator = np.ones_like(model.transitions)
    for sequences, labels in (batch for _ in range(epochs) for batch in batches()):
        features, items = sequences
        expected_counts = model.expected_transitions(sequences)
        errors = np.eye(n_labels)[labels] - model.marginals(sequences)
        item_indices = features.owners()
        for label in range(n_labels):
            item_errors = np.bincount(
                items.values, errors[:, label], len(features.lengths)
            )
            gradient = np.bincount(
                features.values, item_errors[item_indices], n_features
            )
            weight_accumulator[:, label] += gradient**2
            model.weights[:, label] += (
                learning_rate * gradient / np.sqrt(weight_accumulator[:, label])
            )

        next_indices = np.flatnonzero(items.places())
        observed_counts = np.bincount(
            labels[next_indices - 1] * n_labels + labels[next_indices],
            minlength=n_labels**2,
        )
        gradient = observed_counts.reshape(n_labels, n_labels) - expected_counts
        transition_accumulator += gradient**2
        model.transitions += (
            2 * learning_rate * gradient / np.sqrt(transition_accumulator)
        )
    return model
