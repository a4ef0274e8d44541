"""Partial eigendecomposition of a symmetric matrix, computing only the leading eigenpairs.

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts then
isolates the requested eigenvalues, and inverse iteration finds their eigenvectors (Golub and
Van Loan, chapter 8).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_BISECTION_STEPS = 60
_INVERSE_ITERATION_STEPS = 4
# Eigenvectors lose orthogonality to rounding error when their eigenvalues are closer than this.
_CLUSTER_GAP = 1e-3


class TridiagonalMatrix(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its ``diagonal`` and off-diagonal (``beside``)."""

    diagonal: np.ndarray
    beside: np.ndarray

    def reach(self) -> float:
        """Return the Gershgorin upper bound on the spectral radius."""
        off_diagonal = np.abs(np.concatenate([[0], self.beside, [0]]))
        return float(
            (np.abs(self.diagonal) + off_diagonal[:-1] + off_diagonal[1:]).max()
        )

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift as the negative pivots of the shifted matrix."""
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), np.int64)
        for diagonal, off_diagonal in zip(self.diagonal, [0.0, *self.beside]):
            pivots = diagonal - shifts - off_diagonal**2 / pivots
            pivots[np.abs(pivots) < _EPSILON**2] = -(_EPSILON**2)
            counts += pivots < 0
        return counts

    def solve_shifted(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve ``(self - shift * I) x = rhs`` by Gaussian elimination with partial pivoting.

        The system is nearly singular by design, so near-zero pivots are replaced with epsilon.
        """
        diagonal = (self.diagonal - shift).tolist()
        off_diagonal = [*self.beside.tolist(), 0.0]
        # Each row holds three coefficients starting at its pivot column, then its right-hand side.
        upper, row = [], (diagonal[0], off_diagonal[0], 0.0, rhs[0])
        for i in range(1, len(diagonal)):
            next_row = (off_diagonal[i - 1], diagonal[i], off_diagonal[i], rhs[i])
            if abs(next_row[0]) > abs(row[0]):
                row, next_row = next_row, row
            upper.append(row)
            factor = next_row[0] / row[0] if row[0] else 0.0
            first, second, row_rhs = (next_row[k] - factor * row[k] for k in (1, 2, 3))
            row = (first, second, 0.0, row_rhs)
        reversed_solution = [0.0, 0.0]
        for pivot, first, second, row_rhs in reversed([*upper, row]):
            numerator = (
                row_rhs - first * reversed_solution[-1] - second * reversed_solution[-2]
            )
            reversed_solution.append(
                numerator / (pivot if abs(pivot) > _EPSILON else _EPSILON)
            )
        return np.array(reversed_solution[:1:-1])


def tridiagonalise(matrix: np.ndarray) -> tuple[TridiagonalMatrix, list[np.ndarray]]:
    """Return a tridiagonal matrix with the same eigenvalues, and the Householder vectors used.

    Each reflection eliminates one column and acts only on the last ``len(reflector)`` rows.
    """
    work = np.array(matrix, np.float64)
    reflectors = []
    tolerance = _EPSILON * np.abs(work).max()
    off_diagonal = np.zeros(len(work) - 1)
    for column in range(len(off_diagonal)):
        reflector = work[column + 1 :, column].copy()
        submatrix = work[column + 1 :, column + 1 :]
        norm = np.linalg.norm(reflector)
        if norm > tolerance:
            off_diagonal[column] = -np.copysign(norm, reflector[0])
            reflector[0] -= off_diagonal[column]
            reflector /= np.linalg.norm(reflector)
            update = 2 * (submatrix @ reflector)
            update -= (reflector @ update) * reflector
            submatrix -= np.column_stack([reflector, update]) @ np.stack(
                [update, reflector]
            )
            reflectors.append(reflector)
    return TridiagonalMatrix(work.diagonal().copy(), off_diagonal), reflectors


def compute_top_eigenpairs(
    matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues in descending order, and their eigenvectors as rows.

    The eigenvectors are orthonormal, and the largest-magnitude entry of each is positive. Repeated
    eigenvalues get an arbitrary but deterministic basis of their eigenspace.
    """
    count = min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(count), np.eye(count, len(matrix))
    tridiagonal, reflectors = tridiagonalise(matrix / scale)
    spectral_bound = tridiagonal.reach()
    tridiagonal = TridiagonalMatrix(
        tridiagonal.diagonal / spectral_bound, tridiagonal.beside / spectral_bound
    )
    eigenvalues = _bisect_eigenvalues(tridiagonal, count)
    eigenvectors = _inverse_iteration(tridiagonal, eigenvalues)
    for reflector in reversed(reflectors):
        trailing = eigenvectors[:, -len(reflector) :]
        trailing -= 2 * np.outer(trailing @ reflector, reflector)
    largest_entries = np.take_along_axis(
        eigenvectors, np.abs(eigenvectors).argmax(axis=1)[:, None], axis=1
    )
    return eigenvalues * spectral_bound * scale, eigenvectors * np.sign(largest_entries)


def _bisect_eigenvalues(tridiagonal: TridiagonalMatrix, count: int) -> np.ndarray:
    """Find the leading eigenvalues by bisection. All eigenvalues must lie in [-1, 1]."""
    ranks = len(tridiagonal.diagonal) - 1 - np.arange(count)
    low = np.full(count, -1.0)
    high = np.full(count, 1.0)
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        is_above = tridiagonal.count_below(middle) > ranks
        low = np.where(is_above, low, middle)
        high = np.where(is_above, middle, high)
    return (low + high) / 2


def _inverse_iteration(
    tridiagonal: TridiagonalMatrix, eigenvalues: np.ndarray
) -> np.ndarray:
    """Find eigenvectors by solving systems shifted by each eigenvalue, amplifying its direction."""
    eigenvectors = np.random.default_rng(0).standard_normal(
        (len(eigenvalues), len(tridiagonal.diagonal))
    )
    cluster_start, shift = 0, np.inf
    for i, eigenvalue in enumerate(eigenvalues):
        if eigenvalues[i - 1] - eigenvalue > _CLUSTER_GAP:
            cluster_start = i
        cluster = eigenvectors[cluster_start:i]
        vector = eigenvectors[i]
        # Perturb repeated shifts, which would only amplify an eigenvector already found.
        shift = min(eigenvalue, shift - 10 * _EPSILON)
        for _ in range(_INVERSE_ITERATION_STEPS):
            vector = tridiagonal.solve_shifted(shift, vector)
            # Orthogonalise twice: the second pass removes rounding error left by the first.
            for _ in range(2):
                vector -= (cluster @ vector) @ cluster
                vector /= np.linalg.norm(vector)
        eigenvectors[i] = vector
    return eigenvectors
