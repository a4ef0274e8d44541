"""Helpers for validating embedding columns and converting them between Arrow and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.llm.arrays import RaggedArray


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null with no null, infinite or NaN entries. Never returns null."""
    # Spark sorts NaN above infinity.
    is_bounded = (F.array_max(vector) < math.inf) & (F.array_min(vector) > -math.inf)
    # For an absent value, array_contains returns null if the array is null or contains a null.
    has_no_nulls = F.array_contains(vector, math.inf).isNotNull()
    return has_no_nulls & F.coalesce(is_bounded, F.lit(True))


def to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to ``width``.

    ``width`` defaults to the length of the longest vector.
    """
    entries = RaggedArray.of_lists(vectors)
    lengths = entries.lengths
    width = int(lengths.max(initial=0)) if width is None else width
    if (lengths == width).all():
        return entries.values.astype(np.float64).reshape(len(lengths), width)
    entries = entries.where(entries.places() < width)
    matrix = np.zeros((len(lengths), width))
    matrix[entries.owners(), entries.places()] = entries.values
    return matrix


def to_unit_vectors(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert vectors with :func:`to_matrix` and L2-normalize each row. Zero rows stay zero."""
    matrix = to_matrix(vectors, width)
    # Rescale first so that squaring very large or small entries does not overflow or underflow.
    max_abs = np.abs(matrix).max(axis=1, initial=0, keepdims=True)
    matrix = np.ldexp(matrix, -np.frexp(max_abs)[1])
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).as_lists()
