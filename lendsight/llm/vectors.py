"""Helpers for validating embedding columns and converting them to NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Return false for a vector that is null, empty or zero, or contains null, NaN or infinity."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.array_size(F.array_compact(vector)) == F.array_size(vector)
    # Spark sorts NaN above infinity, so one bound excludes both.
    return F.coalesce(
        has_no_nulls & (max_abs > 0) & (max_abs < float("inf")), F.lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
