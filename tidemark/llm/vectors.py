"""Helpers for validating embedding columns and converting them to NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import column_named


def filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null ID and a finite, non-zero vector."""
    vectors = df.select(
        column_named(id_column).cast("long").alias("id"),
        column_named(vector_column).alias("vector"),
    )
    # Also rejects NaN, which Spark orders above infinity, and nulls, which make the predicate null.
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    return vectors.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common ``vector`` dimension and its row count, or (0, 0) for empty input."""
    dimension_counts = vectors.groupBy(F.size("vector").alias("dimension")).count()
    most_common = dimension_counts.orderBy(F.desc("count"), F.desc("dimension")).first()
    return tuple(most_common) if most_common else (0, 0)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert equal-length Arrow vectors to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling it first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
