"""Helpers for validating and quantising embedding vectors and converting them to NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantise(vector: Column | str, scale: int, offset: int = 0) -> Column:
    """Map each element ``x`` to the long ``floor(scale * x) + offset``, or to null if null, non-finite or too large."""

    def quantise_element(x: Column) -> Column:
        scaled = scale * x.cast("double")
        return F.when(F.abs(scaled) < 2.0**52, F.floor(scaled) + offset)

    return F.transform(vector, quantise_element)


def is_valid_vector(vector: Column, limit: float = float("inf")) -> Column:
    """Check that a vector is non-null, non-empty and contains only numbers with magnitude below ``limit``."""
    in_range = F.forall(vector, lambda x: (x > -limit) & (x < limit))
    return F.coalesce((F.size(vector) > 0) & in_range, F.lit(False))


def infer_dimension(df: DataFrame, vector: Column) -> tuple[int, int]:
    """Return the most common length of the valid vectors (shortest on ties) and its count, or ``(0, 0)`` if none."""
    length_counts = (
        df.where(is_valid_vector(vector))
        .groupBy(F.size(vector).alias("dimension"))
        .count()
    )
    return tuple(length_counts.orderBy(F.desc("count"), "dimension").first() or (0, 0))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert Arrow vectors to a NumPy matrix with one row per non-null vector."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(-1, dimension)
