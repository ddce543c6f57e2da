"""Vectors as rows of integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components are held within this bound, so that squares and products add up in 64 bits.
LIMIT = 1 << 28


def finite(vector: Column) -> Column:
    """Whether a vector is not null and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def as_integers(vectors: pa.Array, width: int, scale: float = 1.0) -> np.ndarray:
    """Floor of ``scale`` times each component, one row per vector, filled up with zeros to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    values = np.clip(values, -LIMIT, LIMIT).astype(np.int64)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows
