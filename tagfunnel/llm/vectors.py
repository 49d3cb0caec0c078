"""Preparing embedding columns for block-wise numpy work."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows with an id whose vector is neither null nor zero and holds finite numbers only, as ``vector`` (doubles)."""

    def broken(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    numbers = F.col(vector).cast("array<double>")
    return rows.withColumn("vector", numbers) \
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", broken) & F.exists("vector", lambda x: x != 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column as one row per vector; raises ValueError if the vectors differ in length."""
    lengths = np.diff(np.asarray(column.offsets))
    if len(lengths) and (lengths != lengths[0]).any():
        raise ValueError(f"vectors of {lengths.min()} and of {lengths.max()} numbers in one column")
    flat = np.asarray(column.flatten(), dtype=np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; the largest component is divided out first, so no square overflows or vanishes."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
