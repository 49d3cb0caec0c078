"""Whitening embeddings: decorrelated components of unit variance.

Equal vectors are grouped first. The covariance is fitted on the distinct
vectors, each weighing one or as much as it has copies, every distinct vector
is whitened once, and the results are joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagfunnel.llm.tables import read_table, stored
from tagfunnel.llm.vectors import matrix

GRID = 64
SHIFT = 1_000_000


def on_grid(vector: Column) -> Column:
    """Each component as a whole number, floor(64 * component) + 1000000; equal numbers are equal on every machine."""
    return F.transform(vector.cast("array<double>"), lambda c: F.floor(c * GRID) + SHIFT)


def _covariance(vectors: DataFrame, column: str, centre: Callable, dims: int, total: int) -> np.ndarray:
    """The mean outer product of the vectors that ``centre`` gives, each counted ``weight`` times.

    Every task adds up its part; the parts are then summed row by row of the matrix.
    """
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((dims, dims))
        for batch in batches:
            rows = centre(batch.column(column))
            product += (rows * batch.column("weight").to_numpy()[:, None]).T @ rows
        yield pa.record_batch([pa.array(np.arange(dims)), pa.array(list(product), pa.list_(pa.float64()))], ["i", "products"])

    parts = vectors.select(column, "weight").mapInArrow(multiply, "i long, products array<double>")
    summed = parts.groupBy("i").agg(vector_to_array(Summarizer.sum(array_to_vector("products"))).alias("products"))
    return np.array([r.products for r in summed.orderBy("i").collect()]) / total


def _sums(vectors: DataFrame, column: str) -> list:
    """The sum over all vectors, component by component."""
    entries = vectors.select("weight", F.posexplode(column).alias("i", "entry"))
    return [r[1] for r in entries.groupBy("i").agg(F.sum(F.col("entry") * F.col("weight"))).orderBy("i").collect()]


def _offsets(column: pa.Array, sums: np.ndarray, total: int) -> np.ndarray:
    """total * x - sums, exactly; in Python's own whole numbers where 64 bits might not hold their squares."""
    x = np.asarray(column.flatten()).reshape(len(column), -1)
    largest = np.abs(x.astype(float) * total - sums.astype(float)).max(initial=0)
    if largest ** 2 * x.shape[1] * 4 > 2 ** 63 or total * float(np.abs(x).max(initial=0)) > 2 ** 62:
        return x.astype(object) * total - sums
    return x * total - sums.astype(np.int64)


def whiten(rows: DataFrame, vector: str = "embedding", components: int = 16, weigh_copies: bool = False) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) per row and component.

    The vectors are taken :func:`on_grid`. ``n`` is the total weight of the distinct vectors: one each, or their
    number of copies with ``weigh_copies``. ``deviation`` is the sum of the squares of n * x - (sum of all x), as
    decimal. Component 1 explains the largest share of the variance, ``explained``; ``whitened`` is the centred
    vector along the component, in units of its standard deviation, and NULL where nothing varies.
    ``identity_error`` is how far the covariance of the whitened vectors is from the identity at most.

    Rows whose vector is null, empty or holds null or non-finite entries are left out; rows with equal ids or
    vectors are whitened each. Vectors of different lengths fail the job. Without vectors there are no rows.
    """
    def broken(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    numbers = F.col(vector).cast("array<double>")
    keyed = rows.where((F.size(numbers) > 0) & ~F.exists(numbers, broken)).select("vec_id", on_grid(F.col(vector)).alias("x")) \
        .withColumn("digest", F.unhex(F.sha2(F.array_join(F.col("x").cast("array<string>"), " "), 256)))
    copies = F.count(F.lit(1)) if weigh_copies else F.lit(1).cast("long")
    distinct = stored(keyed.groupBy("digest", "x").agg(copies.alias("weight")), "distinct-vectors")
    total, dims, longest = distinct.agg(F.sum("weight"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if dims != longest:
        raise ValueError(f"vectors of {dims} to {longest} components can't be whitened together")
    if not total:
        total, dims, axes, shares = 1, 1, np.zeros((1, 0)), []
        sums = np.zeros(1, object)
    else:
        sums = np.array(_sums(distinct, "x"), object)
        variances, axes = np.linalg.eigh(_covariance(
            distinct, "x", lambda x: _offsets(x, sums, total).astype(float) / total, dims, total))
        order = np.argsort(-variances, kind="stable")[:components]
        spread = np.where(variances > variances[-1] * 1e-13, variances, np.nan)
        axes = axes[:, order] / np.sqrt(spread[order])
        shares = [float(v / variances.sum()) if v == v else None for v in np.where(variances[order] > 0, variances[order], 0)] \
            if variances.sum() > 0 else [None] * len(order)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = _offsets(batch.column("x"), sums, total)
            deviation = [int(d) for d in (offsets ** 2).sum(axis=1)]
            values = offsets.astype(float) / total @ axes
            lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1],
                                             pa.array(values.ravel(), from_pandas=True))
            yield pa.record_batch([batch.column("digest"), batch.column("weight"),
                                   pa.array(deviation, pa.decimal128(38, 0)), lists],
                                  ["digest", "weight", "deviation", "whitened"])

    projected = stored(distinct.mapInArrow(
        project, "digest binary, weight long, deviation decimal(38,0), whitened array<double>"), "whitened-vectors")
    error = _identity_error(projected, ~np.isnan(axes).any(axis=0), total)
    facts = F.array(*[F.struct(F.lit(i + 1).alias("component"), F.lit(share).cast("double").alias("explained"))
                      for i, share in enumerate(shares)]) if len(shares) else F.lit([]).cast("array<struct<component:int,explained:double>>")
    return keyed.select("vec_id", "digest").join(projected, "digest") \
        .select("vec_id", "deviation", F.inline(F.arrays_zip(facts.alias("fact"), F.col("whitened")))) \
        .select("vec_id", "fact.component", F.lit(total).cast("long").alias("n"), "deviation", "whitened",
                "fact.explained", F.lit(error).cast("double").alias("identity_error"))


def _identity_error(projected: DataFrame, varies: np.ndarray, total: int) -> float | None:
    """Largest entry of the whitened vectors' covariance minus the identity, over the components that vary."""
    if not varies.any():
        return None
    means = np.array([m or 0.0 for m in _sums(projected, "whitened")]) / total
    product = _covariance(projected, "whitened", lambda w: (matrix(w) - means)[:, varies], int(varies.sum()), total)
    return float(np.abs(product - np.eye(len(product))).max())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of all ``embeddings``."""
    return whiten(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
