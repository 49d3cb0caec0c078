"""Nearest neighbours by inner product, as a block matrix join.

Vectors are packed into blocks, quantised to 8-bit integers. Every block of
queries meets every block of candidates; the product of their integer codes
gives each inner product up to a known error bound. Only candidates that could
still be among the nearest are computed again from the original numbers, and
bounded heaps keep the best of each query.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagfunnel.llm.tables import read_table, stored
from tagfunnel.llm.vectors import matrix, usable_vectors

_PARTS = {"ids": np.int64, "codes": np.int8, "scales": np.float64, "errors": np.float64, "vectors": np.float64}


def _packed(rows: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                vectors = matrix(part.column("vector"))
                scales = np.abs(vectors).max(axis=1) / 127
                scales[scales == 0] = 1.0
                codes = np.rint(vectors / scales[:, None])
                errors = np.linalg.norm(vectors - codes * scales[:, None], axis=1)
                values = (np.asarray(part.column("vec_id")), codes.astype(np.int8), scales, errors, vectors)
                number += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), *[pa.array([v.tobytes()], pa.binary()) for v in values]],
                    ["number", *_PARTS])
    return pack


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    fields = ", ".join(f"{name} binary" for name in _PARTS)
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector") \
        .mapInArrow(_packed(rows), f"number long, {fields}")


def _unpacked(batch: pa.RecordBatch, row: int, side: str) -> dict[str, np.ndarray]:
    block = {name: np.frombuffer(batch.column(f"{side}_{name}")[row].as_py(), kind) for name, kind in _PARTS.items()}
    for name in ("codes", "vectors"):
        block[name] = block[name].reshape(len(block["ids"]), -1)
    return block


def _merge_tile(queries: dict, candidates: dict, heaps: list[list[tuple[float, int]]], k: int) -> None:
    """Put the candidates that may be among the ``k`` nearest of each query on its heap."""
    codes = queries["codes"].astype(np.float32) @ candidates["codes"].astype(np.float32).T
    about = codes * queries["scales"][:, None] * candidates["scales"]
    length = np.linalg.norm(candidates["vectors"], axis=1)
    reach = np.linalg.norm(queries["vectors"], axis=1) + queries["errors"]
    bound = queries["errors"][:, None] * length + reach[:, None] * candidates["errors"]
    bound = bound * (1 + 1e-9) + 1e-6 * np.abs(about) + 1e-300
    others = queries["ids"][:, None] != candidates["ids"]
    about[~others] = -np.inf
    least = np.full(len(heaps), -np.inf)
    if about.shape[1] > k:
        least = np.partition(about - bound, -k, axis=1)[:, -k]
    least = np.maximum(least, [heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    # Where products overflow, neither bound holds (NaN) and the candidate is computed.
    rows, columns = np.nonzero(~(about + bound < least[:, None]) & others)
    for start in range(0, len(rows), 1 << 16):
        q, c = rows[start:start + (1 << 16)], columns[start:start + (1 << 16)]
        scores = np.einsum("ij,ij->i", queries["vectors"][q], candidates["vectors"][c])
        scores[np.isnan(scores)] = -np.inf
        for row, score, vec_id in zip(q.tolist(), scores.tolist(), candidates["ids"][c].tolist()):
            if len(heaps[row]) < k:
                heapq.heappush(heaps[row], (score, -vec_id))
            else:
                heapq.heappushpop(heaps[row], (score, -vec_id))


def _nearest_of_tiles(k: int) -> Callable:
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            rows = [(int(q), -c, s) for q, heap in zip(queries["ids"], heaps) for s, c in heap]
            columns = zip(*rows) if rows else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(),
                                                                                        pa.float64()))],
                                              ["query_id", "vec_id", "score"])

        current, queries, heaps = None, {}, []
        for batch in batches:
            for row, number in enumerate(batch.column("q_number").to_pylist()):
                if number != current:
                    if current is not None:
                        yield found()
                    current, queries = number, _unpacked(batch, row, "q")
                    heaps = [[] for _ in queries["ids"]]
                _merge_tile(queries, _unpacked(batch, row, "c"), heaps, k)
        if current is not None:
            yield found()
    return nearest


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 20, block: int = 1024,
                       shard: int = 32768) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` largest inner products of each query with any other row.

    ``rows`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries.
    All candidates of a query are returned if there are fewer than ``k``; equal
    scores go by smaller ``vec_id``. Vectors that are null, zero or hold null or
    non-finite components take no part; vectors of different lengths fail the
    job. The result is exact. A product too large for a double is infinite, and
    one whose terms overflow to both sides comes last, as minus infinity.

    Candidates are spread over shards of about ``shard`` rows, and each query
    block is sent once to every shard, so a task holds two blocks and the heaps
    of one query block at a time. With fewer shards than cores, the queries are
    split into groups as well, each with a copy of the shards.
    """
    usable = usable_vectors(rows)
    shards = max(1, math.ceil(rows.count() / shard))
    groups = math.ceil(rows.sparkSession.sparkContext.defaultParallelism / shards)
    named = {side: [F.col(c).alias(f"{side}_{c}") for c in ("number", *_PARTS)] for side in "qc"}
    candidates = stored(_blocks(usable, block).select(F.pmod(F.xxhash64("number"), F.lit(shards)).alias("shard"), *named["c"]),
                        "vector-blocks")

    def each_of(count: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias(name)

    queries = stored(_blocks(usable.where(is_query).coalesce(shards), max(1, block // groups)).select(
        F.pmod(F.xxhash64("number"), F.lit(groups)).alias("group"), *named["q"]), "query-blocks")
    tiles = queries.select(each_of(shards, "shard"), "*").join(candidates.select(each_of(groups, "group"), "*"),
                                                               ["shard", "group"])
    best = tiles.drop("shard", "group").mapInArrow(_nearest_of_tiles(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth id of ``embeddings``."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
