"""A text quality classifier: a byte-level convolutional network in numpy.

Learned filters slide over the UTF-8 bytes of a document. Their responses are
max-pooled in chunks of 256 bytes that overlap by half and cover the whole
text; the pooled responses of all chunks are averaged and combined into the
probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagfunnel.llm.tables import read_table, stored

WIDTH = 6
HALF = 128
CHUNK = 2 * HALF
_SLICE = 1 << 18


@dataclass
class ByteConvNet:
    """Filters over ``WIDTH`` bytes, their biases, and how pooled responses add up to a score."""

    filters: np.ndarray  # byte position in the filter, byte value, filter
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    @classmethod
    def fit(cls, portions: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], count: int, filters: int = 8,
            steps: int = 500, batch: int = 96, rate: float = 0.02, seed: int = 0) -> ByteConvNet:
        """Learn from ``count`` portions of the same documents, one after the other, in ``steps`` steps overall.

        A portion holds chunks of bytes (each CHUNK + WIDTH - 1 long), the document of each, and the documents'
        labels. The documents are sorted and numbered from 0. Both labels weigh the same.
        """
        rng = np.random.default_rng(seed)
        net = cls(rng.normal(0, 0.1, (WIDTH, 256, filters)).astype(np.float32), np.zeros(filters, np.float32),
                  rng.normal(0, 0.5, filters).astype(np.float32), 0.0)
        parameters = [net.filters, net.bias, net.weights, np.zeros(1, np.float32)]
        means = [np.zeros_like(p) for p in parameters]
        squares = [np.zeros_like(p) for p in parameters]
        portions, left = iter(portions), 0
        for step in range(1, steps + 1):
            if not left:
                chunks, docs, good = next(portions)
                left = -(-steps // count)
                first = np.searchsorted(docs, np.arange(len(good) + 1))
                sides = [side for side in (np.flatnonzero(good == label) for label in (0, 1)) if len(side)]
            left -= 1
            picked = np.concatenate([rng.choice(side, batch // 2) for side in sides])
            rows = np.concatenate([np.arange(first[d], first[d + 1]) for d in picked])
            counts = first[picked + 1] - first[picked]
            owner = np.repeat(np.arange(len(picked)), counts)
            data = chunks[rows]
            response = sum(parameters[0][k][data[:, k:k + CHUNK]] for k in range(WIDTH))
            best = response.argmax(axis=1)
            pooled = np.take_along_axis(response, best[:, None, :], axis=1)[:, 0] + parameters[1]
            active = np.maximum(pooled, 0)
            features = np.zeros((len(picked), filters), np.float32)
            np.add.at(features, owner, active / counts[owner, None])
            error = _sigmoid(features @ parameters[2] + parameters[3]) - good[picked]
            error = (error / len(picked)).astype(np.float32)
            back = error[owner, None] * parameters[2] / counts[owner, None] * (pooled > 0)
            change = np.zeros_like(parameters[0])
            for k in range(WIDTH):
                seen = np.take_along_axis(data, best + k, axis=1)
                np.add.at(change[k], (seen, np.arange(filters)), back)
            changes = [change + 1e-5 * parameters[0], back.sum(axis=0), features.T @ error, error.sum(keepdims=True)]
            for p, g, m, s in zip(parameters, changes, means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= rate * (1 - step / (steps + 1)) * m / (1 - 0.9 ** step) \
                    / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
        net.offset = float(parameters[3][0])
        return net

    def pair_tables(self) -> list[np.ndarray]:
        """The filters' responses to two bytes at a time, to halve the look-ups."""
        return [(self.filters[k][None, :, :] + self.filters[k + 1][:, None, :]).reshape(65536, -1)
                for k in range(0, WIDTH, 2)]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability of each text being good; an empty text counts as one chunk of zero bytes."""
        tables = self.pair_tables()
        features, i = [], 0
        while i < len(texts):
            j, held = i, 0
            while j < len(texts) and (j == i or held + len(texts[j]) <= _SLICE):
                held += len(texts[j])
                j += 1
            features.append(self._features(texts[i:j], tables))
            i = j
        logits = np.concatenate(features) @ self.weights + self.offset if features else np.empty(0)
        return _sigmoid(logits.astype(np.float64))

    def _features(self, texts: list[bytes], tables: list[np.ndarray]) -> np.ndarray:
        """Pooled responses averaged over the chunks of each text."""
        lengths = np.array([len(t) for t in texts])
        halves = np.maximum(1, -(-lengths // HALF))
        padded = b"".join(t.ljust(h * HALF, b"\0") + bytes(WIDTH) for t, h in zip(texts, halves))
        data = np.frombuffer(padded, np.uint8)
        begins = np.cumsum(halves * HALF + WIDTH) - (halves * HALF + WIDTH)
        starts = np.repeat(begins, halves) + HALF * (np.arange(halves.sum()) - np.repeat(np.cumsum(halves) - halves,
                                                                                      halves))
        tops = np.empty((len(starts), len(self.bias)), np.float32)
        for a in range(0, len(starts), _SLICE // HALF):
            part = starts[a:a + _SLICE // HALF]
            seen = data[part[0]:part[-1] + HALF + WIDTH]
            pairs = seen[:-1].astype(np.uint16) | (seen[1:].astype(np.uint16) << 8)
            count = len(seen) - WIDTH
            response = tables[0][pairs[:count]]
            for k, table in enumerate(tables[1:], 1):
                response += table[pairs[2 * k:2 * k + count]]
            where = (part - part[0])[:, None] + np.arange(HALF)
            tops[a:a + len(part)] = response[where].max(axis=1)
        last = np.cumsum(halves) - 1
        following = np.minimum(np.arange(len(starts)) + 1, np.repeat(last, halves))
        chunks = np.maximum(np.maximum(tops, tops[following]) + self.bias, 0)
        keep = np.ones(len(starts), bool)
        keep[last[halves > 1]] = False
        return np.add.reduceat(chunks * keep[:, None], last - halves + 1) / np.maximum(1, halves - 1)[:, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def is_held_out(doc_id: Column) -> Column:
    """A third of all ids, whose labels are never learned from."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1


def _portioned(portions: int) -> Callable:
    """Every text cut into chunks that are dealt out to the portions in turn; short texts repeat theirs."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, quality, text in zip(batch.column("doc_id"), batch.column("quality"), batch.column("text")):
                data = (text.as_py() or "").encode()
                starts = np.linspace(0, max(0, len(data) - CHUNK), max(1, -(-len(data) // CHUNK))).astype(int)
                dealt = [b"".join(data[s:s + CHUNK + WIDTH - 1].ljust(CHUNK + WIDTH - 1, b"\0")
                                  for s in (starts[p::portions] if p < len(starts) else starts[[p % len(starts)]]))
                         for p in range(portions)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(portions), pa.int32()), pa.array([doc.as_py()] * portions, pa.int64()),
                     pa.array([quality.as_py()] * portions, pa.int32()), pa.array(dealt, pa.binary())],
                    ["portion", "doc_id", "quality", "chunks"])
    return deal


def learn_quality(docs: DataFrame, labels: DataFrame, max_docs: int = 4000, portions: int = 8) -> ByteConvNet | None:
    """Fit the network to ``labels.quality`` (1: good) of documents that aren't held out; None without any.

    At most ``max_docs`` labelled documents, picked by a hash of their id and as many of either label where there
    are enough, are learned from. Their whole texts are cut into chunks and stored in ``portions``, each with a part
    of every text; the network sees one portion after the other, so no more than that is in memory.
    """
    usable = labels.where(F.col("quality").isNotNull() & ~is_held_out(F.col("doc_id"))) \
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
    sides = [usable.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs // 2)
             for label in (0, 1)]
    table = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                   .join(F.broadcast(sides[0].union(sides[1])), "doc_id")
                   .mapInArrow(_portioned(portions), "portion int, doc_id long, quality int, chunks binary"), "labelled-chunks")
    if table.isEmpty():
        return None

    def read() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        length = CHUNK + WIDTH - 1
        for portion in range(portions):
            rows = table.where(F.col("portion") == portion).toPandas().sort_values(["doc_id", "chunks"])
            owner = np.repeat(np.arange(len(rows)), rows["chunks"].str.len() // length)
            yield np.frombuffer(b"".join(rows["chunks"]), np.uint8).reshape(-1, length), owner, rows["quality"].to_numpy()

    return ByteConvNet.fit(read(), portions)


def text_quality(text: Column, net: ByteConvNet | None) -> Column:
    """The probability that a text is good.

    A null text scores as an empty one. Without a network every score is 0.5.
    """
    if net is None:
        return F.lit(0.5)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(net.scores([t.as_py() or b"" for t in texts.cast(pa.binary())]), pa.float64())

    return F.arrow_udf(score, "double")(text)


def with_quality(docs: DataFrame, net: ByteConvNet | None) -> DataFrame:
    """``docs`` with the quality of each text as column ``score``, in place of one that is already there."""
    return docs.withColumn("score", text_quality(F.col("text"), net))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every row of ``documents``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_quality(docs, learn_quality(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
