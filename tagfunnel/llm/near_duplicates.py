"""Near-duplicate documents by min-max hashing of their word shingles.

Each random permutation of the shingles gives two signature values, the
smallest and the largest hash, so half as many hash evaluations fill the bands.
Documents that agree in a band share a bucket. In each bucket the most
connected document is the hub, and the others are compared with it; what stays
apart from a hub's group is then compared with that whole group block by block.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagfunnel.llm.tables import read_table, stored
from tagfunnel.llm.words import column_words, mix, window_hashes
from tagfunnel.operators.components import connected_components


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``length`` words, case of A-Z ignored.

    A text with fewer words has one shingle of all its words, one without words none.
    """
    words, bounds = column_words(texts, lower=True)
    shingles = window_hashes(words, length)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        count = end - start
        sets.append(np.unique(shingles[start:end - length + 1]) if count >= length
                    else window_hashes(words[start:end], count, seed=count) if count else words[:0])
    return sets


@functools.cache
def _multipliers(count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)


def min_max_bands(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """A hash for each of ``bands`` bands of every non-empty set.

    Half of the bands hold ``rows`` smallest values each, the others the largest values of the same permutations.
    """
    half = bands // 2
    out = np.zeros((len(sets), 2, half), np.uint64)
    i = 0
    while i < len(sets):
        j, held = i, 0
        while j < len(sets) and (j == i or held + len(sets[j]) <= 1 << 15):
            held += len(sets[j])
            j += 1
        flat = np.concatenate(sets[i:j])
        starts = np.cumsum([0, *map(len, sets[i:j - 1])])
        for p, multiplier in enumerate(_multipliers(half * rows)):
            values = flat * multiplier
            for side, reduced in enumerate((np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts))):
                out[i:j, side, p // rows] = mix(out[i:j, side, p // rows] + reduced)
        i = j
    return mix(out.reshape(len(sets), 2 * half) + np.arange(2 * half, dtype=np.uint64))


def _signed(texts_length: int, bands: int, rows: int) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text"), texts_length)
            sizes = np.array([len(s) for s in sets], np.int64)
            filled = np.flatnonzero(sizes)
            hashes = np.zeros((2, len(sets)), np.int64)
            for side in range(2):
                hashes[side, filled] = [mix(sets[i] + np.uint64(side)).sum(dtype=np.uint64).astype(np.int64)
                                        for i in filled]
            buckets = min_max_bands([sets[i] for i in filled], bands, rows).astype(np.int64)
            offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, buckets.shape[1], 0))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(hashes[0]), pa.array(hashes[1]),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(buckets.ravel()))],
                ["doc_id", "n_shingles", "s1", "s2", "buckets"])
    return sign


def _confirmed(length: int, percent: int) -> Callable:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(shingle_sets(batch.column("text"), length), shingle_sets(batch.column("hub_text"), length))
            common = np.array([len(np.intersect1d(a, b, assume_unique=True)) * 100 >= percent * len(np.union1d(a, b))
                               for a, b in pairs], bool)
            yield batch.select(["id", "hub"]).filter(pa.array(common))
    return confirm


def _common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of each left and each right set."""
    flat, owner = np.concatenate([*left, *right]), np.repeat(np.arange(len(left) + len(right)),
                                                             [len(s) for s in [*left, *right]])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    element = np.cumsum(np.concatenate([[0], flat[1:] != flat[:-1]]))
    counts = np.zeros((len(left), len(right)))
    for start in range(0, int(element[-1]) + 1, 1 << 15):
        a, b = np.searchsorted(element, [start, start + (1 << 15)])
        held = np.zeros((len(left) + len(right), 1 << 15), np.float32)
        held[owner[a:b], element[a:b] - start] = 1
        counts += held[:len(left)] @ held[len(left):].T
    return counts


def _compared_blocks(length: int, percent: int) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: set[tuple[int, int]] = set()
            for row in range(batch.num_rows):
                left, right = batch.column("left")[row].values, batch.column("right")[row].values
                sets = [shingle_sets(side.field("text"), length) for side in (left, right)]
                ids = [np.asarray(side.field("id")) for side in (left, right)]
                groups = [np.asarray(side.field("component")) for side in (left, right)]
                common = _common_counts(*sets)
                union = np.array([len(s) for s in sets[0]])[:, None] + [len(s) for s in sets[1]] - common
                i, j = np.nonzero((100 * common >= percent * union) & (groups[0][:, None] != groups[1]))
                links |= {(a, b) for a, b in zip(ids[0][i].tolist(), groups[1][j].tolist())}
            yield pa.RecordBatch.from_arrays([pa.array([x[c] for x in links], pa.int64()) for c in range(2)],
                                             ["id", "hub"])
    return compare


def _hub_pairs(live: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The hub of each bucket, and the distinct (id, hub) pairs whose sizes allow a link."""
    connected = live.groupBy("id").agg(F.sum("n").alias("score"))
    hubs = live.join(connected, "id").groupBy("bucket") \
        .agg(F.max(F.struct("score", -F.col("id"), "size")).alias("top")) \
        .select("bucket", (-F.col("top")["col2"]).alias("hub"), F.col("top")["size"].alias("hub_size"))
    hubs = stored(hubs, "hubs")
    return hubs, live.join(hubs, "bucket").where("id <> hub").select("id", "size", "hub", "hub_size").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 42, rows: int = 6,
                    block: int = 64) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``doc_id, text``.

    Documents are linked if their sets of shingles of ``words`` words have at
    least ``percent`` hundredths of their union in common. ``component_id`` is
    the smallest ``doc_id`` reachable by links, and ``kept`` marks that
    document. Null texts and texts without words have no shingles and link with
    nothing. With the default bands, a pair at the threshold is overlooked in
    about 3 of a million cases.

    Documents with equal sets are one node, however many there are. No bucket
    is expanded into all of its pairs: its members meet the hub, and only those
    that aren't connected with the hub's component meet that component's members.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(_signed(words, bands, rows),
                                     "doc_id long, n_shingles long, s1 long, s2 long, buckets array<long>"),
                    "signatures")
    key = ["s1", "s2", "n_shingles"]
    nodes = stored(signed.where("n_shingles > 0").groupBy(*key)
                   .agg(F.min("doc_id").alias("id"), F.any_value("buckets").alias("buckets")), "shingle-sets")
    spread = nodes.select("id", F.col("n_shingles").alias("size"), F.explode("buckets").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    live = stored(spread.join(shared, "bucket"), "shared-buckets")
    hubs, pairs = _hub_pairs(live)
    pairs = stored(pairs.where(100 * F.least("size", "hub_size") >= percent * F.greatest("size", "hub_size"))
                   .select("id", "hub"), "hub-pairs")
    involved = stored(texts.withColumnRenamed("doc_id", "id").join(live.select("id").distinct(), "id", "left_semi"),
                      "compared-texts")
    near = pairs.join(involved, "id").join(involved.withColumnsRenamed({"id": "hub", "text": "hub_text"}), "hub")
    links = stored(near.select("id", "hub", "text", "hub_text")
                   .mapInArrow(_confirmed(words, percent), "id long, hub long"), "confirmed-links")
    components = stored(connected_components(links, "id", "hub").withColumnRenamed("node", "id"), "first-components")
    more = _links_beyond_hubs(live, hubs, involved, components, words, percent, block)
    final = components
    if not more.isEmpty():
        final = connected_components(links.union(more), "id", "hub").withColumnRenamed("node", "id")
    named = stored(nodes.select(*key, "id").join(final, "id", "left")
                   .select(*key, F.coalesce("component", "id").alias("component_id")), "named-sets")
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", *key).join(named, key, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def _links_beyond_hubs(live: DataFrame, hubs: DataFrame, texts: DataFrame, components: DataFrame, words: int,
                       percent: int, block: int) -> DataFrame:
    """Links between documents of a bucket that comparing with the hub can't have found."""

    def with_component(df: DataFrame, node: str, name: str) -> DataFrame:
        return df.join(components.withColumnsRenamed({"id": node, "component": name}), node, "left") \
            .withColumn(name, F.coalesce(name, node))

    apart = with_component(live.select("bucket", "id"), "id", "component") \
        .join(with_component(hubs.select("bucket", "hub"), "hub", "target"), "bucket") \
        .where("component <> target").select("target", "id", "component").distinct()
    apart = stored(apart, "apart")
    targets = apart.select("target").distinct()
    members = components.select(F.col("component").alias("target"), "id", "component") \
        .join(targets, "target", "left_semi")
    alone = targets.select("target", F.col("target").alias("id"), F.col("target").alias("component"))
    everyone = stored(apart.union(members).union(alone).distinct(), "apart-and-members")
    sizes = stored(everyone.groupBy("target").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"),
                                                  F.count(F.lit(1)).alias("n")).where("n > 2"), "target-sizes")

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.join(sizes, "target").join(texts, "id") \
            .groupBy("target", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("number")) \
            .agg(F.collect_list(F.struct("id", "component", "text")).alias(name)).drop("number")

    return stored(stored(blocks(apart, "left"), "apart-blocks").join(stored(blocks(everyone, "right"), "blocks"),
                                                                     "target").select("left", "right")
                  .mapInArrow(_compared_blocks(words, percent), "id long, hub long"), "further-links")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` by shingles of two words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2)
