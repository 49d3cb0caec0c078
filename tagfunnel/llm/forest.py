"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the unit sphere again and again at the median along a random
direction. Vectors close to a split go to both sides, and several independent
trees make up for pairs that one of them parts. Vectors are compared only
within leaves, and links are confirmed by their exact cosine.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagfunnel.llm.tables import read_table, stored
from tagfunnel.llm.vectors import matrix, unit, usable_vectors
from tagfunnel.operators.components import connected_components


# A crowded leaf is parted along up to this many directions in a row, into up to two to the power of it.
DEPTH = 4


def _margin(min_cosine: float, size: int) -> float:
    """How far from a split a vector still goes to both sides; most partners within ``min_cosine`` are no further apart."""
    return 0.8 * math.sqrt(2 - 2 * min_cosine) / math.sqrt(size)


@dataclass
class Split:
    """An inner node of a tree; vectors within ``margin`` of the threshold go to both sides."""

    direction: np.ndarray
    threshold: float
    margin: float
    below: Split | int
    above: Split | int


def grow_forest(sample: np.ndarray, trees: int, leaf: int, min_cosine: float, seed: int = 0) -> list[Split | int]:
    """Trees whose leaves hold at most ``leaf`` vectors of the sample; a number stands for a leaf.

    A node stays whole if more than half of it would go to both sides, as in a
    dense cluster.
    """
    rng = np.random.default_rng(seed)
    leaves = iter(range(1 << 62))

    def grow(members: np.ndarray) -> Split | int:
        if len(members) <= leaf:
            return next(leaves)
        direction = rng.normal(size=members.shape[1])
        direction /= np.linalg.norm(direction)
        margin = _margin(min_cosine, members.shape[1])
        along = members @ direction
        threshold = float(np.median(along))
        below, above = along <= threshold + margin, along >= threshold - margin
        if (below & above).mean() > 0.5:
            return next(leaves)
        return Split(direction, threshold, margin, grow(members[below]), grow(members[above]))

    return [grow(sample) for _ in range(trees)]


def leaves_of(node: Split | int, vectors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, rows of ``vectors`` in it) for every leaf that they reach."""
    if not len(rows):
        return
    if isinstance(node, int):
        yield node, rows
        return
    along = vectors[rows] @ node.direction
    yield from leaves_of(node.below, vectors, rows[along <= node.threshold + node.margin])
    yield from leaves_of(node.above, vectors, rows[along >= node.threshold - node.margin])


def _routed(forest: list[Split | int]) -> Callable:
    def route(vectors: pa.Array) -> pa.Array:
        units = unit(matrix(vectors))
        rows, leaves = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for tree in forest:
            for leaf, reached in leaves_of(tree, units, np.arange(len(units))):
                rows.append(reached)
                leaves.append(np.full(len(reached), leaf))
        rows, leaves = np.concatenate(rows), np.concatenate(leaves)
        order = np.lexsort((leaves, rows))
        bounds = np.searchsorted(rows[order], np.arange(len(units) + 1))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(leaves[order], pa.int64()))
    return route


@functools.lru_cache(4096)
def _direction(leaf: int, node: int, size: int) -> np.ndarray:
    """The direction of a node below ``leaf``, drawn from 97 families so that tasks need not ship or redraw them."""
    direction = np.random.default_rng([leaf % 97, node]).normal(size=size)
    return direction / np.linalg.norm(direction)


def _fitted_cuts(leaf: int, min_cosine: float) -> Callable:
    """Medians of a sampled leaf along its directions, by node (1 is the root, 2n and 2n+1 are below n); NaN ends a branch."""
    def fit(sampled: pa.Table) -> pa.Table:
        units = unit(matrix(sampled["vector"].combine_chunks()))
        name, target = sampled["leaf"][0].as_py(), leaf * len(units) / sampled["rows"][0].as_py()
        cuts, margin = np.full(1 << DEPTH, np.nan), _margin(min_cosine, units.shape[1])

        def grow(node: int, members: np.ndarray) -> None:
            if node >= len(cuts) or len(members) <= max(16, target):
                return
            along = members @ _direction(name, node, units.shape[1])
            cut = np.median(along)
            below, above = along <= cut + margin, along >= cut - margin
            if (below & above).mean() <= 0.5:
                cuts[node] = cut
                grow(2 * node, members[below])
                grow(2 * node + 1, members[above])

        grow(1, units)
        return pa.table({"label": sampled["label"][:1], "leaf": sampled["leaf"][:1], "cuts": pa.array([cuts.tolist()])})
    return fit


def _parted(min_cosine: float, step: int) -> Callable:
    """New leaves of each vector in a leaf with cuts; ``step`` is part of their number, so no two leaves share one."""
    def part(vectors: pa.Array, leaves: pa.Array, cuts: pa.Array) -> pa.Array:
        units, names, cuts = unit(matrix(vectors)), np.asarray(leaves), matrix(cuts)
        margin = _margin(min_cosine, units.shape[1])
        out = [[] for _ in names]
        for name in np.unique(names).tolist():
            pending = [(1, np.flatnonzero(names == name))]
            while pending:
                node, rows = pending.pop()
                ends = np.isnan(cuts[rows, node]) if node < 1 << DEPTH else np.ones(len(rows), bool)
                for row in rows[ends]:
                    out[row].append((step << 60) + ((name & (1 << 60) - 1) << DEPTH + 1) + node)
                rows = rows[~ends]
                if len(rows):
                    along = units[rows] @ _direction(name, node, units.shape[1]) - cuts[rows, node]
                    pending += [(2 * node, rows[along <= margin]), (2 * node + 1, rows[along >= -margin])]
        return pa.array(out, pa.list_(pa.int64()))
    return part


def part_crowded_leaves(routed: DataFrame, leaf: int, min_cosine: float, sample: int) -> DataFrame:
    """``routed`` with every leaf of more than ``4 * leaf`` vectors parted again, until none is left.

    The first trees are grown on a bounded sample, so their leaves grow with
    the table. Each crowded leaf is therefore sampled in turn (about ``sample``
    of its vectors, one task each), and all its vectors are spread by the cuts
    found. A leaf shrinks to a tenth or so each time; one whose vectors are so
    close that most would go to both sides stays whole.
    """
    parted = routed
    for step in range(1, 8):
        newest = F.shiftright("leaf", 60) == step - 1
        crowded = parted.where(newest).groupBy("label", "leaf").agg(F.count(F.lit(1)).alias("rows")) \
            .where(F.col("rows") > 4 * leaf)
        sampled = parted.join(crowded, ["label", "leaf"]) \
            .where(F.pmod(F.xxhash64(F.lit(step), "id"), F.ceil(F.col("rows") / sample)) == 0) \
            .select("label", "leaf", "rows", "vector")
        label = routed.schema["label"].dataType.simpleString()
        cuts = stored(sampled.groupBy("label", "leaf").applyInArrow(
            _fitted_cuts(leaf, min_cosine), f"label {label}, leaf long, cuts array<double>")
            .where(~F.isnan(F.col("cuts")[1])), "leaf-cuts")
        if cuts.isEmpty():
            break
        spread = F.arrow_udf(_parted(min_cosine, step), "array<bigint>")("vector", "leaf", "cuts")
        parts = parted.join(cuts, ["label", "leaf"]).withColumn("leaf", F.explode(spread)).drop("cuts")
        parted = stored(parted.join(cuts, ["label", "leaf"], "left_anti").unionByName(parts), "parted-leaves")
    if parted is routed:
        return routed
    leaves = parted.groupBy("label", "id").agg(F.collect_list("leaf").alias("leaves"))
    return stored(parted.drop("leaves").join(leaves, ["label", "id"]), "vector-leaves")


def _padded(lists: pa.Array, fill: int) -> np.ndarray:
    bounds = np.asarray(lists.offsets)
    counts = np.diff(bounds)
    out = np.full((len(counts), max(1, counts.max(initial=0))), fill, np.int64)
    out[np.arange(out.shape[1]) < counts[:, None]] = np.asarray(lists.flatten())
    return out


def _compared(min_cosine: float) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                leaf = batch.column("leaf")[row].as_py()
                sides = []
                for side in ("left", "right"):
                    members = batch.column(side)[row].values
                    sides.append([np.asarray(members.field("id")), np.asarray(members.field("copies")),
                                  unit(matrix(members.field("vector")))])
                    sides[-1].append(_padded(members.field("leaves"), -1 - len(sides)))
                (a, a_copies, a_units, a_leaves), (b, b_copies, b_units, b_leaves) = sides
                i, j = np.nonzero((a_units @ b_units.T >= min_cosine) & (a[:, None] != b))
                if batch.column("same")[row].as_py():
                    i, j = i[a[i] < b[j]], j[a[i] < b[j]]
                if not len(i):
                    continue
                first = np.ones(len(i), bool)
                for at in range(0, len(i), 4096):
                    left, right = a_leaves[i[at:at + 4096], :, None], b_leaves[j[at:at + 4096], None, :]
                    first[at:at + 4096] = ~((left == right) & (left < leaf)).any(axis=(1, 2))
                ids, where = np.unique(np.concatenate([a[i], b[j]]), return_inverse=True)
                x, y = where[:len(i)], where[len(i):]
                links = np.bincount(x, b_copies[j] * first, len(ids)) + np.bincount(y, a_copies[i] * first, len(ids))
                reach = np.arange(len(ids))
                while True:
                    low = reach.copy()
                    np.minimum.at(low, x, reach[y])
                    np.minimum.at(low, y, reach[x])
                    low = low[low]
                    if (low == reach).all():
                        break
                    reach = low
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links.astype(np.int64)),
                                                  pa.array(ids[reach])], ["id", "links", "reach"])
    return compare


def link_similar(rows: DataFrame, min_cosine: float = 0.98, trees: int = 5, leaf: int = 1000, block: int = 256,
                 sample: int = 20000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vec_id, embedding, label``.

    Two rows are linked if their labels are equal and not null and their
    vectors have a cosine of ``min_cosine`` or more. ``n_links`` counts the other
    rows linked directly, ``component_id`` is the smallest id reachable by
    links, and ``kept`` marks the row with that id. Vectors that are null, zero
    or hold null or non-finite components link with nothing; vectors of
    different lengths fail the job.

    The trees are grown on a sample of at most ``sample`` different vectors,
    picked by a hash of their id, and every vector is indexed. Leaves that are
    still crowded are parted again (see :func:`part_crowded_leaves`), so the
    pairs compared grow with the rows, not with their square. Equal vectors are
    compared once and counted by their number. Leaves are compared block by
    block, so a crowded leaf is spread over many tasks, and a pair that shares
    several leaves counts in the first one only.
    """
    keyed = usable_vectors(rows.where(F.col("label").isNotNull())).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", "vector", F.xxhash64("vector").alias("h1"),
        F.xxhash64(F.lit(1), "vector").alias("h2"))
    key = ["label", "h1", "h2"]
    classes = stored(keyed.groupBy(*key).agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                             F.any_value("vector").alias("vector")), "vector-classes")
    total = classes.count()
    picked = classes.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()["vector"].combine_chunks()
    share = max(16, int(leaf * len(picked) / max(1, total)))
    forest = grow_forest(unit(matrix(picked)), trees, share, min_cosine)
    routed = stored(classes.select("label", "id", "copies", "vector",
                                   F.arrow_udf(_routed(forest), "array<bigint>")(F.col("vector")).alias("leaves"))
                    .withColumn("leaf", F.explode("leaves")), "vector-leaves")
    routed = part_crowded_leaves(routed, leaf, min_cosine, sample // 10)
    sizes = routed.groupBy("label", "leaf").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    blocks = stored(routed.join(stored(sizes, "leaf-sizes"), ["label", "leaf"])
                    .groupBy("label", "leaf", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("number"))
                    .agg(F.collect_list(F.struct("id", "copies", "vector", "leaves")).alias("members")), "leaf-blocks")
    pairs = blocks.withColumnsRenamed({"number": "i", "members": "left"}) \
        .join(blocks.withColumnsRenamed({"number": "j", "members": "right"}), ["label", "leaf"]).where("i <= j") \
        .select("leaf", (F.col("i") == F.col("j")).alias("same"), "left", "right")
    found = stored(pairs.mapInArrow(_compared(min_cosine), "id long, links long, reach long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    linked = classes.select(*key, "id", "copies").join(links, "id", "left") \
        .join(connected_components(found, "id", "reach").withColumnRenamed("node", "id"), "id", "left")
    linked = stored(linked.select(*key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                  F.coalesce("component", "id").alias("component_id")), "linked-classes")
    members = keyed.select("vec_id", *key).join(linked, key).select("vec_id", "n_links", "component_id")
    return rows.select(F.col("vec_id").cast("long").alias("vec_id")).join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and components of all ``embeddings`` with the same label."""
    return link_similar(read_table(spark, data_dir, "embeddings"))
