"""Mixing sources to target weights by pivotal rounding.

Each document of a source should appear equally often in the mix, which is
rarely a whole number of times. The fractions left over are settled in pairs:
words are moved from one document's share to the other's at random, keeping
their sum, until one of the two is whole. Groups of documents are settled side
by side, and the one document that each leaves open meets those of other
groups in the levels of a reduction tree. The last one of a source is cut.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagfunnel.llm.tables import read_table, stored
from tagfunnel.operators.ranking import rows_below

GROUP_DOCS = 8192
FAN_IN = 64


def count_words(text: Column) -> Column:
    """Runs of characters other than blanks and ``\\t`` to ``\\r``; a null text has none."""
    marks = F.regexp_replace(F.regexp_replace(text, r"[^ \t-\r]++", "w"), r"[ \t-\r]++", "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """(source, source_size, docs, target): how many words each source gives to the mix.

    The sources in code-point order, null last, take the ``weights`` in turn and share all words in proportion,
    but none gives more than ``most`` times its own; what is left over goes to the others by weight.
    """
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs")),
                     "sources")
    named = sources.where("source IS NOT NULL")
    turn = F.coalesce("before", F.lit(named.count())) % len(weights)
    weighted = stored(sources.join(rows_below(named, "source", "before"), "source", "left").withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))), "weights")
    full, level, before = most * F.col("source_size"), 0.0, -1.0
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    while level > before:
        above = full < level * F.col("weight")
        given, share = weighted.agg(F.sum(F.when(above, full)), F.sum(F.when(~above, F.col("weight")))).first()
        before, level = level, max(level, (total - (given or 0)) / share) if share else level
    return weighted.select("source", "source_size", "docs", F.least(full, level * F.col("weight")).alias("target"))


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Round the ``chance`` of each row to 0 or 1, but for one row at most of each (source_number, node).

    Takes whole groups in order. The sum of size times chance of a group stays as it is.
    """
    held, open_row = None, None
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("source_number", "node", "size", "chance", "key")]
        chances = list(columns[3])
        for i, (number, node, size, chance, key) in enumerate(zip(*columns)):
            if not 0 < chance < 1:
                continue
            if open_row is None or open_row[1:3] != (number, node):
                if open_row and open_row[0] < 0:
                    yield _with_chances(held, [open_row[4]])
                elif open_row:
                    chances[open_row[0]] = open_row[4]
                open_row = (i, number, node, size, chance, key)
                continue
            at, _, _, other_size, other, other_key = open_row
            up = min((1 - other) * other_size, chance * size)
            down = min(other * other_size, (1 - chance) * size)
            if Random(((other_key & _MASK) << 64) | (key & _MASK)).random() * (up + down) < down:
                whole = 1.0 if up == (1 - other) * other_size else None
                other, chance = other + up / other_size, (chance - up / size if whole else 0.0)
            else:
                whole = 0.0 if down == other * other_size else None
                other, chance = other - down / other_size, (chance + down / size if whole is not None else 1.0)
            if whole is None:
                chances[i] = chance
                open_row = (at, number, node, other_size, other, other_key)
                continue
            if at < 0:
                yield _with_chances(held, [whole])
            else:
                chances[at] = whole
            chances[i] = chance
            open_row = (i, number, node, size, chance, key) if 0 < chance < 1 else None
        if open_row and open_row[0] >= 0:
            at = open_row[0]
            held, open_row = batch.slice(at, 1), (-1, *open_row[1:])
            yield _with_chances(batch.slice(0, at), chances[:at])
            yield _with_chances(batch.slice(at + 1), chances[at + 1:])
        else:
            yield _with_chances(batch, chances)
    if open_row:
        yield _with_chances(held, [open_row[4]])


_MASK = (1 << 64) - 1


def _with_chances(batch: pa.RecordBatch, chances: list[float]) -> pa.RecordBatch:
    return batch.set_column(batch.schema.get_field_index("chance"), "chance", pa.array(chances, pa.float64()))


def _settled(rows: DataFrame, name: str) -> DataFrame:
    """Large documents come first, so that what stays open at the end is small."""
    ordered = rows.repartition("source_number", "node") \
        .sortWithinPartitions("source_number", "node", F.desc("size"), "key", "doc_id")
    return stored(ordered.mapInArrow(_settle, rows.schema), name)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3,
                group_docs: int = GROUP_DOCS) -> DataFrame:
    """How much of each document goes into a mix in which the sources have the given weights.

    Takes ``doc_id``, ``source`` and ``text``; returns (doc_id, size, source_size, target, taken) for every row.
    ``size`` is the number of words, ``target`` the words asked of the source (:func:`source_targets`), and ``taken``
    the words that the document gives: 0 to ``most`` whole copies. One document of each source is cut, so that the
    source meets its target to the word; it gives its whole copies and then its first words. All documents of a
    source have the same expected share. The choice depends on ids and texts alone, so another run repeats it. Null
    sources are one source, and documents without words give none. Of rows with one id and size but different texts,
    or of repeated rows, any may be the one taken more often.
    """
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", "text").alias("key"))
    sized = stored(sized, "sizes")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = stored(source_targets(sized, weights, most).withColumns({
        "source_number": F.monotonically_increasing_id(), "whole": F.floor(ratio), "rest": ratio - F.floor(ratio),
        "groups": F.ceil(F.col("docs") / group_docs)}), "targets")
    rows = sized.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        "source_number", F.pmod(F.xxhash64("key"), F.col("groups")).alias("node"), "doc_id", "size", "key",
        F.when(F.col("size") > 0, F.col("rest")).otherwise(0.0).alias("chance"), "whole", "source_size", "target")
    is_open = "chance > 0 AND chance < 1"
    level = _settled(rows, "settled-documents")
    done, groups = level.where(f"NOT ({is_open})"), sources.agg(F.max("groups")).first()[0] or 1
    while groups > 1:
        level = _settled(level.where(is_open).withColumn("node", F.expr(f"node DIV {FAN_IN}")), "settled-groups")
        done, groups = done.union(level.where(f"NOT ({is_open})")), -(-groups // FAN_IN)
    taken = F.round(F.col("size") * (F.col("whole") + F.col("chance"))).cast("long")
    return done.union(level.where(is_open)).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` with the words that a mix of their sources takes from each."""
    return mix_sources(read_table(spark, data_dir, "documents"))
