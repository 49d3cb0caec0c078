"""Removing lines that many documents share, with levelled sorted runs of line hashes.

:class:`LineRuns` keeps what is known of every line as sorted runs: Parquet
tables of (line hash, number of documents, largest doc_id), each sorted by
hash. A new batch of documents is tallied, anti-joined against the runs to
leave out lines that are already settled, and added as a run of its own. When a
level holds ``fanout`` runs, they are merged into one run of the next level, so
each hash is rewritten a logarithmic number of times however many batches come.
"""

from __future__ import annotations

import functools
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagfunnel.llm.tables import read_table, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
HASH = ("h1", "h2")


def line_key(line: Column) -> Column:
    """What makes two lines equal: white space at the ends and the case of A-Z don't count."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, position, 128-bit hash) of each line whose key has at least ``min_chars`` code points."""
    lines = docs.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("position", "line"))
    key = F.col("key")
    return lines.select("doc_id", "position", line_key(F.col("line")).alias("key")) \
        .where(F.char_length(key) >= min_chars) \
        .select("doc_id", "position", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))


class LineRuns:
    """Levelled sorted runs of line hashes with their document counts."""

    def __init__(self, min_docs: int = 3, min_chars: int = 20, fanout: int = 4):
        self.min_docs, self.min_chars, self.fanout = min_docs, min_chars, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def tallies(self) -> DataFrame:
        """(h1, h2, docs, keeper) over all runs: one row per line hash."""
        runs = functools.reduce(DataFrame.unionByName, [run for level in self.levels for run in level])
        return self._merged(runs)

    @staticmethod
    def _merged(runs: DataFrame) -> DataFrame:
        return runs.groupBy(*HASH).agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))

    def add(self, docs: DataFrame) -> None:
        """Add a batch of documents that no earlier batch held.

        Lines that ``min_docs`` documents are known to share, the largest of
        them beyond this batch, are settled: the batch can't change what
        becomes of them, and they are left out of its run.
        """
        lines = long_lines(docs, self.min_chars).select("doc_id", *HASH).distinct()
        run = lines.groupBy(*HASH).agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper"))
        if any(self.levels):
            settled = self.tallies().where(F.col("docs") >= self.min_docs) \
                .select(*HASH, F.col("keeper").alias("held_by"))
            same = [run[c] == settled[c] for c in HASH]
            run = run.join(settled, [*same, run["keeper"] < settled["held_by"]], "left_anti")
        self._put(run, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions(*HASH), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            runs, self.levels[level] = self.levels[level], []
            self._put(self._merged(functools.reduce(DataFrame.unionByName, runs)), level + 1)

    def drop_shared(self, docs: DataFrame) -> DataFrame:
        """``docs`` with shared lines removed from ``text``, and the counts ``n_lines`` and ``n_dropped``.

        A line that at least ``min_docs`` documents hold stays only in the
        document with the largest ``doc_id``. A null or empty text is one empty
        line and comes back as an empty text. A row without ``doc_id`` loses
        nothing. Columns that already have the names of the counts are replaced.
        """
        shared = self.tallies().where(F.col("docs") >= self.min_docs).select(*HASH, "keeper")
        shared = stored(shared, "shared-lines")
        repeats = long_lines(docs, self.min_chars).join(shared, list(HASH)).where("doc_id < keeper") \
            .groupBy("doc_id").agg(F.collect_set("position").alias("dropped"))
        counts = ("n_lines", "n_dropped")
        others = F.struct(*[c for c in docs.columns if c not in ("text", *counts)])
        joined = docs.select(others.alias("others"), _lines(F.col("text")).alias("lines")) \
            .join(repeats, F.col("others.doc_id") == F.col("doc_id"), "left")
        stays = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1),
                               F.coalesce("dropped", F.array().cast("array<int>")))
        text = F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")) \
            .otherwise(F.array_join(F.transform(stays, lambda i: F.get("lines", i)), "\n"))
        return joined.select(
            *[(text if c == "text" else F.col("others")[c]).alias(c) for c in docs.columns if c not in counts],
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4) -> DataFrame:
    """Remove the lines that ``min_docs`` or more documents share from a whole table (see LineRuns).

    The table enters the runs in ``batches`` ranges of ``doc_id``, largest
    first, so that lines settled by the first batches aren't stored again.
    """
    runs = LineRuns(min_docs, min_chars)
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is None:
        runs.add(docs)
        return runs.drop_shared(docs)
    edges = [low + (high + 1 - low) * i // batches for i in range(batches + 1)]
    for start, end in reversed([*zip(edges, edges[1:])]):
        if start < end:
            runs.add(docs.where((F.col("doc_id") >= start) & (F.col("doc_id") < end)))
    return runs.drop_shared(docs)


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of what stays of every row of ``documents``."""
    kept = drop_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
