"""Collocations: phrases whose words occur together far more often than apart.

Phrases are counted in stripes. Every prefix keys a counter of the words that
follow it; the counters of all tasks are merged word by word. One set of merged
stripes then gives the extensions of each prefix, the counts of its parts and
the most frequent longer phrase around it. A phrase can only be frequent if
all phrases inside it are, so words are counted first, then pairs of frequent
words, then longer runs of frequent pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagfunnel.llm.filters import HashFilter
from tagfunnel.llm.tables import read_table, stored
from tagfunnel.llm.words import column_words, mix

SLICE_BYTES = 1 << 22
SLICE_WORDS = 1 << 18
HELD_PHRASES = 1 << 20
HEAVY_SHARE = 1000
PARTS = 1024
RANK_PARTS = 256
_CHAIN = np.uint64(0xD6E8FEB86659FD93)
_STRIPES = "prefix long, part int, next array<long>, count array<long>"


def _id_of(text: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little"))


def _chained(prefix: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The id of each phrase made of a prefix and one more word."""
    return mix(prefix * _CHAIN + following)


def _pieces(docs: DataFrame) -> DataFrame:
    """(lang, text) with every run of sentence marks and line ends as a word ``.`` of its own, which no text can hold."""
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                       F.regexp_replace("text", r"[.,;:!?\n-\r]+", " . ").alias("text")).where("text <> ''")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about ``SLICE_BYTES`` of text, so that a task's memory does not follow the size of a batch."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = (np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(ends)]):
            yield batch.slice(start, end - start)


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, id, count) of each slice."""
    for batch in _slices(batches):
        for lang in pc.unique(batch.column("lang")).to_pylist():
            texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang)).cast(pa.large_string())
            texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
            found = pc.value_counts(pc.list_flatten(pc.ascii_split_whitespace(texts)))
            words, counts = found.field("values"), found.field("counts")
            real = pc.and_(pc.not_equal(words, "."), pc.not_equal(words, ""))
            words, counts = words.filter(real), counts.filter(real)
            ids = mix(column_words(words)[0] ^ _id_of(lang)).view(np.int64)
            yield pa.record_batch([pa.array([lang] * len(words), pa.string()), words.cast(pa.string()), pa.array(ids), counts],
                                  ["lang", "word", "id", "count"])


def _merged(parts: list[tuple]) -> tuple:
    """Counters added up per phrase: (phrase, prefix, next, part, count)."""
    phrase, prefix, following, part, count = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(phrase, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = phrase[order[1:]] != phrase[order[:-1]]
    first, starts = order[new], np.flatnonzero(new)
    return (phrase[first], prefix[first], following[first], part[first],
            np.add.reduceat(count[order], starts) if len(starts) else count)


def _as_stripes(counters: tuple) -> pa.RecordBatch:
    _, prefix, following, part, count = counters
    order = np.lexsort((part, prefix))
    prefix, part = prefix[order], part[order]
    new = np.ones(len(order), bool)
    new[1:] = (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])
    starts = np.flatnonzero(new)
    offsets = pa.array(np.append(starts, len(order)).astype(np.int32))
    return pa.record_batch([
        pa.array(prefix[starts].view(np.int64)), pa.array(part[starts]),
        pa.ListArray.from_arrays(offsets, pa.array(following[order].view(np.int64))),
        pa.ListArray.from_arrays(offsets, pa.array(count[order]))], ["prefix", "part", "next", "count"])


def _counted_phrases(known, heavy, longest: int) -> Callable:
    """Stripes of the phrases of ``known`` words or pairs: of pairs if ``longest`` is 2, else of 3 to ``longest`` words."""

    def windows(words: np.ndarray, linked: np.ndarray, starts: int) -> Iterator[tuple]:
        """Counters of the phrases that begin in the first ``starts`` words."""
        may_be = known.value
        phrase, ok, length = words, np.ones(len(words), bool), 1
        if longest > 2:
            phrase, ok, length = _chained(words[:-1], words[1:]), linked, 2
        ok = ok & may_be(phrase)
        split = np.isin(phrase, heavy)
        while length < longest and len(phrase) > 1:
            ok = ok[:-1] & ok[1:] & (linked[:len(ok) - 1] if length == 1 else True)
            prefix, following = phrase[:-1], words[length:]
            at = np.flatnonzero(ok[:starts])
            phrase = _chained(prefix, following)
            length += 1
            part = np.where(split[at], following[at] % np.uint64(PARTS), 0).astype(np.int32)
            yield phrase[at], prefix[at], following[at], part, np.ones(len(at), np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in _slices(batches):
            words, bounds = column_words(batch.column("text"), lower=True)
            langs = np.array([_id_of(lang) for lang in batch.column("lang").to_pylist()], np.uint64)
            stop = words == _STOP
            linked = ~(stop[:-1] | stop[1:])
            linked[bounds[(bounds > 0) & (bounds < len(words))] - 1] = False
            words = mix(words ^ np.repeat(langs, np.diff(bounds)))
            for at in range(0, len(words), SLICE_WORDS):
                end = at + SLICE_WORDS + longest - 1
                found = _merged(list(windows(words[at:end], linked[at:end - 1], SLICE_WORDS)) or [_NONE])
                held.append(found)
                size += len(found[0])
                if size > HELD_PHRASES:
                    held = [_merged(held)]
                    size = len(held[0][0])
                    if size > HELD_PHRASES // 2:
                        yield _as_stripes(held[0])
                        held, size = [], 0
        if size:
            yield _as_stripes(_merged(held))

    return count


_STOP = column_words(pa.array(["."]))[0][0]
_NONE = (*[np.empty(0, np.uint64)] * 3, np.empty(0, np.int32), np.empty(0, np.int64))


def _with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prefix, following = (batch.column(c).to_numpy().view(np.uint64) for c in ("prefix", "next"))
        yield batch.append_column("id", pa.array(_chained(prefix, following).view(np.int64)))


def _frequent_phrases(pieces: DataFrame, shorter: DataFrame, total: int, min_count: int, longest: int) -> DataFrame:
    """(prefix, next, a, id) of the frequent phrases built on the ``shorter`` ones.

    A stripe is merged in one task. Only the prefixes with a thousandth of all words or more, so a thousand at
    most, have larger ones, which are split by the following word.
    """
    heavy = np.array([r.id for r in shorter.where(F.col("a") * HEAVY_SHARE >= total).select("id").collect()], np.int64)
    known = pieces.sparkSession.sparkContext.broadcast(HashFilter(shorter))
    stripes = pieces.mapInArrow(_counted_phrases(known, heavy.view(np.uint64), longest), _STRIPES)
    merged = stripes.repartition("prefix", "part") \
        .select("prefix", "part", F.inline(F.arrays_zip("next", "count"))) \
        .groupBy("prefix", "part", "next").agg(F.sum("count").alias("a")).where(F.col("a") >= min_count)
    return stored(merged.select("prefix", "next", "a").mapInArrow(_with_ids, "prefix long, next long, a long, id long"),
                  f"phrases-{longest}")


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000,
                 percent: int = 100) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the strongest collocations of each language.

    Takes ``lang`` and ``text``; other columns have no influence. Words are what blanks and tabs separate within
    the pieces between ``.,;:!?`` and line ends, with A-Z lower-cased; a null language is ``und``, a null text empty.
    ``n`` counts a language's words, and ``a`` the occurrences of a phrase of 2 to ``longest`` words, at least
    ``min_count``. A phrase is as strong as its weakest cut into two parts, seen ``l`` and ``r`` times:
    ``score`` is 1000 * a * n / (l * r), rounded down. Phrases go if a longer one around them has at least
    ``percent`` percent of their count. Rows repeated in ``docs`` count each time; without words there is no row.
    """
    pieces = _pieces(docs)
    words = stored(pieces.mapInArrow(_counted_words, "lang string, word string, id long, count long")
                   .groupBy("lang", "word", "id").agg(F.sum("count").alias("a")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    total = words.agg(F.sum("a")).first()[0] or 0
    words = words.where(F.col("a") >= min_count)
    level = words.select("id", "a", "lang", F.array("word").alias("words"))
    levels = [level]
    pairs = _frequent_phrases(pieces, words, total, min_count, 2)
    longer = _frequent_phrases(pieces, pairs, total, min_count, longest) if longest > 2 else None
    for length in range(2, longest + 1):
        prefixes = level.select(F.col("id").alias("prefix"), "lang", "words")
        level = (pairs if length == 2 else longer).join(prefixes, "prefix") \
            .join(words.select(F.col("id").alias("next"), "word"), "next") \
            .select("id", "a", "lang", F.concat("words", F.array("word")).alias("words"))
        level = stored(level, f"phrases-of-{length}")
        levels.append(level)
    known = levels[0]
    for level in levels[1:]:
        known = known.union(level)
    known = known.withColumn("phrase", F.array_join("words", " "))
    return _strongest(known, totals, percent, top)


def _strongest(known: DataFrame, totals: DataFrame, percent: int, top: int) -> DataFrame:
    """Score the phrases among the ``known`` words and phrases by their weakest cut and rank them."""
    size = F.size("words")
    inside = F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)")))
    around = known.where(size > 2).select("lang", "a", inside.alias("words")) \
        .groupBy("lang", F.array_join("words", " ").alias("phrase")).agg(F.max("a").alias("around"))
    phrases = known.where(size > 1).join(around, ["lang", "phrase"], "left") \
        .where(F.coalesce(F.col("around") * 100 < F.col("a") * percent, F.lit(True)))
    counts = known.select("lang", "phrase", "a")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")) \
        .withColumns({"left": F.expr("array_join(slice(words, 1, k), ' ')"),
                      "right": F.expr("array_join(slice(words, k + 1, size(words) - k), ' ')")}) \
        .join(counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"]) \
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"]) \
        .join(totals, "lang")
    score = F.expr("CAST(1000 * CAST(a AS DECIMAL(19,0)) * n AS DECIMAL(38,0)) DIV (CAST(l AS DECIMAL(19,0)) * r)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n") \
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = weakest.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)))
    for group in ("lang, part", "lang"):  # the best of each part first, so that no task ranks a whole language
        ranked = ranked.withColumn("rank", F.expr(
            f"row_number() OVER (PARTITION BY {group} ORDER BY cut.score DESC, a DESC, phrase)").cast("long")) \
            .where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in all ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
