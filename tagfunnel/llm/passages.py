"""Removing passages that repeat earlier documents.

A passage is repeated where a window of ``window`` words also occurs in a
document with a smaller id. Of the short word runs in a window, the one with
the smallest hash is its anchor, so equal windows have equal anchors wherever
they stand, and about one run in five is an anchor. Anchors are counted first:
only windows around those that two documents share can repeat. These windows
meet in a shuffle on the anchor and are compared one by one, so the covered
words are exactly those of windows that occur earlier. Neighbouring hits are
joined to factors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagfunnel.llm.filters import HashFilter
from tagfunnel.llm.tables import read_table, stored
from tagfunnel.llm.words import column_words, mix, window_hashes

RUN = 4
PRINT_BYTES = 8
SLICE_ROWS = 2500
HEAVY_SHARE = 1000
PARTS = np.uint64(1024)
_ENTRY = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int32()), ("count", pa.int32()),
                    ("prints", pa.binary())])
_SPAN = pa.schema([("doc_id", pa.int64()), ("first", pa.int32()), ("count", pa.int32())])


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The position of the anchor of the window that starts at each word."""
    runs = window_hashes(words, RUN)
    count = len(words) - window + 1
    best, at = runs[:count].copy(), np.arange(count)
    for shift in range(1, window - RUN + 1):
        better = runs[shift:shift + count] < best
        best[better] = runs[shift:shift + count][better]
        at[better] = np.flatnonzero(better) + shift
    return at


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run, given whether each element begins one."""
    starts = np.flatnonzero(breaks)
    return starts, np.diff(np.append(starts, len(breaks)))


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """Word hashes, document ids, row and start of each window, its anchor's place and hash, and the rows' bounds."""
    for batch in batches:
        for part in range(0, batch.num_rows, SLICE_ROWS):
            rows = batch.slice(part, SLICE_ROWS)
            words, bounds = column_words(rows.column("text"))
            if len(words) < window:
                continue
            row = np.repeat(np.arange(rows.num_rows), np.diff(bounds))
            starts = np.flatnonzero(row[:len(words) - window + 1] == row[window - 1:])
            if len(starts):
                at = _anchors(words, window)[starts]
                yield words, np.asarray(rows.column("doc_id")), row[starts], starts, at, window_hashes(words, RUN)[at], bounds


def _anchored(window: int) -> Callable:
    """(id, low, high, places) of each anchor: the smallest and the largest document around it, and how often it stands."""
    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, docs, row, _, at, anchor, _ in _windows(batches, window):
            new = np.diff(at, prepend=-1) != 0
            anchor, of = anchor[new], docs[row[new]]
            order = np.lexsort((of, anchor))
            begins, lengths = _runs(np.diff(anchor[order], prepend=~anchor[order[:1]]) != 0)
            yield pa.record_batch([pa.array(anchor[order[begins]].view(np.int64)), pa.array(of[order[begins]]),
                                   pa.array(of[order[begins + lengths - 1]]), pa.array(lengths)], ["id", "low", "high", "places"])
    return anchored


def _indexed(window: int, shared, heavy: np.ndarray) -> Callable:
    """Entries of the windows around ``shared`` anchors; those of ``heavy`` anchors are split by their own hash."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, docs, row, starts, at, anchor, bounds in _windows(batches, window):
            kept = shared.value(anchor)
            if not kept.any():
                continue
            row, starts, at, anchor = row[kept], starts[kept], at[kept], anchor[kept]
            prints = window_hashes(words, window, seed=1)[starts]
            split = np.isin(anchor, heavy)
            anchor[split] = mix(anchor[split] + prints[split] % PARTS)
            first = starts - bounds[row]
            # What an earlier document of the batch holds is settled here and needs no look-up.
            order = np.lexsort((docs[row], prints))
            begins, lengths = _runs(np.diff(prints[order], prepend=~prints[order[:1]]) != 0)
            settled = np.empty(len(order), bool)
            settled[order] = docs[row][order] > np.repeat(docs[row][order[begins]], lengths)
            begins, lengths = _runs((np.diff(row, prepend=-1) != 0) | (np.diff(settled, prepend=~settled[:1]) != 0)
                                    | (np.diff(starts, prepend=-9) != 1)
                                    | ((np.diff(anchor, prepend=~anchor[:1]) != 0) & ~settled))
            known = settled[begins]
            anchor = anchor[begins]
            anchor[known] = mix(docs[row[begins[known]]].astype(np.uint64))
            raw = prints.view(np.uint8).reshape(-1, 8)[~settled, :PRINT_BYTES].tobytes()
            offsets = np.concatenate([[0], np.cumsum(np.where(known, 0, lengths) * PRINT_BYTES)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(docs[row[begins]].astype(np.int64)),
                 pa.array(first[begins].astype(np.int32)), pa.array(lengths.astype(np.int32)),
                 pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(raw)])],
                schema=_ENTRY)
    return index


def _looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each entry that an entry of a smaller document with the same anchor holds as well.

    Entries come sorted by anchor and document. The windows of the last anchor
    of a batch are kept, each with its first document, for the next batch.
    """
    last, kept, kept_docs = None, np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        anchor, docs = np.asarray(batch.column("anchor")), np.asarray(batch.column("doc_id"))
        first, count = np.asarray(batch.column("first")), np.asarray(batch.column("count"))
        column = batch.column("prints")
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        sizes = np.diff(offsets) // PRINT_BYTES
        found = [(docs[sizes == 0], first[sizes == 0], count[sizes == 0])]
        if sizes.sum():
            raw = np.zeros((sizes.sum(), 8), np.uint8)
            raw[:, :PRINT_BYTES] = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]] \
                .reshape(-1, PRINT_BYTES)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            windows = raw.view(np.uint64)[:, 0]
            group = np.cumsum(np.diff(anchor, prepend=anchor[:1]) != 0)[owner]
            if anchor[0] == last:
                windows, group = np.concatenate([kept, windows]), np.concatenate([np.zeros(len(kept), int), group])
                of = np.concatenate([kept_docs, docs[owner]])
            else:
                kept, of = kept[:0], docs[owner]
            order = np.lexsort((of, windows, group))
            begins, lengths = _runs((np.diff(group[order], prepend=-1) != 0)
                                    | (np.diff(windows[order], prepend=~windows[order[:1]]) != 0))
            repeated = np.empty(len(order), bool)
            repeated[order] = of[order] > np.repeat(of[order[begins]], lengths)
            ends = order[begins][group[order[begins]] == group[-1]]
            position = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hit = np.flatnonzero(repeated[len(kept):])
            begins, lengths = _runs((np.diff(owner[hit], prepend=-1) != 0) | (np.diff(position[hit], prepend=-9) != 1))
            found.append((docs[owner[hit[begins]]], position[hit[begins]], lengths))
            last, kept, kept_docs = anchor[owner[-1]], windows[ends], of[ends]
        columns = [np.concatenate(c) for c in zip(*found)]
        yield pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, _SPAN.types)], schema=_SPAN)


def _cut(window: int) -> Callable:
    def cut(texts: pa.Array, factors: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts.cast(pa.binary()), factors):
            words = (text.as_py() or b"").split()
            total = len(words)
            if spans.is_valid:
                covered = np.zeros(total + 1, np.int64)
                first = np.asarray(spans.values.field("first"))
                np.add.at(covered, first, 1)
                np.add.at(covered, first + np.asarray(spans.values.field("count")) + window - 1, -1)
                stays = np.cumsum(covered[:total]) == 0
                words = [words[i] for i in np.flatnonzero(stays)]
            rows.append((b" ".join(words).decode(), total, total - len(words)))
        text, total, removed = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(text, pa.string()), pa.array(total, pa.int64()),
                                           pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"])
    return cut


def repeated_factors(docs: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, first, count): runs of ``count`` window starts whose windows occur in an earlier document.

    A run covers ``count + window - 1`` words from word ``first`` on; runs of a
    document may touch or overlap. Documents without words have none.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    anchors = stored(texts.mapInArrow(_anchored(window), "id long, low long, high long, places long").groupBy("id")
                     .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("places").alias("places"))
                     .where("low < high"), "shared-anchors")
    total = anchors.agg(F.sum("places")).first()[0] or 0
    heavy = [r.id for r in anchors.where(F.col("places") * HEAVY_SHARE >= total).select("id").collect()]
    shared = docs.sparkSession.sparkContext.broadcast(HashFilter(anchors))
    entries = texts.mapInArrow(_indexed(window, shared, np.array(heavy, np.int64).view(np.uint64)),
                               "anchor long, doc_id long, first int, count int, prints binary")
    return entries.repartition("anchor").sortWithinPartitions("anchor", "doc_id") \
        .mapInArrow(_looked_up, "doc_id long, first int, count int")


def drop_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` of every row, without the words of earlier documents' passages.

    A word goes if it lies in a run of ``window`` words that also occurs in a
    document with a smaller ``doc_id``; all documents are judged as they came. The
    words that stay are joined by one space. A null text has no words. A document without ``doc_id`` loses nothing.
    """
    factors = repeated_factors(docs, window).groupBy("doc_id") \
        .agg(F.collect_list(F.struct("first", "count")).alias("factors"))
    cut = F.arrow_udf(_cut(window), "text string, n_words long, n_removed long")
    return docs.select("doc_id", "text").join(factors, "doc_id", "left") \
        .select("doc_id", cut("text", "factors").alias("cut")).select("doc_id", "cut.*")


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what stays of every row of ``documents``."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
