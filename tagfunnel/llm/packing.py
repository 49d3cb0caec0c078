"""Packing tokenised documents into training sequences of equal cost.

The work of training on a sequence grows linearly with its tokens and
quadratically with the length of each document piece in it, because attention
stays inside a piece. Documents are cut into sequence-long pieces, and the
remainders are dealt out in order of falling cost, each to the sequence that
costs least so far and still has room.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagfunnel.llm.tables import read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_FIELDS = ("doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, "
                "offset long")
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


# A run of white space (as the encoder's own patterns see it) long enough to be encoded by itself.
_LONG_BLANK = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{10000,}")


class ByteBPE:
    """The byte-level BPE of a tokenizers file: the same ids, several times faster."""

    def __init__(self, name: str, ranks: dict[bytes, int], special: dict[str, int]):
        self.words = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.blanks = tiktoken.Encoding(name, pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self.special = tuple(special)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; marks such as ``<|endoftext|>`` become their own ids."""
        try:
            return self.words.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # the pattern's look-ahead gives up on about a million blanks in a row
            return np.concatenate(list(self._around_blanks(text)))

    def _around_blanks(self, text: str) -> Iterator[np.ndarray]:
        """Encode long runs of white space by themselves; their last character belongs to a word that follows."""
        at = 0
        for run in _LONG_BLANK.finditer(text):
            end = run.end() - (run.end() < len(text) and not text.startswith(self.special, run.end()))
            yield self.words.encode_to_numpy(text[at:run.start()], allowed_special="all")
            yield self.blanks.encode_to_numpy(text[run.start():end])
            at = end
        yield self.words.encode_to_numpy(text[at:], allowed_special="all")


@functools.cache
def byte_bpe(path: str) -> ByteBPE:
    """The encoder of a tokenizers file, built once in each process."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shown = dict(zip(map(chr, plain), plain))
    shown |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(0x100) if b not in plain)}
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    ranks = {bytes(shown[c] for c in piece): i for piece, i in described["model"]["vocab"].items()
             if piece not in special}
    return ByteBPE(os.path.basename(path), ranks, special)


def piece_cost(tokens: int, context: int = 1024) -> float:
    """Estimated work for a piece: linear layers plus attention, equal at ``context`` tokens."""
    return tokens + tokens * tokens / context


def balance(lengths: list[int], size: int) -> Iterator[tuple[int, int, int, int]]:
    """(item, start, length, bin) of the parts of items dealt into the fewest bins of ``size`` tokens.

    Items go in order of falling cost to the bin that costs least and has room
    left. An item that is larger than that room is cut, and its rest goes on
    to the next such bin, so all bins together lack less than one bin of tokens.
    """
    bins = [(0.0, b, size) for b in range(-(-sum(lengths) // size))]
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start = 0
        while start < lengths[item]:
            cost, b, room = heapq.heappop(bins)
            part = min(room, lengths[item] - start)
            yield item, start, part, b
            start += part
            if room > part:
                heapq.heappush(bins, (cost + piece_cost(part, size), b, room - part))


def _packer(size: int, pool: int, tokenizer: str | None, end_id: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple[int, int, np.ndarray, int]] = []
        held, rows, full = 0, [], 0

        def dealt() -> int:
            last = -1
            offsets: dict[int, int] = {}
            for item, start, length, b in balance([len(w[2]) for w in waiting], size):
                doc, first, ids, total = waiting[item]
                offset = offsets.get(b, 0)
                rows.append((doc, first + start, length, ids[start:start + length].tobytes(), total, sequence + b,
                             offset))
                offsets[b] = offset + length
                last = max(last, b)
            waiting.clear()
            return last + 1

        def batch_of_rows() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _SCHEMA.types)],
                                             schema=_SCHEMA)
            rows.clear()
            return out

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoding.encode(text.as_py() or "")
                ids = np.append(ids, end_id).astype("<u4")
                whole = len(ids) // size * size
                for start in range(0, whole, size):
                    rows.append((doc, start, size, ids[start:start + size].tobytes(), len(ids), sequence, 0))
                    sequence += 1
                    full += size
                if whole < len(ids):
                    waiting.append((doc, whole, ids[whole:], len(ids)))
                    held += len(ids) - whole
                if held >= pool * size:
                    sequence += dealt()
                    full, held = full + held, 0
                if full >= pool * size:
                    yield batch_of_rows()
                    full = 0
        dealt()
        if rows:
            yield batch_of_rows()
    return pack


def pack_documents(docs: DataFrame, size: int = 1024, pool: int = 1024, tokenizer: str | None = None,
                   end_id: int = 0) -> DataFrame:
    """Pieces of tokenised documents with their places in sequences of at most ``size`` tokens.

    Takes ``doc_id`` and ``text`` (null: empty) and returns one row per piece:
    ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Every document ends with
    ``end_id``, so an empty one is that single token. ``tokenizer`` is the path
    of a byte-level BPE file of the tokenizers library, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.

    Each task packs its own rows in pools of about ``pool`` sequences, so
    nothing is shuffled, memory stays bounded, and a task run again packs the
    same way as long as it reads the same stored rows.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(_packer(size, pool, tokenizer, end_id), PIECE_FIELDS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all ``documents`` and describe each piece with a checksum of its tokens."""
    return pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
