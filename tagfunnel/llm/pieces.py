"""SentencePiece encoding and decoding with the tokenizers library.

The model file is read directly and rebuilt as a tokenizers model: unigram
scores or BPE merges, byte fallback, the normaliser and the metaspace marker.
Batches are encoded on several threads, and :func:`same_ids` holds the result
against the SentencePiece library.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers

from tagfunnel.llm.tables import read_table

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
_UNIT = re.compile(" *[^ ]+| +")
_MEMORY = 1 << 19
_JOINED = 64


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value
            shift += 7

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
            continue
        length = {1: 8, 5: 4}.get(kind) or varint()
        yield number, data[at:at + length]
        at += length


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]]  # text, score, type
    kind: int
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    single_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        pieces, trainer, normalizer = [], {}, {}
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normalizer = dict(_fields(value))
        return cls(pieces, trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)), normalizer.get(2, b""),
                   bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1)))

    def tokenizer(self) -> Tokenizer:
        """The model in the tokenizers library; it takes normalised text with blanks marked."""
        unknown = next(i for i, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN)
        if self.kind == UNIGRAM:
            lowest = min(score for _, score, _ in self.pieces) - 100
            model = models.Unigram([(piece, score if kind in (NORMAL, USER_DEFINED) else lowest)
                                    for piece, score, kind in self.pieces], unknown, self.byte_fallback)
        elif self.kind == BPE:
            ids = {piece: i for i, (piece, _, _) in enumerate(self.pieces)}
            plain = {piece for piece, _, kind in self.pieces if kind == NORMAL}
            merges = [(-score, ids[piece[:k]], ids[piece[k:]], piece[:k], piece[k:])
                      for piece, score, kind in self.pieces if kind == NORMAL
                      for k in range(1, len(piece)) if piece[:k] in plain and piece[k:] in plain]
            model = models.BPE(ids, [m[3:] for m in sorted(merges)], unk_token=self.pieces[unknown][0],
                               fuse_unk=True, byte_fallback=self.byte_fallback)
        else:
            raise ValueError("only unigram and BPE models are supported")
        tokenizer = Tokenizer(model)
        tokenizer.normalizer = normalizers.Replace(" ", MARK)
        return tokenizer


class PieceCodec:
    """Encodes and decodes batches of texts with a SentencePiece model."""

    def __init__(self, data: bytes):
        self.model = PieceModel.parse(data)
        self.tokenizer = self.model.tokenizer()
        steps = [normalizers.Precompiled(self.model.charsmap)] if self.model.charsmap else []
        if self.model.single_spaces:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
        self.normalizer = normalizers.Sequence(steps) if steps else None
        self.by_word = not any(MARK in piece.lstrip(MARK) for piece, _, _ in self.model.pieces)
        self.begins = np.array([piece.startswith(MARK) for piece, _, _ in self.model.pieces])
        self.known: dict[str, bytes] = {}
        self.bytes = [b"" if kind == CONTROL else bytes([int(piece[3:5], 16)]) if kind == BYTE
                      else " \u2047 ".encode() if kind == UNKNOWN else piece.replace(MARK, " ").encode()
                      for piece, _, kind in self.model.pieces]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, without start or end marks."""
        return [np.frombuffer(ids, np.int32).tolist() for ids in self.packed(texts)]

    def packed(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers.

        Where no piece reaches across the beginning of a word, each different
        word is encoded once and remembered.
        """
        if self.normalizer:
            texts = [self.normalizer.normalize_str(text) for text in texts]
        texts = [" " + text if text and self.model.dummy_prefix else text for text in texts]
        units = [_UNIT.findall(text.replace(MARK, " ")) if self.by_word else [text] * bool(text) for text in texts]
        if len(self.known) > _MEMORY:
            self.known.clear()
        self._learn(list(set().union(*units).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, row)) for row in units]

    def _learn(self, units: list[str]) -> None:
        """Encode new units. Words behind one blank are joined for that, and their ids parted where a piece begins with the mark."""
        def encoded(texts: list[str]) -> list[np.ndarray]:
            return [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        alone = units
        if self.by_word and self.model.kind == BPE:
            words = [unit for unit in units if unit.rfind(" ") == 0 and len(unit) > 1]
            alone = list(set(units).difference(words))
            runs = [words[at:at + _JOINED] for at in range(0, len(words), _JOINED)]
            for run, ids in zip(runs, encoded(["".join(run) for run in runs])):
                cuts = [*(np.flatnonzero(self.begins[ids]) * 4).tolist(), ids.nbytes]
                if len(cuts) == len(run) + 1:
                    raw = ids.tobytes()
                    self.known.update(zip(run, (raw[a:b] for a, b in itertools.pairwise(cuts))))
                else:
                    alone += run
        self.known.update(zip(alone, (ids.tobytes() for ids in encoded(alone))))

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The text of each list of ids."""
        texts = [b"".join(map(self.bytes.__getitem__, row)).decode(errors="replace") for row in ids]
        return [text.removeprefix(" ") for text in texts] if self.model.dummy_prefix else texts


@functools.cache
def codec(path: str) -> PieceCodec:
    """The codec of a model file, built once in each process."""
    with open(path, "rb") as file:
        return PieceCodec(file.read())


@functools.cache
def _library(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def same_ids(path: str, texts: list[str], ids: list[list[int]]) -> list[bool]:
    """Whether the SentencePiece library gives each text the same ids."""
    return [a == b for a, b in zip(_library(path).encode(texts, num_threads=1), ids)]


def _coded(path: str | None, threads: int, check_every: int, return_texts: bool) -> Callable:
    def code(texts: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        model = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        rows = [text or "" for text in texts.to_pylist()]
        packed, decoded, back, same = [], [], [], [None] * len(rows)
        for at in range(0, len(rows), 1000):
            packed += codec(model).packed(rows[at:at + 1000])
            ids = [np.frombuffer(raw, np.int32).tolist() for raw in packed[at:]]
            texts_back = codec(model).decode(ids)
            back += map(str.__eq__, texts_back, rows[at:at + 1000])
            decoded += texts_back if return_texts else [None] * len(ids)
            checked = slice(at, at + 1000, check_every)
            same[checked] = same_ids(model, rows[checked], ids[::check_every])
        offsets = np.cumsum([0, *[len(raw) // 4 for raw in packed]]).astype(np.int32)
        flat = np.frombuffer(b"".join(packed), np.int32)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                                           pa.array(decoded, pa.string()), pa.array(back, pa.bool_()),
                                           pa.array(same, pa.bool_())],
                                          ["ids", "decoded", "round_trip", "same_ids"])
    return code


def with_pieces(docs: DataFrame, model: str | None = None, threads: int = 2, check_every: int = 1,
                return_texts: bool = True) -> DataFrame:
    """``docs`` with a column ``pieces`` of (ids, decoded, round_trip, same_ids) for each text; a null text counts as empty.

    ``model`` is the path of a SentencePiece model, by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names. Every text is
    encoded by the SentencePiece library as well, and ``same_ids`` says whether the
    ids agree. With a ``check_every`` above 1, only every such text of a batch is
    compared and ``same_ids`` is null for the others. ``round_trip`` says whether
    decoding gives the text again; without ``return_texts`` the ``decoded`` text itself is left out. A column ``pieces`` that is
    already there is replaced.
    """
    coded = F.arrow_udf(_coded(model, threads, check_every, return_texts),
                        "ids array<int>, decoded string, round_trip boolean, same_ids boolean")
    return docs.withColumn("pieces", coded(F.col("text")))


def piece_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every row of ``documents``.

    Gives the number and digest of its ids, whether the text came back, and
    whether the SentencePiece library gives the same ids.
    """
    docs = with_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), return_texts=False)
    ids = F.col("pieces.ids")
    return docs.select("doc_id", F.size(ids).cast("long").alias("n_ids"), F.xxhash64(ids).alias("ids_hash"),
                       F.col("pieces.round_trip").alias("round_trip"), F.col("pieces.same_ids").alias("same_ids"))
