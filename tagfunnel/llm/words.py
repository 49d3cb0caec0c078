"""Vectorised word hashing for the operators that compare documents by their words.

A word is a run of bytes other than ASCII white space (blank and ``\\t`` to
``\\r``) in the UTF-8 text. Every word gets a 64-bit hash computed with numpy
over the whole text at once: prefix sums of a polynomial in the byte values
give the hash of any run as one subtraction and one multiplication. Equal words
have equal hashes on every machine.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

_SLICE = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that any part of them is uniform."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@functools.cache
def _byte_values(lower: bool) -> np.ndarray:
    """A random 64-bit value for each byte; with ``lower``, A-Z share those of a-z."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if lower:
        table[65:91] = table[97:123]
    return table


@functools.cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(length, _BASE), np.full(length, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _slice_words(data: np.ndarray, breaks: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word; words also end where a new text starts (``breaks``)."""
    up, down = _powers(1 << max(10, len(data).bit_length()))
    word = ~_SPACE[data]
    before, after = np.zeros_like(word), np.zeros_like(word)
    before[1:], after[:-1] = word[:-1], word[1:]
    before[breaks] = False
    after[breaks[breaks > 0] - 1] = False
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values(lower)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def _long_text(data: np.ndarray, lower: bool) -> np.ndarray:
    """Word hashes of one text, in slices that end at white space."""
    out, start, none = [], 0, np.empty(0, np.int64)
    while start < len(data):
        end = min(start + _SLICE, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            ahead = np.flatnonzero(_SPACE[data[end:end + _SLICE]])
            end = end + int(ahead[0]) if len(ahead) else min(end + _SLICE, len(data))
        out.append(_slice_words(data[start:end], none, lower)[0])
        start = end
    return np.concatenate(out)


def column_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a column of texts, and where each text's words begin (one bound more than texts).

    ``lower`` ignores the case of A-Z. A null text has no words. Texts are
    hashed together in slices of half a megabyte, so memory beyond the result
    stays bounded by the slice and the longest word.
    """
    column = texts.fill_null("").cast(pa.large_string())
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None and values.size else np.empty(0, np.uint8)
    hashes, counts, i = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)], 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + _SLICE, side="right")) - 1)
        part = data[offsets[i]:offsets[j]]
        if len(part) > _SLICE:
            found = _long_text(part, lower)
            counts.append(np.array([len(found)]))
        else:
            inner = offsets[i:j + 1] - offsets[i]
            found, starts = _slice_words(part, inner[:-1][inner[:-1] < len(part)], lower) \
                if len(part) else (hashes[0], hashes[0])
            counts.append(np.diff(np.searchsorted(starts, inner)))
        hashes.append(found)
        i = j
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def window_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """The hash of each run of ``length`` consecutive word hashes, by its first word."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    factor = mix(np.array([seed + 1], dtype=np.uint64) * _BASE)[0] | np.uint64(1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total *= factor
        total += words[i:i + count]
    return mix(total)
