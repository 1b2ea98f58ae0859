"""Hashing the words of whole texts, a block of documents at a time.

A word is a maximal run of bytes other than space and 0x09-0x0D, with A-Z in
lower case.  Words are hashed to 64 bits straight from the Arrow buffer, so no
Python object is made per word.  Two different words share a hash with a
probability of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

_AS_IS = np.arange(1, 257, dtype=np.uint64)
_LOWER_CASE = _AS_IS.copy()
_LOWER_CASE[65:91] += np.uint64(32)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

BLOCK_BYTES = 2 << 20  # text hashed at once; its work arrays take about 30 times as much


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that smallest ones are a random choice."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = self.work = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = n + (1 << 18)
            step = np.full(size, _BASE, np.uint64)
            back = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
            step[0] = back[0] = 1
            self.up, self.down = np.cumprod(step), np.cumprod(back)
            self.work = np.empty(size, np.uint64)
        return self.up, self.down


_POWERS = _Powers()


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES, block_rows: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` holding about ``block_bytes`` and at most ``block_rows`` each, one text at least."""
    sizes = np.diff(_offsets(texts))
    start = size = 0
    for i, n in enumerate(sizes):
        if size and size + n > block_bytes or i - start >= block_rows:
            yield start, i
            start, size = i, 0
        size += int(n)
    if start < len(texts):
        yield start, len(texts)


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind, len(texts) + 1, texts.offset * kind().itemsize)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` (nulls as empty), and where each text begins and ends in them."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = _offsets(texts).astype(np.int64)
    if offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_ranges(raw: np.ndarray, start: np.ndarray, end: np.ndarray,
                values: np.ndarray = _AS_IS) -> np.ndarray:
    """A 64-bit hash of each byte range raw[start:end], each byte counting as its entry of ``values``."""
    up, down = _POWERS.of(len(raw) + 1)
    sums = _POWERS.work[: len(raw) + 1]  # kept between calls: fresh memory costs more than the sums
    sums[0] = 0
    np.take(values, raw, out=sums[1:], mode="clip")
    sums[1:] *= up[: len(raw)]
    np.cumsum(sums, out=sums)
    return mix((sums[end] - sums[start]) * down[start])


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and each text's word bounds.

    Returns (hashes, bounds): the words of text i are hashes[bounds[i]:bounds[i + 1]].
    A null text has no words.
    """
    raw, offsets = text_bytes(texts)
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_SPACE[raw]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(raw))]  # a text's end also ends a word
    starts[cuts] |= inside[cuts]
    ends[cuts - 1] |= inside[cuts - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return hash_ranges(raw, start, end, _LOWER_CASE), np.searchsorted(start, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's set of word shingles, as sorted distinct 64-bit hashes.

    A text with fewer than ``width`` words has its whole word sequence as its
    only shingle; a text without words (or a null) has the empty set.
    """
    words, bounds = hash_words(texts)
    factors = [np.uint64(pow(_BASE, 2 * i + 3, 1 << 64)) for i in range(width)]
    grams = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i, factor in enumerate(factors):
        grams += words[i: i + len(grams)] * factor
    grams = mix(grams)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            own = np.sort(grams[a: b - width + 1])
            keep = np.empty(len(own), bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            yield own[keep]
        elif b > a:
            short = sum(int(w) * int(f) for w, f in zip(words[a:b], factors)) + b - a
            yield mix(np.array([short & _MASK], np.uint64))
        else:
            yield np.empty(0, np.uint64)
