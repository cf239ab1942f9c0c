"""Hashes of the words and word n-grams of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Words are runs of bytes other than ASCII white space.
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

# One fixed random number per byte value; odd multipliers are invertible.
_BYTE = np.random.default_rng(20).integers(0, 2 ** 63, 256, dtype=np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2 ** 64)

CHUNK_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that equal inputs alone give equal outputs."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of a number modulo 2**64, as far as they have been needed."""

    def __init__(self, base: int):
        self.base = np.uint64(base)
        self.known = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            factors = np.full(max(n, 2 * len(self.known)), self.base)
            factors[0] = 1
            self.known = np.multiply.accumulate(factors)
        return self.known[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_BASE_INVERSE)


def _range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for each pair, the same at any place."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _UP.upto(len(values)), out=total[1:])
    return (total[ends] - total[starts]) * _DOWN.upto(len(values) + 1)[starts]


@dataclass
class Words:
    """Words of consecutive texts: hashes, byte places, and each text's first word."""

    data: np.ndarray  # the texts' bytes
    offsets: np.ndarray  # where each text starts in them, and the end
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more entry than there are texts

    def of(self, text: int) -> np.ndarray:
        return self.hashes[self.first[text]:self.first[text + 1]]


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n consecutive words of one text."""
    if len(words) < n:
        return np.empty(0, dtype=np.uint64)
    starts = np.arange(len(words) - n + 1)
    return mix(_range_sums(words, starts, starts + n))


def text_words(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """Yield (row of the first text, words) over slices of about CHUNK_BYTES.

    A null text has no words. With `lower`, A to Z count as a to z. Places are
    byte offsets within the text's own slice.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, _words(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], lower)
        row = end


def _words(data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = _IS_WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    # A text's end also ends its last word.
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    touching = edges[inside[edges] & inside[edges - 1]]
    starts[touching] = ends[touching] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    values = (_BYTE_LOWER if lower else _BYTE)[data]
    hashes = mix(_range_sums(values, starts, ends)) if len(starts) else np.empty(0, dtype=np.uint64)
    return Words(data, offsets, hashes, starts, ends, np.searchsorted(starts, offsets))
