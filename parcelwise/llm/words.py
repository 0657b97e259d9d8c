"""Words and shingles of whole texts, computed on the bytes of an Arrow column.

A word is a run of bytes other than ASCII white space; A-Z count as a-z. Every
word gets a 64-bit hash: one running sum over the text's bytes gives the hashes
of all words at once, so no Python code runs per word. Memory follows the batch
(about 30 bytes per byte of text in a slice), not the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_SEGMENT = 1 << 17
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[LOWER]
_PLACES = mix(np.arange(11, 17, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        _POWERS[base] = have = np.multiply.accumulate(have)
    return have[:n]


@dataclass
class Words:
    """Words of consecutive texts: byte bounds, and where each text's words begin."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A hash of each word."""
        return self.beginnings((None,))[0]

    def beginnings(self, lengths: tuple[int | None, ...]) -> np.ndarray:
        """For each length, a hash of each word's first so many bytes (``None``: all)."""
        out = np.empty((len(lengths), len(self.ends)), np.uint64)
        at = 0
        while at < len(self.ends):
            low = self.starts[at]
            upto = max(at + 1, int(np.searchsorted(self.ends, low + _SEGMENT, "right")))
            s, e = self.starts[at:upto] - low, self.ends[at:upto] - low
            n = int(e[-1])
            total = np.zeros(n + 1, np.uint64)
            values = _VALUES[self.data[low:low + n]]
            values *= _powers(_BASE, n)
            np.cumsum(values, out=total[1:])
            before, scale = total[s], _powers(_INVERSE, n + 1)[s]
            for row, length in zip(out, lengths):
                row[at:upto] = (total[e if length is None else np.minimum(e, s + length)] - before) * scale
            at = upto
        return mix(out)


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Word bounds in ``data``, whose texts begin at ``offsets`` (one more than there are texts)."""
    inside = ~SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    starts = np.flatnonzero(after & (~before | cut))
    ends = np.flatnonzero(before & (~after | cut))
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``[low, high)`` of a string column with their bytes and offsets, about ``size`` bytes at a time. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        high = min(high, len(column))
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for short arrays much faster than ``np.unique``."""
    values = np.sort(values)
    if len(values) < 2:
        return values
    keep = np.empty(len(values), bool)
    keep[0] = True
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Sorted distinct shingles of ``width`` words for each text; shorter texts give their whole sequence."""
    h = words.hashes()
    n = len(h)
    first = words.first
    rolled = np.zeros(max(n - width + 1, 0), np.uint64)
    for j in range(width):
        rolled += h[j:n - width + 1 + j] * _PLACES[j]
    rolled = mix(rolled)
    out = []
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        k = high - low
        if k >= width:
            out.append(distinct(rolled[low:high - width + 1]))
        elif k:
            out.append(mix(np.sum(h[low:high] * _PLACES[:k], keepdims=True, dtype=np.uint64) + np.uint64(k)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
