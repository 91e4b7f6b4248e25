"""Words and shingles of many texts at once, as numpy arrays over UTF-8 bytes.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. These separators are single
bytes in UTF-8, so words are found on the bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
#: A fixed random 64-bit value for each byte, and an odd base with its inverse modulo 2**64.
_VALUE = np.random.Generator(np.random.PCG64(20240101)).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xD6E8FEB86659FD93


class Texts:
    """The UTF-8 bytes of some texts, one after the other: text i is data[offsets[i]:offsets[i + 1]]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1


def from_arrow(column: pa.Array) -> Texts:
    """Texts of a string or binary column; null is an empty text."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return Texts(np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0])


def blocks(texts: Texts, limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The same texts in runs of about ``limit`` bytes (a longer text is a run
    of its own), so that arrays per byte stay small whatever the batch holds."""
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(texts.offsets, texts.offsets[at] + limit, side="right")) - 1
        to = min(max(to, at + 1), len(texts))
        lo, hi = texts.offsets[at], texts.offsets[to]
        yield Texts(texts.data[lo:hi], texts.offsets[at:to + 1] - lo)
        at = to


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers_to(base: int, n: int) -> np.ndarray:
    return _powers(base, max(2 * BLOCK_BYTES, 1 << int(n).bit_length()))[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and for each text the number of its first word (one more at the end)."""
    n = len(texts.data)
    inside = np.zeros(n + 1, bool)
    np.logical_not(_SPACE[texts.data], out=inside[:n])
    begins = inside[:n].copy()
    begins[1:] &= ~inside[:n - 1] if n else True
    ends = inside[:n] & ~inside[1:]
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < n)]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, texts.offsets)


def hash_sums(data: np.ndarray) -> np.ndarray:
    """Running sums of which differences give the hashes of spans."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * _powers_to(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal bytes have equal hashes wherever they stand."""
    sums = hash_sums(data) if sums is None else sums
    return mix((sums[ends] - sums[starts]) * _powers_to(_INVERSE, len(data) + 1)[starts])


def word_hashes(texts: Texts, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word (A-Z read as a-z with ``lower``), and for each text the number of its first word."""
    starts, ends, first = words(texts)
    return span_hashes(_LOWER[texts.data] if lower else texts.data, starts, ends), first


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``size`` words within a text, and for each text the
    number of its first one. A text with fewer words has one run of them all; an empty one has none."""
    n_words = np.diff(first)
    counts = np.where(n_words >= size, n_words - size + 1, (n_words > 0).astype(np.int64))
    pad = np.arange(len(n_words)) * (size - 1)  # zeros after each text, so that no run reaches the next one
    spaced = np.zeros(len(hashes) + (len(n_words) + 1) * (size - 1), np.uint64)
    spaced[np.arange(len(hashes)) + np.repeat(pad, n_words)] = hashes
    offsets = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(offsets[-1]) + np.repeat(first[:-1] + pad - offsets[:-1], counts)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total += spaced[at + k] * np.uint64(pow(_STEP, k, 1 << 64))
    return mix(total), offsets


def shingle_sets(texts: Texts, size: int, lower: bool = False) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for block in blocks(texts):
        found, offsets = shingle_hashes(*word_hashes(block, lower), size)
        for i in range(len(block)):
            yield np.unique(found[offsets[i]:offsets[i + 1]])
