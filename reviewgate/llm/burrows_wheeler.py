"""Merging of Burrows-Wheeler transforms, to find text that occurs more than once.

The transform of a shard of texts lists, for its suffixes in sorted order,
what stands before each. Merging refines an interleave of the shards' rows:
it starts as one shard after the other, and each round moves every row to the
suffix that starts one symbol earlier and deals the rows out by that symbol, in the order
they have. After h rounds the rows are in order by their first h symbols, and rows that
agree on them lie side by side. Symbols are pairs of bytes here, so half as
many rounds do. Texts are read as rings, so every byte has a symbol before it; a mark
that UTF-8 doesn't use closes each, so that no text goes on into its own start.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


END = b"\xff"


class Transform(NamedTuple):
    """For each suffix of a shard in sorted order: the pair of bytes before it, the row of the
    suffix that starts with that pair, and where the suffix starts in the shard's texts, each with its mark."""

    before: np.ndarray
    earlier: np.ndarray
    start: np.ndarray


def transform(texts: list[bytes], sorted_bytes: int = 32) -> Transform:
    """The transform of a shard; suffixes are sorted by so many bytes, and merging sorts by the rest."""
    lengths = np.array([len(t) + 1 for t in texts])
    data = np.frombuffer(END.join([*texts, b""]), np.uint8)
    ends = np.cumsum(lengths)
    at = np.arange(len(data))

    def back(n: int) -> np.ndarray:
        """The byte n places earlier on each text's ring."""
        first = np.repeat(ends - lengths, lengths)
        return first + (at - first - n) % np.repeat(lengths, lengths)

    padded = np.concatenate((data, np.zeros(sorted_bytes, np.uint8)))
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, sorted_bytes)[:len(data)]
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{sorted_bytes}").ravel(), kind="stable")
    row = np.empty(len(data), np.int32)
    row[order] = np.arange(len(data))
    pairs = data[back(2)].astype(np.uint16) << 8 | data[back(1)]
    return Transform(pairs[order], row[back(2)[order]], order)


def repeated(shards: list[Transform], length: int) -> list[np.ndarray]:
    """For each shard, the starts of suffixes whose first ``length`` bytes (an even
    number) also start another suffix of any shard."""
    sizes = [len(s.start) for s in shards]
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    before = np.concatenate([s.before for s in shards])
    earlier = np.concatenate([s.earlier + o for s, o in zip(shards, offsets)])
    rows = np.arange(offsets[-1], dtype=np.int32)
    group = np.zeros(len(rows), np.int32)  # rows with one number agree on all bytes seen so far
    for _ in range(length // 2):
        symbols = before[rows]
        order = np.argsort(symbols, kind="stable")
        rows, symbols, group = earlier[rows[order]], symbols[order], group[order]
        new = (symbols[1:] != symbols[:-1]) | (group[1:] != group[:-1])
        group = np.concatenate(([0], np.cumsum(new, dtype=np.int32)))
    found = rows[np.bincount(group)[group] > 1]
    marked = np.zeros(len(rows), bool)
    marked[found] = True
    return [s.start[marked[a:b]] for s, a, b in zip(shards, offsets, offsets[1:])]
