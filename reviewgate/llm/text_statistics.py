"""Counts of characters, words, lines and repetitions for many texts at once."""

from __future__ import annotations

import numpy as np

from reviewgate.llm.text_arrays import Texts, mix, span_hashes, words

#: Kinds of bytes; a character beyond ASCII counts once, by its first byte.
SEPARATOR, LINE_END, SMALL, CAPITAL, DIGIT, SYMBOL, STOP, SIGN, WIDE, REST = range(10)
SYMBOLS = b"#*$%&|<>"

_KIND = np.full(256, SIGN, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = SEPARATOR
_KIND[0x0A] = LINE_END
_KIND[ord("a"):ord("z") + 1] = SMALL
_KIND[ord("A"):ord("Z") + 1] = CAPITAL
_KIND[ord("0"):ord("9") + 1] = DIGIT
_KIND[[*SYMBOLS]] = SYMBOL
_KIND[[*b".,;:?!"]] = STOP
_KIND[0x80:0xC0] = REST
_KIND[0xC0:] = WIDE


def byte_kinds(texts: Texts) -> np.ndarray:
    """For each text, the number of its bytes of each kind."""
    owner = np.repeat(np.arange(len(texts)) * 10, np.diff(texts.offsets))
    return np.bincount(owner + _KIND[texts.data], minlength=10 * len(texts)).reshape(-1, 10)


def _first_ones(keys: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many different keys each owner has."""
    own = mix(keys + mix(owner.astype(np.uint64) + np.uint64(1)))
    _, at = np.unique(own, return_index=True)
    return np.bincount(owner[at], minlength=n)


def repeated_lines(texts: Texts, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its lines with a word, and those of them equal to an earlier one. ``starts``: of the words."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    begins = np.sort(np.concatenate((texts.offsets[:-1], breaks + 1)))
    ends = np.sort(np.concatenate((texts.offsets[1:], breaks)))
    full = np.searchsorted(starts, ends) > np.searchsorted(starts, begins)
    begins, ends = begins[full], ends[full]
    owner = np.searchsorted(texts.offsets, begins, side="right") - 1
    n_lines = np.bincount(owner, minlength=len(texts))
    return n_lines, n_lines - _first_ones(span_hashes(texts.data, begins, ends), owner, len(texts))


def repeated_words(hashes: np.ndarray, first: np.ndarray, window: int = 3) -> np.ndarray:
    """For each text, the words that stand in a run of ``window`` words found more than once in it."""
    n, owner = len(first) - 1, np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(len(hashes))
    at = at[at + window <= first[1:][owner]]
    runs = owner[at].astype(np.uint64)
    for k in range(window):
        runs = mix(runs + hashes[at + k])
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    found = np.zeros(len(at), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    inside = np.zeros(len(hashes), bool)
    for k in range(window):
        inside[at[found] + k] = True
    return np.bincount(owner[inside], minlength=n)


def statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Counts for each text: ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (characters of SYMBOLS), ``n_lines`` with a word, ``n_dup_lines`` equal to an
    earlier one, ``n_repeat_words`` in repeated three-word runs, ``n_distinct_words``, and ``kinds`` of bytes."""
    starts, ends, first = words(texts)
    hashes = span_hashes(texts.data, starts, ends)
    kinds = byte_kinds(texts)
    n_lines, n_dup_lines = repeated_lines(texts, starts)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    return {
        "n_words": np.diff(first), "word_chars": kinds[:, SMALL:REST].sum(axis=1), "n_symbols": kinds[:, SYMBOL],
        "n_lines": n_lines, "n_dup_lines": n_dup_lines, "n_repeat_words": repeated_words(hashes, first),
        "n_distinct_words": _first_ones(hashes, owner, len(texts)), "kinds": kinds,
    }
