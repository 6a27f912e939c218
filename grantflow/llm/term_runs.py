"""Counting terms in UTF-8 text by sorting packed words.

A term is a run of ASCII letters and characters beyond ASCII; only ``A`` to ``Z`` are
lower-cased. Terms go into buckets by length: up to 8 bytes fit one 64-bit word, up to 16
two, and both kinds are sorted by radix passes over 16 bits at a time. Longer ones are
sorted as byte strings, in buckets whose longest term has at most twice the bytes of the
shortest. Equal terms are then neighbours and are counted as runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def term_places(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each term; ``bounds`` are the ends of texts, which no term crosses."""
    letter = _LETTER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1] | edge[1:-1]
    last[:-1] &= ~letter[1:] | edge[1:-1]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) - start + 1


def _words(padded: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The first 8 bytes of each term as a big-endian number, zeros after its end."""
    windows = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    spare = (8 * (8 - np.clip(length, 1, 8))).astype(np.uint64)
    return windows[start].astype(np.uint64) >> spare << spare


def _radix_order(words: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """``order`` sorted by words of descending weight; equal ones stay as they were."""
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _buckets(padded: np.ndarray, start: np.ndarray, length: np.ndarray, order: np.ndarray) -> Iterator[tuple]:
    """Each bucket's terms in sorted order, and where a new term begins in it."""
    for least, most in ((1, 8), (9, 16)):
        some = order[(length[order] >= least) & (length[order] <= most)]
        words = [_words(padded, start[some] + at, length[some] - at) for at in range(0, most, 8)]
        within = _radix_order(words, np.arange(len(some)))
        yield some[within], np.logical_or.reduce([w[within][1:] != w[within][:-1] for w in words])
    most = 32
    while most // 2 < length.max(initial=0):
        some = order[(length[order] > most // 2) & (length[order] <= most)]
        if len(some):
            texts = np.ndarray(len(padded) - most + 1, f"S{most}", padded, strides=(1,))[start[some]]
            texts.view(np.uint8).reshape(len(some), most)[np.arange(most) >= length[some, None]] = 0
            within = np.argsort(texts, kind="stable")
            yield some[within], texts[within][1:] != texts[within][:-1]
        most *= 2


def count_terms(data: np.ndarray, bounds: np.ndarray, group: np.ndarray) -> tuple:
    """Occurrences of terms in groups of texts.

    ``data`` holds the texts' bytes, text ``i`` between ``bounds[i]`` and ``bounds[i + 1]``,
    and ``group`` the group of each text. Returns the terms as joined bytes and their ends,
    and for each its group, occurrences, and number of texts that hold it.
    """
    start, length = term_places(data, bounds)
    text = np.searchsorted(bounds, start, "right") - 1
    of = group[text]
    padded = np.concatenate([_LOWER[data], np.zeros(2 * max(16, int(length.max(initial=0))), np.uint8)])
    parts = []
    for terms, new in _buckets(padded, start, length, np.argsort(of, kind="stable")):
        if not len(terms):
            continue
        new = np.append(True, new | (of[terms][1:] != of[terms][:-1]))
        runs = np.flatnonzero(new)
        new_text = new | np.append(True, text[terms][1:] != text[terms][:-1])
        parts.append((terms[runs], np.diff(np.append(runs, len(terms))), np.add.reduceat(new_text.astype(np.int64), runs)))
    if not parts:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint8), np.zeros(1, np.int64), none, none, none
    shown, counts, texts = map(np.concatenate, zip(*parts))
    ends = np.append(0, np.cumsum(length[shown]))
    letters = np.arange(ends[-1]) + np.repeat(start[shown] - ends[:-1], length[shown])
    return padded[letters], ends, of[shown], counts, texts
