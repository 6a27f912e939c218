"""Hashes of words and word shingles over many texts at once, in numpy.

A word is a maximal run of letters and digits, lower-cased; every character outside
ASCII counts as a letter. Shingles are runs of consecutive words within one text; a text
with fewer words than that has one shingle of all its words.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
# Letters and digits in lower case, 0 for what separates words.
_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 0


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _SHIFT)) * _MIX
    return h ^ (h >> _SHIFT)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[str], *prefixes: int) -> tuple[np.ndarray, ...]:
    """A hash of each word of the texts in order, and for each the index of its text;
    then, for each given length, hashes of the words' first so many bytes."""
    raw = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    codes = _BYTES[data]
    inside = codes != 0
    turns = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = turns[::2], turns[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64), *[np.empty(0, np.uint64)] * len(prefixes)
    # A word's hash is a polynomial in its bytes by their distance from its first byte.
    place = np.arange(len(data))
    place[starts[0]:] -= np.repeat(starts, np.diff(starts, append=len(data)))
    powers = _powers(_BASE, int((ends - starts).max()) + 1)
    parts = codes * powers[np.where(inside, place, 0)]
    sums = np.add.reduceat(parts, starts)
    heads = [mixed(np.add.reduceat(np.where(place < n, parts, 0), starts)) for n in prefixes]
    bounds = np.cumsum([len(r) + 1 for r in raw])
    return mixed(sums), np.searchsorted(bounds, starts, side="right"), *heads


def shingle_hashes(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of the texts in order, the index of each one's text, and for each text a
    pair of 64-bit hashes of its whole sequence of words (0 without words)."""
    words, text = word_hashes(texts)
    key = np.zeros((len(texts), 2), np.uint64)
    if not len(words):
        return words, text, key
    firsts = np.flatnonzero(np.diff(text, prepend=-1))
    lengths = np.diff(firsts, append=len(text))
    place = np.arange(len(text)) - np.repeat(firsts, lengths)
    for k, base in enumerate((_BASE, _MIX)):
        key[text[firsts], k] = mixed(
            np.add.reduceat(words * _powers(base, int(lengths.max()))[place], firsts)
            + lengths.astype(np.uint64)
        )
    weights = _powers(_MIX, size)
    last = np.repeat(firsts + lengths, lengths)
    sums = np.zeros(len(words), np.uint64)
    for k in range(size):
        here = words[k:] * weights[k]
        sums[: len(here)] += np.where(np.arange(k, len(words)) < last[: len(here)], here, 0)
    keep = (place == 0) | (np.arange(len(words)) + size <= last)
    return mixed(sums[keep]), text[keep], key
