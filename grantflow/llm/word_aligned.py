"""Simple-8b: integers packed into 64-bit words, in numpy.

The top four bits of a word select how many values share its other 60 bits, and how wide
they are. Selector 15 is the escape: one value of up to 60 bits. The last word of a stream
may hold fewer values than its selector says; the reader knows their number.
"""

from __future__ import annotations

import numpy as np

# Values in a word and bits for each, by selector; the first two are runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def pack_words(values: np.ndarray) -> np.ndarray:
    """Pack unsigned integers below 2**60 into 64-bit words, as many in each as fit."""
    n = len(values)
    values = values.astype(np.uint64)
    best = np.full(n, len(COUNTS) - 1, np.int8)
    for selector in range(len(COUNTS) - 2, -1, -1):
        wide = np.flatnonzero(values >> np.uint64(BITS[selector]))
        if n - len(wide) < min(COUNTS[selector], n):
            break  # narrower words can't fit anywhere either
        # From each position, how far the next value is that needs more bits.
        ends = np.append(wide, n + COUNTS[selector])
        room = np.repeat(ends, np.diff(ends, prepend=-1))[:n] - np.arange(n)
        best[room >= COUNTS[selector]] = selector
    step, starts, at = COUNTS[best].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts, np.int64)
    chosen = best[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.append(values, np.zeros(COUNTS[0], np.uint64))
    for selector in np.unique(chosen):
        if BITS[selector]:
            at = np.flatnonzero(chosen == selector)
            for k in range(COUNTS[selector]):
                words[at] |= padded[starts[at] + k] << np.uint64(k * BITS[selector])
    return words


def unpack_words(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` values of packed words."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors):
        if BITS[selector]:
            at = np.flatnonzero(selectors == selector)
            mask = np.uint64((1 << int(BITS[selector])) - 1)
            starts = ends[at] - COUNTS[selector]
            for k in range(COUNTS[selector]):
                out[starts + k] = (words[at] >> np.uint64(k * BITS[selector])) & mask
    return out[:n]
