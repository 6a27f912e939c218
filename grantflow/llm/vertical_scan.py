"""First rows of score windows, found by reading vectors dimension by dimension.

A block keeps its vectors as columns, one for each dimension. An anchor reads the columns in
descending order of its own magnitude there, so partial inner products settle early. What
the unread columns can still add lies between bounds from each column's least and greatest
value; rows that these bounds rule out are not read any further.

All values are whole numbers, in doubles while sums stay exact there, else as Python's own
integers, so results never depend on the order of reading.
"""

from __future__ import annotations

import numpy as np

STEP = 8  # dimensions read between two looks at the bounds
EXACT = 2**53  # doubles hold every whole number up to here


def exact_values(anchors: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sides in a type whose inner products are exact."""
    most = np.abs(anchors).max(initial=0) * np.abs(columns).max(initial=0) * len(columns)
    if most < EXACT:
        return anchors, columns
    whole = np.frompyfunc(int, 1, 1)
    return whole(anchors), whole(columns)


def _kth(values: np.ndarray, k: int):
    return np.partition(values, len(values) - k)[len(values) - k]


def scan(
    anchor: np.ndarray,
    columns: np.ndarray,
    reach: np.ndarray,
    rows: np.ndarray,
    windows: list[tuple],
    known: list,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """The rows that can be among the ``k`` highest scores of any window, with their scores.

    ``reach`` holds each column's least and greatest value, ``rows`` the rows to look at,
    ``windows`` the lowest and highest score of each window, and ``known`` the score that a
    row must reach there because ``k`` earlier rows have it.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor * reach
    unread = [np.append(np.cumsum(side[order][::-1])[::-1], 0) for side in (ends.min(0), ends.max(0))]
    score = np.zeros(len(rows), columns.dtype)
    for at in range(0, len(order), STEP):
        read = order[at:at + STEP]
        part = columns[read] if len(rows) == columns.shape[1] else columns[read[:, None], rows]
        score = score + anchor[read] @ part
        left = min(at + STEP, len(order))
        least, most = score + unread[0][left], score + unread[1][left]
        open_rows = np.zeros(len(rows), bool)
        for (low, high), needed in zip(windows, known):
            inside = least[(least >= low) & (most <= high)]
            if len(inside) >= k:
                needed = max(needed, _kth(inside, k))
            open_rows |= (most >= max(low, needed)) & (least <= high)
        rows, score = rows[open_rows], score[open_rows]
        if not len(rows):
            break
    return rows, score


def first_rows(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by ascending id."""
    if len(ids) > k:
        near = scores >= _kth(scores, k)
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:k] if scores.dtype != object else np.array(
        sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))[:k], int
    )
    return ids[order], scores[order]
