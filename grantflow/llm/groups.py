"""Numpy helpers for tasks that compare rows within groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the smallest row that the links ``a[i] - b[i]`` connect it to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(after, side, low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def whole_groups(
    batches: Iterator[pd.DataFrame], column: str, rows: int = 5_000
) -> Iterator[pd.DataFrame]:
    """Join batches that are sorted by ``column`` into frames that never cut a group."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        kept.append(batch)
        if sum(map(len, kept)) < rows:
            continue
        joined = pd.concat(kept, ignore_index=True)
        values = joined[column].to_numpy()
        end = int(np.flatnonzero(values != values[-1])[-1]) + 1 if (values != values[-1]).any() else 0
        if end:
            yield joined.iloc[:end].reset_index(drop=True)
        kept = [joined.iloc[end:]]
    if kept:
        yield pd.concat(kept, ignore_index=True)


def dealt_by(df: DataFrame, column: str) -> DataFrame:
    """Bring each group into one task, in order, for ``whole_groups``."""
    return df.repartition(column).sortWithinPartitions(column)
