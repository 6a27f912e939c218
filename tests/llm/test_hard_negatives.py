"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantflow.llm import hard_negatives
from grantflow.llm.hard_negatives import mine_hard_negatives
from grantflow.llm.tables import Workspace


def all_pairs(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    whole = {i: [int(np.floor(256 * float(x))) for x in v] for i, v, _ in rows}
    label = {i: c for i, _, c in rows}
    found = set()
    for a in anchors & whole.keys():
        scored = sorted(
            (-sum(x * y for x, y in zip(whole[a], whole[i])), i) for i in whole if i != a and len(whole[i]) == len(whole[a])
        )
        for positive, p in [(-s, i) for s, i in scored if label[i] == label[a]][:5]:
            window = [(-s, i) for s, i in scored if label[i] != label[a] and 30 * positive <= -100 * s <= 90 * positive]
            found |= {(a, p, rank, i, positive, s) for rank, (s, i) in enumerate(window[:10], 1)}
    return found


@pytest.mark.parametrize("scale", [1.0, 4e5])  # the larger scores are beyond what doubles add exactly
def test_negatives_equal_all_pairs(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "BATCH_ANCHORS", 7)
    rng = np.random.default_rng(3)
    x = np.abs(rng.normal(size=(300, 12))) * scale
    x[100:160] = x[0]  # many ties
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(x)]
    rows += [(300 + i, v[:5].tolist(), i % 2) for i, v in enumerate(x[:30])] + [(340, [], 1), (341, [], 2)]
    odd = [  # none of these takes part
        (350, None, 1), (355, [float("nan")] * 12, 1), (356, [float("inf")] * 12, 0), (357, [None] * 12, 0),
        (360, x[0].tolist(), None), (None, x[0].tolist(), 1),
    ]
    vectors = spark.createDataFrame(rows + rows[:20] + odd, "vec_id long, embedding array<double>, label int")
    vectors = vectors.withColumn("score", F.lit("x")).withColumn("number", F.lit(1))
    got = mine_hard_negatives(Workspace(spark, "test"), vectors, F.col("vec_id") % 5 == 0)
    expected = all_pairs(rows, set(range(0, 400, 5)))
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(expected) and set(found) == expected and expected
    assert mine_hard_negatives(Workspace(spark, "test"), vectors.limit(0), F.col("vec_id") % 5 == 0).count() == 0
