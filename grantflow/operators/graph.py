"""Reachability over directed graphs stored as edge DataFrames.

Role grants and nested account collections are both directed graphs with cycles. Chains are
found by doubling: once all pairs up to a length are known, a longer chain is one of exactly
that length followed by a known one. A nesting a thousand levels deep so takes ten rounds, and
a cycle ends the search instead of looping. Each round is checkpointed to the session's
checkpoint folder, which keeps the plan of later rounds short and lets a lost executor
recompute from the last round rather than from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shortest_paths(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """All pairs (src, dst) joined by a chain of one or more edges, with the fewest edges.

    ``edges`` has columns ``src`` and ``dst`` (NULL ends are ignored). A node pairs with
    itself only when it lies on a cycle. Returns columns ``src, dst, depth`` (int).
    """
    pairs = (
        edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
        .withColumn("depth", F.lit(1))
        .checkpoint()
    )
    length = 1
    while True:
        # Every pair up to ``length`` is known; the farthest of them lead on.
        heads = pairs.where(F.col("depth") == length)
        if heads.isEmpty():
            return pairs
        longer = heads.alias("a").join(pairs.alias("b"), F.col("a.dst") == F.col("b.src")).select(
            "a.src", "b.dst", (F.col("a.depth") + F.col("b.depth")).alias("depth")
        )
        pairs = pairs.unionByName(longer).groupBy("src", "dst").agg(F.min("depth").alias("depth")).checkpoint()
        length *= 2


def edges_between_cycles(edges: DataFrame, worthwhile: float = 0.0) -> DataFrame:
    """The edges ``(src, dst)`` that can lie on a cycle: nodes without an edge in or without
    one out are removed until every node left has both, or until a round removes less than the
    ``worthwhile`` share of edges (a long chain loses only its ends in each)."""
    edges = edges.distinct().checkpoint()
    left = edges.count()
    while left:
        before = left
        edges = (
            edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
            .join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
            .select("src", "dst")
            .checkpoint()
        )
        left = edges.count()
        if left == before or before - left < worthwhile * before:
            break
    return edges
