"""Helpers the operators share: stored intermediate tables, size-checked broadcasts and
connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.session import checkpoint_root

# A relation is broadcast only after a count shows that it has at most this many rows.
BROADCAST_ROWS = 500_000


class Workspace:
    """Intermediate tables of one run, in a new folder under the cluster's shared
    checkpoint folder, so they outlive any executor."""

    def __init__(self, spark: SparkSession, kind: str):
        self.spark = spark
        self.path = f"{checkpoint_root(spark)}/{kind}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def save(self, df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
        """Write a table and read it back: later plans start from the stored rows."""
        path = f"{self.path}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.option("compression", compression).parquet(path)
        self._written.add(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored.stored_at = path
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this workspace wrote and that no later plan reads."""
        jvm = self.spark._jvm
        for table in tables:
            path = getattr(table, "stored_at", None)
            if path in self._written:
                self._written.remove(path)
                at = jvm.org.apache.hadoop.fs.Path(path)
                at.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(at, True)


def broadcast_if_small(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored relation for broadcasting when its row count is within the bound;
    beyond it the join is left to a shuffle."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the documents in ``dropped(doc_id, content)``, ``content`` being the
    hash ``xxhash64(text)``; all columns stay, also where ids are null or repeat."""
    content = F.xxhash64(docs["text"])
    return docs.join(
        broadcast_if_small(dropped),
        docs["doc_id"].eqNullSafe(dropped["doc_id"]) & (content == dropped["content"]),
        "left_anti",
    )


def components(space: Workspace, links: DataFrame) -> DataFrame:
    """Connected components of ``links(a, b)`` as ``(node, root)``: one row for each node
    that has a link to another one, ``root`` being the smallest node of its component.

    Alternating star contractions: each node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows, until nothing changes. Few links are
    joined by broadcasts; otherwise both sides of a join are stored tables, so a node with
    very many links can be split among tasks.
    """
    pairs = space.save(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct(),
        "links",
    )
    # What a round derives from the pairs has at most twice as many rows.
    small = pairs.limit(BROADCAST_ROWS // 2 + 1).count() <= BROADCAST_ROWS // 2
    before = None
    while True:
        stored: list[DataFrame] = [pairs]

        def other_side(df: DataFrame) -> DataFrame:
            if small:
                return F.broadcast(df)
            stored.append(space.save(df, "side"))
            return stored[-1]

        both = pairs.select("hi", "lo").union(pairs.select("lo", "hi")).toDF("u", "v")
        least = other_side(both.groupBy("u").agg(F.min("v").alias("m")))
        large = both.join(least, "u").where("v > u").select(
            F.col("v").alias("hi"), F.least("u", "m").alias("lo")
        )
        lowest = other_side(large.groupBy("hi").agg(F.min("lo").alias("m")))
        rest = large.join(lowest, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        pairs = space.save(rest.union(lowest.select("hi", "m")).distinct(), "links")
        mark = pairs.agg(
            F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
        ).first()
        space.drop(*stored)
        if mark == before:
            break
        before = mark
    roots = pairs.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(roots)
