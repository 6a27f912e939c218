"""Near-duplicate vectors by small-world graphs, one for each shard of a label.

Equal vectors are merged first. Each shard of a label's distinct vectors gets a graph,
stored once; then every pair of shards of the label meets in one task, which searches one
shard's vectors in the other's graph. A sample of the queries is compared with all vectors
of the shard: while too few of its links are found, the beam is widened. Cosines of found
pairs are checked in double precision.

Result: one row for each ``vec_id`` with ``n_links`` (other vectors of the same label with
a cosine of at least 0.98), ``component_id`` (smallest ``vec_id`` reachable by links) and
``kept``. Vectors that are null or zero, have null or non-finite components or no label
link with nothing, and so do vectors of different lengths. Of rows that repeat a
``vec_id`` the one with the largest label and vector counts; rows without one appear as a
single row with null ids.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.llm.groups import local_roots
from grantflow.llm.small_world import SmallWorld
from grantflow.llm.tables import Workspace, components

COSINE = 0.98
SHARD_VECTORS = 4_096
BEAM = 32
RECALL = 0.98
AUDITED = 64  # queries of each search that are also compared with every vector

_ROUNDING = 1e-5  # of single-precision cosines, which choose what is checked


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.array(rows["embedding"].tolist())
    index = SmallWorld(_unit(vectors))
    stored = pickle.dumps((rows["id"].to_numpy(), rows["copies"].to_numpy(), vectors, index))
    return pd.DataFrame({
        "grp": [rows["grp"].iloc[0]], "shard": [rows["shard"].iloc[0]], "shards": [rows["shards"].iloc[0]],
        "graph": [stored],
    })


def _found(queries: np.ndarray, units: np.ndarray, index: SmallWorld) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Checked links of queries in a shard, with a beam that passes the audit."""
    sample = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
    true = int((queries[sample] @ units.T >= COSINE).sum())
    beam, single = BEAM, queries.astype(np.float32)

    def links(some: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for q, v in index.within(single[some], COSINE - _ROUNDING, beam):
            near = np.einsum("ij,ij->i", queries[some[q]], units[v]) >= COSINE
            yield some[q[near]], v[near]

    while beam < len(units) and sum(len(q) for q, _ in links(sample)) < RECALL * true:
        beam *= 2
    return links(np.arange(len(queries)))


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between two shards, or within one, as each vector's number of links and the
    smallest vector that links of the two shards connect it to."""
    for batch in batches:
        for row in batch.itertuples():
            ids, copies, vectors, index = pickle.loads(row.graph)
            units = _unit(vectors)
            n, same = len(ids), row.shard == row.other
            if same:
                queries, all_ids, shift = units, ids, 0
            else:
                more, more_copies, others, _ = pickle.loads(row.queries)
                queries, shift = _unit(others), n
                all_ids, copies = np.concatenate([ids, more]), np.concatenate([copies, more_copies])
            order = np.argsort(all_ids)
            rank = np.argsort(order)
            count, root = np.zeros(len(all_ids), np.int64), np.arange(len(all_ids))
            for q, v in _found(queries, units, index):
                q = q + shift
                q, v = q[q != v], v[q != v]
                count += np.bincount(q, copies[v], len(count)).astype(np.int64)
                if not same:
                    count += np.bincount(v, copies[q], len(count)).astype(np.int64)
                known = np.arange(len(root))
                root = local_roots(
                    len(root), np.concatenate([known, rank[q]]), np.concatenate([root, rank[v]])
                )
            linked = np.flatnonzero(count)
            yield pd.DataFrame({
                "a": all_ids[linked], "b": all_ids[order[root[rank[linked]]]], "n": count[linked]
            })


def vector_components(space: Workspace, vectors: DataFrame) -> DataFrame:
    """Components of ``vectors(vec_id, embedding, label)``; see the module's text."""
    rows = space.save(
        vectors.groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.*"),
        "rows",
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    distinct = space.save(
        rows.where("vec_id is not null and label is not null").where(usable)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumn("grp", F.xxhash64("label", F.size("embedding"))),
        "distinct",
    )
    sizes = space.save(
        distinct.groupBy("grp").agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("shards")), "sizes"
    )
    sharded = distinct.join(sizes, "grp").withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int")
    )
    graphs = space.save(
        sharded.groupBy("grp", "shard").applyInPandas(_build, "grp long, shard int, shards int, graph binary"),
        "graphs",
    )
    # Each shard's vectors are searched for in the graphs of that shard and all later ones.
    cells = graphs.select("grp", "shard", "graph", F.explode(F.sequence(F.lit(0), "shard")).alias("other"))
    queries = graphs.select("grp", F.col("shard").alias("other"), F.col("graph").alias("queries"))
    pairs = cells.where("shard = other").withColumn("queries", F.lit(None).cast("binary")).unionByName(
        cells.where("shard <> other").join(queries, ["grp", "other"])
    )
    links = space.save(
        pairs.repartition("grp", "shard", "other").mapInPandas(_search, "a long, b long, n long"), "links"
    )
    near = links.groupBy("a").agg(F.sum("n").alias("n"))
    merged = space.save(
        distinct.select("id", "copies", "label", "embedding")
        .join(near, distinct["id"] == near["a"], "left").drop("a")
        .join(components(space, links), F.col("id") == F.col("node"), "left")
        .select(
            "label", "embedding", F.coalesce("root", "id").alias("component_id"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        ),
        "merged",
    )
    return (
        rows.join(merged, ["label", "embedding"], "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
            F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return vector_components(Workspace(spark, "vector-duplicates"), vectors)
