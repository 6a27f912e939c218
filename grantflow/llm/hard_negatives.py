"""Hard negatives for contrastive training: rows of another label that score close to, but
clearly below, an anchor's positives.

Vectors are compared as whole numbers, ``floor(SCALE * x)`` for each component, by their
inner product. Higher scores come first, equal ones by ascending ``vec_id``. An anchor's
positives are its first other rows of the same label; for each of them, its negatives are
the first rows of other labels whose score lies between two shares of the positive's.

Rows are packed once into blocks of columns, in order of label, and every batch of anchors
scans the blocks vertically (see ``vertical_scan``): those that can hold its labels for the
positives, all for the negatives. A task carries its best rows from block to block, so what
it hands on depends on the anchors, not on the rows.

Rows with a null label, vector or component, or one that isn't finite, take no part, nor do
rows without a ``vec_id``. Of rows that repeat a ``vec_id`` the one with the largest label
and vector counts. Vectors meet only vectors of their own length; empty ones score zero.
Scores beyond 64 bits fail the job.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantflow.llm.tables import Workspace, broadcast_if_small
from grantflow.llm.vertical_scan import exact_values, first_rows, scan

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative scores between these percentages of its positive's score.
LEAST_PERCENT, MOST_PERCENT = 30, 90
BLOCK_ROWS = 8_192
BATCH_ANCHORS = 1_024

_PACKED = "dims int, low long, high long, ids binary, labels binary, vectors binary, targets binary"


def _usable(vectors: DataFrame) -> DataFrame:
    """One row for each vector that takes part: vec_id, label, embedding, dims."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where("vec_id is not null and label is not null").where(finite)
        .groupBy("vec_id").agg(F.max(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("v"))
        .select("vec_id", "v.label", F.col("v.embedding").cast("array<double>").alias("embedding"))
        .withColumn("dims", F.size("embedding"))
    )


def _pack(most: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Pack sorted rows into blocks of at most ``most``, each of one vector length."""

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.floor(SCALE * np.array(rows["embedding"].tolist(), "<f8").reshape(len(rows), -1))
        labels = rows["label"].to_numpy("<i8")
        targets = np.full((len(rows), POSITIVES), np.iinfo(np.int64).min, "<i8")
        if "targets" in rows:
            for row, scores in zip(targets, rows["targets"]):
                row[:len(scores)] = scores
        return pd.DataFrame({
            "dims": [values.shape[1]], "low": [labels.min()], "high": [labels.max()],
            "ids": [rows["vec_id"].to_numpy("<i8").tobytes()], "labels": [labels.tobytes()],
            "vectors": [np.ascontiguousarray(values.T).tobytes()], "targets": [targets.tobytes()],
        })

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            while len(waiting):
                alike = int((waiting["dims"] == waiting["dims"].iloc[0]).sum())
                if alike == len(waiting) and alike < most:
                    break
                yield block(waiting.iloc[:min(alike, most)])
                waiting = waiting.iloc[min(alike, most):].reset_index(drop=True)
        if waiting is not None and len(waiting):
            yield block(waiting)

    return pack


def _packed(space: Workspace, rows: DataFrame, most: int, name: str) -> DataFrame:
    """Numbered blocks of rows in order of vector length and label."""
    count = rows.count()
    tasks = space.spark.sparkContext.defaultParallelism
    ordered = rows.repartitionByRange(
        max(1, min(tasks, math.ceil(count / 256)), math.ceil(count / most)), "dims", "label", "vec_id"
    ).sortWithinPartitions("dims", "label", "vec_id")
    blocks = ordered.mapInPandas(_pack(most), _PACKED)
    return space.save(blocks.withColumn("number", F.monotonically_increasing_id()), name)


def _windows(targets: np.ndarray) -> dict[int, tuple]:
    """The score window of each positive score; equal positives share one."""
    found = {int(t) for t in targets if t != np.iinfo(np.int64).min}
    return {t: (-(-LEAST_PERCENT * t // 100), MOST_PERCENT * t // 100) for t in found}


def _search(same_label: bool, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Best rows of each anchor's windows over all blocks that a task gets for its batch."""

    def found(best: dict) -> pd.DataFrame:
        rows = [
            (anchor, target, int(i), int(s))
            for (anchor, target), (ids, scores) in best.items() for i, s in zip(ids, scores)
        ]
        return pd.DataFrame(rows, columns=["anchor_id", "target", "id", "score"]).astype("int64")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, best = None, {}
        for batch in batches:
            for row in batch.itertuples():
                if at is not None and at != (row.batch, row.slab):
                    yield found(best)
                    best = {}
                at = (row.batch, row.slab)
                ids, labels = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.labels, "<i8")
                anchor_ids, anchor_labels = (np.frombuffer(b, "<i8") for b in (row.anchor_ids, row.anchor_labels))
                targets = np.frombuffer(row.anchor_targets, "<i8").reshape(len(anchor_ids), -1)
                anchors, columns = exact_values(
                    np.frombuffer(row.anchor_vectors, "<f8").reshape(-1, len(anchor_ids)).T,
                    np.frombuffer(row.vectors, "<f8").reshape(-1, len(ids)),
                )
                reach = np.stack([columns.min(1), columns.max(1)])
                for a, anchor in enumerate(anchors):
                    windows = {0: (-math.inf, math.inf)} if same_label else _windows(targets[a])
                    rows = np.flatnonzero(((labels == anchor_labels[a]) == same_label) & (ids != anchor_ids[a]))
                    if not windows or not len(rows):
                        continue
                    keys = [(int(anchor_ids[a]), t) for t in windows]
                    earlier = [best.get(key, (ids[:0], columns[0, :0] if len(columns) else ids[:0])) for key in keys]
                    needed = [scores[-1] if len(scores) == k else -math.inf for _, scores in earlier]
                    rows, scores = scan(anchor, columns, reach, rows, list(windows.values()), needed, k)
                    for key, (low, high), (old_ids, old_scores) in zip(keys, windows.values(), earlier):
                        fits = (scores >= low) & (scores <= high)
                        best[key] = first_rows(
                            np.concatenate([old_ids, ids[rows[fits]]]), np.concatenate([old_scores, scores[fits]]), k
                        )
        if at is not None:
            yield found(best)

    return search


def _best(space: Workspace, anchors: DataFrame, blocks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows of every anchor's windows: anchor_id, target, id, score, rank."""
    batches = anchors.select(
        F.col("number").alias("batch"), F.col("dims").alias("length"), F.col("low").alias("least"),
        F.col("high").alias("most"), *[F.col(c).alias(f"anchor_{c}") for c in ("ids", "labels", "vectors", "targets")],
    )
    # Every batch meets all blocks; a task takes as many of them as keeps all cores busy.
    slabs = max(1, math.ceil(4 * space.spark.sparkContext.defaultParallelism / max(1, batches.count())))
    places = blocks.select("number", "dims", "low", "high")
    meets = F.col("length") == F.col("dims")
    if same_label:
        meets = meets & (F.col("low") <= F.col("most")) & (F.col("high") >= F.col("least"))
    cells = (
        batches.join(broadcast_if_small(places), meets).drop("dims", "low", "high")
        .join(blocks.select("number", "ids", "labels", "vectors"), "number")
        .withColumn("slab", F.pmod(F.xxhash64("number"), F.lit(slabs)))
        .repartition("batch", "slab").sortWithinPartitions("batch", "slab")
    )
    rows = cells.mapInPandas(_search(same_label, k), "anchor_id long, target long, id long, score long")
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(space: Workspace, vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of the anchors among ``vectors(vec_id, embedding, label)``: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score."""
    rows = space.save(_usable(vectors), "rows")
    blocks = _packed(space, rows, BLOCK_ROWS, "blocks")
    anchors = rows.where(is_anchor)
    positives = space.save(
        _best(space, _packed(space, anchors, BATCH_ANCHORS, "anchors"), blocks, True, POSITIVES)
        .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
        "positives",
    )
    targets = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("positive_score").alias("targets"))
    aimed = _packed(space, anchors.join(targets, "vec_id"), BATCH_ANCHORS, "aimed")
    negatives = _best(space, aimed, blocks, False, NEGATIVES).select(
        "anchor_id", F.col("target").alias("positive_score"), "rank",
        F.col("id").alias("negative_id"), F.col("score").alias("negative_score"),
    )
    return positives.join(negatives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
