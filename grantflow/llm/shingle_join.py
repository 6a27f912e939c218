"""Jaccard join of texts on five-word shingles by chosen paths.

Every text gets a min-hash signature of its shingle set. A run starts with all texts in
one node and splits nodes by signature coordinates that the node itself picks (one or two
of them, so that a pair at the threshold survives each level in one branch on average),
until a node is small enough to compare its texts with each other. Runs repeat until their
overlap shows that enough pairs are found. Groups of candidates are then compared exactly.

Results: one row for each document with ``doc_id``, ``n_links`` (other documents with a
Jaccard similarity of at least 0.8, copies included), ``class_id`` (smallest ``doc_id`` of
the documents connected by links) and ``kept`` (true for one document of each class).
Null, empty and wordless texts link with nothing. A row that repeats another one's id and
text is the same document. Documents without a ``doc_id`` take part; a class of nothing
else has a null ``class_id``. Texts that differ only in case, punctuation or white space
are copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.llm.groups import dealt_by, local_roots, whole_groups
from grantflow.llm.tables import Workspace, broadcast_if_small, components, without
from grantflow.llm.toxicity import chunks
from grantflow.llm.word_hashes import mixed, shingle_hashes

SHINGLE = 5
SIMILARITY = 0.8
# Coordinates of a signature. The estimate from them has a standard error of 0.05 at the
# threshold; candidates are kept down to three errors below it.
COORDINATES = 64
SLACK = 0.15
RUNS = 6  # repetitions before each look at the recall
MOST_ROUNDS = 4
RECALL = 0.98
NODE_TEXTS = 512  # nodes up to this size are compared instead of split
MOST_LEVELS = 4  # texts that still share a larger node then are compared exactly
# Texts, and characters of text, of a candidate group that one comparison loads from each side.
BLOCK_TEXTS = 512
BLOCK_CHARS = 16_000_000

_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].fillna("").tolist()
        keys, signs = [], []
        for group in chunks(texts, 1_000_000):
            shingles, of, key = shingle_hashes(group, SHINGLE)
            sign = np.zeros((len(group), COORDINATES), np.uint32)
            if len(shingles):
                firsts = np.flatnonzero(np.diff(of, prepend=-1))
                for k, seed in enumerate(_SEEDS):
                    least = np.minimum.reduceat(shingles * seed, firsts)
                    sign[of[firsts], k] = mixed(least) >> np.uint64(32)
            keys += [k.tobytes() if k.any() else None for k in key]
            # High halves first, so that half of a signature is a plain prefix of it.
            signs += [s.tobytes() for s in np.stack([sign >> 16, sign & 0xFFFF], 1).astype(np.uint16)]
        yield batch[["doc_id", "content", "chars"]].assign(key=keys, sign=signs)


def _coordinates(sign: pd.Series) -> np.ndarray:
    halves = np.frombuffer(b"".join(sign), np.uint16).reshape(-1, 2, COORDINATES).astype(np.uint32)
    return halves[:, 0] << 16 | halves[:, 1]


def _choose(node: np.ndarray, signs: np.ndarray, again: bool) -> np.ndarray:
    """The child nodes that texts enter: a node picks a coordinate, its value picks the
    child. ``again`` gives the second pick that a quarter of the nodes make."""
    pick = mixed(node + np.uint64(1 + again))
    where = (pick >> np.uint64(8)) % np.uint64(COORDINATES)
    values = signs[np.arange(len(signs)), where.astype(np.int64)]
    return mixed(mixed(node ^ (values.astype(np.uint64) + np.uint64(again))) + where)


def _children(node: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Child nodes and the positions of the texts that enter them."""
    twice = np.flatnonzero(mixed(node + np.uint64(9)) % np.uint64(4) == 0)
    return (
        np.concatenate([_choose(node, signs, False), _choose(node[twice], signs[twice], True)]),
        np.concatenate([np.arange(len(node)), twice]),
    )


def _split(roots: range | None):
    """Send texts to their nodes' children; to those of new roots, if given."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            signs = _coordinates(batch["sign"])
            for root in roots or (None,):
                if root is None:
                    node = batch["node"].to_numpy(np.int64).view(np.uint64)
                else:
                    node = np.full(len(batch), mixed(np.array([root + 1], np.uint64))[0])
                child, at = _children(node, signs)
                run = batch["run"].to_numpy()[at] if root is None else root
                yield pd.DataFrame(
                    {"run": run, "node": child.view(np.int64), "key": batch["key"].to_numpy()[at]}
                )

    return split


def _compare_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Estimate the similarity of all texts that share a small node; each text that is
    near or above the threshold to another one is handed the first text it connects to."""
    for rows in whole_groups(batches, "node"):
        node = rows["node"].to_numpy()
        # Halves of the coordinates say as much: they agree by chance once in 65,536 times.
        signs = np.frombuffer(b"".join(rows["half"]), np.uint16).reshape(-1, COORDINATES)
        a, b, sure = [], [], np.zeros(len(rows), bool)
        for step in range(1, NODE_TEXTS):
            at = np.flatnonzero(node[step:] == node[:-step])
            if not len(at):
                break
            same = (signs[at] == signs[at + step]).mean(1)
            above = at[same >= SIMILARITY]
            sure[above] = sure[above + step] = True
            at = at[same >= SIMILARITY - SLACK]
            a.append(at)
            b.append(at + step)
        if not a or not sum(map(len, a)):
            continue
        a, b = np.concatenate(a), np.concatenate(b)
        root = local_roots(len(rows), a, b)
        linked = np.unique(np.concatenate([a, b]))
        keys = rows["key"].to_numpy()
        yield pd.DataFrame({
            "run": rows["run"].to_numpy()[linked], "a": keys[linked], "b": keys[root[linked]],
            "sure": sure[linked],
        })


def _candidates(space: Workspace, sketches: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect the texts some run finds similar by signature."""
    links, start = [], 0
    half = F.substring("sign", 1, 2 * COORDINATES).alias("half")
    while True:
        runs = range(start, start + RUNS)
        start += RUNS
        nodes = space.save(
            sketches.mapInPandas(_split(runs), "run int, node long, key binary"), "nodes"
        )
        for level in range(MOST_LEVELS):
            sizes = space.save(nodes.groupBy("node").count().where("count > 1"), "sizes")
            sized = nodes.join(broadcast_if_small(sizes), "node")
            small = sized.where(F.col("count") <= NODE_TEXTS).join(sketches, "key")
            links.append(space.save(
                dealt_by(small.select("run", "node", "key", half), "node").mapInPandas(
                    _compare_nodes, "run int, a binary, b binary, sure boolean"
                ),
                "links",
            ))
            large = sized.where(F.col("count") > NODE_TEXTS).select("run", "node", "key")
            if sizes.where(F.col("count") > NODE_TEXTS).isEmpty():
                space.drop(nodes, sizes)
                break
            if level == MOST_LEVELS - 1:
                # Texts that still share a node agree almost everywhere: one group.
                first = space.save(large.groupBy("node").agg(F.min("key").alias("b")), "first")
                links.append(space.save(large.join(first, "node").select(
                    "run", F.col("key").alias("a"), "b", F.lit(True).alias("sure")
                ), "links"))
                space.drop(nodes, sizes, first)
                break
            parents, nodes = nodes, space.save(
                large.join(sketches, "key").select("run", "node", "key", "sign").mapInPandas(
                    _split(None), "run int, node long, key binary"
                ),
                "nodes",
            )
            space.drop(parents, sizes)
        found = reduce(DataFrame.union, links)
        # The runs' two halves are independent samples of the texts with a similar one.
        one, two, both = (
            found.where("sure").groupBy("a")
            .agg(F.bool_or(F.col("run") % 2 == 0).alias("one"), F.bool_or(F.col("run") % 2 == 1).alias("two"))
            .agg(F.count_if("one"), F.count_if("two"), F.count_if(F.col("one") & F.col("two")))
            .first()
        )
        missed = (1 - both / max(one, 1)) * (1 - both / max(two, 1))
        if missed <= 1 - RECALL or start >= MOST_ROUNDS * RUNS:
            candidates = space.save(found.select("a", "b").distinct(), "candidates")
            space.drop(*links)
            return candidates


def _compare_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Exact Jaccard similarities of the texts in each cell: those of one group, or of two
    blocks of a large group. Gives each text the number of rows it links to in the cell and
    the first text that links connect it to."""
    for rows in whole_groups(batches, "cell", 500):
        for _, cell in rows.groupby("cell", sort=False):
            found = _compare_cell(cell)
            if found is not None:
                yield found


def _compare_cell(cell: pd.DataFrame) -> pd.DataFrame | None:
    shingles, of, key = shingle_hashes(cell["text"].tolist(), SHINGLE)
    # Rows that repeat an id and its text bring the text more than once.
    right = [k.tobytes() == want for k, want in zip(key, cell["key"])]
    chosen = np.flatnonzero(right & ~cell["key"].duplicated().to_numpy() if all(right) else
                            np.array(right) & ~cell["key"].where(right).duplicated().to_numpy())
    if len(chosen) < 2:
        return None
    bounds = np.searchsorted(of, np.arange(len(cell) + 1))
    sets = [np.unique(shingles[bounds[i]:bounds[i + 1]]) for i in chosen]
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    block = cell["block"].to_numpy()[chosen]
    copies = cell["copies"].to_numpy()[chosen]
    across = block.min() != block.max()
    mark = np.zeros(len(values), np.int32)
    count, a, b = np.zeros(len(chosen), np.int64), [], []
    for i in range(len(chosen)):
        own = codes[starts[i]:starts[i] + sizes[i]]
        mark[own] = 1
        shared = np.add.reduceat(mark[codes], starts)
        mark[own] = 0
        linked = shared >= SIMILARITY * (sizes[i] + sizes - shared) - 1e-9
        linked[i] = False
        if across:
            linked &= block != block[i]
        count[i] = copies[linked].sum()
        other = np.flatnonzero(linked)
        a.append(np.full(len(other), i))
        b.append(other)
    root = local_roots(len(chosen), np.concatenate(a), np.concatenate(b))
    keep = count > 0
    keys = cell["key"].to_numpy()[chosen]
    return pd.DataFrame({"a": keys[keep], "b": keys[root[keep]], "n": count[keep]})


def shingle_classes(space: Workspace, docs: DataFrame) -> DataFrame:
    """Near-duplicate classes of ``docs(doc_id, text)``: one row for each document, with
    ``content`` (hash of its text) and ``rows`` (rows that it has) beside the columns that the module's text describes."""
    schema = docs.select("doc_id").schema.add("content", "long").add("chars", "integer").add("key", "binary").add("sign", "binary")
    rows = space.save(
        docs.select("doc_id", F.xxhash64("text").alias("content"), F.coalesce(F.length("text"), F.lit(0)).alias("chars"), "text")
        .mapInPandas(_sketches, schema),
        "rows",
    )
    texts = space.save(
        rows.where("key is not null").groupBy("key").agg(
            F.first("sign").alias("sign"),
            # Documents with an id come before those without one.
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content")).alias("first"),
            F.max("chars").alias("chars"),
            F.count_distinct(F.struct("doc_id", "content")).alias("copies"),
        ),
        "texts",
    )
    # Signatures make up most of what is stored; tables go once nothing reads them any more.
    signed, signed_rows = texts, rows
    rows = space.save(rows.select("doc_id", "content", "key"), "documents")
    texts = space.save(texts.drop("sign"), "named")
    space.drop(signed_rows)
    candidates = _candidates(space, signed.select("key", "sign"))
    space.drop(signed)
    groups = components(space, candidates).select(F.col("node").alias("key"), F.col("root").alias("grp"))
    grouped = space.save(groups.join(texts, "key"), "grouped")
    space.drop(candidates)
    blocks = grouped.groupBy("grp").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("chars") / BLOCK_CHARS)).cast("int").alias("blocks")
    )
    members = space.save(
        grouped.join(broadcast_if_small(space.save(blocks, "blocks")), "grp").withColumn(
            "block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
        ),
        "members",
    )
    # Every pair of blocks of a group meets in one cell. Few texts have candidates: while these
    # fit a broadcast, the others aren't shuffled.
    cells = (
        docs.select("doc_id", "text")
        .join(
            broadcast_if_small(members),
            docs["doc_id"].eqNullSafe(members["first.doc_id"])
            & (F.xxhash64(docs["text"]) == members["first.content"]),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("grp", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
            "block", "key", "copies", "text",
        )
    )
    links = space.save(
        dealt_by(cells, "cell").mapInPandas(_compare_cells, "a binary, b binary, n long"), "links"
    )
    space.drop(grouped, members)
    near = space.save(links.groupBy("a").agg(F.sum("n").alias("n")), "near")
    classes = (
        texts.select("key", "first", "copies")
        .join(near.withColumnRenamed("a", "key"), "key", "left")
        .join(components(space, links).withColumnRenamed("node", "key"), "key", "left")
        .select(
            "key", "first", F.coalesce("root", "key").alias("root"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    classes = space.save(classes, "classes")
    first = space.save(
        classes.groupBy("root").agg(F.min(F.struct("first", "key")).alias("least"))
        .select("root", "least.first.doc_id", "least.first.content", F.col("least.key").alias("first_key"))
        .toDF("root", "class_id", "first_content", "first_key"),
        "first",
    )
    result = space.save(
        classes.join(first, "root").select("key", "n_links", "class_id", "first_content", "first_key"), "result"
    )
    space.drop(texts, links, near, classes, first)
    is_first = (
        (F.col("row.key") == F.col("first_key"))
        & (F.col("row.content") == F.col("first_content"))
        & F.col("row.doc_id").eqNullSafe(F.col("class_id"))
    )
    lone = F.col("class.key").isNull()
    return (
        rows.groupBy("doc_id", "content", "key").agg(F.count("*").alias("rows")).alias("row")
        .join(result.alias("class"), "key", "left")
        .select(
            "row.doc_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.when(lone, F.col("row.doc_id")).otherwise(F.col("class_id")).alias("class_id"),
            (lone | is_first).alias("kept"),
            "content",
            "rows",
        )
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return shingle_classes(Workspace(spark, "shingle-join"), docs).drop("content", "rows")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class, with its columns, in a single row."""
    space = Workspace(spark, "shingle-join")
    classes = shingle_classes(space, docs).where("not kept or rows > 1")
    classes = space.save(classes.select("doc_id", "content", "kept"), "dropped")
    firsts = without(docs, classes)
    repeated = classes.where("kept").drop("kept")
    if repeated.isEmpty():
        return firsts
    again = docs.join(
        broadcast_if_small(repeated),
        docs["doc_id"].eqNullSafe(repeated["doc_id"]) & (F.xxhash64(docs["text"]) == repeated["content"]),
        "left_semi",
    )
    return firsts.union(again.dropDuplicates(["doc_id", "text"]))
