"""Token ids of a corpus in word-aligned binary files, and the way back.

A token file set is a folder of Parquet files, so any storage that Spark reaches can hold
it and lost tasks are repeated safely. Documents lie in ascending order of ``doc_id``
(nulls first, equal ids by text hash). Each row is a block of whole documents:

* ``part``, ``block``: where it stands; parts and blocks count upwards,
* ``before``: ids in earlier blocks of the part,
* ``doc_ids``, ``lengths``: its documents and how many ids each has,
* ``offsets``: for every ``STRETCH`` ids, the word where they start, so a reader can
  decode a stretch without what comes before it,
* ``words``: the ids as 64-bit little-endian Simple-8b words.

Null and empty texts hold the end id alone.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.llm.tables import Workspace
from grantflow.llm.token_ids import encoder
from grantflow.llm.word_aligned import pack_words, unpack_words

END_ID = 2
BLOCK_IDS = 1 << 16
STRETCH = 1 << 12
PART_ROWS = 20_000


def _blocks(path: str, end_id: int):
    def block(number: int, before: int, docs: list, ids: list[bytes]) -> pd.DataFrame:
        flat = np.frombuffer(b"".join(ids), "<u4")
        stretches = [pack_words(flat[i:i + STRETCH]) for i in range(0, len(flat), STRETCH)]
        return pd.DataFrame({
            "part": [TaskContext.get().partitionId()],
            "block": [number],
            "before": [before],
            "doc_ids": [docs],
            "lengths": [[len(i) // 4 for i in ids]],
            "offsets": [np.cumsum([0] + [len(s) for s in stretches[:-1]]).tolist()],
            "words": [np.concatenate(stretches).astype("<u8").tobytes()],
        })

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, end = encoder(path), np.array([end_id], "<u4").tobytes()
        number, before, size, docs, ids = 0, 0, 0, [], []
        for batch in batches:
            known = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None)
            for doc_id, found in zip(known, tokens.encode_all(batch["text"])):
                docs.append(None if doc_id is None else int(doc_id))
                ids.append(found + end)
                size += len(ids[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block(number, before, docs, ids)
                    number, before, size, docs, ids = number + 1, before + size, 0, [], []
        if docs:
            yield block(number, before, docs, ids)

    return write


def write_token_files(space: Workspace, docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into a new token file set and return its blocks."""
    parts = max(1, math.ceil(docs.count() / PART_ROWS), docs.sparkSession.sparkContext.defaultParallelism)
    ordered = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange(parts, "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    schema = (
        "part int, block int, before long, doc_ids array<long>, lengths array<long>, "
        "offsets array<long>, words binary"
    )
    return space.save(
        ordered.select("doc_id", "text").mapInPandas(_blocks(tokenizer, end_id), schema),
        "tokens", compression="uncompressed",
    )


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            words = np.frombuffer(row.words, "<u8")
            total = int(np.sum(row.lengths))
            ends = np.append(row.offsets[1:], len(words)).astype(np.int64)
            flat = np.concatenate([
                unpack_words(words[a:b], min(STRETCH, total - k * STRETCH))
                for k, (a, b) in enumerate(zip(row.offsets, ends))
            ]).astype("<u4")
            bounds = np.cumsum(np.append(0, row.lengths)).astype(np.int64)
            yield pd.DataFrame({
                "part": row.part,
                "doc_id": pd.array(row.doc_ids, "Int64"),
                "start": row.before + bounds[:-1],
                "ids": [flat[a:b].tobytes() for a, b in zip(bounds, bounds[1:])],
            })


def read_token_files(blocks: DataFrame) -> DataFrame:
    """The documents of a token file set: ``doc_id``, ``start`` (ids of all documents
    before it) and ``ids`` as little-endian unsigned 32-bit integers."""
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    # One number for each part: a short list, however long the documents.
    firsts, total = [], 0
    for row in sizes.orderBy("part").collect():
        firsts.append((row["part"], total))
        total += row["n"]
    first = blocks.sparkSession.createDataFrame(firsts, "part int, first long")
    docs = blocks.mapInPandas(_documents, "part int, doc_id long, start long, ids binary")
    return docs.join(F.broadcast(first), "part").select(
        "doc_id", (F.col("first") + F.col("start")).alias("start"), "ids"
    )


def token_file_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids, read them back and give each document's place, number
    of ids and checksum."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    blocks = write_token_files(Workspace(spark, "token-files"), docs, tokenizer)
    return read_token_files(blocks).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
