"""Packing documents into training sequences by lexical retrieval.

Documents are encoded, dealt to shards by a sketch of their rarer tokens, so that related
ones meet, and indexed there with BM25 weights. Each sequence starts with a seed document
and takes the best-matching unused neighbours until its window is full; the document that
doesn't fit is cut and its rest stays in the pool. The remainder of a shard is cut at
powers of two, which need no padding.

Result: one row for each piece of a document: ``doc_id``, ``start`` (the document's ids
before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
``sequence_id`` and ``offset`` in that sequence. Null and empty texts consist of the end
id alone. Rows that repeat an id are packed as documents of their own.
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
from grantflow.llm.word_hashes import mixed

WINDOW = 2048
END_ID = 1
SHARD_TOKENS = 2_000_000
# Merge rules are ordered by frequency: later ids are rarer and say more about a topic.
RARE_FROM = 5_000
QUERY_TERMS = 24
# How many of the best neighbours may be passed over for one that fits whole.
LOOK = 8
ENCODED_ROWS = 1_000  # documents whose ids a task holds at once while it encodes
K1, B = 1.2, 0.75


def _encode(path: str, end_id: int):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = encoder(path)
        kind = "<u2" if tokens.ids <= 1 << 16 else "<u4"
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), ENCODED_ROWS):
                rows, ids, sketch = batch.iloc[at:at + ENCODED_ROWS], [], []
                for whole in tokens.encode_all(rows["text"]):
                    found = np.frombuffer(whole + end, "<u4")
                    sketch.append(mixed(np.unique(found[found >= RARE_FROM]).astype(np.uint64)).min(initial=2**64 - 1))
                    ids.append(found.astype(kind).tobytes())
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].to_numpy(),
                    "ids": ids,
                    "n": [len(i) // np.dtype(kind).itemsize for i in ids],
                    "sketch": np.array(sketch, np.uint64).view(np.int64),
                })

    return encode


class _Index:
    """BM25 weights of one shard's documents over their rarer tokens."""

    def __init__(self, docs: list[np.ndarray]):
        sizes = np.array([len(d) for d in docs])
        flat = np.concatenate(docs).astype(np.int64)
        of = np.repeat(np.arange(len(docs)), sizes)
        rare = flat >= RARE_FROM
        pairs, tf = np.unique(flat[rare] * len(docs) + of[rare], return_counts=True)
        term, self._doc = np.divmod(pairs, len(docs))
        firsts = np.flatnonzero(np.diff(term, prepend=-1))
        df = np.diff(firsts, append=len(term))
        idf = np.log(1 + (len(docs) - df + 0.5) / (df + 0.5))
        place = np.repeat(np.arange(len(firsts)), df)
        norm = K1 * (1 - B + B * sizes / sizes.mean())
        self._weight = idf[place] * tf * (K1 + 1) / (tf + norm[self._doc])
        self._firsts = np.append(firsts, len(term))
        # Each document's terms, heaviest first.
        order = np.lexsort((-self._weight, self._doc))
        self._terms = place[order]
        self._bounds = np.searchsorted(self._doc[order], np.arange(len(docs) + 1))
        self._n = len(docs)

    def neighbours(self, seed: int, free: np.ndarray) -> np.ndarray:
        """Documents that share terms with the seed and are still free, best first."""
        terms = self._terms[self._bounds[seed]:self._bounds[seed + 1]][:QUERY_TERMS]
        if not len(terms):
            return terms
        at = np.concatenate([np.arange(self._firsts[t], self._firsts[t + 1]) for t in terms])
        score = np.bincount(self._doc[at], self._weight[at], self._n) * free
        best = np.argsort(-score, kind="stable")[: 4 * LOOK]
        return best[score[best] > 0]


def _fill(docs: list[np.ndarray]) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` of one shard."""
    sizes = np.array([len(d) for d in docs])
    done = sizes // WINDOW * WINDOW
    sequence = 0
    for doc in np.flatnonzero(done):
        for start in range(0, done[doc], WINDOW):
            yield doc, start, WINDOW, sequence, 0
            sequence += 1
    free = done < sizes
    left = int((sizes - done).sum())
    index = _Index(docs)
    order = np.argsort(done - sizes, kind="stable")  # longest remainders first
    at = 0
    while left:
        # At the end of the shard a power of two takes the place of a full window.
        room = WINDOW if left >= WINDOW else 1 << left.bit_length() - 1
        left -= room
        offset, near, seed = 0, [], None
        while offset < room:
            if seed is None or not len(near):
                while not free[order[at]]:
                    at += 1
                doc = order[at]
            else:
                rest = sizes[near[:LOOK]] - done[near[:LOOK]]
                fits = np.flatnonzero(rest <= room - offset)
                doc = near[fits[0] if len(fits) else 0]
            take = min(sizes[doc] - done[doc], room - offset)
            yield doc, done[doc], take, sequence, offset
            done[doc] += take
            offset += take
            free[doc] = done[doc] < sizes[doc]
            if offset < room:
                if seed is None or not len(near):
                    seed, near = doc, index.neighbours(doc, free)
                else:
                    near = near[free[near]]
        sequence += 1


def _pack(wide: bool):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [batch for batch in batches if len(batch)]
        if not found:
            return
        rows = pd.concat(found, ignore_index=True)
        docs = [np.frombuffer(i, "<u4" if wide else "<u2") for i in rows["ids"]]
        first = TaskContext.get().partitionId() << 32
        doc, start, length, sequence, offset = map(np.array, zip(*_fill(docs)))
        for at in range(0, len(doc), 2_000):
            part = slice(at, at + 2_000)
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].iloc[doc[part]].to_numpy(),
                "start": start[part],
                "length": length[part],
                "ids": [
                    docs[d][s:s + n].astype("<u4").tobytes()
                    for d, s, n in zip(doc[part], start[part], length[part])
                ],
                "doc_tokens": rows["n"].to_numpy()[doc[part]],
                "sequence_id": first + sequence[part],
                "offset": offset[part],
            })

    return pack


def pack(space: Workspace, docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Pack ``docs(doc_id, text)``; see the module's text."""
    key = docs.select("doc_id").schema
    encoded = space.save(
        docs.select("doc_id", "text").mapInPandas(
            _encode(tokenizer, end_id), key.add("ids", "binary").add("n", "long").add("sketch", "long")
        ),
        "encoded",
    )
    total = encoded.agg(F.sum("n")).first()[0] or 0
    shards = max(1, math.ceil(total / SHARD_TOKENS))
    schema = docs.select("doc_id").schema.add("start", "long").add("length", "long").add("ids", "binary")
    schema = schema.add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long")
    # The second key splits documents that share a sketch among shards.
    return encoded.repartitionByRange(shards, "sketch", F.xxhash64("doc_id", "n")).mapInPandas(
        _pack(encoder(tokenizer).ids > 1 << 16), schema
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(Workspace(spark, "packing"), docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of the given documents, as pieces with their ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(Workspace(spark, "packing"), docs, tokenizer)
