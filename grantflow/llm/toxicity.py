"""Toxicity scores from gradient-boosted trees over dense text features.

Features of a whole text: densities and counts of common insults (plain and after undoing
digit and symbol substitutions) and of words and word stems that mark toxic labels,
second-person words near insults, share of capitals, punctuation rate and obfuscation
rate. The lexicon of marking words, the trees and the isotonic calibration are each
fitted on labelled rows that the others haven't seen.

Null and empty texts have no words and get the score of an all-zero feature row. Rows
keep their columns and their number, whatever repeats. Without labels of both classes
the score is the share of toxic labels (0 without any label).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from grantflow.llm.tables import Workspace
from grantflow.llm.word_hashes import word_hashes

# Common insults in English, German, French and Spanish.
INSULTS = (
    "idiot idiots idiotic moron morons moronic stupid dumb dumbass imbecile loser losers scum "
    "trash garbage worthless pathetic disgusting clown clowns fool jerk creep ugly filthy vermin "
    "coward liar bastard bitch asshole shit shitty fuck fucking crap retard dimwit halfwit pig "
    "dumm dummkopf blöd arschloch trottel abschaum scheisse "
    "imbécile crétin connard salaud ordure merde débile "
    "estúpido idiota imbécil basura mierda cabrón gilipollas escoria"
).split()
# Words that address the reader, in the same languages.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein ihr euch tu toi te ton vous tú ti usted vosotros".split()
# Characters that stand in for letters in disguised words.
SUBSTITUTES = str.maketrans("013457@$!", "oieastasi")

# Lengths, in bytes, of the stems that the learned lexicon holds beside whole words.
STEM_BYTES = (4, 6)
# Words between an insult and a second-person word that still count as near.
NEAR = 5
# The trees are fitted on at most about this many labelled rows, chosen by a hash.
TRAINING_ROWS = 20_000
_CHUNK = 2_000_000


def _hashes(words: list[str]) -> np.ndarray:
    return word_hashes([" ".join(words)])[0]


def _stems(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and of its stems, and the indices of their texts."""
    words, of, *heads = word_hashes(texts, *STEM_BYTES)
    return np.concatenate([words, *heads]), np.tile(of, 1 + len(heads))


def _features(texts: list[str], marks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One row of features for each text; ``marks`` are sorted hashes of marking words and
    stems, ``weights`` their log odds."""
    n = len(texts)
    insults, second = _hashes(list(INSULTS)), _hashes(SECOND_PERSON)
    stems, of = _stems(texts)
    total = np.bincount(of, minlength=n) // (1 + len(STEM_BYTES))
    words_n = np.maximum(total, 1)
    marked = np.zeros(n)
    if len(marks):
        at = np.minimum(np.searchsorted(marks, stems), len(marks) - 1)
        found = marks[at] == stems
        marked = np.bincount(of[found], weights[at[found]], minlength=n)
    words, of = stems[: total.sum()], of[: total.sum()]
    hit = np.isin(words, insults)
    hits = np.bincount(of[hit], minlength=n)
    near = np.zeros(n)
    address = np.flatnonzero(np.isin(words, second))
    if hit.any() and len(address):
        at = np.flatnonzero(hit)
        place = np.searchsorted(address, at)
        close = np.zeros(len(at), bool)
        for beside in (np.minimum(place, len(address) - 1), np.maximum(place - 1, 0)):
            other = address[beside]
            close |= (abs(other - at) <= NEAR) & (of[other] == of[at])
        near = np.bincount(of[at[close]], minlength=n)
    raw = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    starts = np.cumsum([0] + [len(r) + 1 for r in raw[:-1]])
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    upper = (data >= 65) & (data <= 90)
    mark = (data > 32) & (data < 127) & ~letter
    inner = np.zeros(len(data), bool)  # a digit or mark between two letters
    inner[1:-1] = mark[1:-1] & letter[:-2] & letter[2:]
    letters, uppers, marks_n, inners = (
        np.add.reduceat(x.astype(np.int32), starts) for x in (letter, upper, mark, inner)
    )
    undone = np.zeros(n)
    if len(odd := np.flatnonzero(inners)):
        plain, of_plain = word_hashes([texts[i].translate(SUBSTITUTES) for i in odd])
        counts = np.bincount(of_plain[np.isin(plain, insults)], minlength=len(odd))
        undone[odd] = np.maximum(counts - hits[odd], 0)
    letters = np.maximum(letters, 1)
    return np.column_stack([
        hits / words_n, np.log1p(hits), undone / words_n, np.log1p(undone),
        marked / words_n, np.log1p(marked), near / words_n,
        uppers / letters, marks_n / letters, inners / words_n,
    ])


def chunks(texts: list[str], most: int = _CHUNK) -> Iterator[list[str]]:
    """Consecutive texts in groups of about ``most`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


def _feature_column(marks: np.ndarray, weights: np.ndarray) -> Column:
    @F.pandas_udf(ArrayType(DoubleType()))
    def features(texts: pd.Series) -> pd.Series:
        groups = chunks(texts.fillna("").tolist())
        rows = [row for group in groups for row in _features(group, marks, weights)]
        return pd.Series(rows, index=texts.index, dtype=object)

    return array_to_vector(features("text"))


def _counted(rows: DataFrame, among: np.ndarray | None = None) -> DataFrame:
    """In how many of the texts each word or stem hash occurs; only those given, if any."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in chunks(batch["text"].fillna("").tolist()):
                stems, of = _stems(group)
                if among is not None:
                    keep = np.isin(stems, among)
                    stems, of = stems[keep], of[keep]
                pairs = np.unique(np.stack([stems, of.astype(np.uint64)]), axis=1)
                mark, n = np.unique(pairs[0], return_counts=True)
                yield pd.DataFrame({"mark": mark.view(np.int64), "n": n})

    counts = rows.select("text").mapInPandas(found, "mark long, n long")
    return counts.groupBy("mark").agg(F.sum("n").alias("n"))


def _lexicon(rows: DataFrame, toxic: int, clean: int) -> tuple[np.ndarray, np.ndarray]:
    """Words and stems that occur in at least three toxic texts of the sample, and ten
    times as often there as in clean ones, with their log odds."""
    often = _counted(rows.where("label = 1")).where("n >= 3").toPandas()
    among = often["mark"].to_numpy(np.int64).view(np.uint64)
    also = _counted(rows.where("label = 0"), among).toPandas()
    both = often.merge(also, on="mark", how="left", suffixes=("", "_clean")).fillna(0)
    odds = (both["n"] / toxic) / ((both["n_clean"] + 0.5) / clean)
    both = both.assign(weight=np.log(odds), mark=both["mark"].astype("int64"))[odds >= 10]
    marks = both["mark"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(marks)
    return marks[order], both["weight"].to_numpy()[order]


def fit(
    space: Workspace, docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
) -> Callable[[DataFrame], DataFrame]:
    """Learn from ``labels(doc_id, toxic)`` and the texts of ``docs(doc_id, text)``; the
    result adds a ``toxicity`` column (0 to 1) to any DataFrame with a ``text`` column."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").cast("double").alias("label")
    )
    known = space.save(known, "labels")
    share = min(1.0, training_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = space.save(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
            "label", "text", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)).alias("part")
        ),
        "training",
    )
    counts = {
        (r["part"], r["label"]): r["count"] for r in rows.groupBy("part", "label").count().collect()
    }
    if len(counts) < 8:
        prior = sum(n for (_, y), n in counts.items() if y == 1) / max(sum(counts.values()), 1)
        return lambda df: df.withColumn("toxicity", F.lit(float(prior)))
    marks, weights = _lexicon(
        rows.where("part < 2"), *(counts[0, y] + counts[1, y] for y in (1.0, 0.0))
    )
    seen = space.save(
        rows.where("part >= 2").select("label", "part", _feature_column(marks, weights).alias("f")),
        "features",
    )
    trees = GBTClassifier(
        featuresCol="f", labelCol="label", maxIter=20, maxDepth=3, stepSize=0.3, seed=1
    ).fit(seen.where("part = 2").coalesce(2))

    def raw(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("chance", vector_to_array("probability")[1])

    steps = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="fitted").fit(
        raw(seen.where("part = 3")).select("chance", "label").coalesce(2)
    )

    def score(df: DataFrame) -> DataFrame:
        inner = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
                          _feature_column(marks, weights).alias("f"))
        # A thousandth of the trees' own estimate keeps the order within a calibrated step.
        blend = F.col("fitted") * 0.999 + F.col("chance") * 0.001
        return steps.transform(raw(inner)).select(
            "row.*", F.least(F.lit(1.0), F.greatest(F.lit(0.0), blend)).alias("toxicity")
        )

    return score


def toxicity_scores(spark, sf_dir: str) -> DataFrame:
    """Score every document; labels of a fifth of the ids are never learned from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(fold != 0)
    score = fit(Workspace(spark, "toxicity"), docs, labels)
    return score(docs.select("doc_id", "text")).select(
        "doc_id",
        F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def drop_toxic(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose score is below one half, with their columns."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    score = fit(Workspace(spark, "toxicity"), docs, labels)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")
    return score(rows).where("toxicity < 0.5").select("doc.*")
