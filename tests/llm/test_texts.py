"""Operators on documents against brute-force versions, on small made-up texts."""

from __future__ import annotations

import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from grantflow.llm import shingle_join
from grantflow.llm.decontamination import contaminated, drop_contaminated
from grantflow.llm.licenses import license_notices
from grantflow.llm.shingle_join import drop_near_duplicates
from grantflow.llm.tables import Workspace, components
from grantflow.llm.toxicity import drop_toxic, fit, toxicity_scores

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def documents(spark, texts: list[str | None]):
    return spark.createDataFrame([(i, t, "en", "made", 0) for i, t in enumerate(texts)], DOCS)


def shingles(text: str | None) -> set:
    found = re.findall(r"\w+", (text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_components_match_a_walk(spark):
    rng = random.Random(3)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(70 + i, 71 + i) for i in range(20)]
    root = {n: n for pair in links for n in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = components(Workspace(spark, "test"), spark.createDataFrame(links, "a long, b long"))
    lone = {n for n in root if all(a == b for a, b in links if n in (a, b))}
    assert {r["node"]: r["root"] for r in got.collect()} == {n: r for n, r in root.items() if n not in lone}


@pytest.mark.parametrize("node_texts, block_texts", [(512, 512), (4, 3)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, node_texts, block_texts):
    monkeypatch.setattr(shingle_join, "NODE_TEXTS", node_texts)
    monkeypatch.setattr(shingle_join, "BLOCK_TEXTS", block_texts)
    rng = random.Random(1)
    texts: list[str | None] = [None, "", "!?", "one two", "One, two!", "one"]
    for size in (12, 200, 60):
        base = words(rng, size)
        texts.append(" ".join(base))
        for _ in range(6):
            base = list(base)
            base[rng.randrange(size)] = "other"
            texts.append(" ".join(base))
    texts += [texts[-1]] * 3 + [" ".join(words(rng, 5_000))]
    sets = [shingles(t) for t in texts]
    links = [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
    got = shingle_join.shingle_classes(Workspace(spark, "test"), documents(spark, texts)).collect()
    assert {r["doc_id"]: r["n_links"] for r in got} == dict(enumerate(links))
    assert sum(r["kept"] for r in got) == len({r["class_id"] for r in got})


def test_classes_keep_one_document_when_ids_are_missing(spark, data_root):
    base = words(random.Random(2), 60)
    near, other = " ".join(base[:-1] + ["other"]), " ".join(words(random.Random(4), 60))
    # Made up: a near copy without an id, and a class of nothing else.
    rows = [(7, " ".join(base)), (None, near), (None, other), (None, other.upper()), (None, other + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = shingle_join.shingle_classes(Workspace(spark, "test"), docs).collect()
    assert sorted((r["class_id"] or 0, r["n_links"]) for r in got) == [(0, 2)] * 3 + [(7, 1)] * 2
    assert [r["class_id"] for r in got if r["kept"]].count(7) == 1 and sum(r["kept"] for r in got) == 2
    kept = shingle_join.drop_near_duplicates(spark, docs, data_root).collect()
    assert len(kept) == 2 and 7 in {r["doc_id"] for r in kept}


def test_repeated_rows_and_empty_tables(spark, data_root):
    docs = documents(spark, ["a b c d e f", None]).withColumn("key", F.lit("x")).withColumn("content", F.lit(1))
    twice = docs.union(docs)
    kept = shingle_join.drop_near_duplicates(spark, twice, data_root)
    assert kept.columns == docs.columns and kept.where("text is not null").count() == 1
    assert shingle_join.drop_near_duplicates(spark, docs.limit(0), data_root).count() == 0


def test_templates_find_leaks_with_other_slots(spark):
    item = "a train leaves Paris at 10 and reaches the town where Anna lives after 35 km so Anna waits there"
    changed = item.replace("Anna", "Maria").replace("10", "12").replace("35", "48")
    mixed = item.replace("so Anna", "so Peter")
    texts = [item, "Before. " + changed.upper().lower() + " after", "well " + changed, mixed, None, "", "a train leaves"]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    got = {
        r["doc_id"]: r["coverage"]
        for r in contaminated(Workspace(spark, "test"), documents(spark, texts), benchmark).collect()
    }
    assert got[0] == 1.0 and got[2] == 1.0
    assert got.get(3, 0) < 1.0 and not {4, 5, 6} & set(got)


def test_copies_of_short_and_dense_items_are_found_anywhere(spark):
    # Made up: benchmark questions and documents that repeat them.
    items = ["Name the largest moon of the planet Saturn", "Sort 7 3 9 1 8 2 6 4 5 0", "Boil seven eggs"]
    texts = ["x " * n + item + " y" * 9 for item in items for n in range(4)] + ["boil eight eggs", "largest moon"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = contaminated(Workspace(spark, "test"), documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]): r["coverage"] for r in got} == {(i, i // 4): 1.0 for i in range(12)}


def test_short_items_leave_other_texts_alone(spark):
    # Made up: benchmark answers and questions, and texts that merely sound like them.
    texts = ["We flew to Paris in May", "They asked me who is Bob", "And who is Ann? I said", "Who is Ann?"]
    benchmark = spark.createDataFrame([(0, "Paris"), (1, "Who is Ann?")], "item_id long, text string")
    got = contaminated(Workspace(spark, "test"), documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(2, 1), (3, 1)}


CLASHING = ("id", "hash", "content", "toxicity", "label", "f", "rows", "doc", "row", "plain")


@pytest.mark.parametrize("stage", [drop_toxic, drop_near_duplicates, drop_contaminated])
def test_stages_keep_columns_with_any_name(spark, data_root, stage):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    docs = docs.union(docs.limit(5))
    expected = stage(spark, docs, base)
    got = stage(spark, docs.withColumns({name: F.lit(1) for name in CLASHING}), base)
    assert got.columns == docs.columns + list(CLASHING)
    assert sorted(map(str, got.select(docs.columns).collect())) == sorted(map(str, expected.collect()))


def test_toxicity_without_telling_words(spark):
    docs = documents(spark, ["the same words"] * 80)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    assert all(0 <= r["toxicity"] <= 1 for r in fit(Workspace(spark, "test"), docs, labels)(docs).collect())


def test_other_names_and_another_case_are_found(spark):
    # Made up: benchmark questions and documents that repeat them.
    apples = "Tom has 5 apples. Tom buys 8 more apples. Tom eats 3 of them. How many are left?"
    names = "Anna met Peter, Maria saw Paul, Clara told Simon, Laura left Jonas, Emma paid Felix"
    texts = [apples.replace("Tom", "Ann"), names.lower(), names.upper()]
    benchmark = spark.createDataFrame([(0, apples), (1, names)], "item_id long, text string")
    got = contaminated(Workspace(spark, "test"), documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]): r["coverage"] for r in got} == {(0, 0): 1.0, (1, 1): 1.0, (2, 1): 1.0}


def test_benchmark_passages_go_and_clean_documents_stay(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    plain = [" ".join(re.findall(r"\w+", r["text"].lower())) for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()]
    clean = {
        r["doc_id"] for r in docs.collect()
        if not any(p in " ".join(re.findall(r"\w+", (r["text"] or "").lower())) for p in plain)
    }
    kept = drop_contaminated(spark, docs, base)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == clean


def test_license_notices(spark):
    filler = " ".join(words(random.Random(5), 40))
    texts = [f"{filler}\nReleased under the MIT License.\n{filler}", f"{filler} licensed under CC BY-NC 4.0", filler, None, ""]
    got = {(r["doc_id"], r["license"]) for r in license_notices(documents(spark, texts)).collect()}
    assert got == {(0, "MIT"), (1, "CC-BY-NC-4.0")}


def test_toxicity_of_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity_scores(spark, base).where("held_out").join(labels, "doc_id").collect()
    right = sum(r["predicted"] == r["toxic"] for r in rows) / len(rows)
    caught = [r["predicted"] for r in rows if r["toxic"] == 1]
    assert right > 0.97 and sum(caught) > 0.8 * len(caught)


def test_toxicity_without_labels(spark):
    docs = documents(spark, [None, "", "you idiot"])
    score = fit(Workspace(spark, "test"), docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r["toxicity"] for r in score(docs).collect()} == {0.0}
