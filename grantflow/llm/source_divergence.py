"""How much the sources of a corpus differ in their words, language by language.

Terms are runs of letters (see ``term_runs``); a language keeps those that at least
``MIN_DOCUMENTS`` of its documents hold. Each source of a language gives a kept term the
share ``1 + floor(10^9 * (count + 5) / (all + 5 * terms))``, in whole numbers throughout. The
audit reports

* ``pair``: for each source every other one of its language, with the sum of differences
  between their shares (``value``), the most different first;
* ``term``: the ``TOP_TERMS`` terms by which a source exceeds its language as a whole.

Null texts, languages and sources count as empty strings. A source without kept terms still
has its pairs; in a language without kept terms their values are 0. Repeated rows count as
documents of their own. Ties are in order of the item's UTF-8 bytes.

Tasks count terms in numpy, so only counts are shuffled, never texts: a source that holds
most of the corpus is counted in as many tasks as its files give.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantflow.llm.tables import Workspace, broadcast_if_small
from grantflow.llm.term_runs import count_terms

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SLICE_BYTES = 1 << 24  # text that a task sorts at once, a longer document by itself
BLOCK_COUNTS = 200_000  # counts whose shares are compared in one task

_COUNTS = "lang string, source string, term string, n long, docs long"


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = column.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of each (lang, source) in the texts of a task, by slices."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column("text").cast(pa.large_binary())
        _, ends, letters = text.buffers()
        ends = np.frombuffer(ends, np.int64)[text.offset:text.offset + len(text) + 1]
        data = np.frombuffer(letters, np.uint8) if letters else np.zeros(0, np.uint8)
        (lang, langs), (source, sources) = _codes(batch.column("lang")), _codes(batch.column("source"))
        pairs, group = np.unique(lang * len(sources) + source, return_inverse=True)
        at = 0
        while at < len(text):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, "right")) - 1)
            joined, bounds, of, counts, docs = count_terms(data[ends[at]:ends[to]], ends[at:to + 1] - ends[at], group[at:to])
            terms = pa.Array.from_buffers(
                pa.large_string(), len(of), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(joined)]
            )
            yield pa.record_batch({
                "lang": langs.take(pa.array(pairs[of] // len(sources))),
                "source": sources.take(pa.array(pairs[of] % len(sources))),
                "term": terms.cast(pa.string()), "n": pa.array(counts, pa.int64()), "docs": pa.array(docs, pa.int64()),
            })
            at = to


def term_counts(docs: DataFrame) -> DataFrame:
    """The kept terms of each language, one row each: lang, term, and ``counts`` with the
    term's occurrences ``n`` in every source that has it."""
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return (
        texts.mapInArrow(_count, _COUNTS)
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("docs") >= MIN_DOCUMENTS)
        .select("lang", "term", "counts")
    )


def _share(count: str, total: str) -> Column:
    """A term's share among ``total`` occurrences of the language's ``terms`` kept terms."""
    return F.expr(f"1 + cast((1000000000 * cast({count} + 5 as decimal(20, 0))) div ({total} + 5 * terms) as long)")


def _differences(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Sums of differences between all sources' shares over the terms of one block."""
    lang, names = sources["lang"][0].as_py(), sources["source"].to_pylist()
    place = {name: i for i, name in enumerate(names)}
    row = pd.factorize(terms["term"].to_pandas())[0]
    column = np.array([place[name] for name in terms["source"].to_pylist()], np.int64)
    order = np.argsort(row, kind="stable")
    row, column, share = row[order], column[order], terms["share"].to_numpy()[order]
    sums = np.zeros((len(names), len(names)), np.int64)
    rows = max(1, 2_000_000 // len(names))
    for first in range(0, int(row.max(initial=-1)) + 1, rows):
        a, b = np.searchsorted(row, [first, first + rows])
        shares = np.tile(sources["absent"].to_numpy(), (int(row[b - 1]) - first + 1, 1))
        shares[row[a:b] - first, column[a:b]] = share[a:b]
        for i in range(len(names)):
            sums[i] += np.abs(shares - shares[:, i:i + 1]).sum(0)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({
        "lang": pa.array([lang] * len(one), pa.string()),
        "source": pa.array(names, pa.string()).take(pa.array(one)),
        "item": pa.array(names, pa.string()).take(pa.array(other)), "value": sums[one, other],
    })


def divergence(space: Workspace, docs: DataFrame) -> DataFrame:
    """The audit of ``docs(lang, source, text)``: lang, source, part, item, value, rank."""
    kept = space.save(term_counts(docs), "terms")
    counts = kept.select("lang", "term", F.inline("counts"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, c: s + c["n"])).alias("lang_total")
    )
    groups = space.save(
        docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
        .join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0),
        "groups",
    )
    small_groups = broadcast_if_small(groups)

    blocks = max(1, math.ceil(counts.count() / BLOCK_COUNTS))
    shares = counts.join(small_groups, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total").alias("share"), F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block")
    )
    absent = groups.where("terms > 0").select(
        "lang", "source", _share("0", "total").alias("absent"), F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block")
    )
    sums = (
        shares.groupBy("lang", "block").cogroup(absent.groupBy("lang", "block"))
        .applyInArrow(_differences, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (
        groups.select("lang", "source").join(others, "lang").where("source <> item")
        .join(sums, ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    above = (
        kept.withColumn("lang_n", F.aggregate("counts", F.lit(0).cast("long"), lambda s, c: s + c["n"]))
        .select("lang", "term", "lang_n", F.inline("counts")).join(small_groups, ["lang", "source"])
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                (_share("n", "total") - _share("lang_n", "lang_total")).alias("value"))
        .where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    )
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(above)


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    return divergence(Workspace(spark, "source-divergence"), spark.read.parquet(f"{sf_dir}/documents.parquet"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), found AS (
    SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS n FROM found GROUP BY ALL HAVING count(DISTINCT id) >= 30
), sizes AS (
    SELECT lang, count(*) AS terms, sum(n) AS total FROM kept GROUP BY lang
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM found SEMI JOIN kept USING (lang, term) GROUP BY ALL
), sources AS (
    SELECT d.lang, d.source, coalesce(sum(c.n), 0) AS total
    FROM (SELECT DISTINCT lang, source FROM docs) d LEFT JOIN counts c USING (lang, source) GROUP BY ALL
), shares AS (
    SELECT s.lang, s.source, k.term, coalesce(c.n, 0) AS n,
           1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 5)) // (s.total + 5 * z.terms) AS p,
           1 + (1000000000::HUGEINT * (k.n + 5)) // (z.total + 5 * z.terms) AS q
    FROM sources s JOIN sizes z USING (lang) JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(v.value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source LEFT JOIN (
        SELECT x.lang, x.source, y.source AS other, sum(abs(x.p - y.p)) AS value
        FROM shares x JOIN shares y USING (lang, term) GROUP BY ALL
    ) v ON v.lang = a.lang AND v.source = a.source AND v.other = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""
