"""Allow or block pages by URL rules, and other hosts by the company they keep.

Rules decide first. Trust then spreads from the hosts of allowed pages along links, and
distrust from the hosts of blocked pages against them, since those who link to bad hosts
are suspect: two personalised PageRanks over the edges between hosts. A host that the
rules leave open is blocked when its distrust outweighs its trust.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in
lower case; the path follows up to ``?``, ``#`` or the end. Null URLs and those without
``://`` have neither, match no rule and are allowed. Rows keep their number, whatever
repeats. DataFrame functions only.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.llm.tables import Workspace, broadcast_if_small

DAMPING = 0.85
ROUNDS = 12
# Distrust must exceed this many times the trust of a host.
BALANCE = 1.0


class Rule(NamedTuple):
    """A rule for a host with all its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule(rules: list[Rule]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, as a struct."""
    fits = [
        F.when(
            ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host)))
            & F.startswith("path", F.lit(r.path)),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _spread(space: Workspace, seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Personalised PageRank ``(host, rank)`` from ``seeds(host, seed)`` over weighted
    ``edges(a, b, share)``."""
    ranks = seeds.select("host", F.col("seed").alias("rank"))
    for _ in range(ROUNDS):
        flow = edges.join(ranks, edges["a"] == ranks["host"]).select(
            F.col("b").alias("host"), (F.col("rank") * F.col("share") * DAMPING).alias("rank")
        )
        start = seeds.select("host", (F.col("seed") * (1 - DAMPING)).alias("rank"))
        before, ranks = ranks, space.save(
            flow.union(start).groupBy("host").agg(F.sum("rank").alias("rank")), "ranks"
        )
        space.drop(before)
    return ranks


def judged_pages(space: Workspace, pages: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of ``pages(page_id, url, html)``, with the
    host's ``trust`` and ``distrust``."""
    judged = pages.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    ).withColumn("by", _rule(rules))
    targets = F.regexp_extract_all("html", F.lit(r"(?i)href\s*=\s*[\"']?(https?://[^\"'\s>]+)"), F.lit(1))
    links = space.save(
        pages.select(url_host(F.col("url")).alias("a"), F.explode(targets).alias("to"))
        .select("a", url_host(F.col("to")).alias("b"))
        .where("a <> b and a <> '' and b <> ''")
        .groupBy("a", "b").agg(F.count("*").alias("n")),
        "links",
    )

    def shares(start: str, end: str) -> DataFrame:
        totals = space.save(links.groupBy(start).agg(F.sum("n").alias("total")), "totals")
        return space.save(
            links.join(totals, start).select(
                F.col(start).alias("a"), F.col(end).alias("b"), (F.col("n") / F.col("total")).alias("share")
            ),
            "edges",
        )

    def seeds(verdict: str) -> DataFrame:
        pages_of = space.save(
            judged.where(F.col("by.verdict") == verdict).groupBy("host").agg(F.count("*").alias("n")), "seeds"
        )
        total = pages_of.agg(F.sum("n")).first()[0] or 1
        return pages_of.select("host", (F.col("n") / total).alias("seed"))

    trust = _spread(space, seeds("allow"), shares("a", "b")).withColumnRenamed("rank", "trust")
    distrust = _spread(space, seeds("block"), shares("b", "a")).withColumnRenamed("rank", "distrust")
    hosts = space.save(trust.join(distrust, "host", "full"), "hosts").na.fill(0.0)
    suspect = F.coalesce(F.col("distrust") > BALANCE * F.col("trust"), F.lit(False))
    return judged.join(broadcast_if_small(hosts), "host", "left").select(
        "page_id", "host", "path",
        F.col("by.rule").alias("rule"),
        F.coalesce("by.verdict", F.when(suspect, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
