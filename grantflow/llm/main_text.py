"""Main text of web pages by line-block distribution.

Markup is stripped to lines, one for each block element; elements that are never part of
an article (menus, footers, adverts, forms, scripts, comments and the like, by tag or by
class and id) leave no line, and the edges of article elements leave a gap. Text lengths,
without link text, are summed over sliding windows of lines: the sums surge where the main
text begins and dive to nothing where it ends. The stretch with the most text is kept
whole, short lines included.

Null and empty pages, and pages without text, give an empty string. Rows keep their
number and order, whatever repeats.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Lines in a window, and in the gap that keeps windows from reaching across an edge.
LINES = 3

# Elements whose text is never part of an article.
OUTSIDE = set(
    "head script style noscript template nav header footer aside form button select textarea menu "
    "dialog iframe object svg canvas audio video".split()
)
# Words in class, id or role that mark such elements.
OUTSIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies "
    "consent notice alert popup modal newsletter subscribe sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer header share sharing social related comments comment disqus replies pagination "
    "complementary contentinfo search".split()
)
BLOCKS = set(
    "p div h1 h2 h3 h4 h5 h6 li ul ol dl dt dd table thead tbody tr td th caption pre blockquote section "
    "article main figure figcaption hr address details summary fieldset body html center".split()
)
EDGES = {"article", "main"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"""
    r"""|<(?P<raw>script|style|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*)>""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


def _is_outside(tag: str, more: str) -> bool:
    if tag in OUTSIDE:
        return True
    if "=" not in more or tag in ("html", "body"):
        return False
    names = " ".join("".join(found) for found in _NAMES.findall(more)).lower()
    return not OUTSIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", names))


def _lines(page: str) -> tuple[list[str], list[int]]:
    """The text of each block in order, and how much of it isn't link text."""
    lines, sizes = [], []
    parts: list[str] = []
    linked = 0
    skipped, depth = "", 0
    in_link, at = False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append(text)
            sizes.append(max(len(text) - linked, 0))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if not skipped:
            parts.append(page[at:token.start()])
            if in_link:
                linked += token.start() - at
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag or tag == "br":
            parts.append(" " if tag else "")
            continue
        ends = bool(token["end"])
        if skipped:
            if tag == skipped:
                depth += -1 if ends else 1
                if not depth:
                    skipped = ""
            continue
        if not ends and tag not in VOID and _is_outside(tag, token["more"]):
            close()
            if not token["more"].endswith("/"):
                skipped, depth = tag, 1
        elif tag == "a":
            in_link = not ends
        elif tag in BLOCKS:
            close()
            if tag in EDGES:
                lines.extend([""] * LINES)
                sizes.extend([0] * LINES)
    if not skipped:
        parts.append(page[at:])
    close()
    return lines, sizes


def extract(page: str | None) -> str:
    """The main text of one page, its blocks joined by empty lines."""
    lines, sizes = _lines(page or "")
    if not any(lines):
        return ""
    if not any(sizes):
        sizes = [len(line) for line in lines]
    sums = np.convolve(sizes, np.ones(LINES, np.int64))  # sums[i]: the window that ends at line i
    turns = np.flatnonzero(np.diff(sums > 0, prepend=False, append=False))
    best, most = (0, 0), -1
    for surge, dive in zip(turns[::2], turns[1::2]):
        total = sum(sizes[surge:dive])
        if total > most:
            best, most = (surge, dive), total
    surge, dive = best
    return "\n\n".join(line for line in lines[surge:dive] if line)


@F.pandas_udf(StringType())
def main_text(pages: pd.Series) -> pd.Series:
    return pages.map(extract, na_action=None)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
