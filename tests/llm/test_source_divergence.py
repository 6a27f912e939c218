"""Term counts and source divergence against plain versions of the same rules."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantflow.llm import source_divergence
from grantflow.llm.source_divergence import SOURCE_DIVERGENCE_SQL, divergence
from grantflow.llm.tables import Workspace
from grantflow.llm.term_runs import count_terms

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text: str) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))


texts = st.text(alphabet=st.sampled_from("abABÉé日 .1"), max_size=60) | st.sampled_from(["a" * 33, "a" * 32 + " " + "b" * 9, "É" * 40])


@given(st.lists(st.tuples(st.integers(0, 2), texts), max_size=12))
@settings(max_examples=300, deadline=None)
def test_runs_count_terms_and_their_texts(rows):
    counts, holders = Counter(), Counter()
    for group, text in rows:
        found = plain_terms(text)
        counts.update((t, group) for t in found)
        holders.update((t, group) for t in set(found))
    encoded = [text.encode() for _, text in rows]
    bounds = np.cumsum([0, *map(len, encoded)]).astype(np.int64)
    joined, ends, group, n, docs = count_terms(
        np.frombuffer(b"".join(encoded), np.uint8), bounds, np.array([g for g, _ in rows], np.int64)
    )
    terms = [joined[a:b].tobytes().decode() for a, b in zip(ends, ends[1:])]
    assert len(set(zip(terms, group))) == len(terms)
    assert {(t, g): (int(c), int(d)) for t, g, c, d in zip(terms, group, n, docs)} == {
        key: (c, holders[key]) for key, c in counts.items()
    }


# Made-up documents: empty and null texts, a language whose terms are all rare, one source
# with most documents, a source without terms, ties, and a long term.
ROWS = (
    [("en", f"s{i % 3}", f"The cat sat on {'mat' if i % 2 else 'sofa'} {i}", i) for i in range(90)]
    + [("en", "big", "the THE dog " + "x" * 200, 0)] * 200
    + [("en", "silent", None, 1), ("en", "silent", "", 1), ("en", None, "cat", 2), (None, None, None, 3)]
    + [("fr", s, "été rare", 4) for s in ("a", "b", "c")]
)


@pytest.mark.parametrize("slice_bytes", [1 << 24, 64])
def test_audit_equals_sql(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", 5)
    docs = spark.createDataFrame(ROWS, "lang string, source string, text string, terms int").repartition(3)
    got = divergence(Workspace(spark, "test"), docs)
    documents = docs.toPandas().astype(object)
    con = duckdb.connect()
    con.register("documents", documents.where(documents.notna(), None))
    expected = con.execute(SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(map(tuple, got.collect())) == sorted(expected) and expected
    assert divergence(Workspace(spark, "test"), docs.limit(0)).count() == 0
