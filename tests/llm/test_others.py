"""Vectors, pages and messages on small made-up rows."""

from __future__ import annotations

import numpy as np

from grantflow.llm import vector_duplicates
from grantflow.llm.main_text import extract
from grantflow.llm.quotations import linked_messages
from grantflow.llm.tables import Workspace
from grantflow.llm.url_trust import judged_pages


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "SHARD_VECTORS", 60)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 16)).astype(np.float32)
    x[100:160] = x[:60] + rng.normal(size=(60, 16)).astype(np.float32) * 0.12
    x[160:] = x[0]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, x[0].tolist(), None), (204, [None] * 16, 0)]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    label = np.arange(200) % 2
    links = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: r for r in vector_duplicates.vector_components(Workspace(spark, "test"), vectors).collect()}
    assert len(got) == 205 and all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(200, 205))
    found = sum(got[i]["n_links"] for i in range(200))
    assert 0.95 * links.sum() <= found <= links.sum()
    assert all(got[i]["component_id"] == i % 2 or i < 160 for i in range(160, 200, 2))
    assert vector_duplicates.vector_components(Workspace(spark, "test"), vectors.limit(0)).count() == 0


def test_main_text():
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='ad'>Buy &amp; save a lot of money today</div><article><h1>Head&shy;line</h1><p>First <b>bold</b>\n text."
        "<br><p>Short</p><aside>Not this</aside><p>R&amp;D &#233;t&eacute;</p></article>"
        "<section id='comments'><p>A reader says a great many words here</p></section><footer>Foot</footer></body></html>"
    )
    assert extract(page) == "Head­line\n\nFirst bold text.\n\nShort\n\nR&D été"
    assert extract(None) == extract("") == extract("<p></p>") == ""
    assert extract("plain <b>words") == "plain words"
    assert len(extract("<p>word</p>" * 20_000)) == 20_000 * 6 - 2


def test_rules_and_link_graph(spark):
    pages = spark.createDataFrame([
        (1, "http://Good.com/a", "<a href='http://friend.org/'>x</a>"), (2, "https://x.net/fr/1?q", None),
        (3, "http://linker.org/p#f", "<a href=\"https://x.net/fr/1\">x</a>"), (4, "http://friend.org", ""),
        (5, None, None), (6, "no scheme", ""), (7, "http://a.www.example.com/en/1", ""), (8, "http://example.com/en/", ""),
        (9, "http://notcom/x", ""), (9, "http://a.com", ""),
    ], "page_id long, url string, html string")
    got = sorted(
        ((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in judged_pages(Workspace(spark, "test"), pages).collect()),
        key=str,
    )
    assert got == [
        (1, "good.com", "/a", "com/", "allow"), (2, "x.net", "/fr/1", "net/fr/", "block"),
        (3, "linker.org", "/p", None, "block"), (4, "friend.org", "", None, "allow"),
        (5, "", "", None, "allow"), (6, "", "", None, "allow"),
        (7, "a.www.example.com", "/en/1", "www.example.com/en/", "allow"),
        (8, "example.com", "/en/", "example.com/en/", "block"), (9, "a.com", "", None, "allow"), (9, "notcom", "/x", None, "allow"),
    ]


def test_quotations_order_replies(spark):
    # Invented messages.
    messages = spark.createDataFrame([
        ("l", 1, "Hello all.\nWho comes?"), ("l", 2, "I do.\nAnn wrote:\n> Who comes?\n"),
        ("l", 3, "> > who  comes\n> I do.\nMe too"), ("l", 4, None), (None, 5, "x"), ("l", 6, "> unknown\nhm"), ("m", 7, "> I do.\nno"),
    ], "scope string, number long, text string")
    got = {r["number"]: (r["reply_to"], r["opening"], r["depth"], r["text"]) for r in linked_messages(Workspace(spark, "test"), messages).collect()}
    assert got == {
        1: (None, 1, 0, "Hello all.\nWho comes?"), 2: (1, 1, 1, "I do."), 3: (2, 1, 2, "Me too"), 4: (None, 4, 0, ""),
        5: (None, 5, 0, "x"), 6: (None, 6, 0, "hm"), 7: (None, 7, 0, "no"),
    }
