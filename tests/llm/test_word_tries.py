"""Byte-pair coding against the tokenizers library."""

from __future__ import annotations

import functools
import os
import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grantflow.llm import bpe_text
from grantflow.llm.bpe_text import coder, decode_batches, decoded_text, encode_batches, token_ids
from grantflow.llm.word_trie import encode_words

# Made-up texts with runs of white space, marks, other scripts and special tokens.
TEXTS = [
    None, "", " ", "  a", "a  b \n c\n\nd", "\n\na \n b\n", "<|endoftext|>x <|endoftext|> <|endoftext|>", "it's 's 'S don't",
    "\x1c x\x1c y\x85z   q", "日本語 テキスト 12,5€ 😀😀", "tab\tand\r\n return", "same text", "same text", "=" * 3_000,
    "word " * 60_000, "z" * 50_000,
]


@functools.cache
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@functools.cache
def library() -> Tokenizer:
    return Tokenizer.from_file(path())


def expected(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


@given(st.sets(st.text(alphabet=st.sampled_from("aesthinĠ0=Ã©"), min_size=1, max_size=25), max_size=40))
@settings(max_examples=200, deadline=None)
def test_words_get_the_ids_of_their_merges(words):
    found = encode_words(coder(path())._rules, words)
    assert {w: np.frombuffer(ids, np.int32).tolist() for w, ids in found.items()} == {
        w: [t.id for t in library().model.tokenize(w)] for w in words
    }


@given(st.lists(st.text(alphabet=st.sampled_from("aAbéßİσ1 .,'s\n\t <|>\x1c"), max_size=40), max_size=5))
@settings(max_examples=300, deadline=None)
def test_texts_get_the_ids_of_the_library(texts):
    assert [ids.tolist() for ids in coder(path()).encode(texts)] == [expected(t) for t in texts]


def test_plain_words_need_no_splitting_rule():
    fresh, split = bpe_text.ByteLevelCoder(path()), []
    rule = fresh._words_of
    fresh._words_of = lambda cut: split.append(cut) or rule(cut)
    text = "Plain words, one after\nanother: don't."
    assert [ids.tolist() for ids in fresh.encode([text])] == [expected(text)]
    assert not [cut for cut in split if cut.strip().isalpha()]
    assert " don't." in split


def test_small_stores_and_slices_change_nothing(monkeypatch):
    monkeypatch.setattr(bpe_text, "RECENT_CUTS", 3)
    monkeypatch.setattr(bpe_text, "SLICE_CHARS", 10)
    assert [ids.tolist() for ids in coder(path()).encode(TEXTS)] == [expected(t) for t in TEXTS]


def test_large_batches_need_the_memory_of_a_few_texts(monkeypatch):
    monkeypatch.setattr(bpe_text, "SLICE_CHARS", 50_000)
    texts = pa.array(["word " * 10_000, None] * 100)
    ids = pa.concat_arrays(list(encode_batches([texts], path())))
    assert pa.concat_arrays(list(decode_batches([ids], path()))).to_pylist() == [t or "" for t in texts.to_pylist()]
    for step, batch in (encode_batches, texts), (decode_batches, ids):
        tracemalloc.start()
        assert sum(map(len, step([batch], path()))) == len(texts)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < texts.nbytes / 2


def test_columns_round_trip_and_keep_other_columns(spark):
    docs = spark.createDataFrame(
        [(i if i else None, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int"
    )
    coded = docs.withColumn("found", token_ids(F.col("text"), path())).withColumn("back", decoded_text(F.col("found"), path()))
    rows = coded.orderBy("ids").collect()
    assert [r["found"] for r in rows] == [expected(t) for t in TEXTS]
    assert [r["back"] for r in rows] == [t or "" for t in TEXTS]
    assert coded.where("ids < 0").collect() == []
