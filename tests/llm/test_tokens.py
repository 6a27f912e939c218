"""Token files and packing: exact round trips against the tokenizers library."""

from __future__ import annotations

import functools
import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from grantflow.llm import token_ids
from grantflow.llm.packing import WINDOW, pack
from grantflow.llm.tables import Workspace
from grantflow.llm.token_files import read_token_files, write_token_files
from grantflow.llm.token_ids import PieceEncoder, encoder
from grantflow.llm.word_aligned import pack_words, unpack_words

# Made-up texts with runs of white space, marks, other scripts and special tokens.
TEXTS = [
    None, "", " ", "a  b", "\n\na \n b\n", "It's 12.5 km, don't!", "ΑΣ σ. İstanbul straße É", "x<|endoftext|>. y",
    "one two three\nFour five. " * 900, "tab\tand\r\nreturn", "same text", "same text",
]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(path(name))


@given(st.lists(st.integers(0, 2**60 - 1) | st.integers(0, 3) | st.just(0), max_size=600))
@settings(max_examples=60, deadline=None)
def test_word_aligned_round_trip(values):
    packed = pack_words(np.array(values, np.uint64))
    assert unpack_words(packed, len(values)).tolist() == values


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@given(st.text(alphabet=st.sampled_from("aAbéßİσ1 .,'!s\n\t <|>"), max_size=40))
@settings(max_examples=300, deadline=None)
def test_pieces_give_the_ids_of_the_whole_text(name, text):
    whole = tokenizer(name).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder(path(name)).encode(text), "<u4").tolist() == whole


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@given(st.lists(st.none() | st.text(alphabet=st.sampled_from("aAbéßİσ×»1 .,'s\n\t"), max_size=40) | st.sampled_from(TEXTS), max_size=6))
@settings(max_examples=200, deadline=None)
def test_texts_encoded_together_keep_their_own_ids(name, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_ids, "SLICE_CHARS", 50)
        patch.setattr(token_ids, "RECENT_WORDS", 3)
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder(path(name)).encode_all(texts)]
    assert found == [tokenizer(name).encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_a_word_is_merged_once_whatever_marks_follow_it(name):
    tokens, merged = PieceEncoder(path(name)), []
    merge = tokens._merged
    tokens._merged = lambda word: merged.append(word) or merge(word)
    list(tokens.encode_all(["x zebra, zebra. (a) zebra; zebra", "x zebra! zebra?"]))
    assert sum("zebra" in word for word in merged) == 1


def expected(name: str, end: int) -> list[list[int]]:
    return [tokenizer(name).encode(t or "", add_special_tokens=False).ids + [end] for t in TEXTS]


def test_token_files_round_trip(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    blocks = write_token_files(Workspace(spark, "test"), docs, path("word_bpe_49k.json"))
    got = {r["doc_id"]: (r["start"], list(np.frombuffer(r["ids"], "<u4"))) for r in read_token_files(blocks).collect()}
    at = 0
    for i, ids in enumerate(expected("word_bpe_49k.json", 2)):
        assert got[i] == (at, ids)
        at += len(ids)
    assert read_token_files(write_token_files(Workspace(spark, "test"), docs.limit(0), path("word_bpe_49k.json"))).count() == 0


def test_packing_places_every_id_once(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    pieces = pack(Workspace(spark, "test"), docs, path("byte_bpe_50k.json")).collect()
    rebuilt, sequences = defaultdict(list), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(rebuilt[p["doc_id"]])
        rebuilt[p["doc_id"]] += list(np.frombuffer(p["ids"], "<u4"))
    assert [rebuilt[i] for i in range(len(TEXTS))] == expected("byte_bpe_50k.json", 1)
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == sequences[p["sequence_id"]]
        sequences[p["sequence_id"]] += p["length"]
    assert all(n <= WINDOW and n & (n - 1) == 0 for n in sequences.values())
    assert pack(Workspace(spark, "test"), docs.limit(0), path("byte_bpe_50k.json")).count() == 0
