"""Texts to token ids and back, for byte-level byte-pair tokenizer files.

``token_ids`` and ``decoded_text`` are column functions, so they fit any plan and keep all
other columns. Texts are cut where white space or a mark ends a word, whatever surrounds
it; the distinct cuts of many texts are split into words by the tokenizer's own
rule, and the words that are new get their ids from a trie of shared prefixes
(``word_trie``). Ids are those of the ``tokenizers`` library without added special tokens,
truncation or padding; special tokens written in a text keep their own id.

Null and empty texts give no ids, and no ids give an empty text. Texts of any length are
encoded whole. Repeated texts cost a lookup for each of their words.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grantflow.llm.token_ids import _byte_letters
from grantflow.llm.word_trie import MergeRules, encode_words

SLICE_CHARS = 1_000_000  # texts whose new words share a trie
RECENT_CUTS = 150_000  # cuts after which a worker forgets the ids of those it hasn't met again
LONGEST_KNOWN = 48

# Tokenizers don't count \x1c to \x1f as white space, unlike Python's \s.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No token holds characters of two cuts: they end before white space, between a Latin word or
# number and the mark after it, and after a single line break.
_CUT = re.compile(
    rf" ?[0-9A-Za-zÀ-ÖØ-öø-ɏ]++(?=[{_WHITE}.,!?;:])|\n(?=[^{_WHITE}])|[{_WHITE}]*+[^{_WHITE}]++|[{_WHITE}]++"
)


class ByteLevelCoder:
    """Encoder of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, before = settings["model"], settings["pre_tokenizer"] or {}
        if (model["type"], before.get("type"), settings["normalizer"]) != ("BPE", "ByteLevel", None) or before["add_prefix_space"]:
            raise ValueError(f"{path} isn't a plain byte-level byte-pair tokenizer")
        tokenizer = Tokenizer.from_file(path)
        self._words_of = tokenizer.pre_tokenizer.pre_tokenize_str
        self._letters = _byte_letters()
        self._space = chr(self._letters[ord(" ")])
        self._special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self._specials = re.compile("|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) or "(?!)")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._rules = MergeRules({t: i for t, i in model["vocab"].items() if t not in self._special}, merges)
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _words(self, cut: str) -> list[str]:
        """The words of a cut, with one character for each byte."""
        if (cut[1:] if cut[0] == " " else cut).isalpha():
            if cut.isascii():  # ASCII letters are shown as themselves
                return [cut.replace(" ", self._space)]
            if max(cut) < "\u0250":
                return [cut.encode().decode("latin-1").translate(self._letters)]
        return [word for word, _ in self._words_of(cut)]

    def _learn(self, cuts: set[str]) -> dict[str, bytes]:
        """Ids of at least the given cuts, from those known and a trie of the rest's words."""
        recent, older, special = self._recent, self._older, self._special
        missing = cuts - recent.keys()
        again = missing & older.keys()
        recent.update(zip(again, map(older.__getitem__, again)))
        words = {cut: [cut] if cut in special else self._words(cut) for cut in missing - again}
        ids = encode_words(self._rules, set(chain.from_iterable(words.values())) - special.keys())
        ids |= {text: np.int32(token).tobytes() for text, token in special.items()}
        recent.update((cut, b"".join([ids[w] for w in parts])) for cut, parts in words.items())
        return recent

    def _cuts(self, text: str) -> list[str]:
        cuts, at = [], 0
        for special in self._specials.finditer(text):
            cuts += [*_CUT.findall(text[at:special.start()]), special.group()]
            at = special.end()
        return cuts + _CUT.findall(text[at:])

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        at = 0
        while at < len(texts):
            some, chars = [], 0
            while at < len(texts) and (not some or chars < SLICE_CHARS):
                some.append(self._cuts(texts[at] or ""))
                chars += len(texts[at] or "")
                at += 1
            distinct = set(chain.from_iterable(some))
            ids = self._learn(distinct)
            found = [b"".join([ids[cut] for cut in cuts]) for cuts in some]
            for cut in distinct:
                if len(cut) > LONGEST_KNOWN:
                    del ids[cut]
            if len(ids) > RECENT_CUTS:
                self._older, self._recent = ids, {}
            for value in found:
                yield np.frombuffer(value, np.int32)


@functools.lru_cache(maxsize=2)
def coder(path: str) -> ByteLevelCoder:
    """The coder of a file, kept by each Python worker."""
    return ByteLevelCoder(path)


@functools.lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes that each id of a file stands for."""
    tokenizer = Tokenizer.from_file(path)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    letters = {chr(shown): byte for byte, shown in _byte_letters().items()}
    return [
        token.encode() if token in special else bytes(letters[c] for c in token)
        for token in map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    ]


def decode_ids(ids: np.ndarray, path: str) -> str:
    return b"".join(map(token_bytes(path).__getitem__, ids.tolist())).decode("utf-8", "replace")


def _slices(column: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """Runs of rows of about ``SLICE_CHARS`` bytes or ids each."""
    ends = np.cumsum(sizes.fill_null(0).to_numpy()) // SLICE_CHARS
    bounds = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(column)]
    for start, end in zip(bounds, bounds[1:]):
        yield column[start:end]


def encode_batches(batches: Iterable[pa.Array], path: str) -> Iterator[pa.Array]:
    """The ids of batches of texts, handed on in slices: a worker never holds those of a
    whole batch."""
    for batch in batches:
        for texts in _slices(batch, pc.binary_length(batch)):
            ids = list(coder(path).encode(texts.to_pylist()))
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else [], pa.int32()))


def decode_batches(batches: Iterable[pa.Array], path: str) -> Iterator[pa.Array]:
    """The texts of batches of ids, in slices as well."""
    for batch in batches:
        for rows in _slices(batch, pc.list_value_length(batch)):
            flat, ends = rows.values.to_numpy(), rows.offsets.to_numpy()
            yield pa.array([decode_ids(flat[a:b], path) for a, b in zip(ends, ends[1:])], pa.string())


def token_ids(text: Column, path: str) -> Column:
    """The ids of a text column as ``array<int>``."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_batches(batches, path)

    # Spark copies a deterministic function into every expression that uses its result.
    return encode.asNondeterministic()(text)


def decoded_text(ids: Column, path: str) -> Column:
    """The text of an ``array<int>`` column of ids."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return decode_batches(batches, path)

    return decode(ids)


def round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give the digests of ids and text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", token_ids(F.col("text"), path).alias("ids"))
    decoded = encoded.withColumn("text", decoded_text(F.col("ids"), path))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
