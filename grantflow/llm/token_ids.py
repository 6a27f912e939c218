"""Fast exact encoding of whole texts with a public tokenizer file.

Both kinds of tokenizer used here never merge across a single space or line break, so a
text's ids are those of its space-separated pieces. The distinct pieces of many texts are
looked up once and their ids put back in place by Arrow. Words repeat between such groups,
so their ids are kept, apart from the marks that follow them. A piece that the rule doesn't
cover sends the whole text to the tokenizer.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
# New words after which a worker forgets the ids of those that it hasn't met again.
RECENT_WORDS = 240_000
SLICE_CHARS = 4_000_000  # texts whose pieces are looked up together


def _byte_letters() -> dict[int, int]:
    """Byte-level tokenizers show each byte as a printable character: itself where it is
    one, else the next free code from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + n for n, b in enumerate(hidden)}


class PieceEncoder:
    """``encode_all(texts)`` gives the ids of each text as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._merged = self._tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._tails: dict[str, bytes] = {}
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        special = sorted((t.content for t in self._tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.ids = self._tokenizer.get_vocab_size()
        self._space = " " if self._plain(" ") else ""
        self._shown_space = self._space and chr(self._letters[ord(" ")])
        self._lower = self._plain("A") == self._plain("a")
        probe = ("Word", "sélection", "aa")
        self._direct = all(self._word(w, self._shown_space) == self._plain(self._space + w) for w in probe)

    def _plain(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _word(self, word: str, space: str) -> bytes:
        """Ids of a word of Latin letters, straight from the merge rules."""
        if self._lower:
            word = word.lower()
        if not word.isascii():  # ASCII letters are shown as themselves
            word = word.encode().decode("latin-1").translate(self._letters)
        return array("I", [t.id for t in self._merged(space + word)]).tobytes()

    def _kept(self, word: str) -> bytes:
        """Ids of a word after a space, or after the line break that it begins with, kept
        for the next time."""
        ids = self._recent.get(word) or self._older.get(word)
        if ids is None:
            line = word[0] == "\n"
            letters = word[line:]
            if self._direct and letters.isalpha() and (letters.isascii() or max(letters) < "\u0130"):
                ids = self._tail("\n") + self._word(letters, "") if line else self._word(letters, self._shown_space)
            else:
                ids = self._plain(word if line else self._space + word)
        if len(self._recent) >= RECENT_WORDS:
            self._older, self._recent = self._recent, {}
        self._recent[word] = ids
        return ids

    def _tail(self, marks: str) -> bytes:
        """Ids of punctuation that follows a word, or of a line break."""
        if marks not in self._tails:
            if len(self._tails) >= RECENT_WORDS:
                self._tails.clear()
            self._tails[marks] = self._plain(marks)
        return self._tails[marks]

    def _piece(self, piece: str) -> bytes | None:
        """Ids of what follows a space, or None for a run of white space: its parts depend
        on each other."""
        if not piece:
            return None if self._space else b""
        if self._space and (piece[-1].isspace() or piece[piece[0] == "\n"].isspace()):
            return None
        word = piece.rstrip(_PUNCTUATION)
        # Beyond Latin letters, lower case can end in a mark that joins the punctuation.
        if word != piece and word and word[-1].isalpha() and word[-1] < "\u0130":
            return self._kept(word) + self._tail(piece[len(word):])
        return self._kept(piece)

    def _first(self, piece: str) -> bytes | None:
        """Ids of what a text begins with: the same as after a line break."""
        ids = None if piece[:1].isspace() else self._piece("\n" + piece)
        return ids and ids[len(self._tail("\n")):]

    def _pieces(self, pieces: pa.Array) -> list[bytes | None]:
        """Ids of distinct pieces."""
        words = pc.utf8_rtrim(pieces, characters=_PUNCTUATION).to_numpy(zero_copy_only=False).tolist()
        pieces = pieces.to_numpy(zero_copy_only=False).tolist()
        recent, older, merged, space = self._recent, self._older, self._merged, self._shown_space
        found = []
        for piece, word, ids in zip(pieces, words, map(recent.get, words)):
            if ids is None and self._direct and word.isascii() and word.isalpha():
                # As in _kept(), without its calls: most new words come here.
                ids = older.get(word) or array("I", [t.id for t in merged(space + word)]).tobytes()
                recent[word] = ids
            if ids is None or (piece != word and not (word[-1].isalpha() and word[-1] < "\u0130")):
                ids = self._piece(piece)
            elif piece != word:
                ids += self._tail(piece[len(word):])
            found.append(ids)
        return found

    def _whole(self, text: str) -> bytes:
        """Ids of a text that can't be put together from pieces."""
        ids, at = [], 0
        for special in self._special.finditer(text):
            ids += [*self.encode_all([text[at:special.start()]]), self._plain(special.group())]
            at = special.end()
        return b"".join([*ids, *self.encode_all([text[at:]])]) if at else self._plain(text)

    def _slice(self, texts: pa.Array) -> list[bytes]:
        # Only ASCII letters: their case never depends on the letters around them.
        read = pc.ascii_lower(texts) if self._lower else texts
        lists = pc.split_pattern(pc.replace_substring(read, "\n", " \n" if self._space else " "), " ")
        starts, pieces = lists.offsets.to_numpy(), lists.flatten()
        coded = pieces.dictionary_encode()
        ids = self._pieces(coded.dictionary)
        at = coded.indices.to_numpy().copy()
        if self._space:
            at[starts[:-1]] = np.arange(len(ids), len(ids) + len(texts))
            ids += [self._first(piece) for piece in pieces.take(pa.array(starts[:-1])).to_pylist()]
        coded_ids = pa.array(ids, pa.large_binary())
        unknown = coded_ids.is_null().to_numpy(zero_copy_only=False)
        coded_ids = coded_ids.fill_null(b"")
        whole = np.logical_or.reduceat(unknown[at], starts[:-1])
        whole |= pc.match_substring_regex(read, self._special.pattern).to_numpy(zero_copy_only=False)
        placed = coded_ids.take(pa.array(at))
        ends = np.append(0, np.cumsum(pc.binary_length(placed).to_numpy()))[starts]
        flat = placed.buffers()[2]
        found = [flat[a:b].to_pybytes() for a, b in zip(ends.tolist(), ends[1:].tolist())]
        for row in np.flatnonzero(whole).tolist():
            found[row] = self._whole(texts[row].as_py())
        return found

    def encode_all(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        texts = pa.array(texts, pa.large_string(), from_pandas=True).fill_null("")
        slices = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_CHARS
        bounds = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(texts)]
        for a, b in zip(bounds, bounds[1:]):
            if a < b:
                yield from self._slice(texts[a:b])

    def encode(self, text: str | None) -> bytes:
        return next(self.encode_all([text]))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a file, kept by each Python worker."""
    return PieceEncoder(path)
