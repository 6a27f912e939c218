"""Byte-pair encodings of many words at once, from a trie of their prefixes.

The encoding of a prefix is that of a shorter prefix plus one last token. A trie node
therefore keeps only its last token and the node where that token begins, and words with a
common prefix share the work on it.

A token can end a prefix when the two tokens at its left edge could stand side by side in an
encoding: no merge across that edge comes before the merges that build them. Exactly one
token of each prefix passes, so the first one found is right.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable

MOST_PAIRS = 300_000  # answers about neighbours that are kept between tries
_NEVER = float("inf")


class MergeRules:
    """Tokens and merges of a byte-pair vocabulary, and which tokens can be neighbours."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.ids = {text: token for text, token in vocabulary.items() if len(text) == 1}
        self.turn = dict.fromkeys(self.ids.values(), -1)  # when a token is built
        self.halves: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for turn, (left, right) in enumerate(merges):
            pair, token = (self.ids.get(left), self.ids.get(right)), vocabulary[left + right]
            if None in pair or token in self.halves:
                raise ValueError(f"merge {turn} doesn't build a new token from earlier ones")
            self.ids[left + right] = token
            self.turn[token], self.halves[token], self.merges[pair] = turn, pair, turn
        self.longest = max(map(len, self.ids))
        # A token counts only if its own text is encoded as that token.
        unreachable: set[int] = set()
        for token, (left, right) in self.halves.items():
            if left in unreachable or right in unreachable or not self._kept_apart(left, right, self.turn[token]):
                unreachable.add(token)
        self.ids = {text: token for text, token in self.ids.items() if token not in unreachable}
        self.neighbours = _Neighbours(self)

    def _kept_apart(self, left: int, right: int, until: float) -> bool:
        """Whether no merge crosses the edge between two tokens before the turn ``until``.

        Both tokens are taken apart again, the later built one first, to see which parts met
        at the edge and whether they would have merged before going into their own token. Of
        equal merges the leftmost comes first.
        """
        left_ends = right_ends = until
        while True:
            across = self.merges.get((left, right), _NEVER)
            if across < left_ends and across <= right_ends:
                return False
            left_turn, right_turn = self.turn[left], self.turn[right]
            if left_turn < 0 and right_turn < 0:
                return True
            if right_turn >= left_turn:
                right, right_ends = self.halves[right][0], right_turn
            else:
                left, left_ends = self.halves[left][1], left_turn


class _Neighbours(dict[tuple[int, int], bool]):
    """Whether an encoding can hold one token right after the other, worked out when first
    asked. Every token can be the first one, which comes after -1."""

    def __init__(self, rules: MergeRules):
        self._rules = rules

    def __missing__(self, pair: tuple[int, int]) -> bool:
        answer = self[pair] = pair[0] < 0 or self._rules._kept_apart(*pair, _NEVER)
        return answer


def encode_words(rules: MergeRules, words: Iterable[str]) -> dict[str, bytes]:
    """Ids of distinct words, written with one character for each byte, as 32-bit integers.

    Words enter the trie in sorted order, so nodes are made depth first and a word shares
    with earlier ones just the nodes on the path of the word before it. Only that path is
    kept.
    """
    if len(rules.neighbours) > MOST_PAIRS:
        rules.neighbours.clear()
    ids, longest, neighbours = rules.ids, rules.longest, rules.neighbours
    last, begin = [-1], [0]  # of each prefix on the path: its last token, and where that starts
    before, found = "", {}
    for word in sorted(words):
        shared = 0
        for mine, other in zip(word, before):
            if mine != other:
                break
            shared += 1
        del last[shared + 1:], begin[shared + 1:]
        start = begin[-1]
        for end in range(shared + 1, len(word) + 1):
            # Mostly the token before grows by a letter; otherwise the last token is short.
            token = ids.get(word[start:end])
            if token is None or not neighbours[last[start], token]:
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    token = ids.get(word[start:end])
                    if token is not None and neighbours[last[start], token]:
                        break
                else:
                    raise ValueError(f"no token for {word[end - 1]!r}")
            last.append(token)
            begin.append(start)
        before = word
        at, tokens = len(word), []
        while at:
            tokens.append(last[at])
            at = begin[at]
        found[word] = array("i", tokens[::-1]).tobytes()
    return found
