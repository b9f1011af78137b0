"""The merge rules of a byte-pair tokenizer file, and the test that two tokens may stand side by side.

Byte-pair encoding has a property that both the counting transducer and the
trie encoder rest on: the encoding of a prefix is a prefix of some encoding, so
each prefix of a word has one last token. A token ``t`` ending at a position is
that last token exactly if the last token before it and ``t`` would not have
merged across their seam.
"""

from __future__ import annotations

import json
from functools import lru_cache

_NEVER = 1 << 60


def read_tokenizer(path: str) -> bytes:
    """The content of a tokenizer file. Jobs send it to their tasks, which need no access to the path."""
    with open(path, "rb") as file:
        return file.read()


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class MergeRules:
    """Vocabulary, merges and special tokens of a tokenizer file in JSON."""

    def __init__(self, content: bytes):
        file = json.loads(content)
        model = file["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.special: dict[str, int] = {x["content"]: x["id"] for x in file["added_tokens"]}
        pairs = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in model["merges"]]
        self.rank = {pair: i for i, pair in enumerate(pairs)}
        self.parts = {a + b: (i, a, b) for i, (a, b) in reversed(list(enumerate(pairs)))}
        letters = [x for x in self.ids if x not in self.special]
        self.longest = max(map(len, letters))
        self.beginnings = {x[:i] for x in letters for i in range(1, len(x))}
        self.side_by_side = lru_cache(1 << 17)(self._side_by_side)
        self.stands = lru_cache(None)(self._stands)

    def symbols(self, word: str) -> list[str]:
        return [*word[:-1], word[-1] + self.suffix] if word else []

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the merges one by one, lowest rank first and leftmost first among equals."""
        symbols = list(symbols)
        while len(symbols) > 1:
            rank, i = min((self.rank.get(pair, _NEVER), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == _NEVER:
                break
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    def _stands(self, token: str) -> bool:
        """Whether the token is in the vocabulary and its own letters merge into it."""
        if token not in self.ids or token in self.special:
            return False
        ends_word = self.suffix and token.endswith(self.suffix) and token != self.suffix
        return self.merge(self.symbols(token[: -len(self.suffix)]) if ends_word else [*token]) == [token]

    def _side_by_side(self, left: str, right: str) -> bool:
        """Whether two tokens stay apart when their letters are encoded together.

        Merges are undone at the seam, the latest first. If the two pieces that
        meet there could merge before the merge undone last, they would have.
        """
        before = _NEVER
        while True:
            if self.rank.get((left, right), _NEVER) < before:
                return False
            made_left, made_right = self.parts.get(left, (-1,)), self.parts.get(right, (-1,))
            if made_left[0] < 0 and made_right[0] < 0:
                return True
            if made_left[0] > made_right[0]:
                before, left = made_left[0], made_left[2]
            else:
                before, right = made_right[0] + 1, made_right[1]


@lru_cache(2)
def merge_rules(content: bytes) -> MergeRules:
    """The rules, read once in each Python worker."""
    return MergeRules(content)
