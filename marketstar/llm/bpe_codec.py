"""Byte-pair encoding and decoding of whole texts by walking a trie of their distinct words.

Words repeat, and different words share beginnings. Each task takes the distinct
words of a few megabytes of text in sorted order, which is the depth-first order
of their trie. It keeps the last token of each prefix on the current path, so a
shared prefix is encoded once however many words begin with it.
"""

from __future__ import annotations

import json
import os
import re
from codecs import charmap_decode
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.merges import MergeRules, byte_letters, merge_rules, read_tokenizer
from marketstar.llm.texts import text_slices

#: Encodings that a Python worker keeps from one slice of text to the next, in each of two tables.
KEPT = 200_000
#: Text that Python lower-cases as the library does, and that is in composed form already.
LATIN = re.compile(r"[\t\r -~À-įı-ſ]*")
#: Parts the ids of two stretches. No run of ids holds these four bytes, as the highest byte of each id is zero.
BREAK = b"\xff" * 4


def encode_words(words: Iterable[str], rules: MergeRules) -> Iterator[tuple[str, list[int]]]:
    """Token ids of each word, given in the vocabulary's letters.

    ``path[i]`` describes the prefix of length i of the current word: its last
    token, where that token starts, and the positions from which a longer token
    may still grow.
    """
    path: list[tuple[str | None, int, list[int]]] = [(None, 0, [0])]
    previous = ""

    def last_token(word: str, end: int, suffix: str) -> tuple[str, int]:
        for start in path[end - 1][2]:
            token = word[start:end] + suffix
            if rules.stands(token) and (start == 0 or rules.side_by_side(path[start][0], token)):
                return token, start
        raise ValueError(f"the vocabulary lacks a letter of {word!r}")

    for word in sorted(words):
        shared = len(os.path.commonprefix((previous, word)))
        del path[min(shared, len(word) - 1) + 1 :]
        for end in range(len(path), len(word)):
            token, start = last_token(word, end, "")
            grows = [s for s in path[end - 1][2] if word[s:end] in rules.beginnings]
            path.append((token, start, [*grows, end]))
        previous = word[:-1]
        token, end = last_token(word, len(word), rules.suffix)
        ids = [rules.ids[token]]
        while end:
            token, end = path[end][:2]
            ids.append(rules.ids[token])
        yield word, ids[::-1]


def latin_words(content: bytes) -> re.Pattern:
    """The file's split pattern for lower-case text of ``LATIN`` characters. Line breaks, which part stretches, are found too."""
    split = json.loads(content)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    return re.compile(split.replace(r"\p{L}", "a-zÀ-ÖØ-öø-įı-ſ").replace(r"\p{N}", "0-9") + "|\n")


class TrieEncoder:
    """Encodes stretches of text between spaces, for tokenizers that drop white space between words.

    Stretches of Latin text are lower-cased and split all at once; the library does so for each of the others. A special
    token's string can't be mistaken for a word: the split pattern parts its signs from its letters.
    """

    def __init__(self, content: bytes, keep: int = KEPT):
        from tokenizers import Tokenizer

        self.keep = keep
        self.rules = merge_rules(content)
        library = Tokenizer.from_str(content.decode())
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.special = re.compile("(" + "|".join(map(re.escape, self.rules.special)) + ")")
        self.latin = latin_words(content)
        self.letters = "".join(byte_letters())
        special = {token: np.uint32(i).tobytes() for token, i in self.rules.special.items()}
        self.fixed = {"": b"", self.letters[ord("\n")]: BREAK, **special}
        self.kept: dict[str, bytes] = {**self.fixed}

    def _encode(self, words: set[str]) -> Iterator[tuple[str, list[int]]]:
        return encode_words(words, self.rules)

    def _latin_words(self, text: str) -> list[str]:
        """The words of Latin text, and its line breaks, in the vocabulary's letters."""
        words = " ".join(self.latin.findall(text.lower()))
        return charmap_decode(words.encode(), "strict", self.letters)[0].split(self.letters[ord(" ")])

    def _words(self, stretch: str) -> list[str]:
        words = []
        for i, part in enumerate(self.special.split(stretch)):
            if i % 2:
                words.append(part)
            elif LATIN.fullmatch(part):
                words += self._latin_words(part)
            else:
                words += [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part))]
        return words

    def __call__(self, stretches: list[str]) -> list[bytes]:
        if len(self.kept) > self.keep:
            self.kept = {**self.fixed}
        others = {i: self._words(x) for i, x in enumerate(stretches) if "<" in x or not LATIN.fullmatch(x)}
        latin = self._latin_words("\n".join(["" if i in others else x for i, x in enumerate(stretches)]))
        for word, ids in self._encode(set(latin).union(*others.values()).difference(self.kept)):
            self.kept[word] = pack("<%dI" % len(ids), *ids)
        encoded = b"".join(map(self.kept.__getitem__, latin)).split(BREAK)
        for i, words in others.items():
            encoded[i] = b"".join(map(self.kept.__getitem__, words))
        return encoded


class TextEncoder:
    """Token ids of whole texts, encoding each distinct stretch between spaces and line ends once while it is kept."""

    def __init__(self, encode_stretches: Callable[[list[str]], Iterable[bytes]], keep: int = KEPT):
        self.keep = keep
        self.encode_stretches = encode_stretches
        self.kept: dict[str, bytes] = {"": b""}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as 32-bit little-endian numbers; a null text has none."""
        if len(self.kept) > self.keep:
            self.kept = {"": b""}
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*split).difference(self.kept))
        self.kept.update(zip(new, self.encode_stretches(new)))
        return [b"".join(map(self.kept.__getitem__, stretches)) for stretches in split]


@lru_cache(1)
def _trie_encoder(content: bytes) -> TextEncoder:
    return TextEncoder(TrieEncoder(content))


@lru_cache(1)
def _token_texts(content: bytes) -> pa.Array:
    rules = merge_rules(content)
    names = [""] * (1 + max([*rules.ids.values(), *rules.special.values()]))
    for token, i in [*rules.ids.items(), *rules.special.items()]:
        names[i] = token
    return pa.array(names)


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in encoded]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), "<u4").astype(np.int32)))


def decode_ids(ids: pa.ListArray, content: bytes) -> pa.Array:
    """The text of each list of ids: its tokens joined by spaces, as a tokenizer without a decoder gives them."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, _token_texts(content).take(ids.values)), " ")


def encode_texts(
    texts: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id", text_column: str = "text",
    decode: bool = True,
) -> DataFrame:
    """Each text's token ids, and the text decoded from them, as (id, ids, decoded), without a shuffle.

    ``tokenizer`` is a byte-pair tokenizer file that drops white space between
    words (default: word_bpe_49k.json in TOKENIZER_DIR). Special tokens are
    recognised in texts but none is added. Null, empty and blank texts have no
    ids and decode to empty text. Every input row gives one row; its other
    columns are left out.
    """
    content = read_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 4 << 20):
            ids = id_lists(_trie_encoder(content)(part.column("text").to_pylist()))
            columns = {"id": part.column("id"), "ids": ids} | ({"decoded": decode_ids(ids, content)} if decode else {})
            yield pa.RecordBatch.from_pydict(columns)

    chosen = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    out = chosen.mapInArrow(encoded, f"id {kind}, ids array<int>" + ", decoded string" * decode)
    return out.withColumnRenamed("id", id_column)
