"""Token counts of whole texts from a compiled finite-state tokenizer.

A deterministic transducer reads the bytes of a text. Its states stand for what
byte-pair encoding still has to remember, and each transition carries the change
in the number of tokens. States are compiled when a text first needs them.

Texts are cut into short chunks that run side by side. A chunk's state map says
how it turns the state before it into the state after it and a count. Wherever
the tokenizer must begin a new piece, the state is known without looking back.
So the map of nearly every chunk is constant but for the count of its first few
bytes. A chunk without such a place is run from every state that the chunk before
it may end in, few as a rule, and a parallel prefix scan composes all maps.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Replace

from marketstar.llm.merges import MergeRules, byte_letters, merge_rules, read_tokenizer
from marketstar.llm.texts import flat_utf8, text_slices

CHUNK_BYTES = 512
MAX_STATES = 200_000
_LETTER, _NUMBER, _OTHER, _SPACE, _BLANK, _NONE = range(6)
#: Code points with the Unicode property White_Space, other than the space.
_BLANKS = [*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Unicode has no letters or numbers from here on, nor plans any.
_LAST_LETTERS = 0x40000


@lru_cache(1)
def _classes() -> np.ndarray:
    first = {"L": _LETTER, "N": _NUMBER}
    names = [unicodedata.category(chr(c)) for c in range(0x110000)]
    table = np.array([first.get(name[0], _OTHER) for name in names], np.uint8)
    # The tokenizer may know letters and numbers that Python's tables don't have yet.
    unknown = [c for c, name in enumerate(names) if name == "Cn" and c < _LAST_LETTERS]
    for kind, code in first.items():
        marked = Replace(Regex(rf"\p{{{kind}}}"), " ").normalize_str("".join(map(chr, unknown)))
        table[[c for c, mark in zip(unknown, marked) if mark == " "]] = code
    table[_BLANKS] = _BLANK
    table[32] = _SPACE
    return table


def piece_starts(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Marks each byte at which the tokenizer's split pattern begins a new piece.

    Pieces are runs of letters, numbers or other signs, each with one space
    before it; English endings such as ``'s``; and the white space that is left.
    """
    marks = np.zeros(len(raw), bool)
    if not len(raw):
        return marks
    places = np.flatnonzero((raw & 0xC0) != 0x80)
    chars = np.frombuffer(raw.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    edges = np.searchsorted(places, bounds)
    opens = np.zeros(len(chars) + 1, bool)
    opens[edges] = True
    kind = _classes()[chars]
    before = np.concatenate(([_NONE], kind[:-1])).astype(np.uint8)
    after = np.concatenate((kind[1:], [_NONE])).astype(np.uint8)
    before[opens[:-1]] = _NONE
    after[opens[1:]] = _NONE
    blank = (kind == _SPACE) | (kind == _BLANK)
    blank_before = (before == _SPACE) | (before == _BLANK)
    blank_after = (after == _SPACE) | (after == _BLANK)
    starts = np.where(blank, ~blank_before | ~(blank_after | (after == _NONE)), (kind != before) & (before != _SPACE))

    marked = np.flatnonzero((chars == ord("'")) & starts)
    ends = edges[np.searchsorted(edges, marked, "right")]  # of the text that each mark stands in
    char = lambda i: np.where(i < ends, chars[np.minimum(i, len(chars) - 1)], 0)
    one, two = char(marked + 1), char(marked + 2)
    pairs = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    length = np.where(np.isin(one, [ord(c) for c in "stmd"]), 2, np.where(pairs, 3, 0))
    marked, ends, length = marked[length > 0], ends[length > 0], length[length > 0]
    starts[marked + 1] = False
    follow = (marked + length)[marked + length < ends]
    starts[follow] = True
    marks[places[starts]] = True
    return marks


class CountingTransducer:
    """States are numbered; state 0 begins a piece and state 1 waits for the first piece to begin.

    A state is known by the positions from which a longer token could still
    grow, with the last token before each and the tokens counted since. A
    transition packs the next state and the change in the count into one number.
    """

    def __init__(self, rules: MergeRules):
        self.rules, self.letters = rules, byte_letters()
        self.clear()

    def clear(self) -> None:
        self.columns = np.full(256, -1, np.int32)
        self.width = 0
        self.known = {("", ((0, None, 0),)): 0, None: 1}
        self.states = [("", ((0, None, 0),)), None]
        self.table = np.full((1024, 128), -1, np.int32)

    def _column(self, byte: int) -> int:
        if self.width == self.table.shape[1]:
            self.table = np.concatenate((self.table, np.full_like(self.table, -1)), axis=1)
        self.columns[byte] = self.width
        if self.width < self.table.shape[1]:
            self.table[1, self.width] = (1 << 8) | 128
        self.width += 1
        return self.width - 1

    def _compile(self, state: int, byte: int) -> None:
        text, grows = self.states[state]
        letter, rules = self.letters[byte], self.rules
        text += letter
        for length, last, gain in grows:
            token = text[len(text) - 1 - length :]
            if rules.stands(token) and (last is None or rules.side_by_side(last, token)):
                break
        gain += 1
        grows = [(n + 1, t, c - gain) for n, t, c in grows if text[len(text) - 1 - n :] in rules.beginnings]
        grows.append((0, token, 0))
        key = (text[len(text) - grows[0][0] :], tuple(grows))
        target = self.known.setdefault(key, len(self.states))
        if target == len(self.states):
            self.states.append(key)
            if target == len(self.table):
                self.table = np.concatenate((self.table, np.full_like(self.table, -1)))
        self.table[state, self.columns[byte]] = (target << 8) | (gain + 128)

    def _step(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        column = self.columns[byte]
        moves = self.table[state, column]
        if (moves < 0).any():
            missing = np.flatnonzero(moves < 0)
            for s, b in {*zip(state[missing].tolist(), byte[missing].tolist())}:
                self._compile(s, b)
            moves = self.table[state, column]
        return moves >> 8, (moves & 255) - 128

    def _run(self, raw: np.ndarray, begin: np.ndarray, size: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last state and tokens of stretches in which no piece begins, each from a state of its own."""
        state, count, at, step = state.copy(), np.zeros(len(begin), np.int64), np.arange(len(begin)), 0
        while len(at):
            state[at], gain = self._step(state[at], raw[begin[at] + step])
            count[at] += gain
            step += 1
            at = at[size[at] > step]
        return state, count

    def _composed(
        self, raw: np.ndarray, begin: np.ndarray, size: np.ndarray, follower: np.ndarray, chunk: np.ndarray, state: np.ndarray
    ) -> np.ndarray:
        """Tokens from each given chunk and state on, through all chunks that follow without a new piece.

        ``follower`` is the next such chunk, or -1. Its map is worked out for every
        state that a chunk before it is seen to end in. Runs from different states
        soon agree, or repeat themselves, in which case equal chunks are run once.
        """
        content, ids = np.arange(len(begin)), {}
        for i in np.flatnonzero(follower >= 0).tolist():
            content[i] = ids.setdefault(raw[begin[i] : begin[i] + size[i]].tobytes(), i)
        wanted = chunk << 32 | state
        new, keys, results = np.unique(wanted), np.zeros(0, np.int64), {}
        counts, onward = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(new):
            at, now = new >> 32, new & 0xFFFFFFFF
            runs, of = np.unique(content[at] << 32 | now, return_inverse=True)
            fresh = np.array([run for run in runs.tolist() if run not in results], np.int64)
            ends, gains = self._run(raw, begin[fresh >> 32], size[fresh >> 32], fresh & 0xFFFFFFFF)
            results.update(zip(fresh.tolist(), zip(ends.tolist(), gains.tolist())))
            ends, gains = np.array([results[run] for run in runs.tolist()], np.int64).T
            keys, counts = np.append(keys, new), np.append(counts, gains[of])
            onward = np.append(onward, np.where(follower[at] >= 0, follower[at] << 32 | ends[of], -1))
            new = np.setdiff1d(onward[onward >= 0], keys)

        order = np.argsort(keys)
        place = lambda some: np.searchsorted(keys, some, sorter=order)
        counts = np.append(counts[order], 0)
        jump = np.append(np.where(onward[order] >= 0, place(onward[order]), len(keys)), len(keys))
        while (jump < len(keys)).any():
            counts, jump = counts + counts[jump], jump[jump]
        return counts[place(wanted)]

    def counts(self, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The number of tokens of each text."""
        if len(self.states) > MAX_STATES:
            self.clear()
        for byte in np.flatnonzero(np.bincount(raw, minlength=256)):
            if self.columns[byte] < 0:
                self._column(int(byte))
        sizes = np.diff(bounds)
        chunks = -(-sizes // CHUNK_BYTES)
        owner = np.repeat(np.arange(len(sizes)), chunks)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        begin = bounds[owner] + place * CHUNK_BYTES
        size = np.minimum(CHUNK_BYTES, bounds[owner + 1] - begin)
        if not len(owner):
            return np.zeros(len(sizes), np.int64)
        order = np.argsort(-size, kind="stable")
        begin, size, place, owner = begin[order], size[order], place[order], owner[order]
        marks = piece_starts(raw, bounds)

        # Each chunk from its first known state on; longer chunks come first, so those still running are a prefix.
        state, count, head = np.ones(len(begin), np.int32), np.zeros(len(begin), np.int64), size.copy()
        running = len(begin)
        for step in range(int(size[0])):
            running = int(np.searchsorted(-size, -step, "left")) if size[running - 1] <= step else running
            at = begin[:running] + step
            fresh = marks[at]
            now = np.where(fresh, 0, state[:running])
            head[:running] = np.where(fresh & (state[:running] == 1), step, head[:running])
            state[:running], gain = self._step(now, raw[at])
            count[:running] += gain

        # What comes before a chunk's first known state depends on the state that the chunk before it ends in.
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        waiting = np.flatnonzero(head > 0)
        before = state[back[order[waiting] - 1]].astype(np.int64)
        follower = np.full(len(order), -1)
        open_before = waiting[before == 1]
        follower[back[order[open_before] - 1]] = open_before
        known = before != 1
        count[waiting[known]] += self._composed(raw, begin, head, follower, waiting, np.where(known, before, 0))[known]
        return np.bincount(owner, weights=count, minlength=len(sizes)).astype(np.int64)


@lru_cache(1)
def _transducer(content: bytes) -> CountingTransducer:
    return CountingTransducer(merge_rules(content))


def text_token_counts(column: pa.Array, content: bytes) -> np.ndarray:
    """Tokens of each text. A special token's string in a text is one token and parts the text around it."""
    rules = merge_rules(content)
    raw, bounds = flat_utf8(column)
    whole = raw.tobytes()
    if not any(x.encode() in whole for x in rules.special):
        return _transducer(content).counts(raw, bounds)
    parts, owners = [], []
    extra = np.zeros(len(column), np.int64)
    for i, text in enumerate(column.to_pylist()):
        pieces = [text or ""]
        for special in rules.special:
            split = [x.split(special) for x in pieces]
            extra[i] += sum(len(x) - 1 for x in split)
            pieces = [y for x in split for y in x]
        parts += pieces
        owners += [i] * len(pieces)
    counts = _transducer(content).counts(*flat_utf8(pa.array(parts, pa.large_string())))
    return extra + np.bincount(owners, weights=counts, minlength=len(column)).astype(np.int64)


def count_tokens(
    texts: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text, as (id, n_bytes, n_tokens), without a shuffle.

    ``tokenizer`` is a byte-level byte-pair tokenizer file (default:
    byte_bpe_50k.json in TOKENIZER_DIR). Null and empty texts have no tokens.
    Rows with repeated or null ids each keep their own row, and other columns
    of the input are left out.
    """
    content = read_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 4 << 20):
            _, bounds = flat_utf8(part.column("text"))
            tokens = text_token_counts(part.column("text"), content)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(bounds)), pa.array(tokens)], ["id", "n_bytes", "n_tokens"])

    chosen = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    out = chosen.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long")
    return out.withColumnRenamed("id", id_column)
