"""Mine phrases whose words occur together more often than chance.

Phrases of one to five words are counted in three passes over the texts. The first
two only count hashes: those of all pairs, then those of triples made of frequent
pairs. A filter of a fixed size remembers the frequent ones. The last pass counts
words and those phrases that pass the filter, or whose triples all do, so that few
phrases move between tasks as texts. The filter may let rare phrases through, never
hold back frequent ones, and exact counts decide.

The counts then form sorted streams. Merged in the order of their first words
with the phrases that begin with them, and in that of their last words with those
that end with them, they give both parts' counts of each cut, and the longer
phrases that make a phrase superfluous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.llm.texts import flat_utf8, mix, run_hashes, span_hashes, spans, text_slices
from marketstar.runtime import scratch_folder

WORDS, LEAST, TOP = 5, 100, 2000
UNKNOWN = "und"
#: Size of the filter for frequent phrases: 4 MB, which holds some four million of them well.
FILTER_BITS = 25
#: Low bits of a hash that are not counted, as fewer bytes then move. Phrases that share the other 40 pass the filter together.
SPARE_BITS = np.uint64(24)
#: Text bytes that are counted together before their counts are passed on.
SLICE_BYTES = 4 << 20

_BYTES = np.arange(256)
_BREAKS = np.isin(_BYTES, list(b".,;:!?\x0a\x0b\x0c\x0d"))
_INSIDE = ~_BREAKS & ~np.isin(_BYTES, list(b" \t"))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_PROBES = np.array([1, 0x9E3779B97F4A7C15], np.uint64)


@dataclass
class Words:
    """The words of some texts in order, each followed by a space in ``raw``."""

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Index of each word's text, and of the end of its piece.
    text: np.ndarray
    piece_end: np.ndarray
    hashes: np.ndarray
    #: A hash of each text's language.
    languages: np.ndarray

    def keys(self, first: np.ndarray, count: int) -> np.ndarray:
        """A hash of the ``count`` words from each place on and their language."""
        return mix(run_hashes(self.hashes, first, first + count) ^ self.languages[self.text[first]])

    def phrases(self, first: np.ndarray, count: int) -> pa.Array:
        """The text of ``count`` words from each place on, joined by single spaces."""
        starts, sizes = self.starts[first], self.ends[first + count - 1] - self.starts[first]
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        picked = self.raw[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)]
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(picked)).cast(pa.string())


def read_words(texts: pa.Array, languages: pa.Array) -> Words:
    """Lower-case A to Z, cut texts into pieces at punctuation and line ends, and those into words at blanks."""
    raw, bounds = flat_utf8(texts)
    raw = _LOWER[raw]
    starts, ends = spans(_INSIDE[raw], bounds)
    text = np.searchsorted(bounds, starts, "right") - 1
    breaks = np.concatenate(([0], np.cumsum(_BREAKS[raw])))[starts]
    last = np.flatnonzero(np.append((breaks[1:] != breaks[:-1]) | (text[1:] != text[:-1]), True)[: len(starts)])
    piece_end = np.repeat(last + 1, np.diff(np.concatenate(([0], last + 1))))
    hashes = span_hashes(raw, starts, ends)
    sizes = ends - starts
    spaced = np.full(sizes.sum() + len(sizes), 32, np.uint8)
    begin = np.cumsum(sizes + 1) - sizes - 1
    spaced[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = raw[_INSIDE[raw]]
    names = pc.dictionary_encode(languages)
    known = np.array([hash_of(name) for name in names.dictionary.to_pylist()], np.uint64)
    return Words(spaced, begin, begin + sizes, text, piece_end, hashes, known[names.indices.to_numpy()] if len(known) else known)


def hash_of(name: str) -> np.uint64:
    raw = np.frombuffer(name.encode() or b"\0", np.uint8)
    return span_hashes(raw, np.array([0]), np.array([len(raw)]))[0]


def _places(keys: np.ndarray) -> np.ndarray:
    return (keys[:, None] * _PROBES >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _passes(filter_: np.ndarray, keys: np.ndarray) -> np.ndarray:
    places = _places(keys)
    return ((filter_[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1)).all(axis=1)


def _short_keys(words: Words, first: np.ndarray, count: int) -> np.ndarray:
    return words.keys(first, count) >> SPARE_BITS << SPARE_BITS


def _begins(words: Words, count: int) -> np.ndarray:
    """Where phrases of ``count`` words begin."""
    every = np.arange(len(words.text))
    return every[every + count <= words.piece_end]


def _refused(words: Words, filter_: np.ndarray, count: int) -> np.ndarray:
    """How many words before each place begin no phrase of ``count`` words that passes the filter."""
    good, first = np.zeros(len(words.text), bool), _begins(words, count)
    good[first] = _passes(filter_, _short_keys(words, first, count))
    return np.concatenate(([0], np.cumsum(~good)))


def _made_of(words: Words, count: int, part: int, refused: np.ndarray) -> np.ndarray:
    """Where phrases of ``count`` words begin of whose parts of ``part`` words none was refused."""
    first = _begins(words, count)
    return first[refused[first + count - part + 1] == refused[first]]


def _count_hashes(batches: Iterator[pa.RecordBatch], count: int, filter_: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Hashes of all pairs, or of the triples whose pairs pass the filter, with their counts in a slice of text."""
    for part in text_slices(batches, "text", SLICE_BYTES):
        words = read_words(part.column("text"), part.column("lang"))
        first = _begins(words, 2) if count == 2 else _made_of(words, count, 2, _refused(words, filter_, 2))
        keys, times = np.unique(_short_keys(words, first, count), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], ["key", "times"])


def _count_phrases(batches: Iterator[pa.RecordBatch], most: int, filter_: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Words and phrases of up to ``most`` words with their counts in a slice of text, and all words under the empty phrase.

    Pairs and triples are only counted if they pass the filter, and longer phrases if all their triples do.
    """
    for part in text_slices(batches, "text", SLICE_BYTES):
        languages = part.column("lang")
        words = read_words(part.column("text"), languages)
        totals = np.bincount(words.text, minlength=len(part))
        yield pa.RecordBatch.from_arrays([languages, pa.array([""] * len(part)), pa.array(totals)], ["lang", "phrase", "times"])
        for count in range(1, most + 1):
            if count in (2, 3):
                refused = _refused(words, filter_, count)
            first = _begins(words, 1) if count == 1 else _made_of(words, count, min(count, 3), refused)
            _, seen, times = np.unique(words.keys(first, count), return_index=True, return_counts=True)
            first = first[seen]
            yield pa.RecordBatch.from_arrays(
                [languages.take(pa.array(words.text[first])), words.phrases(first, count), pa.array(times)], ["lang", "phrase", "times"])


def _filter_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bits of the filter that some hashes set, as (slot, bits)."""
    for part in batches:
        places = np.unique(_places(part.column("key").to_numpy().view(np.uint64)))
        bits = np.uint64(1) << (places & 63).astype(np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(places >> 6), pa.array(bits.view(np.int64))], ["slot", "bits"])


def frequent_filter(texts: DataFrame, least: int, words: int) -> np.ndarray:
    """A filter that all phrases of two or three words pass that occur ``least`` times, those of three only if ``words`` allows them."""
    filter_ = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    for count in range(2, min(words, 3) + 1):
        counted = texts.mapInArrow(lambda batches, count=count, known=filter_: _count_hashes(batches, count, known), "key long, times long")
        if count == 2:  # most pairs are rare, so a task that sums them before they are dealt out fills its memory for little
            counted = counted.repartition("key")
        frequent = counted.groupBy("key").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
        slots = frequent.select("key").mapInArrow(_filter_words, "slot long, bits long")
        slots = slots.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toPandas()
        filter_ = filter_.copy()
        filter_[slots["slot"].to_numpy(np.int64)] |= slots["bits"].to_numpy(np.int64).view(np.uint64)
    return filter_


def frequent_phrases(texts: DataFrame, least: int, words: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``words`` words that occur ``least`` times, as (lang, phrase, size, times), and all words by language."""
    filter_ = frequent_filter(texts, least, words)
    counted = texts.mapInArrow(lambda batches: _count_phrases(batches, words, filter_), "lang string, phrase string, times long")
    counted = counted.groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
    counted.where((F.col("times") >= least) | (F.col("phrase") == "")).write.parquet(f"{folder}/phrases")
    kept = texts.sparkSession.read.parquet(f"{folder}/phrases")
    totals = kept.where("phrase = ''").select("lang", F.col("times").alias("n"))
    return kept.where("phrase <> ''").withColumn("size", F.size(F.split("phrase", " "))), totals


def collocations(
    documents: DataFrame, least: int = LEAST, top: int = TOP, words: int = WORDS, text_column: str = "text", language_column: str = "lang"
) -> DataFrame:
    """The strongest phrases of each language, as (lang, rank, phrase, a, l, r, n, score).

    A phrase of 2 to ``words`` words that occurs a >= ``least`` times is cut in
    two; with l and r occurrences of its parts and n words in the language, the
    cut scores floor(1000 a n / (l r)). The cut with the lowest score counts, the
    first among equals. A phrase that always stands inside the same longer one is
    left out. Phrases rank by score, then by a, then in byte order.

    Words are parted by spaces and tabs, and phrases don't reach across
    punctuation or line ends. Only the case of A to Z is ignored. A null text is
    empty, and a null language is "und". Repeated rows all count.
    """
    folder = scratch_folder(documents.sparkSession, "collocations")
    texts = documents.select(
        F.coalesce(F.col(language_column), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counts, totals = frequent_phrases(texts, least, words, folder)

    # Phrases one word longer, by their first and by their last words.
    longer = counts.where("size > 2")
    inner = longer.select("lang", F.expr("substring_index(phrase, ' ', size - 1)").alias("phrase"), "times").unionByName(
        longer.select("lang", F.expr("substring_index(phrase, ' ', 1 - size)").alias("phrase"), "times"))
    candidates = counts.where("size > 1").join(inner.hint("merge"), ["lang", "phrase", "times"], "left_anti")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", F.col("times").alias("a"), "cut",
        F.expr("substring_index(phrase, ' ', cut)").alias("head"), F.expr("substring_index(phrase, ' ', cut - size)").alias("tail"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("times").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("times").alias("r"))
    scored = cuts.join(heads.hint("merge"), ["lang", "head"]).join(tails.hint("merge"), ["lang", "tail"]).join(totals, "lang")
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    scored = scored.select("*", (F.lit(1000) * (whole("a") * whole("n"))).alias("above"), (whole("l") * whole("r")).alias("below"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "a", "l", "r", "n")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return lowest.select("lang", "phrase", "best.*").withColumn("rank", F.row_number().over(order).cast("long")).where(
        F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
