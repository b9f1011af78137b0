"""Remove passages that several documents share, by content-defined chunks of lines.

A rolling hash over the hashes of lines covers, from each line on, as many lines as
hold enough words. Wherever it is least among its neighbours, a chunk begins. The
choice depends on the lines near it only, so a shared passage has chunks in common
wherever it stands. Chunks that occur more than once grow over the equal lines
beside them, which covers a passage from its first line to its last. Runs of lines
that occur more than once are compared byte by byte, and all but the first are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketstar.llm.texts import SPACES, flat_utf8, run_hashes, span_hashes, spans, text_slices
from marketstar.runtime import scratch_folder

#: Words that a chunk must have. A shared run of lines with twice as many always has a chunk in common.
MIN_WORDS = 20
_RUN = pa.struct([("line", pa.int32()), ("lines", pa.int32()), ("hash", pa.int64())])


def _chosen(rolling: np.ndarray, words: np.ndarray, reach: int) -> np.ndarray:
    """Places whose hash is the least of those that begin within ``reach`` words from some place on."""
    least, place = rolling.copy(), np.arange(len(rolling))
    for step in range(1, min(reach, len(rolling))):  # every place has at least one word
        near = np.flatnonzero(words[step:] - words[:-step] < reach)
        if not len(near):
            break
        near = near[rolling[near + step] < least[near]]
        least[near] = rolling[near + step]
        place[near] = near + step
    return np.unique(place)


def find_chunks(raw: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, ...]:
    """The chunks of all texts, each with the runs of lines that it may grow to.

    Returns each chunk's text and first run, and each run's first line, number of
    lines and hash. A chunk's first run is the chunk itself. A line of enough words
    is always a chunk by itself.
    """
    breaks = np.flatnonzero(raw == 10)
    starts = np.sort(np.concatenate((bounds[:-1], breaks + 1)))
    ends = np.sort(np.concatenate((breaks, bounds[1:])))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(breaks, bounds)) + 1)
    opens = np.flatnonzero(np.diff(text, prepend=-1))
    closes = np.append(opens[1:], len(text))
    words = np.searchsorted(spans(~SPACES[raw], bounds)[0], np.append(starts, len(raw)))  # before each line
    lines = span_hashes(raw, starts, ends)

    filled = np.flatnonzero(np.diff(words))
    before = words[filled]
    close = np.searchsorted(words, before + min_words)
    whole = np.flatnonzero(close <= closes[text[filled]])
    apart = before[whole] + text[filled[whole]] * min_words  # so that no text reaches into the next
    at = whole[_chosen(run_hashes(lines, filled[whole], close[whole]), apart, min_words)]
    close, owner = close[at], text[filled[at]]

    # Back to lines that begin less than a chunk before, and on to those less than two behind, up to the next long line.
    back = at - np.maximum(np.searchsorted(before, before[at] - min_words, "right"), np.searchsorted(filled, opens[owner]))
    behind = np.searchsorted(filled, close)
    long = np.append(np.flatnonzero(words[filled + 1] - before >= min_words), len(filled))
    until = np.minimum(np.searchsorted(before, words[close] + 2 * min_words), np.searchsorted(filled, closes[owner]))
    on = np.maximum(np.minimum(until, long[np.searchsorted(long[:-1], behind)]) - behind, 0)

    first = np.concatenate(([0], np.cumsum(1 + back + on)))
    chunk = np.repeat(np.arange(len(at)), np.diff(first))
    step = np.arange(first[-1]) - first[chunk]
    earlier = np.where(step <= back[chunk], step, 0)
    later = step - back[chunk]
    begin = filled[at[chunk] - earlier]
    end = np.where(later > 0, filled[np.minimum(behind[chunk] + later, len(filled)) - 1] + 1, close[chunk])
    return owner, first, begin - opens[owner[chunk]], end - begin, run_hashes(lines, begin, end)


def _chunks(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        text, first, line, lines, hashes = find_chunks(*flat_utf8(part.column("text")), min_words)
        runs = pa.StructArray.from_arrays(
            [pa.array(line, pa.int32()), pa.array(lines, pa.int32()), pa.array(hashes.view(np.int64))], fields=list(_RUN))
        yield pa.RecordBatch.from_pydict({
            "id": part.column("id").take(pa.array(text)), "chunk": pa.array(hashes[first[:-1]].view(np.int64)),
            "runs": pa.ListArray.from_arrays(pa.array(first, pa.int32()), runs)})


def _chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        hashes, texts = [], []
        for text, chunks in zip(part.column("text").to_pylist(), part.column("chunks").to_pylist()):
            split = text.split("\n")
            for chunk in chunks:
                hashes.append(chunk["hash"])
                texts.append("\n".join(split[chunk["line"] : chunk["line"] + chunk["lines"]]))
        yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(texts, pa.string())], ["hash", "chunk"])


def _without_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        texts, removed = [], []
        for text, chunks in zip(part.column("text").to_pylist(), part.column("chunks").to_pylist()):
            gone = {i for chunk in chunks or () for i in range(chunk["line"] + chunk["kept"], chunk["line"] + chunk["lines"])}
            if gone:
                lines, last = text.split("\n"), None
                for i in sorted(gone):  # blank lines between removed lines go with them
                    if last is not None and not any(map(str.strip, lines[last + 1 : i])):
                        gone.update(range(last + 1, i))
                    last = i
                text = "\n".join(line for i, line in enumerate(lines) if i not in gone)
            texts.append(text)
            removed.append(len(gone))
        yield pa.RecordBatch.from_arrays(
            [part.column("row"), pa.array(texts, pa.string()), pa.array(removed, pa.int32())], ["row", "text", "removed"])


def remove_repeated_chunks(
    documents: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id", text_column: str = "text",
    removed_column: str = "removed_lines",
) -> DataFrame:
    """All documents with their columns, their texts without repeated passages, and the number of lines removed.

    The first occurrence stays: that of the smallest id, then the earliest line.
    Every shared run of whole lines with twice ``min_words`` words is found, and
    many with ``min_words``. Shorter runs stay. Where a passage overlaps its own
    first occurrence, the lines of that stay. Null texts stay null, and empty
    texts and rows with a null id stay as they are. Rows that share an id are
    treated alike. A column of the input that is called like ``removed_column``
    is replaced.
    """
    spark = documents.sparkSession
    folder = scratch_folder(spark, "line-chunks")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    kind = texts.schema["id"].dataType.simpleString()
    texts.mapInArrow(
        lambda batches: _chunks(batches, min_words), f"id {kind}, chunk long, runs array<struct<line int, lines int, hash long>>"
    ).write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    shared = chunks.groupBy("chunk").agg(F.count("*").alias("times")).where("times > 1").select("chunk")
    chunks.join(shared, "chunk").select("id", F.inline("runs")).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    place = F.struct("id", "line")
    repeated = runs.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").drop("last")
    # Lines at the start of a chunk that its first occurrence holds too; that one is kept whole.
    kept = F.when(F.col("id") == F.col("first.id"), F.greatest(F.lit(0), F.col("first.line") + F.col("lines") - F.col("line"))).otherwise(0)
    runs.join(repeated, "hash").groupBy("id").agg(
        F.collect_set(F.struct("line", "lines", "hash", kept.alias("kept"))).alias("chunks")
    ).write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")

    # Bytes are equal throughout a group exactly if its least and greatest text are.
    differing = (
        texts.join(repeated.hint("merge"), "id").mapInArrow(_chunk_texts, "hash long, chunk string")
        .groupBy("hash").agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
        .where("least <> most").select("hash")
    )
    differing.write.parquet(f"{folder}/differing")
    differing = spark.read.parquet(f"{folder}/differing")
    going = repeated.select("id", F.explode("chunks").alias("chunk")).where("chunk.kept < chunk.lines").join(
        differing, F.col("chunk.hash") == differing["hash"], "left_anti"
    ).groupBy("id").agg(F.collect_list(F.struct("chunk.line", "chunk.lines", "chunk.kept")).alias("chunks"))

    rows = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"),
        F.struct(*[F.col(f"`{c}`") for c in documents.columns if c not in (text_column, removed_column)]).alias("row"))
    shape = T.StructType([rows.schema["row"], T.StructField("text", T.StringType()), T.StructField("removed", T.IntegerType())])
    cleaned = rows.join(going.hint("merge"), "id", "left").select("row", "text", "chunks").mapInArrow(_without_chunks, shape)
    names = [c for c in documents.columns if c != removed_column]
    return cleaned.select(
        *[F.col("text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in names],
        F.col("removed").alias(removed_column))
