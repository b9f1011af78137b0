"""Fingerprints of texts from locally consistent parsing.

A text is cut into phrases of a few bytes, those into phrases of phrases, and so
on. Deterministic coin tossing sets the cuts: each symbol is reduced, by the
lowest bit in which it differs from its neighbour, to one of six labels, and a
phrase begins at each local maximum. A cut depends on a few neighbours alone, so
two texts that share a passage name its inner phrases alike wherever it stands.
The fingerprint is a sketch of those names, and the share of equal places in two
fingerprints estimates the share of names that the texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.texts import flat_utf8, mix, text_slices

#: Places of a fingerprint; each shows as four hexadecimal digits.
PLACES = 64
#: Phrases of the first level are too short to tell texts apart.
FIRST_LEVEL, LAST_LEVEL = 2, 6
_RUN = np.uint64(0xD6E8FEB86659FD93)
_ORDER = np.multiply.accumulate(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def _labels(symbols: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """One of six labels for each symbol, unlike that of the symbol before it."""
    values = symbols
    for _ in range(4 if symbols.dtype == np.uint64 else 3):
        before = np.empty_like(values)
        before[1:] = values[:-1]
        before[opens] = ~values[opens]
        differ = values ^ before
        low = np.bitwise_count((differ & -differ) - values.dtype.type(1)).astype(np.uint8)
        values = low * np.uint8(2) + ((values >> low) & values.dtype.type(1)).astype(np.uint8)
    return values


def parse_phrases(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases that the symbols of each text fall into, and each text's first phrase."""
    fresh = np.ones(len(symbols), bool)
    fresh[1:] = symbols[1:] != symbols[:-1]
    opens = np.unique(bounds[:-1][np.diff(bounds) > 0])
    fresh[opens] = True
    runs = np.flatnonzero(fresh)
    length = np.diff(np.append(runs, len(symbols)))
    symbols = symbols[runs]
    opens = np.searchsorted(runs, opens)
    labels = _labels(symbols, opens)

    begins = np.zeros(len(symbols), bool)
    begins[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    begins[opens[1:] - 1] = False  # a text's last symbol has no neighbour behind it
    begins[opens] = True
    names = symbols.astype(np.uint64)
    names[length > 1] = mix(names[length > 1] + _RUN * length[length > 1].astype(np.uint64))
    starts = np.flatnonzero(begins)
    place = np.arange(len(symbols)) - np.repeat(starts, np.diff(np.append(starts, len(symbols))))
    phrases = mix(np.add.reduceat(mix(names + np.uint64(1)) * _ORDER[np.minimum(place, 63)], starts))
    return phrases, np.searchsorted(runs[starts], bounds)


def text_fingerprints(column: pa.Array) -> np.ndarray:
    """A row of ``PLACES`` numbers for each text; 0 marks a place that no phrase fell on."""
    symbols, bounds = flat_utf8(column)
    least = np.full(len(column) * PLACES, 0xFFFFFFFF, np.uint32)
    for level in range(1, LAST_LEVEL + 1):
        if not len(symbols):
            break
        symbols, bounds = parse_phrases(symbols, bounds)
        if level >= FIRST_LEVEL:
            drawn = mix(symbols)
            text = np.repeat(np.arange(len(column)), np.diff(bounds))
            np.minimum.at(least, text * PLACES + (drawn >> np.uint64(58)).astype(np.int64), drawn.astype(np.uint32))
    shown = 1 + mix(least.astype(np.uint64)) % np.uint64(65535)
    return np.where(least == 0xFFFFFFFF, 0, shown).astype(np.uint16).reshape(-1, PLACES)


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Share of equal places, row by row, among those filled in either; 1 for two empty texts."""
    filled = ((one != 0) | (other != 0)).sum(axis=1)
    equal = ((one == other) & (one != 0)).sum(axis=1)
    return np.where(filled == 0, 1.0, equal / np.maximum(filled, 1))


def as_hex(fingerprints: np.ndarray) -> list[str]:
    raw = fingerprints.astype(">u2").tobytes().hex()
    return [raw[i : i + 4 * PLACES] for i in range(0, len(raw), 4 * PLACES)]


def fingerprint_texts(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The fingerprint of every text, as (id, fingerprint), without a shuffle.

    Equal texts have equal fingerprints. Null and empty texts have the
    fingerprint of nothing, all zeros. Every row gives one row; columns other
    than the id are left out.
    """

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = as_hex(text_fingerprints(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.string())], ["id", "fingerprint"])

    chosen = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(named, f"id {kind}, fingerprint string").withColumnRenamed("id", id_column)


def compare_edited(
    texts: DataFrame, partitions: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """How far fingerprints show an edit: each text against a copy whose last third comes from the next document.

    Documents follow each other by descending id, and the first follows the
    last. The result has (id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next). Null texts count as empty.
    Rows with the same id stand beside each other; null ids come last.

    Texts are dealt once, by ranges of ids. The document that opens a range is
    sent to the range before it as well, so no task needs more than its range.
    """
    from hashlib import sha256

    chosen = texts.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    order = F.coalesce(F.col("id"), F.lit(-(2**63)))
    shares = [i / partitions for i in range(1, partitions)] or [0.5]
    cuts = chosen.select(order.alias("at")).agg(F.percentile_approx("at", shares, 10_000)).first()[0] or []
    part = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda cut: order <= cut)) if cuts else F.lit(0)
    opening = chosen.select(part.alias("part"), order.alias("at")).groupBy("part").agg(F.max("at").alias("at")).collect()
    opening = sorted((row["part"], row["at"]) for row in opening)  # one row a range
    before = [(at, opening[i - 1][0]) for i, (_, at) in enumerate(opening)] or [(0, 0)]
    placed = chosen.withColumn("part", part)
    opens = F.col("id").isin([at for at, _ in before]) | (F.col("id").isNull() & F.lit(before[-1][0] == -(2**63)))
    ranges_before = F.create_map(*[F.lit(x) for pair in before for x in pair])
    guests = placed.where(opens).withColumn("part", F.element_at(ranges_before, order))
    dealt = (
        placed.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
        .repartitionById(partitions, "part")
        .sortWithinPartitions("part", "guest", F.desc("id"), F.xxhash64("text"))
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None  # the row that still waits for the next one
        for batch in text_slices(batches, "text"):
            rows = pa.Table.from_batches([batch] if kept is None else [kept, batch]).combine_chunks().to_batches()[0]
            kept = rows.slice(len(rows) - 1)
            parts, guest = rows.column("part").to_pylist(), rows.column("guest").to_pylist()
            texts = [x or "" for x in rows.column("text").to_pylist()]
            own = [i for i in range(len(rows) - 1) if not guest[i] and parts[i] == parts[i + 1]]
            edited = []
            for i in own:
                size = len(texts[i]) // 3
                edited.append(texts[i][: len(texts[i]) - size] + texts[i + 1][:size])
            if not own:
                continue
            prints = text_fingerprints(rows.column("text"))
            after = text_fingerprints(pa.array(edited, pa.large_string()))
            at = np.array(own)
            yield pa.RecordBatch.from_pydict({
                "id": rows.column("id").take(pa.array(own)),
                "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
                "edited_sha256": [sha256(x.encode()).hexdigest() for x in edited],
                "fingerprint": as_hex(prints[at]), "edited_fingerprint": as_hex(after),
                "near_edited": likeness(prints[at], after), "near_next": likeness(prints[at], prints[at + 1]),
            })

    out = dealt.mapInArrow(
        compared, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")
    return out.withColumnRenamed("id", id_column)
