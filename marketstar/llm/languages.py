"""Language identification that weighs the text against what its address and markup say.

Bayes' rule adds up four kinds of evidence for each language: how likely the text
is under a model of byte trigrams, how often pages in that language declare the
language that this one declares, how often they have its address suffix, and how
common the language is on the host. A host with few texts is judged by its domain
and a small domain by the whole corpus. All shares come from grouped counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.texts import FOLDED_CODES, flat_utf8, mix, text_slices
from marketstar.runtime import scratch_folder

CELL_BITS = 15
#: Labelled texts of each language that the trigram model is fitted on, about.
SAMPLE_TEXTS = 20_000
#: A long text weighs no more than this many independent trigrams.
TEXT_WEIGHT = 40
#: A text of fewer trigrams is never taken for one in another language.
FEW_TRIGRAMS = 12
#: Texts of the level above that a host or domain is mixed with.
PRIOR_TEXTS = 20.0
UNKNOWN = "und"


@dataclass
class TrigramModel:
    """Logarithms of trigram shares: a row for each language, a column for each cell of trigrams."""

    languages: list[str]
    shares: np.ndarray


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cell of each trigram of bytes, each text's first, and whether it has letters.

    White space, digits and signs count alike.
    """
    raw, bounds = flat_utf8(column)
    letter = (raw >= 128) | ((raw | 32) - np.uint8(97) < 26)
    codes = np.where(letter, FOLDED_CODES[raw], np.uint64(1))
    sums = np.zeros(len(raw), np.uint64)
    if len(raw) > 2:
        sums[:-2] = codes[:-2] + codes[1:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[2:] * np.uint64(0xC2B2AE3D27D4EB4F)
    at = np.arange(len(raw))
    keep = (at + 2 < np.repeat(bounds[1:], np.diff(bounds))) & (sums != np.uint64(1 + 0x9E3779B97F4A7C15 + 0xC2B2AE3D27D4EB4F & (1 << 64) - 1))
    cells = (mix(sums[keep]) >> np.uint64(64 - CELL_BITS)).astype(np.int64)
    letters = np.concatenate(([0], np.cumsum(letter)))[bounds]
    return cells, np.concatenate(([0], np.cumsum(keep)))[bounds], np.diff(letters) > 0


def fit_trigrams(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> TrigramModel:
    """Fit the text model on rows of (text, language). Of each language about ``sample_texts`` are drawn, by a hash of the text, or all if it has fewer."""
    labelled = labelled.where("text IS NOT NULL AND language IS NOT NULL")
    sizes = labelled.groupBy("language").count().where(F.col("count") > sample_texts).collect()
    every = F.lit(1)
    for language, count in sizes:
        every = F.when(F.col("language") == language, round(count / sample_texts)).otherwise(every)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in text_slices(batches, "text"):
            cells, first, _ = _trigrams(part.column("text"))
            languages = np.array(part.column("language").to_pylist())
            owner = np.repeat(languages, np.diff(first))
            for language in set(languages.tolist()):
                found = np.bincount(cells[owner == language], minlength=1 << CELL_BITS)
                totals[language] = totals.get(language, 0) + found
        for language, found in totals.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"language": [language] * len(used), "cell": used, "times": found[used]})

    sample = labelled.where(F.pmod(F.xxhash64("text"), every) == 0).select("text", "language")
    found = sample.mapInArrow(counted, "language string, cell long, times long").groupBy("language", "cell").agg(
        F.sum("times").alias("times")).toPandas()  # a fixed number of cells for each language
    languages = sorted(found["language"].unique())
    counts = np.full((len(languages), 1 << CELL_BITS), 0.1)
    for i, language in enumerate(languages):
        own = found[found["language"] == language]
        counts[i, own["cell"]] += own["times"]
    return TrigramModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _scored(batches: Iterator[pa.RecordBatch], model: TrigramModel) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        cells, first, letters = _trigrams(part.column("text"))
        size = np.diff(first)
        scores = np.zeros((len(part), len(model.languages)))
        for i, shares in enumerate(model.shares):
            sums = np.concatenate(([0], np.cumsum(shares[cells], dtype=np.float64)))
            scores[:, i] = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(size, 1)
        # Evenly spread trigrams are what a text in none of the languages looks like; a few can't tell.
        like = scores.max(axis=1, initial=-np.inf) > -CELL_BITS * np.log(2)
        known, readable = letters & like & (size > 0), letters & (like | (size < FEW_TRIGRAMS))
        scores *= np.minimum(size, TEXT_WEIGHT)[:, None]
        best = np.where(known, scores.argmax(axis=1) if len(model.languages) else 0, -1)
        columns = [part.column(c) for c in ("key", "declared", "suffix", "host", "domain")]
        lists = pa.ListArray.from_arrays(
            pa.array(np.arange(len(part) + 1, dtype=np.int32) * len(model.languages)), pa.array(scores.ravel()))
        yield pa.RecordBatch.from_arrays([*columns, lists, pa.array(best, pa.int32()), pa.array(readable)],
                                         ["key", "declared", "suffix", "host", "domain", "scores", "best", "readable"])


def _by_language(rows: DataFrame, column: str, count: int) -> DataFrame:
    """How many texts of each language a value of the column has, by what their text alone says."""
    times = F.array(*[F.count_if(F.col("best") == i).cast("double") for i in range(count)])
    return rows.where(F.col(column).isNotNull() & (F.col("best") >= 0)).groupBy(F.col(column).alias(f"{column}_key")).agg(
        times.alias(f"{column}_times"))


def identify_languages(
    texts: DataFrame, model: TrigramModel, key: Column, text: Column, declared: Column | None = None, address: Column | None = None,
) -> DataFrame:
    """The most likely language of every text, as (key, language, confidence, accepted).

    ``declared`` is the language that the markup declares, and ``address`` a
    host name. Either may be null, and then says nothing. A text with no
    letters (null and empty ones among them), or one that looks like none of
    the model's languages, is in language ``und`` and not accepted; all others
    are. Each input row gives one row.
    """
    spark, languages = texts.sparkSession, model.languages
    nothing = F.lit(None).cast("string")
    host = F.lower(address if address is not None else nothing)
    labels = F.split(host, r"\.", -1)
    rows = texts.select(
        key.alias("key"), text.alias("text"), F.lower(declared if declared is not None else nothing).alias("declared"),
        F.when(F.size(labels) > 1, F.element_at(labels, -1)).alias("suffix"), host.alias("host"),
        F.when(F.size(labels) > 1, F.array_join(F.slice(labels, -2, 2), ".")).alias("domain"))
    kind = rows.schema["key"].dataType.simpleString()
    folder = scratch_folder(spark, "languages")
    rows.mapInArrow(lambda batches: _scored(batches, model),
                    f"key {kind}, declared string, suffix string, host string, domain string, scores array<double>, best int, readable boolean"
                    ).write.parquet(folder)
    rows = spark.read.parquet(folder)
    if not languages:
        return rows.select("key", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted"))

    n = len(languages)
    totals = rows.agg(*[F.count_if(F.col("best") == i) for i in range(n)]).first()
    overall = [(t + 1) / (sum(totals) + n) for t in totals]
    for column in ("declared", "suffix", "host", "domain"):
        counts = _by_language(rows, column, n)
        rows = rows.join(counts, rows[column] == counts[f"{column}_key"], "left").drop(f"{column}_key")

    def times(column: str, i: int) -> Column:
        return F.coalesce(F.col(f"{column}_times")[i], F.lit(0.0))

    def sum_of(column: str) -> Column:
        return sum((times(column, i) for i in range(n)), F.lit(0.0))

    def posterior(i: int) -> Column:
        own = F.when(F.col("best") == i, 1.0).otherwise(0.0)  # a text is no evidence for itself
        counted = F.when(F.col("best") >= 0, 1.0).otherwise(0.0)
        share = F.lit(overall[i])
        for column in ("domain", "host"):
            mixed = (times(column, i) - own + PRIOR_TEXTS * share) / (sum_of(column) - counted + PRIOR_TEXTS)
            share = F.when(F.col(f"{column}_times").isNotNull(), mixed).otherwise(share)
        found = F.col("scores")[i] + F.log(share)
        for column in ("declared", "suffix"):
            given = (F.greatest(times(column, i) - own, F.lit(0.0)) + 0.5) / (totals[i] + 1.0)
            found += F.when(F.col(f"{column}_times").isNotNull(), F.log(given)).otherwise(0.0)
        return found

    scored = rows.select("key", "readable", F.array(*map(posterior, range(n))).alias("posterior"))
    most = F.array_max("posterior")
    choice = F.element_at(F.array(*map(F.lit, languages)), F.array_position("posterior", most).cast("int"))
    total = F.aggregate("posterior", F.lit(0.0), lambda total, x: total + F.exp(x - F.array_max("posterior")))
    known = F.col("readable")
    return scored.select(
        "key", F.when(known, choice).otherwise(UNKNOWN).alias("language"), F.when(known, 1 / total).otherwise(0.0).alias("confidence"),
        known.alias("accepted"))


def _without_entities(texts: pd.Series) -> pd.Series:
    return texts.map(unescape, na_action="ignore")


def page_parts(pages: DataFrame) -> DataFrame:
    """Visible text, declared language and host of web pages, from their columns ``url`` and ``html``, with ``page_id``."""
    decoded = F.pandas_udf(_without_entities, "string")
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    return pages.select(
        "page_id", decoded(F.regexp_replace("html", hidden, " ")).alias("text"),
        F.nullif(F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]+)""", 1), F.lit("")).alias("declared"),
        F.nullif(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1), F.lit("")).alias("host"))
