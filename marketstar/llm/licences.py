"""Find licences by the digests of canonical texts.

Case, punctuation, white space, copyright lines, titles and spelling variants
don't change what a licence says. Texts are brought to a form without them, and
the digest of the whole text is looked up among those of known licences. Each
short line is looked up among known notices in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm.licence_texts import DIGESTS, HEADERS, NAMES, OPENINGS, RESERVED, TEXTS

#: Spellings of the same word, in canonical form.
EQUIVALENT = {"licence": "license", "sub license": "sublicense", "non infringement": "noninfringement",
              "authorisation": "authorization", "organisation": "organization"}
#: Lines that differ between copies of a licence: who holds the copyright since when. A sentence may also break before "copyright".
_HOLDER = r"^((portions )?copyright (.* )?(c|(19|20)\d\d)( .*)?|c (19|20)\d\d .*|)$"
#: Lines that may stand above a licence's first sentence: titles, versions, addresses and reservations.
_ABOVE = r"^((the )?[a-z0-9 ]{1,40} license( .{0,80})?|version [0-9 ]+.{0,30}|https? .*|copyright .*|all rights reserved)$"


def canonical_lines(text: Column) -> Column:
    """The lines of a text in small letters and digits, with single spaces between words."""
    plain = F.regexp_replace(F.lower(F.regexp_replace(text, "[©]", " copyright ")), r"[^\p{L}\p{N}\n]+", " ")
    for other, usual in EQUIVALENT.items():
        plain = F.replace(plain, F.lit(other), F.lit(usual))
    return F.transform(F.split(plain, "\n", -1), lambda line: F.trim(line))


def whole_digest(lines: Column) -> Column:
    """Digest of all that canonical lines say from the first sentence on, wherever they break."""
    said = F.filter(lines, lambda line: ~line.rlike(_HOLDER))
    begin = F.array_position(F.transform(said, lambda line: line.rlike(_ABOVE)), F.lit(False))
    return F.sha2(F.array_join(F.when(begin > 0, F.slice(said, begin.cast("int"), F.size(said))).otherwise(F.array().cast("array<string>")), " "), 256)


def known_digests(spark: SparkSession) -> DataFrame:
    """Digests of the known licence texts and notices, as (kind, digest, licence); a few hundred rows."""
    notices = [(f"{opening} {name}", licence) for licence, names in NAMES.items() for name in names for opening in OPENINGS]
    texts = spark.createDataFrame(list(TEXTS.items()), "licence string, text string")
    notices = spark.createDataFrame([*notices, *HEADERS, RESERVED], "text string, licence string")
    digests = spark.createDataFrame(
        [("text", digest, licence) for licence, known in DIGESTS.items() for digest in known], "kind string, digest string, licence string")
    lines = lambda df: df.withColumn("lines", canonical_lines(F.col("text")))
    return lines(texts).select(F.lit("text").alias("kind"), whole_digest(F.col("lines")).alias("digest"), "licence").unionByName(
        lines(notices).select(F.lit("notice").alias("kind"), F.sha2(F.col("lines")[0], 256).alias("digest"), "licence")).unionByName(digests)


def scan_licences(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licence that each document is, and those that its lines name, as (id, licence, notices).

    ``licence`` is the SPDX identifier of the licence whose text the whole
    document is, or null. ``notices`` lists, in order and once each, the
    licences of lines that are a notice and nothing else. Null and empty texts
    have neither. Every row gives one row, and rows that share an id share what
    is found. Other columns are left out.
    """
    known = known_digests(documents.sparkSession)
    longest = max(len(f"{o} {n}") for o in OPENINGS for names in NAMES.values() for n in names)
    longest = max(longest, *(len(line) for line, _ in HEADERS))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    lines = rows.select("id", canonical_lines(F.col("text")).alias("lines")).where("lines IS NOT NULL")
    short = F.filter("lines", lambda line: (F.length(line) > 0) & (F.length(line) <= longest))
    digests = lines.select("id", F.explode(F.concat(
        F.array(F.struct(F.lit("text").alias("kind"), whole_digest(F.col("lines")).alias("digest"))),
        F.transform(F.array_distinct(short), lambda line: F.struct(F.lit("notice").alias("kind"), F.sha2(line, 256).alias("digest"))),
    )).alias("part"))
    found = digests.select("id", "part.*").join(F.broadcast(known), ["kind", "digest"]).groupBy("id").agg(
        F.min(F.when(F.col("kind") == "text", F.col("licence"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(F.col("kind") == "notice", F.col("licence")))).alias("notices"))
    ids = rows.select("id")
    return ids.join(found, ids["id"].eqNullSafe(found["id"]), "left").select(
        ids["id"].alias(id_column), "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
