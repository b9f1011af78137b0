"""Turn raw documents into token ids for training, in five stages.

Each stage takes (spark, documents, tables_dir) and returns the documents that it
keeps; the last returns their token ids and the text decoded from them. Between stages the documents are written
as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm import bpe_codec, languages, line_chunks, mixing, near_duplicates
from marketstar.runtime import scratch_folder


def keep_known_languages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in none of the corpus's languages, those without any letters among them."""
    model = languages.fit_trigrams(documents.select("text", F.col("lang").alias("language")))
    found = languages.identify_languages(
        documents, model, F.col("doc_id"), F.col("text"), F.col("lang"), F.col("source")).where("accepted")
    return documents.join(found.hint("merge"), documents["doc_id"].eqNullSafe(found["key"]), "left_semi")


def remove_repeated_lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Leave each shared passage in one document, and drop documents of which nothing else is left."""
    cleaned = line_chunks.remove_repeated_chunks(documents, removed_column="_removed_lines")
    left = cleaned.where((F.col("_removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return left.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in documents.columns])


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(documents)
    return documents.join(groups.where("doc_id <> group_id").select("doc_id").hint("merge"), "doc_id", "left_anti").select(*documents.columns)


def mix_to_source_weights(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents of each source as often as the source's weight asks; some rows repeat."""
    return mixing.mix_sources(documents)


def encode_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every mixed document and the text that they decode to, as (doc_id, ids, decoded)."""
    return bpe_codec.encode_texts(documents)


STAGES = [
    ("languages", keep_known_languages),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_to_source_weights),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    documents, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), scratch_folder(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, documents, tables_dir).write.parquet(f"{folder}/{i}")
        documents = spark.read.parquet(f"{folder}/{i}")
    return documents
