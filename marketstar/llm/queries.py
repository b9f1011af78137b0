"""Each operator over the whole tables of a folder, as functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm import (
    bpe_codec, centroids, chat_examples, collocations, fingerprints, languages, licences, line_chunks, mixing, near_duplicates,
    nearest_vectors, token_counts, token_files,
)
from marketstar.runtime import default_partitions, scratch_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    counted = token_counts.count_tokens(_table(spark, tables_dir, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text decoded from them."""
    encoded = bpe_codec.encode_texts(_table(spark, tables_dir, "documents"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to packed files, then read back where each stands and its checksum."""
    folder = scratch_folder(spark, "token-files")
    return token_files.read_token_files(token_files.write_token_files(_table(spark, tables_dir, "documents"), folder))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources with weights 3, 1, 2 takes."""
    shares = mixing.mixed_shares(_table(spark, tables_dir, "documents"))
    return shares.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, and how near it is to an edited copy's and to the next document's."""
    return fingerprints.compare_edited(_table(spark, tables_dir, "documents"), default_partitions(spark))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    cleaned = line_chunks.remove_repeated_chunks(_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence that each document is or names."""
    return licences.scan_licences(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document and every web page.

    Documents have a declared language and a source; pages have markup and an
    address. Each row has the id of one or the other.
    """
    documents = _table(spark, tables_dir, "documents")
    model = languages.fit_trigrams(documents.select("text", F.col("lang").alias("language")))
    pages = languages.page_parts(_table(spark, tables_dir, "pages"))
    texts = documents.select(
        "doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host")
    ).unionByName(pages.withColumn("doc_id", F.lit(None).cast("long")))
    found = languages.identify_languages(
        texts, model, F.struct("doc_id", "page_id"), F.col("text"), F.col("declared"), F.col("host"))
    return found.select("key.doc_id", "language", "confidence", "accepted", "key.page_id")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations as one example for each reply, and digest what the examples hold when read back."""
    read = chat_examples.read_examples(chat_examples.chat_examples(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("replies", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 numbers, among 16, with distances and the final centroids' digests."""
    return centroids.cluster_vectors(_table(spark, tables_dir, "embeddings"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))
