"""The corpus operators applied to whole tables: each function takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe, decontamination, near_copies, near_vectors, neighbours, quality, token_counts, token_files, toxicity, warc
from orderlens.llm.files import new_folder

END_OF_DOCUMENT = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    path = _tokenizer("word_bpe_49k.json")
    decoded = bpe.decode(bpe.encode(_table(spark, folder, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back: place, length and checksum of each document's ids."""
    out = new_folder(spark, "token-files")
    path = _tokenizer("word_bpe_49k.json")
    token_files.write_token_files(_table(spark, folder, "documents"), out, path, END_OF_DOCUMENT)
    rows = token_files.read_token_files(spark, out)
    return rows.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and read them back: each record's type, length, digest and what it refers to."""
    out = new_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), out)
    return warc.read_archives(spark, out).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def held_out(buckets: int, kept: int) -> Column:
    """Rows set aside for measuring a classifier, by a checksum of the document id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(buckets)) == kept


def _predicted(scores: DataFrame, out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document, learned from three quarters of the labels."""
    out = held_out(4, 2)
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return _predicted(quality.quality(docs, labels, ~out), out, 0.7)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of toxicity of every document, learned from four fifths of the labels."""
    out = held_out(5, 0)
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return _predicted(toxicity.toxicity(docs, labels, ~out), out, 0.5)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that was found."""
    return decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, searched among all."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of copies and near copies that every document belongs to."""
    return near_copies.near_copies(_table(spark, folder, "documents"))


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Links and class of every vector; the one with the smallest id of each class is kept."""
    found = near_vectors.near_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
