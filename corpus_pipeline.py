"""From raw documents to training tokens: filter, remove copies and benchmark items, then encode and decode.

Each stage takes the session, the documents its predecessor kept, and the folder of the tables, and returns what it
keeps. ``run`` writes every stage's result as Parquet in the session's checkpoint folder and reads it back, so a lost
executor costs no earlier stage. Rows that share an id are one document: they stay or go together. Rows without an id
can't be judged by id and stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe, decontamination, near_copies, quality, toxicity
from orderlens.operators.materialize import materialize

TOXIC_FROM = 0.5
GOOD_FROM = 0.7


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on this corpus's labels, doesn't reject."""
    scores = toxicity.toxicity(docs, _labels(spark, folder), F.lit(True))
    return _without(docs, scores.filter(F.col("score") >= TOXIC_FROM))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality network, trained on this corpus's labels, doesn't reject."""
    scores = quality.quality(docs, _labels(spark, folder), F.lit(True))
    return _without(docs, scores.filter(F.col("score") < GOOD_FROM))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each class of copies and near copies."""
    return _without(docs, near_copies.near_copies(docs).filter("class_id <> doc_id"))


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, decontamination.find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_copies),
    ("benchmark", drop_benchmark),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids and decoded text of the documents that pass every stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
