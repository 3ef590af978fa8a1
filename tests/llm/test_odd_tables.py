"""Every corpus operator and pipeline stage on odd and on empty tables, with extra columns named like those it makes itself.

All texts here are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import bpe, decontamination, near_copies, neighbours, quality, token_counts, token_files, toxicity, warc
from orderlens.llm.chat import format_chats
from orderlens.llm.files import new_folder

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
CLASHING = ("class_id", "item_id", "score", "ids", "n_tokens", "start", "sections", "decoded", "held_out", "label", "key", "copy",
            "size", "digest", "payload", "band", "cell", "idf", "id", "part")
DOCS = [(1, None), (2, ""), (3, "word " * 200_000), (4, "same text of some words here"), (4, "same text of some words here"),
        (5, "same text of some words here"), (None, "no id"), (None, None), (6, "\x00\x1c ﻿ ..."), (-7, "ЖЖ 日本語 😀")]


def _with_clashes(df):
    return df.withColumns({c: F.lit("x") for c in CLASHING if c not in df.columns})


@pytest.fixture(params=["odd", "empty"])
def docs(spark, request):
    rows = DOCS if request.param == "odd" else []
    return _with_clashes(spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string")))


@pytest.fixture()
def folder(spark, tmp_path):
    """Labels and benchmark items for the stages, with rows that say nothing."""
    labels = [(4, 1, 0), (5, 0, 1), (5, 0, 1), (None, 1, 1), (1, None, None), (99, 1, 0)]
    _with_clashes(spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).write.parquet(str(tmp_path / "labels.parquet"))
    items = [(1, None), (None, "same text of some words here"), (2, ""), (2, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_tokens(spark, docs):
    n = docs.count()
    assert bpe.decode(bpe.encode(docs, WORDS), WORDS).count() == n
    assert token_counts.count_tokens(docs, BYTES).count() == n
    out = new_folder(spark, "test")
    token_files.write_token_files(docs, out, WORDS, 2)
    back = token_files.read_token_files(spark, out).collect()
    assert len(back) == n and sorted(r.start for r in back) == sorted({r.start for r in back})


def test_documents_are_scored_and_grouped(spark, docs, folder):
    n, labels = docs.count(), spark.read.parquet(f"{folder}/labels.parquet")
    for model in (toxicity.toxicity, quality.quality):
        for known in (labels, labels.limit(0)):
            scores = model(docs, known, F.lit(True)).collect()
            assert len(scores) == n and all(0 <= r.score <= 1 for r in scores)
    classes = near_copies.near_copies(docs).collect()
    assert len(classes) == docs.filter("doc_id is not null").count()
    assert {r.class_id for r in classes if r.doc_id in (4, 5)} <= {4}
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    for few in (items, items.limit(0)):
        assert {r.doc_id for r in decontamination.find_items(docs, few).collect()} <= {4, 5}


def test_every_stage_keeps_columns_and_unlabelled_rows(spark, docs, folder):
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder)
        rows = kept.collect()
        assert len(rows) <= docs.count()
        if docs.count():
            assert sum(r.doc_id is None for r in rows) == 2, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns, name


def test_empty_pages_chats_and_vectors(spark):
    pages = _with_clashes(spark.createDataFrame([], "page_id long, url string, html string"))
    out = new_folder(spark, "test")
    warc.write_archives(pages, out)
    assert warc.read_archives(spark, out).count() == 0
    chats = _with_clashes(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert format_chats(chats).count() == 0
    vectors = _with_clashes(spark.createDataFrame([], "vec_id long, embedding array<double>"))
    assert neighbours.nearest_neighbours(vectors, F.lit(True)).count() == 0


def test_odd_pages_chats_and_vectors_with_clashing_columns(spark):
    pages = _with_clashes(spark.createDataFrame([(1, None, "a"), (2, "u", "a"), (2, "u", "a"), (None, None, None)],
                                                "page_id long, url string, html string"))
    out = new_folder(spark, "test")
    warc.write_archives(pages, out)
    assert warc.read_archives(spark, out).count() == 4
    chats = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, None, None), (None, None, None, None)]
    assert format_chats(_with_clashes(spark.createDataFrame(chats, "conv_id long, turn long, role string, text string"))).count() == 2
    vectors = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (None, [1.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [None, 1.0])]
    found = neighbours.nearest_neighbours(_with_clashes(spark.createDataFrame(vectors, "vec_id long, embedding array<double>")),
                                          F.col("vec_id") == 1).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 0.0), (3, 2 ** 0.5)]
