"""The corpus operators against the libraries they agree with, plain versions, round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import bpe, decontamination, near_copies, neighbours, quality, token_counts, token_files, toxicity, warc
from orderlens.llm.chat import format_chats, parse
from orderlens.llm.files import new_folder

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD_TEXTS = [
    None, "", "   ", "it's 'start ''s 's's we'll I'Ve", "ΣΑΣ İstanbul ﬁ é é", "<|endoftext|>x<|startoftext|>'s", "日本語 x² ٣٤",
    "a" * 3000, "!!!???'''ss", "a\x85b​c\x1c हिन्दी", "😀👍🏽 ok_1_", "thorreou ouononing lysha " * 2000, "same", "same",
]
DOCS = "doc_id long, text string, key string, ids string, score string"


def _docs(spark, texts):
    return spark.createDataFrame([(k, t, "x", "y", "z") for k, t in enumerate(texts)], DOCS)


def test_encoding_and_decoding_agree_with_the_library(spark):
    library = Tokenizer.from_file(WORDS)
    rows = bpe.decode(bpe.encode(_docs(spark, ODD_TEXTS), WORDS), WORDS).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_keep_all_ids_in_order(spark):
    library, folder = Tokenizer.from_file(WORDS), new_folder(spark, "test")
    token_files.write_token_files(_docs(spark, ODD_TEXTS), folder, WORDS, 2)
    start = 0
    for row in token_files.read_token_files(spark, folder).orderBy("doc_id").collect():
        ids = [*library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_packed_values_come_back():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(values) + 1):
        assert token_files.unpack(*token_files.pack(values[:n]), n).tolist() == values[:n].tolist()


def test_tokens_of_sections_add_up(spark):
    rows = token_counts.count_tokens(_docs(spark, [*ODD_TEXTS, "one\n\ntwo\r\nthree"]), BYTES).collect()
    for row in rows:
        text = (ODD_TEXTS[row.doc_id] if row.doc_id < len(ODD_TEXTS) else "one\n\ntwo\r\nthree") or ""
        assert row.n_tokens == sum(s.n_tokens for s in row.sections)
        assert len(text.encode()) == sum(s.bytes for s in row.sections)
    assert token_counts.attribute(np.array([2, 3, 1]), np.array([1, 3, 2])).tolist() == [1, 1, 1]


def test_chats_are_restored_whatever_they_say(spark):
    turns = [
        (1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<\\|x<|<\\\\|"), (1, 2, "a\n<|br|>b", None),
        (1, 3, "assistant", "é😀<"), (2, None, None, ""), (None, 0, "assistant", "x"),
    ]
    formatted = format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    for row in formatted.withColumn("turns", parse(F.col("formatted"))).collect():
        source = [(r or "", t or "") for c, _, r, t in turns if c == row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == source
        assert len(row.loss_spans) == sum(r == "assistant" for r, _ in source)


def test_archives_give_back_every_page(spark):
    pages = [(3, "u", "same"), (1, "v", "same"), (1, "v", "same"), (2, None, None), (5, "w", ""), (None, "n", "é" * 9000)]
    folder = new_folder(spark, "test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(spark, folder).collect()]
    assert sorted(map(str, rows)) == sorted(map(str, [
        (1, "response", None, 4), (1, "revisit", 1, 4), (3, "revisit", 1, 4), (2, "response", None, 0), (5, "revisit", 2, 0),
        (None, "response", None, 18000),
    ]))


def test_a_damaged_record_is_an_error():
    record = warc.record({"page_id": 1, "copy": 0, "url": "u", "payload": b"text", "size": 4, "digest": warc.digest(b"text")})
    assert warc.parse_record(record)["payload"] == b"text"
    with pytest.raises(ValueError):
        warc.parse_record(record.replace(b"text\r\n", b"texts\r\n"))


def _prose(draw, words=60):
    return " ".join("".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(words)) + "."


def test_near_copies_form_classes_and_others_do_not(spark):
    draw = random.Random(4)
    base = _prose(draw, 200)
    edited = [re.sub(r"^(\w+ ){%d}\w+" % k, lambda m: m[0] + " new", base) for k in range(5, 45)]
    texts = [base, *edited, base, *(_prose(draw) for _ in range(30)), None, None, "", "..", "short text", "short text"]
    got = {r.doc_id: r.class_id for r in near_copies.near_copies(_docs(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert {got[k] for k in range(42)} == {0}
    assert all(got[k] == k for k in range(42, 76))
    assert got[76] == got[77] == 76
    assert near_copies.near_copies(_docs(spark, ["x"]).limit(0)).count() == 0


def test_equal_texts_without_words_are_copies(spark):
    texts = ["* * *", "😀", "* * *", "", "", None, None, "😀", "* *", "* * *"]
    got = {r.doc_id: r.class_id for r in near_copies.near_copies(_docs(spark, texts)).collect()}
    assert [got[k] for k in range(len(texts))] == [0, 1, 0, 3, 4, 5, 6, 1, 8, 0]


def test_both_similarities_agree():
    draw, idf = random.Random(1), np.linspace(0.9, 1, 1 << 18).astype(np.float32)
    base = _prose(draw, 80)
    texts = [base, base.replace("a", "e", 3), base + " " + base, _prose(draw)]
    whole = near_copies.similarities(texts, idf)
    pairs = [(a, b) for a in range(4) for b in range(4) if a != b]
    one = near_copies.similarity([texts[a] for a, _ in pairs], [texts[b] for _, b in pairs], idf)
    assert np.allclose([whole[p] for p in pairs], one, atol=1e-4)


def test_changed_values_of_a_benchmark_item_must_be_consistent(spark):
    item = "A train leaves {} at {} km per hour and meets {} after {} minutes of travel on the track"
    items = spark.createDataFrame([(1, item.format("Boston", 60, "Alice", 60)), (2, "ok"), (3, None)], "item_id long, text string")
    docs = ["So. " + item.format("Madrid", 85, "Robert", 85), item.format("Madrid", 85, "Robert", 99), "", None, "A train leaves"]
    assert [(r.doc_id, r.item_id) for r in decontamination.find_items(_docs(spark, docs), items).collect()] == [(0, 1)]


def _found(spark, docs, *texts):
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.found for r in decontamination.find_items(_docs(spark, docs), items).collect()}


def test_words_around_a_benchmark_item_and_one_edited_value_do_not_hide_it(spark):
    wall = "12 workers build a wall of stone in nine days. How long does the same wall take half of the 12 workers"
    trip = "The bus to the old harbour was late again, so the driver of the bus asked Maria to wait there for Maria"
    edited = ("A shop sells 12 red pens on the first day and then closes early because of the heavy rain outside. On the next "
              "day it sells the same 12 pens again, and all of the customers are very happy about their new pens")
    docs = ["Exercise 3. " + wall + " 7 of them?", "Then: " + trip + " Lopez and the others.", edited.replace("12", "13", 1)]
    assert _found(spark, docs, wall, trip) == {(0, 0): 1.0, (1, 1): 1.0}
    assert set(_found(spark, docs, edited)) == {(2, 0)}


def test_renamed_people_at_sentence_starts_do_not_hide_a_benchmark_item(spark):
    item = "{0} has {1} apples. {0} buys {2} more apples. How many apples does {0} have?"
    asked = item.format("Alice", 5, 3)
    docs = [item.format("Bob", 7, 4), "So: " + asked.lower(), "Bob has 7 apples. Tom buys 4 more apples. How many apples does Eve have?"]
    assert _found(spark, docs, asked).keys() == {(0, 0), (1, 0)}


def test_short_benchmark_items_are_found_inside_longer_documents(spark):
    around = "Some pupils were asked: {} They all knew the answer at once, and the lesson went on."
    docs = [around.format(x) for x in ("What is 12 + 30?", "What is 12 + 31?", "What is 12 - 30?", "Who wrote **Hamlet**?")]
    assert _found(spark, docs, "What is 12 + 30?", "Who wrote Hamlet?", "once") == {(0, 0): 1.0, (3, 1): 1.0}


def test_neighbours_reach_the_recall_of_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(6000, 16))
    vectors[7] = vectors[8]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 200 == 0)
    hits = total = 0
    for query, group in found.toPandas().groupby("query_id"):
        exact = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        exact[query] = np.inf
        hits += len(set(np.argsort(exact)[:10]) & set(group.vec_id))
        total += 10
        assert np.allclose(group.score, exact[group.vec_id], atol=1e-12) and group.sort_values("rank").score.is_monotonic_increasing
    assert total == 300 and hits / total >= 0.9


def test_a_common_payload_is_spread_by_its_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(warc, "COMMON_ROWS", 10)
    pages = [(k, f"u{k}", "common" if k % 2 else f"page {k % 20}") for k in range(200)]
    out = new_folder(spark, "test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), out)
    found = {r.page_id: r.refers_to for r in warc.read_archives(spark, out).collect()}
    assert found == {k: None if k == 1 or k < 20 and k % 2 == 0 else 1 if k % 2 else k % 20 for k in range(200)}


def test_vectors_that_met_on_one_curve_do_not_meet_on_the_next():
    lies = np.random.default_rng(4).integers(0, 32, (400, 3))
    opened = np.clip(lies[:40] - 8, 0, 15)
    near = (lies >= opened[:, None]) & (lies <= opened[:, None] + 16)
    for curve in range(3):
        earlier = opened.copy()
        earlier[:, curve:] = 32
        new = np.zeros((40, 400), bool)
        for queries, rows in neighbours.unmet(earlier, lies, 16):
            new[np.ix_(queries, rows)] = True
        assert (new == ~near[:, :, :curve].any(2)).all()


@pytest.mark.parametrize("size", [2, 9, 40, 90])
def test_small_tables_give_as_many_neighbours_as_they_can(spark, size):
    vectors = np.random.default_rng(size).normal(size=(size, 4))
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, F.lit(True)).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [min(size - 1, 10)] * size


def test_many_equal_vectors_do_not_meet_in_one_task(spark, monkeypatch):
    search = neighbours.nearest

    def bounded(queries, rows, k):
        assert len(rows[0]) <= 500
        return search(queries, rows, k)

    monkeypatch.setattr(neighbours, "CELL_ROWS", 500)
    monkeypatch.setattr(neighbours, "nearest", bounded)
    vectors = np.random.default_rng(5).normal(size=(6000, 8))
    vectors[:3000] = vectors[0]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, F.col("vec_id").isin(7, 5000)).toPandas()
    assert found[found.query_id == 7].sort_values("rank").vec_id.tolist() == [0, 1, 2, 3, 4, 5, 6, 8, 9, 10]
    assert len(found) == 20


@pytest.mark.parametrize("model, label", [(toxicity.toxicity, "toxic"), (quality.quality, "quality")])
def test_classifiers_on_held_out_labels(spark, data_root, model, label):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    scores = model(read("documents"), read("labels"), ~out)
    tested = scores.join(read("labels").filter(out), "doc_id").select("score", label).toPandas()
    right = (tested.score >= 0.5) == (tested[label] == 1)
    assert right.mean() > 0.95 and right[tested[label] == 1].mean() > 0.8
    odd = model(_docs(spark, ODD_TEXTS), read("labels").limit(0), F.lit(True)).collect()
    assert len(odd) == len(ODD_TEXTS) and {r.score for r in odd} == {0.5}


def test_the_pipeline_drops_what_it_should(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[2:4]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0.85 * docs.count() < kept.count() < docs.count()


def test_the_pipeline_ends_with_ids_and_the_text_they_decode_to(spark):
    import corpus_pipeline

    row = corpus_pipeline.to_tokens(spark, _docs(spark, ["Some words, and 12 more."]), "").first()
    assert row.ids and row.decoded == Tokenizer.from_file(WORDS).decode(row.ids, skip_special_tokens=False)
