"""Near copies of a whole small corpus against the similarity of all pairs of its texts, computed plainly."""

import math
import os
import random
from collections import Counter

import numpy as np
import regex

from orderlens.llm import near_copies


def _weights(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    counts = Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else {}
    return {s: 1 + math.log(n) for s, n in counts.items()}


def test_similar_documents_share_a_class_and_unlike_ones_do_not(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    sets = {r.doc_id: _weights(r.text or "") for r in docs.collect()}
    found = {r.doc_id: r.class_id for r in near_copies.near_copies(docs).collect()}
    holders = {}
    for doc, shingles in sets.items():
        for shingle in shingles:
            holders.setdefault(shingle, []).append(doc)
    pairs = {(a, b) for own in holders.values() for k, a in enumerate(own) for b in own[k + 1 :]}
    alike, loose = [], []
    for a, b in pairs:
        x, y = sets[a], sets[b]
        shared = sum(min(w, y[s]) for s, w in x.items() if s in y)
        similarity = shared / (sum(x.values()) + sum(y.values()) - shared)
        (alike if similarity >= 0.82 else loose if similarity >= 0.78 else []).append((a, b))
    # bands miss a pair near the threshold now and then; a common shingle weighs up to a tenth less, which moves it a little
    assert len(alike) > 30 and sum(found[a] == found[b] for a, b in alike) >= 0.98 * len(alike)
    part = {doc: doc for doc in sets}  # classes may only join what chains of about that similarity join
    for _ in range(20):
        for a, b in alike + loose:
            part[a] = part[b] = min(part[a], part[b])
    worded = [doc for doc, shingles in sets.items() if shingles]
    assert all(part[doc] == part[found[doc]] for doc in worded)


def _words(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def _with_common_passage(texts, copies):
    """Made-up texts that share half of their words; every fifth of the first ones has a copy with one word changed."""
    rng = random.Random(5)
    common = _words(rng, 150)
    rows = [(k, common + _words(rng, 150)) for k in range(texts)]
    for k in range(copies):
        words = list(rows[5 * k][1])
        words[200 + k] = "changed"
        rows.append((texts + k, words))
    return [(k, " ".join(words)) for k, words in rows]


def test_similar_texts_share_a_rare_shingle_and_a_common_passage_has_none():
    texts = [text for _, text in _with_common_passage(60, 12)]
    counts = Counter(s for text in texts for s in near_copies.weighted_shingles([text])[1].tolist())
    idf = np.ones(1 << 18, np.float32)
    rarity = np.ones(1 << 18)
    for shingle, n in counts.items():
        rarity[shingle >> 26] = min(rarity[shingle >> 26], 1 / n)
    owner, shingle = near_copies.rare_shingles(texts, idf, rarity, 0.8)
    rare = [set(shingle[owner == k].tolist()) for k in range(len(texts))]
    met = {(a, b) for b in range(len(texts)) for a in range(b) if rare[a] & rare[b]}
    assert met == {(5 * k, 60 + k) for k in range(12)}


def test_near_copies_are_found_in_bands_crowded_by_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "_CELL", 8)  # so that small bands count as crowded
    docs = spark.createDataFrame(_with_common_passage(300, 40), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_copies.near_copies(docs).collect()}
    assert found == {k: k for k in range(300)} | {300 + k: 5 * k for k in range(40)}
