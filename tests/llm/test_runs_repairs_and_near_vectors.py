"""Periodic runs, conversation repair and groups of near vectors against plain versions that try everything.

All texts, turns and vectors here are made up for the tests.
"""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import chat_repair, near_vectors, periodic_runs


def _runs(words, times, least):
    """Every run by definition: for each period, the stretches where words that far apart are equal."""
    found = []
    for q in range(1, len(words) // times + 1):
        equal = [i + q < len(words) and words[i] == words[i + q] for i in range(len(words) + 1)]
        for start in (i for i in range(len(words)) if equal[i] and not (i and equal[i - 1])):
            size = equal.index(False, start) - start + q
            run = words[start : start + size]
            if size >= max(least, times * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((start, size, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_are_those_that_trying_every_period_finds():
    draw = random.Random(11)
    for _ in range(400):
        words = []
        while len(words) < 60:
            part = [draw.randrange(draw.choice((2, 3, 9))) for _ in range(draw.randint(1, 9))]
            words += part * draw.choice((1, 1, 2, 3, 5)) + part[: draw.randrange(len(part))]
        times, least = draw.choice(((3, 3), (3, 12), (4, 8)))
        got = periodic_runs.find_runs(np.array(words), np.zeros(len(words), int), times, least)
        assert [tuple(r) for r in got.tolist()] == _runs(words, times, least)


def test_two_repeats_are_no_run():
    with pytest.raises(ValueError):
        periodic_runs.find_runs(np.array([1, 1]), np.zeros(2, int), 2, 2)


def test_runs_of_neighbouring_texts_do_not_join():
    words = np.array([1, 2] * 20)
    got = periodic_runs.find_runs(words, np.repeat([0, 1], [14, 26]), 3, 12)
    assert got.tolist() == [[0, 14, 2], [14, 26, 2]]


def test_repeated_passages_are_said_once(spark, monkeypatch):
    # blocks of a few words: pieces and groups of texts then end inside runs
    monkeypatch.setattr(periodic_runs, "BLOCK_BYTES", 40)
    passage = "buy now\tand save\na lot"
    texts = {1: f"intro {passage} " + f"{passage} " * 9 + "end", 2: "no no " * 30, 3: "one two three", 4: None, 5: "", 6: " \n ",
             7: "  \x1c " * 20, 8: "a b " * 5}
    rows = [*texts.items(), (3, "one two three"), (None, "x " * 24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(0) for c in ("id", "runs", "collapsed", "n_words")})
    found = periodic_runs.collapse_runs(docs).collect()
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found}
    assert len(found) == len(rows) and sum(r.doc_id == 3 for r in found) == 2
    assert got == {
        1: ([(1, 60, 6)], "intro buy now and save a lot end"), 2: ([(0, 60, 1)], "no"), 3: ([], "one two three"), 4: ([], ""),
        5: ([], ""), 6: ([], ""), 7: ([(0, 40, 2)], "  \x1c"), 8: ([], "a b a b a b a b a b"), None: ([(0, 24, 1)], "x"),
    }
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_a_very_long_repeating_text(spark):
    size = 2_000_000
    row = periodic_runs.collapse_runs(spark.createDataFrame([(1, "la " * size)], "doc_id long, text string")).first()
    assert ([tuple(r) for r in row.runs], row.collapsed, row.n_words) == ([(0, size, 1)], "la", size)


def _best_repair(codes):
    """Cheapest edits and least audit by trying all with at most one inserted turn between two others."""
    best = None
    due = {"": "u", "s": "u", "a": "u", "u": "a"}
    slots = product(*[("", "I", "II") if k % 2 == 0 else ("K", "R", "D") for k in range(2 * len(codes) + 1)])
    for audit in {"".join(s) for s in slots}:
        role, cost, left = "", 0, iter(codes)
        for edit in audit:
            code = "" if edit == "I" else next(left)
            if edit in "KR" and code == chat_repair.MUST_GO:
                break
            if edit == "K" and (role, code.lower()) not in {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}:
                break
            role = code.lower() if edit == "K" else role if edit == "D" else due[role]
            cost += {"K": 0, "R": 3, "D": 4, "I": 3}[edit] + 3 * (edit in "KR" and code.isupper())
        else:
            if role in ("", "a") and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_repairs_are_the_cheapest_of_all():
    for size in range(4):
        for codes in product("suaxUA-", repeat=size):
            assert chat_repair.cheapest_edits("".join(codes)) == _best_repair("".join(codes)), codes


def _repaired(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns(
        {c: F.lit("x") for c in ("place", "fault", "cost", "audit", "codes", "edit", "new")})
    faults = chat_repair.with_faults(turns)
    plans = chat_repair.repair_plans(faults)
    said = {}
    for r in chat_repair.repaired_turns(faults, plans).orderBy("conv_id", "turn").collect():
        said.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    return {r.conv_id: r for r in plans.collect()}, said


def test_faulty_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 3, "assistant", "Hello."),
        (2, 5, "assistant", "Yes."), (2, 1, "user", "Cut o"), (2, 3, "user", " \n"),
        (3, 0, "user", None), (3, None, None, "?"), (None, 0, "user", "Lost."), (4, 0, "tool", "Done."), (4, 1, "assistant", "So."),
    ]
    plans, said = _repaired(spark, rows)
    facts = {c: (p.gaps, p.blank, p.duplicate, p.truncated, p.illegal, p.cost, p.audit) for c, p in plans.items()}
    assert facts == {
        1: (0, 0, 1, 0, 1, 4, "KKKD"), 2: (2, 1, 0, 1, 1, 7, "KDK"), 3: (0, 1, 0, 0, 1, 8, "DD"), 4: (0, 0, 0, 0, 1, 3, "RK")}
    assert said == {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
        2: [(0, "user", "Cut o"), (1, "assistant", "Yes.")], 4: [(0, "user", "Done."), (1, "assistant", "So.")]}
    assert _repaired(spark, []) == ({}, {})


def _components(ids, near):
    part = dict(zip(ids, ids))
    for _ in ids:
        for a, others in near.items():
            part[a] = min(part[b] for b in (a, *others))
    return part


@pytest.mark.parametrize("tile_rows", [7, 4096])
def test_near_vectors_are_those_of_brute_force(spark, tile_rows):
    draw = np.random.default_rng(13)
    centres = draw.normal(size=(30, 24))
    vectors = centres[draw.integers(30, size=260)] + draw.normal(scale=0.13, size=(260, 24))  # cosines on both sides of 0.98
    vectors[40:60] = vectors[40]
    vectors[60:70] *= 1e200
    labels = [None if k % 50 == 9 else int(k % 3) for k in range(260)]
    rows = [(k, vectors[k].tolist(), labels[k]) for k in range(260)] + [
        (300, None, 1), (301, [0.0] * 24, 1), (302, [None] + [1.0] * 23, 1), (303, [float("inf")] * 24, 1), (304, [1.0], 1),
        (305, [], 1), (None, vectors[0].tolist(), 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumns(
        {c: F.lit("x") for c in ("id", "vector", "copy1", "tile", "part", "links", "position")})
    unit = vectors / np.abs(vectors).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.98
    near = {a: [b for b in range(260) if b != a and close[a, b] and labels[a] is not None and labels[a] == labels[b]] for a in range(260)}
    parts = _components(range(260), near)
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(table, tile_rows=tile_rows).collect()}
    assert found == {a: (len(near[a]), parts[a]) for a in near} | {k: (0, k) for k in range(300, 306)}
    assert 20 < sum(map(len, near.values())) and len(set(parts.values())) > 20


def test_near_vectors_of_an_empty_and_of_a_useless_table(spark):
    columns = "vec_id long, embedding array<double>, label string"
    assert near_vectors.near_vectors(spark.createDataFrame([], columns)).count() == 0
    useless = spark.createDataFrame([(1, None, "a"), (2, [1.0], None)], columns)
    assert sorted(map(tuple, near_vectors.near_vectors(useless).collect())) == [(1, 0, 1), (2, 0, 2)]
