"""Classes of documents that are copies of each other or nearly so.

Texts are compared as weighted sets of five-word shingles: a shingle weighs more the more often the text has it, and a
little less the more documents have it. Improved consistent weighted sampling draws from each text samples that two texts
share as often as their weighted Jaccard similarity says. Samples are joined to bands, texts that share a band are
candidates, and every link between candidates is verified on the whole texts.

A band may be shared by a third of all documents, so no pairs of its texts are listed. Equal texts count once. First, the
text that stands in the most crowded bands, usually what the others were copied from, is compared with each of the
others, and what it matches joins its class. Only the texts that are left over still have to meet the others. They do so
in cells of a few hundred texts, each of which is one matrix product. So no link between candidates is lost, and a large
group of true copies costs about one comparison a text.

Common passages can draw many unlike texts into one band. Similar texts always share one of their rarest shingles, so
texts of a crowded band meet only within families that such shared rare shingles connect.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import Block, blocks, mix, shingles
from orderlens.operators.materialize import materialize

WORDS = 5
SIMILARITY = 0.8
#: 9 bands of 4 samples: a pair of similarity 0.8 shares a band with probability 0.991, one of 0.3 with 0.07.
BANDS, SAMPLES = 9, 4
_OWNER_SHIFT = np.uint64(44)
_SKETCH_BITS = 18
_CHUNK = 8192  # shingles in a matrix at a time
#: Weight that a shingle of all documents loses against one of a single document.
_COMMON_LOSS = 0.1
#: Texts of each side of a cell, on average.
_CELL = 256


def weighted_shingles(texts: list[str], idf: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts in order: the text, 44 bits of the shingle's hash, and its weight."""
    block = Block([t.lower() for t in texts])
    begin, end = block.words()
    found, made = shingles(block.hashes(begin, end), block.by_text(begin), WORDS)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), made)
    both = np.sort((owner << _OWNER_SHIFT) | (found >> np.uint64(20)))
    first = np.flatnonzero(np.append(True, both[1:] != both[:-1])[: len(both)])
    times = np.diff(np.append(first, len(both)))
    both = both[first]
    shingle = both & ((np.uint64(1) << _OWNER_SHIFT) - np.uint64(1))
    weight = 1 + np.log(times).astype(np.float32)
    if idf is not None:
        weight *= idf[shingle >> np.uint64(44 - _SKETCH_BITS)]
    return (both >> _OWNER_SHIFT).astype(np.int64), shingle, weight


def commonness(docs: DataFrame) -> np.ndarray:
    """Weight factor of each bucket of shingles, from the number of documents in ``docs`` (text) that have one of them.

    Shingles are counted in buckets of fixed number, less what falls into each bucket by chance.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << _SKETCH_BITS) + 1, np.int64)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            total[-1] += len(texts)
            for a, b in blocks(texts):
                shingle = weighted_shingles(texts[a:b])[1] >> np.uint64(44 - _SKETCH_BITS)
                total[:-1] += np.bincount(shingle.astype(np.int64), minlength=1 << _SKETCH_BITS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # one row per bucket at most
    total = np.zeros((1 << _SKETCH_BITS) + 1)
    total[found["bucket"]] = found["n"]
    documents, total = max(total[-1], 1), total[:-1]
    beyond = np.clip(total - total.mean() - 1, 0, documents)
    return (1 - _COMMON_LOSS * np.log1p(beyond) / np.log1p(documents)).astype(np.float32)


@functools.cache
def _gamma_quantiles() -> np.ndarray:
    """65,536 quantiles of the Gamma(2, 1) distribution."""
    x = np.concatenate([np.geomspace(1e-6, 0.1, 4000), np.linspace(0.1, 30, 60_000)[1:]])
    return np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


def band_keys(texts: list[str], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have words, and a key for each of their bands, drawn by consistent weighted sampling."""
    owner, shingle, weight = weighted_shingles(texts, idf)
    if not len(owner):
        return owner, np.zeros((0, BANDS), np.int64)
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    size = np.diff(np.append(first, len(owner)))
    gamma, log_weight = _gamma_quantiles(), np.log(weight)
    log_gamma, low = np.log(gamma), np.uint64(0xFFFF)
    drawn = []
    for k in range(BANDS * SAMPLES):
        bits = mix(shingle, k)
        pace = gamma[bits & low]
        offset = ((bits >> np.uint64(32)).astype(np.uint32)).astype(np.float32) * np.float32(2.0**-32)
        level = np.floor(log_weight / pace + offset)
        rank = log_gamma[(bits >> np.uint64(16)) & low] - pace * (level - offset + 1)
        best = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, first), size))
        best = best[np.append(True, owner[best][1:] != owner[best][:-1])]
        drawn.append(mix(shingle[best] ^ (level[best].astype(np.int64).view(np.uint64) << np.uint64(48)), k))
    keys = np.zeros((len(first), BANDS), np.uint64)
    for k, sample in enumerate(drawn):
        keys[:, k // SAMPLES] = mix(keys[:, k // SAMPLES] ^ sample, k)
    return owner[first], keys.view(np.int64)


def similarity(left: list[str], right: list[str], idf: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each text on the left with its neighbour on the right."""
    sides = [weighted_shingles(texts, idf) for texts in (left, right)]
    total = sum(np.bincount(owner, weight, len(left)) for owner, _, weight in sides)
    keys = np.concatenate([(owner.astype(np.uint64) << _OWNER_SHIFT) | shingle for owner, shingle, _ in sides])
    weights = np.concatenate([weight for _, _, weight in sides])
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    twice = np.flatnonzero(keys[1:] == keys[:-1])
    shared = np.bincount(
        (keys[twice] >> _OWNER_SHIFT).astype(np.int64), np.minimum(weights[twice], weights[twice + 1]), len(left)
    )
    return shared / np.maximum(total - shared, 1e-9)


def similarities(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of every two texts of a small list.

    A shingle said three times counts as three steps of decreasing weight. Two texts share the steps that both have, so
    the sum of smaller weights is a matrix product.
    """
    owner, shingle, weight = weighted_shingles(texts, idf)
    total = np.bincount(owner, weight, len(texts))
    factor = idf[shingle >> np.uint64(44 - _SKETCH_BITS)]
    times = np.rint(np.exp(weight / factor - 1)).astype(np.int64)
    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + 1
    gain = np.where(step == 1, 1, np.log(step) - np.log(np.maximum(step - 1, 1))) * np.repeat(factor, times)
    owner, column = np.repeat(owner, times), np.repeat(shingle, times) ^ (step.astype(np.uint64) << _OWNER_SHIFT)
    order = np.argsort(column, kind="stable")
    owner, column, gain = owner[order], column[order], gain[order]
    first = np.flatnonzero(np.append(True, column[1:] != column[:-1])[: len(column)])
    size = np.diff(np.append(first, len(column)))
    shared = np.zeros((len(texts), len(texts)))
    several = np.flatnonzero(size > 1)
    for k in range(0, len(several), _CHUNK):
        part = several[k : k + _CHUNK]
        at = np.repeat(first[part] - np.cumsum(size[part]) + size[part], size[part]) + np.arange(size[part].sum())
        has = np.zeros((len(texts), len(part)), np.float32)
        has[owner[at], np.repeat(np.arange(len(part)), size[part])] = np.sqrt(gain[at])
        shared += has @ has.T
    return shared / np.maximum(total[:, None] + total - shared, 1e-9)


def rare_shingles(texts: list[str], idf: np.ndarray, rarity: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The text and hash of each text's rarest shingles, such that two similar texts share at least one of them.

    Similar texts share ``threshold`` of the weight of either. All shingles are taken in one order, rarest first, until
    what follows weighs less than that. Then the first shingle that two similar texts share is among those of both.
    """
    owner, shingle, weight = weighted_shingles(texts, idf)
    order = np.lexsort((shingle, -rarity[shingle >> np.uint64(44 - _SKETCH_BITS)], owner))
    owner, shingle, weight = owner[order], shingle[order], weight[order].astype(np.float64)
    total = np.bincount(owner, weight, len(texts))
    before = np.cumsum(weight) - weight - (np.cumsum(total) - total)[owner]
    rare = total[owner] - before >= (threshold - 0.001) * total[owner]  # a little more than needed, against rounding
    return owner[rare], shingle[rare].astype(np.int64)


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``part``, the smallest id it is connected with, of every id in ``edges`` (a, b)."""
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("n")).select(F.col("a").alias("id"), F.least("a", "n").alias("part")))
    while True:
        known = labels.select(F.col("id").alias("b"), "part")
        near = both.join(known, "b").groupBy("a").agg(F.min("part").alias("near"))
        step = labels.join(near.withColumnRenamed("a", "id"), "id").select("id", "part", F.least("part", "near").alias("new"))
        # jump to the label of the label, so long chains shrink by half
        jump = labels.select(F.col("id").alias("new"), F.col("part").alias("far"))
        found = materialize(step.join(jump, "new", "left").select("id", "part", F.least("new", "far").alias("new")))
        labels = found.select("id", F.col("new").alias("part"))
        if found.filter("new <> part").isEmpty():
            return labels


def _bands(texts: DataFrame, idf) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in blocks(texts):
                text, keys = band_keys(texts[a:b], idf.value)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1)), BANDS).cast(pa.list_(pa.int64()))
                rows = batch.slice(a, b - a).take(pa.array(text))
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("copy"), lists], ["id", "copy", "bands"])

    return texts.select("id", F.md5("text").alias("copy"), "text").mapInArrow(run, "id long, copy string, bands array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, idf, threshold: float) -> DataFrame:
    """The pairs of classes (a, b) of which two texts are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(c).to_pylist() for c in ("text", "other_text"))
            for a, b in blocks([x if len(x) > len(y) else y for x, y in zip(left, right)]):
                same = similarity(left[a:b], right[a:b], idf.value) >= threshold
                yield batch.select(["a", "b"]).slice(a, b - a).filter(pa.array(same))

    other = texts.select(F.col("id").alias("other"), F.col("text").alias("other_text"))
    return pairs.join(texts, "id").join(other, "other").select("a", "b", "text", "other_text").mapInArrow(run, "a long, b long")


def _with_ids(texts: DataFrame, members: DataFrame) -> DataFrame:
    """One text for each id of ``members``. The ids are stored first, so that Spark knows if they are few and needn't shuffle all texts."""
    ids = materialize(members.select("id").distinct())
    return materialize(texts.join(ids, "id", "left_semi").dropDuplicates(["id"]))


def _families(members: DataFrame, texts: DataFrame, idf, threshold: float) -> DataFrame:
    """``members`` with a ``family``: similar texts of a band are always in the same one.

    A band that fits one cell is one family. In larger ones, families are what shared rare shingles connect.
    """
    crowded = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.count_if("left").alias("asking"))
    crowded = materialize(crowded.filter((F.col("n") > _CELL) & (F.col("asking") > 0)).select("key", F.lit(True).alias("crowded")))
    crowd = _with_ids(texts, members.join(crowded, "key"))
    rarity = members.sparkSession.sparkContext.broadcast(commonness(crowd))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in blocks(texts):
                text, shingle = rare_shingles(texts[a:b], idf.value, rarity.value, threshold)
                ids = batch.column("id").slice(a, b - a).take(pa.array(text))
                yield pa.RecordBatch.from_arrays([ids, pa.array(shingle)], ["a", "shingle"])

    rare = materialize(crowd.select("id", "text").mapInArrow(run, "a long, shingle long"))
    shared = rare.groupBy("shingle").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    linked = rare.join(materialize(shared.select("shingle", "b")), "shingle").filter("a <> b").select("a", "b")
    family = components(linked).select("id", F.col("part").alias("family"))
    placed = members.join(crowded, "key", "left").join(family, "id", "left")
    own = F.when(F.col("crowded"), F.coalesce("family", "id"))
    return placed.select("key", "id", "part", "left", F.coalesce(own, F.lit(0)).alias("family"))


def _left_over(members: DataFrame, texts: DataFrame, idf, threshold: float) -> DataFrame:
    """Links (a, b) between the texts ``left`` over in a band and all others of their family there that are not in their part."""
    group = ["key", "family"]
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("all"), F.count_if("left").alias("asking"))
    sizes = sizes.filter((F.col("asking") > 0) & (F.col("all") > 1))
    sizes = sizes.select(*group, *(F.ceil(F.col(c) / _CELL).cast("int").alias(c) for c in ("all", "asking")))
    rows = members.join(sizes, group)
    block = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    there = rows.select(*group, every("asking").alias("i"), block("all").alias("j"), "id", "part", F.lit(False).alias("asks"))
    asking = rows.filter("left").select(*group, block("asking").alias("i"), every("all").alias("j"), "id", "part", F.lit(True).alias("asks"))

    def meet(cell: pa.Table) -> pa.Table:
        ids, part, asks = (cell.column(c).to_numpy() for c in ("id", "part", "asks"))
        alike = similarities(cell.column("text").to_pylist(), idf.value) >= threshold
        a, b = np.nonzero(alike & asks[:, None] & (part[:, None] != part))
        # one link joins two parts as well as many do
        _, one = np.unique(np.stack([part[a], part[b]]), axis=1, return_index=True)
        return pa.table({"a": ids[a[one]], "b": ids[b[one]]})

    cells = there.union(asking).join(texts, "id")
    return cells.groupBy(*group, "i", "j").applyInArrow(meet, "a long, b long")


def near_copies(
    docs: DataFrame, threshold: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id and ``class_id``, the smallest id of its class.

    Two documents are in one class if their texts are equal or a chain of similar texts leads from one to the other. A
    text of fewer than five words has one shingle of all its words. Texts without words, such as rules and emoji, are only
    in one class if they are equal. Empty and null texts each stay alone.
    Rows without an id are left out, and an id that stands on several rows has a row for each. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id is not null")
    worded = texts.filter("text is not null")
    idf = spark.sparkContext.broadcast(commonness(worded))
    drawn = materialize(_bands(worded, idf))
    firsts = materialize(drawn.groupBy("copy").agg(F.min("id").alias("id"), F.any_value("bands").alias("bands")))  # equal for equal texts
    bands = firsts.dropDuplicates(["id"]).select("id", F.explode("bands").alias("key"))
    crowded = bands.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = materialize(bands.join(crowded, "key"))
    central = members.groupBy("id").agg(F.sum("size").alias("central"))
    members = members.join(central, "id")
    leader = members.groupBy("key").agg(F.max(F.struct("central", -F.col("id"))).alias("top"))
    leader = leader.select("key", (-F.col("top.col2")).alias("other"))
    members = materialize(members.join(leader, "key").select("key", "id", "other"))
    compared = _with_ids(worded, members)

    pairs = members.filter("id <> other").select("id", "other", F.col("id").alias("a"), F.col("other").alias("b")).distinct()
    links = materialize(_verified(pairs, compared, idf, threshold))
    parts = materialize(components(links))
    names = parts.select("id", "part")
    placed = members.join(names, "id", "left").withColumn("part", F.coalesce("part", "id"))
    placed = placed.join(names.toDF("other", "main"), "other", "left").withColumn("main", F.coalesce("main", "other"))
    placed = materialize(placed.select("key", "id", "part", (F.col("part") != F.col("main")).alias("left")))
    placed = materialize(_families(placed, compared, idf, threshold))
    links = links.union(_left_over(placed, compared, idf, threshold))
    parts = components(links)

    # A digest may stand on a third of all rows. Spark splits such a key only where both sides of a join are plain tables.
    classes = materialize(firsts.join(parts, "id", "left").select("copy", F.coalesce("part", "id").alias("class")))
    named = drawn.select("id", "copy").join(classes, "copy").select("id", "class")
    hashed = texts.select("id", F.md5(F.nullif("text", F.lit(""))).alias("copy"))
    rest = materialize(hashed.join(drawn.select("id", "copy"), ["id", "copy"], "left_anti"))
    equal = materialize(rest.filter("copy is not null").groupBy("copy").agg(F.min("id").alias("class")))
    rest = rest.join(equal, "copy", "left").select("id", F.coalesce("class", "id").alias("class"))
    return named.union(rest).select(F.col("id").alias(id_column), F.col("class").alias("class_id"))
