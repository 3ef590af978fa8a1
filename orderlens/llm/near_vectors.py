"""Groups of vectors that point almost the same way, within the rows of one label.

Unit vectors are turned onto their principal axes, so that most of a product of two comes from its leading terms. Ordered by
the first of these coordinates they are cut into tiles, and tiles whose coordinates lie too far apart for a link are never
compared. Two tiles that are compared add up the leading terms of all their products at once. What the other terms can
still add is at most the product of both vectors' remaining lengths, so nearly all pairs stop there, and only the others are
followed axis by axis. A tile pair returns counts and one link a vector, never all pairs. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.near_copies import components
from orderlens.operators.materialize import materialize
from orderlens.operators.ranking import running_totals

TILE_ROWS = 4096
LEADING = 16  # axes summed for all pairs of two tiles
ROUNDING = 1e-12  # by which a bound may be too low


def tails(vectors: np.ndarray, axis: int) -> np.ndarray:
    """Length of each vector from an axis on."""
    return np.sqrt((vectors[:, axis:] ** 2).sum(1))


def linked(left: np.ndarray, right: np.ndarray, threshold: float, same: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs whose product reaches the threshold, for some rows of the left at a time.

    ``same`` says that both sides are one tile; each pair of different rows then comes up once.
    """
    size = left.shape[1]
    stops = [*range(min(LEADING, size), size, LEADING), size]
    rest = [(tails(left, k), tails(right, k)) for k in stops]
    for start in range(0, len(left), 256):
        part = left[start : start + 256]
        sums = part[:, : stops[0]] @ right[:, : stops[0]].T
        a, b = np.nonzero(sums + np.outer(rest[0][0][start : start + 256], rest[0][1]) >= threshold - ROUNDING)
        if same:
            later = b > a + start
            a, b = a[later], b[later]
        total, a = sums[a, b], a + start
        for k, (begin, end) in enumerate(zip(stops, stops[1:]), 1):
            more = np.zeros(len(a))
            for at in range(0, len(a), 1 << 15):
                some = slice(at, at + (1 << 15))
                more[some] = np.einsum("ij,ij->i", left[a[some], begin:end], right[b[some], begin:end])
            total += more
            alive = total + rest[k][0][a] * rest[k][1][b] >= threshold - ROUNDING
            a, b, total = a[alive], b[alive], total[alive]
        reached = total >= threshold
        yield a[reached], b[reached]


def join_parts(part: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the parts that links lead between; ``part`` holds for each row the smallest row of its part."""
    while True:
        x, y = part[a], part[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(part, np.maximum(x, y), np.minimum(x, y))
        while (part[part] != part).any():
            part[:] = part[part]


def _compare(tile: pa.Table, threshold: float) -> pa.Table:
    ids, copies, right = (tile.column(c).to_numpy() for c in ("id", "copies", "right"))
    column = tile.column("vector").combine_chunks()
    vectors = column.flatten().to_numpy().reshape(len(column), -1)
    order = np.argsort(right, kind="stable")
    ids, copies, vectors = ids[order], copies[order], vectors[order]
    first = len(ids) - int(right.sum())
    same = first == len(ids)
    offset = 0 if same else first
    links, part = np.zeros(len(ids)), np.arange(len(ids))
    for a, b in linked(vectors[:first], vectors[offset:], threshold, same):
        b = b + offset
        links += np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        join_parts(part, a, b)
    found = np.flatnonzero(links)
    return pa.table({"id": ids[found], "links": links[found].astype(np.int64), "other": ids[part[found]]})


def _turned(vectors: DataFrame) -> DataFrame:
    """Unit vectors on their principal axes in place of ``vector``."""
    value = F.col("vector")
    scaled = vectors.withColumn("vector", F.transform(value, lambda x: x / F.array_max(F.transform(value, F.abs))))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    unit = materialize(scaled.withColumn("vector", F.transform("vector", lambda x: x / length)))
    few = unit.limit(2).collect()
    if len(few) < 2:
        return unit
    with_axes = unit.withColumn("given", array_to_vector("vector"))
    turn = PCA(k=len(few[0]["vector"]), inputCol="given", outputCol="turned").fit(with_axes)
    return turn.transform(with_axes).withColumn("vector", vector_to_array("turned")).drop("given", "turned")


def near_vectors(
    vectors: DataFrame, threshold: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding",
    label_column: str = "label", tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Per row: its id, ``n_links`` (other rows of its label with a cosine of ``threshold`` or more) and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the row's own included. No links have rows without a label, and
    vectors that are null, zero, of another length than most, or that hold null or non-finite components. Rows without an
    id are left out. Rows that share an id should be one row; each counts as a link of the others. Other columns are not read.
    """
    value = F.col("vector")
    rows = vectors.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"))
    fine = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(value, lambda x: x != 0)
    usable = rows.filter(F.col("label").isNotNull() & fine)
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = usable.filter(F.size("vector") == (common["size"] if common else 0))

    # Equal vectors become one, named by their smallest id; two hashes of a vector stand for it in the join back.
    copy = [F.xxhash64(F.lit(seed), "vector").alias(f"copy{seed}") for seed in (1, 2)]
    keys = ["label", "copy1", "copy2"]
    named = usable.select("id", "label", *copy, "vector")
    single = materialize(named.groupBy(*keys).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")))

    placed = running_totals(
        _turned(single.select("label", "id", "copies", "vector")).withColumn("lead", F.get("vector", F.lit(0))),
        [F.col("lead").asc(), F.col("id").asc()], partition_by=["label"])
    placed = materialize(placed.withColumn("tile", F.floor((F.col("position") - 1) / tile_rows)).drop("position"))
    spans = placed.groupBy("label", "tile").agg(F.min("lead").alias("low"), F.max("lead").alias("high"))
    # Unit vectors with this cosine are at most this far apart, on any axis.
    reach = (2 - 2 * threshold) ** 0.5 + ROUNDING
    ahead = spans.select("label", F.col("tile").alias("next"), F.col("low").alias("next_low"))
    pairs = materialize(spans.join(ahead, "label").filter(
        (F.col("next") >= F.col("tile")) & (F.col("next_low") <= F.col("high") + reach)).select("label", "tile", "next"))
    sides = [
        placed.join(pairs, ["label", "tile"]).withColumn("right", F.lit(0)),
        placed.join(pairs.filter("next > tile").toDF("label", "from", "tile"), ["label", "tile"]).withColumn("next", F.col("tile"))
        .withColumn("tile", F.col("from")).withColumn("right", F.lit(1)),
    ]
    columns = ["label", "tile", "next", "right", "id", "copies", "vector"]
    found = materialize(sides[0].select(columns).union(sides[1].select(columns)).groupBy("label", "tile", "next").applyInArrow(
        lambda tile: _compare(tile, threshold), "id long, links long, other long"))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = components(found.filter("id <> other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    known = single.drop("vector").join(links, "id", "left").join(parts, "id", "left").select(
        *keys, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("part", "id").alias("component_id"))
    judged = named.drop("vector").join(known, keys).select("id", "n_links", "component_id")
    no_links = rows.join(usable.select("id").distinct(), "id", "left_anti").select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return judged.union(no_links).withColumnRenamed("id", id_column)
