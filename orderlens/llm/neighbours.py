"""Nearest neighbours along several shifted space-filling curves.

Vectors are projected to a few dimensions, and a Hilbert curve through them gives each a place in an ordering in which
near places mean near vectors. The converse fails at the folds of one curve, so there are several, each with its own
projection and shift. An ordering is cut into segments. A query meets all vectors of its own segment and of those around
it, but for those that it met on an earlier curve. So no two vectors are compared twice, and a query never meets more than
the table. The best of all curves merge into one ranking by the exact distance.

``window`` is the share of each ordering that a query meets. Clustered embeddings need little of it. Vectors without any
structure, all nearly as far from each other, need about half of it for a recall of 0.9, and work then grows with the
number of queries times that of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.materialize import materialize

#: Vectors and queries that meet in one task at a time, at most on average.
CELL_ROWS = 20_000
#: Segments on either side of a query's own that make up its window.
STEPS = 8
_BITS = 10


def hilbert(cells: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid coordinates below ``2**bits``."""
    x = cells.astype(np.int64).T.copy()
    size = len(x)
    top = 1 << (bits - 1)
    level = top
    while level > 1:  # undo the turns of each level, from the largest cells to the smallest
        for k in range(size):
            high = (x[k] & level) > 0
            swap = np.where(high, 0, (x[0] ^ x[k]) & (level - 1))
            x[0] ^= np.where(high, level - 1, swap)
            x[k] ^= swap
        level >>= 1
    for k in range(1, size):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    level = top
    while level > 1:
        turn ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= turn
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for k in range(size):
            place = (place << 1) | ((x[k] >> bit) & 1)
    return place


class Curves:
    """Projections, shifts and scale of the orderings of vectors with the given mean and mean squared norm."""

    def __init__(self, mean: np.ndarray, square: float, count: int, dimensions: int, seed: int = 11):
        draw = np.random.default_rng(seed)
        size = len(mean)
        self.mean, self.dimensions = mean, min(dimensions, size)
        self.scale = max(np.sqrt(max(square - mean @ mean, 0) / size), 1e-12)
        self.axes = [np.linalg.qr(draw.normal(size=(size, size)))[0][:, : self.dimensions] for _ in range(count)]
        self.shifts = draw.random((count, self.dimensions))

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Place of each vector in each ordering."""
        out = []
        for axes, shift in zip(self.axes, self.shifts):
            spread = ((vectors - self.mean) @ axes / self.scale + 3 + shift) / 7
            out.append(hilbert(np.clip(spread * (1 << _BITS), 0, (1 << _BITS) - 1)))
        return np.stack(out, 1)


def nearest(queries: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray], k: int) -> Iterator[tuple]:
    """For each query: its id, and ids and exact distances of its k nearest rows; ties go to the smaller id."""
    (names, asked), (ids, vectors) = queries, rows
    squares = (vectors**2).sum(1)
    for a in range(0, len(asked), 256):
        part = asked[a : a + 256]
        rough = squares - 2 * part @ vectors.T + (part**2).sum(1)[:, None]
        rough[names[a : a + 256, None] == ids] = np.inf
        near = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        slack = 1e-9 * (squares.max() + (part**2).sum(1))
        for name, vector, row, bound in zip(names[a : a + 256], part, rough, near + slack):
            close = np.flatnonzero((row <= bound) & (row < np.inf))
            exact = np.sqrt(((vectors[close] - vector) ** 2).sum(1))
            best = np.lexsort((ids[close], exact))[:k]
            yield name, ids[close][best], exact[best]


def unmet(opened: np.ndarray, lies: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Queries with equal windows, and the rows that lie in none of these windows.

    ``opened`` holds for each query the segment where its window of each ordering begins, ``lies`` the segments of each row.
    """
    windows, which = np.unique(opened, axis=0, return_inverse=True)
    order = np.argsort(which.reshape(-1), kind="stable")
    ends = np.cumsum(np.bincount(which.reshape(-1)))
    for window, queries in zip(windows, np.split(order, ends[:-1])):
        new = np.flatnonzero(~((lies >= window) & (lies <= window + width)).any(1))
        if len(new):
            yield queries, new


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    curves: int = 4,
    dimensions: int = 3,
    window: float = 0.5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """For each row that ``is_query`` admits, its ``k`` nearest other rows by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the exact distance in double precision. Equal
    distances go to the smaller id. A query meets ``window`` of each ordering and ``k`` vectors on either side of it, so
    it finds all others if there are fewer than ``k``. Rows without an id, and vectors that are null, zero, of another length than most, or
    that hold null or non-finite components, take no part. Repeated ids count as one vector. Other columns are not read.
    """
    spark = vectors.sparkSession
    value = F.col(vector_column)
    fine = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(value, lambda x: x != 0)
    rows = vectors.filter(F.col(id_column).isNotNull() & fine).select(
        F.col(id_column).cast("long").alias("id"), value.cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("asks").cast("long")).alias("q"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    result = f"query_id long, rank int, {id_column} long, score double"
    if common is None:
        return spark.createDataFrame([], result)
    size = common["size"]
    rows = rows.filter(F.size("vector") == size)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _matrix(batch.column("vector"))
            sums = np.append(found.sum(0), (found**2).sum())
            yield pa.RecordBatch.from_arrays([pa.array(range(size + 1), pa.int32()), pa.array(sums)], ["k", "total"])

    sums = rows.select("vector").mapInArrow(add_up, "k int, total double").groupBy("k").agg(F.sum("total").alias("total"))
    total = np.array([r["total"] for r in sums.orderBy("k").collect()]) / common["n"]  # as many rows as dimensions
    model = spark.sparkContext.broadcast(Curves(total[:-1], total[-1], curves, dimensions))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = model.value.places(_matrix(batch.column("vector")))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(places.reshape(-1)), curves).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "places"])

    placed = materialize(rows.mapInArrow(place, "id long, vector array<double>, asks boolean, places array<long>"))

    # segments of about equal size in each ordering, but for equal places, which stay together
    segments = math.ceil(2 * STEPS / window)
    steps = [i / segments for i in range(1, segments)]
    cuts = placed.agg(*[F.percentile_approx(F.col("places")[c], steps, 20 * segments) for c in range(curves)]).first()
    segment = lambda c: F.size(F.filter(F.lit(cuts[c]), lambda cut: cut < F.col("places")[c]))
    placed = placed.withColumn("segments", F.array(*map(segment, range(curves))))
    # half the window and k vectors on either side
    reach = min(int((window / 2 + k / common["n"]) * segments), segments)
    farthest = max(segments - 1 - 2 * reach, 0)  # where the last window begins

    each_curve = F.explode(F.sequence(F.lit(0), F.lit(curves - 1))).alias("curve")
    placed = placed.select("id", "vector", "asks", "segments", each_curve).withColumn("segment", F.get("segments", "curve"))
    shares = F.lit(max(1, -(-(common["q"] or 0) // CELL_ROWS)))  # of the queries
    spread = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), n).cast("int")
    # rows of a segment are dealt out by id, into as many parts as their number asks for
    parts = F.ceil(4 * F.count(F.lit(1)) / CELL_ROWS).cast("int").alias("parts")
    parts = F.broadcast(placed.groupBy("curve", "segment").agg(parts))  # one row per segment, whose number is fixed
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    content = ["id", "vector", "segments"]
    row_cells = placed.join(parts, ["curve", "segment"]).select(
        "curve", "segment", spread(F.col("parts"), 1).alias("part"), every(shares).alias("share"), *content
    )
    first = F.least(F.greatest(F.col("segment") - reach, F.lit(0)), F.lit(farthest))
    around = F.explode(F.sequence(first, F.least(first + 2 * reach, F.lit(segments - 1)))).alias("segment")
    query_cells = placed.filter("asks").select("curve", around, spread(shares, 2).alias("share"), *content)
    query_cells = query_cells.join(parts, ["curve", "segment"]).select(
        "curve", "segment", every(F.col("parts")).alias("part"), "share", *content
    )
    cells = row_cells.withColumn("asks", F.lit(False)).union(query_cells.withColumn("asks", F.lit(True)))

    def meet(cell: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        ids, asks = cell.column("id").to_numpy(), cell.column("asks").to_numpy()
        found, lies = (_matrix(cell.column(c).combine_chunks()) for c in ("vector", "segments"))
        best = []
        if asks.any() and not asks.all():
            opened = np.clip(lies[asks] - reach, 0, farthest)
            opened[:, cell.column("curve")[0].as_py() :] = segments  # no row lies there
            for queries, new in unmet(opened, lies[~asks], 2 * reach):
                best += nearest((ids[asks][queries], found[asks][queries]), (ids[~asks][new], found[~asks][new]), k)
        if best:
            names = np.repeat([b[0] for b in best], [len(b[1]) for b in best])
            out = [names.astype(np.int64), *(np.concatenate([b[c] for b in best]) for c in (1, 2))]
        return pa.table(dict(zip(("query_id", "id", "score"), map(pa.array, out))))

    found = cells.groupBy("curve", "segment", "part", "share").applyInArrow(meet, "query_id long, id long, score double")
    merged = found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    ranked = merged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
