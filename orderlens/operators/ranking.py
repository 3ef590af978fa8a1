"""Global order without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task. The operators here keep the work
spread out:

``running_totals``
    range-partitions the rows on the full sort key, fixes that partitioning once with a checkpoint (the range
    boundaries are sampled, so two evaluations could otherwise disagree), totals each bucket, prefix-sums the bucket
    totals (one row per bucket) and adds a window inside each bucket. Positions and running sums are exact.

``top_k``
    takes the first rows of a table. Every row ahead of one of them is among them too, so their ranks are windows over
    those few rows; only the counts of rows behind them need the whole table (``rows_behind``, ``rows_ahead``).

The sort key handed to ``running_totals`` must be a total order (end it with a unique key) for positions to be
reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.joins import join_null_safe
from orderlens.operators.materialize import materialize
from orderlens.operators.stats import scalar

_BUCKET = "__bucket"


def _n_buckets(df: DataFrame, buckets: int) -> int:
    return buckets if buckets and buckets > 0 else max(2, df.sparkSession.sparkContext.defaultParallelism)


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    sums: dict[str, Column] | None = None,
    position: str | None = "position",
    partition_by: Sequence[str] = (),
    buckets: int = 0,
) -> DataFrame:
    """Add a 1-based ``position`` and inclusive running sums in the total order ``order_by``.

    With ``partition_by`` the position and sums restart for every partition value, as a partitioned window would,
    but a large partition is still spread over many tasks.
    """
    sums = dict(sums or {})
    work = df
    value_cols = {}
    for i, (name, expr) in enumerate(sums.items()):
        value_cols[name] = f"__v{i}"
        work = work.withColumn(f"__v{i}", expr)
    keys = [F.col(p).asc_nulls_first() for p in partition_by] + list(order_by)
    ranged = materialize(
        work.repartitionByRange(_n_buckets(df, buckets), *keys).withColumn(_BUCKET, F.spark_partition_id())
    )

    # One row per bucket and partition value: what lies ahead of it in earlier buckets.
    parts = [_BUCKET, *partition_by]
    totals = ranged.groupBy(*parts).agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(v).alias(f"__t{v}") for v in value_cols.values()]
    )
    before = Window.partitionBy(*partition_by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off_n"),
        *[F.coalesce(F.sum(f"__t{v}").over(before), F.lit(0)).alias(f"__off{v}") for v in value_cols.values()],
    )
    inside = Window.partitionBy(*parts).orderBy(*order_by)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    out = join_null_safe(ranged, offsets, parts)
    out = out.withColumns({
        "__pos": F.col("__off_n") + F.row_number().over(inside),
        **{name: F.col(f"__off{v}") + F.sum(v).over(upto) for name, v in value_cols.items()},
    })

    drop = [_BUCKET, "__off_n", *value_cols.values(), *[f"__off{v}" for v in value_cols.values()]]
    if position:
        out = out.withColumnRenamed("__pos", position)
    else:
        drop.append("__pos")
    return out.drop(*drop)


def top_k(df: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in the total order ``order_by``; Spark runs it as a distributed partial top-k."""
    return df.orderBy(*order_by).limit(k)


def rows_behind(df: DataFrame, top: DataFrame, value: str) -> Column:
    """For the rows ``top`` of ``df`` with the largest ``value``: how many rows of ``df`` have a smaller one.

    Rows that share the smallest value in ``top`` may lie outside it; one aggregate over ``df`` counts them.
    """
    edge = scalar(top, v=F.min(value)).getField("v")
    n = scalar(df, all=F.count(value), reached=F.count_if(F.col(value) >= edge))
    inside = F.count(value).over(Window.orderBy(F.col(value).desc()).rangeBetween(Window.unboundedPreceding, 0))
    return n.getField("all") - F.when(F.col(value) == edge, n.getField("reached")).otherwise(inside)


def rows_ahead(df: DataFrame, top: DataFrame, value: str) -> Column:
    """For each row of the few rows ``top``: how many rows of ``df`` have a larger ``value``, in one aggregate."""
    kind = df.schema[value].dataType
    found = sorted(scalar(top, v=F.collect_set(value)).value("v"))
    counts = scalar(df, **{f"n{i}": F.count_if(F.col(value) > F.lit(v).cast(kind)) for i, v in enumerate(found)},
                    none=F.lit(None).cast("long"))
    ahead = counts.getField("none")
    for i, v in enumerate(found):
        ahead = F.when(F.col(value) == F.lit(v).cast(kind), counts.getField(f"n{i}")).otherwise(ahead)
    return ahead
