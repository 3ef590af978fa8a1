"""Table-wide statistics: one aggregate job, one row, used as typed literals.

A median, a pair of fences or a set of quantile edges is a single row however large the input is. ``scalar``
runs that one-row aggregate as its own job (partial aggregation on every executor, one tiny result) and returns
its fields as typed literals, so later plans use them like constants: no join, no repeated subquery and nothing
row-sized on the driver. This is the same pattern as fitting an ``Imputer`` or calling ``approxQuantile``.

Exact quantiles of a whole table come from ``orderlens.operators.quantiles``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ArrayStat:
    def __init__(self, values, element_type):
        self.values, self.element_type = values, element_type

    def getItem(self, i: int) -> Column:
        return F.lit(self.value(i)).cast(self.element_type)

    def value(self, i: int):
        return None if self.values is None else self.values[i]


class Stats:
    """Fields of a computed one-row aggregate; ``getField`` gives a literal Column of the field's Spark type."""

    def __init__(self, row, schema: T.StructType):
        self.row, self.schema = row, schema

    def getField(self, name: str):
        dtype = self.schema[name].dataType
        value = self.row[name]
        if isinstance(dtype, T.ArrayType):
            return ArrayStat(value, dtype.elementType)
        return F.lit(value).cast(dtype)

    def value(self, name: str):
        return self.row[name]


def scalar(df: DataFrame, **aggs: Column) -> Stats:
    """Run a one-row aggregate of ``df`` once and expose its fields as typed literals."""
    stats = df.agg(*[expr.alias(name) for name, expr in aggs.items()])
    return Stats(stats.first(), stats.schema)
