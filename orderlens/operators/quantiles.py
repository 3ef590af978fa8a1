"""Exact quantiles that never gather the distinct values of a large table in one task.

Spark's ``percentile`` keeps a counter per distinct value and merges all of them in the final task. Here a table-wide
quantile is found by narrowing: approximate quantiles bracket each wanted position, one aggregate counts what lies below
and inside the brackets, and this repeats until a bracket holds few rows or a single value. The value at the position is
then read from the bracket. All columns share each job.

Quantiles per group come from row counts per (group, value), range-partitioned, with exact running counts, so a group
with a third of all rows is spread over many tasks.

Both give ``percentile``'s result: linear interpolation between the values at positions ``floor((n − 1)·p)`` and
``ceil((n − 1)·p)``, in the same floating-point steps.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators.joins import join_null_safe
from orderlens.operators.materialize import materialize
from orderlens.operators.ranking import running_totals
from orderlens.operators.stats import ArrayStat, scalar

BRACKET_ROWS = 100_000  # rows among which a value is looked up directly
ACCURACY = 10_000  # an approximate quantile is off by at most one row in this many


def interpolate(position: float, lower_value: float, higher_value: float) -> float:
    """The value at fractional ``position`` between the values at its floor and ceiling, as ``percentile`` does."""
    lower, higher = math.floor(position), math.ceil(position)
    if higher == lower or higher_value == lower_value:
        return lower_value
    return (higher - position) * lower_value + (position - lower) * higher_value


@dataclass
class _Bracket:
    """Where the value at a 0-based position of a column lies: ``rows`` values from ``low`` to ``high``, ``below`` before."""

    column: str
    position: int
    rows: int
    below: int = 0
    low: float = -math.inf
    high: float = math.inf

    def share(self) -> float:
        return (self.position - self.below + 0.5) / self.rows

    def inside(self) -> Column:
        # NaN sorts above every number in Spark, so an open upper end keeps it
        value = F.col(self.column)
        above = value >= F.lit(self.low)
        return above if self.high == math.inf else above & (value <= F.lit(self.high))


def _narrow(values: DataFrame, brackets: list[_Bracket]) -> None:
    margin = 2 / ACCURACY
    guesses = scalar(values, **{
        f"b{i}": F.percentile_approx(F.when(b.inside(), F.col(b.column)),
                                     [max(0.0, b.share() - margin), min(1.0, b.share() + margin)], ACCURACY)
        for i, b in enumerate(brackets)
    })
    ends = [guesses.value(f"b{i}") for i in range(len(brackets))]
    counts = {}
    for i, (b, (low, high)) in enumerate(zip(brackets, ends)):
        counts[f"l{i}"] = F.count_if(F.col(b.column) < F.lit(low))
        counts[f"h{i}"] = F.count_if(F.col(b.column) <= F.lit(high))
    found = scalar(values, **counts)
    for i, (b, (low, high)) in enumerate(zip(brackets, ends)):
        below, upto = found.value(f"l{i}"), found.value(f"h{i}")
        if not below <= b.position < upto:
            raise RuntimeError(f"approximate quantiles {low} and {high} miss position {b.position}")
        b.low, b.high, b.below, b.rows = low, high, below, upto - below


def _values_at(values: DataFrame, wanted: list[tuple[str, int, int]]) -> dict[tuple[str, int], float]:
    """The value at each (column, 0-based position, number of values) in ascending order."""
    brackets = [_Bracket(column, position, n) for column, position, n in wanted]
    while wide := [b for b in brackets if b.rows > BRACKET_ROWS and b.low < b.high]:
        _narrow(values, wide)
    if not brackets:
        return {}
    picked = values.select(*[F.when(b.inside(), F.col(b.column)).alias(f"b{i}") for i, b in enumerate(brackets)
                             if b.low < b.high])
    found = scalar(picked, none=F.lit(None), **{
        f"b{i}": F.expr(f"percentile_disc({b.share()!r}D) WITHIN GROUP (ORDER BY b{i})")
        for i, b in enumerate(brackets) if b.low < b.high
    })
    return {(b.column, b.position): found.value(f"b{i}") if b.low < b.high else b.low for i, b in enumerate(brackets)}


def quantiles_of(
    df: DataFrame, specs: dict[str, tuple[Column, Sequence[float]]], also: dict[str, Column] | None = None
) -> dict:
    """Exact interpolated quantiles of several columns of ``df`` (NULLs ignored), as typed double literals.

    ``specs`` maps a name to (value, probabilities). For each name, ``getItem(i)`` of the result gives the quantile
    for its ``i``-th probability, NULL when the column holds no value. ``also`` names further one-row aggregates to
    compute with the row counts; they come back as typed literal Columns.
    """
    also = dict(also or {})
    columns = {name: f"__q{i}" for i, name in enumerate(specs)}
    size = scalar(df, **{columns[name]: F.count(value) for name, (value, _) in specs.items()},
                  **{f"also_{k}": v for k, v in also.items()})
    values = df.select(*[value.cast("double").alias(columns[name]) for name, (value, _) in specs.items()])
    places = {name: [(size.value(columns[name]) - 1) * float(p) for p in probs] for name, (_, probs) in specs.items()}
    wanted = {(columns[name], at, size.value(columns[name])) for name, spots in places.items() if size.value(columns[name])
              for spot in spots for at in (math.floor(spot), math.ceil(spot))}
    found = _values_at(values, sorted(wanted))
    out = {k: size.getField(f"also_{k}") for k in also}
    for name, spots in places.items():
        c = columns[name]
        out[name] = ArrayStat(
            [interpolate(p, found[c, math.floor(p)], found[c, math.ceil(p)]) for p in spots] if size.value(c) else None,
            T.DoubleType(),
        )
    return out


def quantile_values(df: DataFrame, value: Column, probs: Sequence[float]) -> ArrayStat:
    """Exact interpolated quantiles of one column; ``getItem(i)`` gives the quantile for ``probs[i]``."""
    return quantiles_of(df, {"q": (value, probs)})["q"]


def quantile_value(df: DataFrame, value: Column, prob: float) -> Column:
    """One exact quantile of ``value`` over ``df`` as a typed double literal (NULL on no values)."""
    return quantile_values(df, value, [prob]).getItem(0)


def _spread_grouped(df: DataFrame, keys: Sequence[str], value: Column, probs: Sequence[float],
                    buckets: int) -> DataFrame:
    counts = materialize(df.select(*keys, value.alias("__q")).filter(F.col("__q").isNotNull())
                         .groupBy(*keys, "__q").agg(F.count(F.lit(1)).alias("__n")))
    cum = running_totals(counts, [F.col("__q").asc()], sums={"__cum": F.col("__n")}, position=None,
                         partition_by=keys, buckets=buckets)
    totals = counts.groupBy(*keys).agg(F.sum("__n").alias("__total"))
    cum = join_null_safe(cum, totals, keys, "inner")
    last = (F.col("__total") - 1).cast("double")
    picks, spans = [], []
    for i, p in enumerate(probs):
        position = last * F.lit(p)
        for side, at in (("lo", F.floor(position)), ("hi", F.ceil(position))):
            span = (F.col("__cum") - F.col("__n") <= at) & (F.col("__cum") > at)
            spans.append(span)
            picks.append(F.max(F.when(span, F.col("__q"))).alias(f"__{side}{i}"))
    # Only the rows that hold a wanted position (at most two per probability and group) reach the aggregate.
    found = cum.filter(reduce(lambda a, b: a | b, spans)).groupBy(*keys).agg(F.first("__total").alias("__total"),
                                                                             *picks)
    items = []
    for i, p in enumerate(probs):
        position = (F.col("__total") - 1).cast("double") * F.lit(p)
        lower, higher = F.floor(position), F.ceil(position)
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        items.append(F.when((higher == lower) | (hi == lo), lo)
                     .otherwise((higher - position) * lo + (position - lower) * hi))
    return found.select(*keys, F.array(*items).alias("__quantiles"))


def grouped_quantiles(
    df: DataFrame, keys: Sequence[str], specs: dict[str, tuple[Column, Sequence[float]]], buckets: int = 0
) -> DataFrame:
    """Exact interpolated quantiles per group: the key columns and one array column per name of ``specs``.

    Groups whose value is NULL on every row get a NULL array; a NULL key is a group of its own.
    """
    keys = list(keys)
    out = df.select(*keys).distinct()
    for name, (value, probs) in specs.items():
        part = _spread_grouped(df, keys, value.cast("double"), [float(p) for p in probs], buckets)
        out = join_null_safe(out, part.withColumnRenamed("__quantiles", name), keys, "left")
    return out
