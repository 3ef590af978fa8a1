"""Joins of a large fact with dimensions.

Only tables of fixed size are marked for broadcast: the calendar, the six channels, the category translation and one-row
statistics. Joins with customers, products and other tables that grow with the data carry no hint. Adaptive execution
measures their bytes at run time: it broadcasts a small side and splits skewed keys of a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fixed(df: DataFrame) -> DataFrame:
    """Mark a table of fixed, small size for broadcast."""
    return F.broadcast(df)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns are kept once, from the left."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])
