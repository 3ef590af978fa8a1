"""Keeping the deduplicated order fact current as files of raw order rows arrive.

Spark's file stream remembers in its checkpoint which files it has read, so a refresh reads only new ones. Each batch of
files adds its own orders as one partition of an ordinary Parquet table of order versions. Reading keeps the best version of
every order. That choice is a minimum over versions, so rows may come in any split, late, stale or repeated, and a batch that
is replayed after a stop changes nothing: the result equals a full rebuild.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings
from orderlens.plans.cleaning import deduplicate
from orderlens.plans.star import fact_orders
from orderlens.sources.raw import read_raw, stream_raw
from orderlens.sources.tables import read_table

VERSIONS = "order_versions"


def add_batch(rows: DataFrame, root: str, name: str, batch: int) -> None:
    """Append rows to the batch's partition of a table. A replayed batch has its rows twice, which readers allow for."""
    rows.write.mode("append").parquet(os.path.join(root, name, f"batch={batch}"))


def new_files(stream: DataFrame, root: str, merge: Callable[[DataFrame, int], None]) -> None:
    """Run ``merge(rows, number)`` for each batch of files that the stream hasn't read yet, then stop."""
    checkpoint = os.path.join(root, "_checkpoint")
    stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()


def refresh_orders(spark: SparkSession, raw_dir: str, root: str, files_per_batch: int = 1000, s: Settings = DEFAULT) -> DataFrame:
    """Merge the raw order files that ``root`` doesn't hold yet, and return the current fact.

    A batch rolls up only its own orders' items, payments and reviews and writes only its own orders.
    """
    children = [read_raw(spark, raw_dir, n) for n in ("raw_order_items", "raw_payments", "raw_reviews")]

    def merge(rows: DataFrame, batch: int) -> None:
        own = [t.join(rows.select("order_id"), "order_id", "left_semi") for t in children]
        add_batch(deduplicate(fact_orders(rows, *own, s)), root, VERSIONS, batch)

    new_files(stream_raw(spark, raw_dir, "raw_orders", files_per_batch), root, merge)
    return deduplicate(read_table(spark, root, VERSIONS).drop("batch"))


def versions_before(spark: SparkSession, root: str, batch: int) -> DataFrame:
    """Order versions of earlier batches; only their partitions are read."""
    return read_table(spark, root, VERSIONS).filter(F.col("batch") < batch).drop("batch")
