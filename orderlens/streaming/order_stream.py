"""Monthly delivered orders and revenue maintained while raw orders arrive as a stream.

Raw order rows are read with Structured Streaming. Each micro-batch adds its order versions to a table (``incremental``), so
repeated, late and stale rows are harmless. It takes what the batch's orders counted before out of the monthly totals, adds
what they count now, and appends the new totals. So a batch writes only its own rows, and prices only its own orders.
Progress is kept in the stream's checkpoint: a restart resumes without double counting. A replayed batch starts from the
totals and versions of the batches before it, so it finds the same totals again. Payments are a static table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings
from orderlens.functions.exprs import money, parse_ts
from orderlens.operators.materialize import materialize
from orderlens.plans.cleaning import deduplicate
from orderlens.plans.star import discount_expr, order_payment_rollup
from orderlens.schemas import MONEY
from orderlens.sources.raw import stream_raw
from orderlens.sources.tables import read_table
from orderlens.streaming.incremental import VERSIONS, add_batch, new_files, versions_before

TOTALS = "monthly_revenue"


def _versions(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id", "order_status",
        parse_ts("order_purchase_timestamp").alias("order_purchase_ts"),
        parse_ts("order_approved_at").alias("order_approved_ts"),
        parse_ts("order_delivered_customer_date").alias("order_delivered_ts"),
        *[money(c).alias(c) for c in ("discount_amount",) if c in raw.columns],
    )


def _priced(versions: DataFrame, payments: DataFrame, s: Settings) -> DataFrame:
    """Order versions with the revenue of their order."""
    own = payments.join(versions.select("order_id"), "order_id", "left_semi")
    priced = versions.join(order_payment_rollup(own).select("order_id", "unit_price"), "order_id", "left")
    discount = (F.col("discount_amount") if "discount_amount" in versions.columns
                else discount_expr(F.col("order_id"), F.col("unit_price"), s))
    return priced.withColumn("revenue", (F.col("unit_price") - discount).cast(MONEY)).drop("unit_price")


def _counted(state: DataFrame, sign: int = 1) -> DataFrame:
    """What each delivered order with a purchase time adds to its month, or takes from it."""
    delivered = state.filter((F.col("order_status") == "delivered") & F.col("order_purchase_ts").isNotNull())
    return delivered.select(
        F.trunc("order_purchase_ts", "month").alias("order_month"), F.lit(sign).cast("long").alias("orders"),
        (F.coalesce(F.col("revenue"), F.lit(0)) * sign).cast(MONEY).alias("revenue"),
    )


def _per_month(rows: DataFrame) -> DataFrame:
    sums = rows.groupBy("order_month").agg(F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue"))
    return sums.filter("orders > 0")


def monthly_from_state(state: DataFrame, payments: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Monthly totals of orders whose latest version is delivered and whose purchase time parses."""
    return _per_month(_counted(_priced(state, payments, s)))


def monthly_totals(spark: SparkSession, root: str, batch: int | None = None) -> DataFrame:
    """Totals after a batch, or after the latest one."""
    totals = read_table(spark, root, TOTALS)
    last = totals.agg(F.max("batch")).first()[0] if batch is None else batch
    return totals.filter(F.col("batch") == last).drop("batch").distinct()


def run_order_stream(
    spark: SparkSession, raw_dir: str, payments: DataFrame, root: str, s: Settings = DEFAULT, files_per_batch: int = 1,
) -> DataFrame:
    """Process every raw order file that ``root`` doesn't know yet and return the monthly totals."""

    def count(rows: DataFrame, batch: int) -> None:
        incoming = materialize(deduplicate(_priced(_versions(rows), payments, s)))
        add_batch(incoming, root, VERSIONS, batch)
        changes = _counted(incoming)
        if batch:
            known = versions_before(spark, root, batch).join(incoming.select("order_id"), "order_id", "left_semi")
            before = materialize(deduplicate(known))
            after = deduplicate(before.unionByName(incoming))
            changes = monthly_totals(spark, root, batch - 1).unionByName(_counted(before, -1)).unionByName(_counted(after))
        add_batch(_per_month(changes), root, TOTALS, batch)

    new_files(stream_raw(spark, raw_dir, "raw_orders", files_per_batch), root, count)
    return monthly_totals(spark, root)
