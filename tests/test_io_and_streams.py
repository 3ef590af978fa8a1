"""Ingest round trips, the incremental fact refresh and the order stream, checked against full rebuilds."""

import os

import pytest
from pyspark.sql import functions as F

from orderlens.functions.exprs import parse_ts
from orderlens.plans import cleaning, star
from orderlens.schemas import RAW_SCHEMAS
from orderlens.sources.raw import MissingInput, ingest_report, read_all, read_raw
from orderlens.streaming.incremental import add_batch, refresh_orders
from orderlens.streaming.order_stream import monthly_from_state, run_order_stream


def _small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_ingest_reports_every_table(spark, data_root):
    tables = read_all(spark, _small(data_root))
    report = {r["table_name"]: (r["row_count"], r["column_count"]) for r in ingest_report(tables).collect()}
    assert [report[t][1] for t in RAW_SCHEMAS] == [7, 7, 5, 7, 5, 9, 2, 4, 5]
    raw_rows = spark.read.parquet(os.path.join(_small(data_root), "raw_orders.parquet")).count()
    assert report["raw_orders"][0] == raw_rows


def test_missing_table_and_column_are_errors(spark, data_root, scratch):
    with pytest.raises(MissingInput):
        read_raw(spark, scratch, "raw_orders")
    src = spark.read.parquet(os.path.join(_small(data_root), "raw_categories.parquet"))
    src.drop("product_category_name_english").write.parquet(os.path.join(scratch, "raw_categories.parquet"))
    with pytest.raises(MissingInput):
        read_raw(spark, scratch, "raw_categories")


def test_csv_columns_are_matched_by_header_name(spark, data_root, scratch):
    src = read_raw(spark, _small(data_root), "raw_payments")
    shuffled = src.select("payment_value", "order_id", "payment_type", "payment_installments", "payment_sequential",
                          F.lit("extra").alias("unused"))
    shuffled.coalesce(1).write.option("header", True).csv(os.path.join(scratch, "raw_payments.csv"))
    back = read_raw(spark, scratch, "raw_payments")
    assert back.columns == src.columns
    assert sorted(back.collect()) == sorted(src.collect())


def _full_dedup(spark, root):
    r = {n: read_raw(spark, root, n) for n in ("raw_orders", "raw_order_items", "raw_payments", "raw_reviews")}
    fact = star.fact_orders(r["raw_orders"], r["raw_order_items"], r["raw_payments"], r["raw_reviews"])
    return cleaning.deduplicate(fact), r


def _only_children(data_root, raw):
    os.makedirs(raw)
    for name in ("raw_order_items", "raw_payments", "raw_reviews"):
        os.symlink(os.path.join(_small(data_root), f"{name}.parquet"), os.path.join(raw, f"{name}.parquet"))


@pytest.mark.parametrize("files_per_batch", [2, 100])
def test_incremental_refresh_equals_full_rebuild(spark, data_root, scratch, files_per_batch):
    raw, store = os.path.join(scratch, "raw"), os.path.join(scratch, "store")
    expected, r = _full_dedup(spark, _small(data_root))
    _only_children(data_root, raw)
    orders = os.path.join(raw, "raw_orders.parquet")
    late = F.col("order_purchase_timestamp") < "2017-06"
    r["raw_orders"].filter(~late | late.isNull()).repartition(7).write.parquet(orders)
    refresh_orders(spark, raw, store, files_per_batch)
    # Older orders and a repeat of some known ones arrive in new files; only those are merged.
    r["raw_orders"].filter(late).repartition(2).write.mode("append").parquet(orders)
    r["raw_orders"].limit(100).write.mode("append").parquet(orders)
    got = refresh_orders(spark, raw, store, files_per_batch)
    rows = sorted(expected.collect(), key=str)
    assert sorted(got.select(*expected.columns).collect(), key=str) == rows
    versions = os.path.join(store, "order_versions")
    stored = spark.read.parquet(versions)
    batches = {r["batch"]: r["count"] for r in stored.groupBy("batch").count().collect()}
    assert len(batches) == (6 if files_per_batch == 2 else 2)
    # Nothing new arrives; then a batch is replayed, as after a stop between its write and the stream's own note of it.
    refresh_orders(spark, raw, store, files_per_batch)
    assert spark.read.parquet(versions).count() == sum(batches.values())
    add_batch(stored.filter("batch = 0").drop("batch"), store, "order_versions", 0)
    assert sorted(refresh_orders(spark, raw, store, files_per_batch).select(*expected.columns).collect(), key=str) == rows


def test_order_stream_with_late_and_stale_files_equals_batch_result(spark, data_root, scratch):
    rows, payments = (read_raw(spark, _small(data_root), n) for n in ("raw_orders", "raw_payments"))
    root, orders = os.path.join(scratch, "stream"), os.path.join(scratch, "raw", "raw_orders.parquet")
    state = cleaning.deduplicate(rows.select(
        "order_id", "order_status",
        parse_ts("order_purchase_timestamp").alias("order_purchase_ts"),
        parse_ts("order_approved_at").alias("order_approved_ts"),
        parse_ts("order_delivered_customer_date").alias("order_delivered_ts"),
    ))
    expected = sorted(monthly_from_state(state, payments).collect())
    run = lambda: sorted(run_order_stream(spark, os.path.dirname(orders), payments, root).collect())
    # Files arrive in three parts, the newest orders first.
    rows.repartitionByRange(3, F.col("order_purchase_timestamp").desc()).write.parquet(orders)
    assert run() == expected
    assert run() == expected  # nothing new
    rows.coalesce(1).write.mode("append").parquet(orders)  # every row again
    assert run() == expected
    # A batch replayed after a stop has its versions and totals twice.
    for name in ("order_versions", "monthly_revenue"):
        add_batch(spark.read.parquet(os.path.join(root, name, "batch=3")), root, name, 3)
    assert run() == expected
    rows.limit(50).coalesce(1).write.mode("append").parquet(orders)
    assert run() == expected
