"""Exact rounding at ties, white space around timestamps, changed inputs within a session, and folders of part files."""

import os
import shutil
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.functions.exprs import int_mean_2dp, parse_ts, pct
from orderlens.plans.clv import customer_clv


def test_percentages_and_means_round_exact_ties_away_from_zero(spark):
    row = spark.createDataFrame([(23, 4000)], "part long, whole long").select(pct(F.col("part"), F.col("whole"))).first()
    assert row[0] == 0.58
    values = spark.createDataFrame([(k,) for k in [1] * 7 + [2]], "n int")
    assert values.select(int_mean_2dp("n")).first()[0] == 1.13  # 1.125


def test_lifetime_value_keeps_exact_ties(spark):
    at = datetime(2018, 1, 1)
    row = (Decimal("335.55"), 3, Decimal("0.00"), at, at)
    stats = spark.createDataFrame(
        [row], "total_revenue decimal(18,2), total_orders long, cac decimal(18,2), first_order timestamp_ntz, last_order timestamp_ntz"
    )
    found = customer_clv(stats).select("aov", "purchase_frequency", "customer_lifespan", "clv").first()
    exact = found.aov * Decimal(str(found.purchase_frequency)) * Decimal(str(found.customer_lifespan)) * Decimal("0.4")
    assert found.clv == exact.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")


def test_any_white_space_around_a_timestamp_is_trimmed(spark):
    texts = spark.createDataFrame([("\t2018-01-02 03:04:05\n",), (" 2018-01-02 03:04:05 ",)], "t string")
    assert {r[0] for r in texts.select(parse_ts("t")).collect()} == {datetime(2018, 1, 2, 3, 4, 5)}


def _copy_tables(source, target):
    os.makedirs(target)
    for name in os.listdir(source):
        if name.startswith("raw_"):
            shutil.copyfile(os.path.join(source, name), os.path.join(target, name))


def test_reports_follow_a_table_that_changes(spark, data_root, scratch):
    raw = os.path.join(scratch, "raw")
    _copy_tables(os.path.join(data_root, "sf0.001"), raw)
    before = jobs.deduplicate_orders(spark, raw).count()
    bigger = os.path.join(data_root, "sf0.01", "raw_orders.parquet")
    with open(bigger, "rb") as source, open(os.path.join(raw, "raw_orders.parquet"), "wb") as target:
        target.write(source.read())
    assert jobs.deduplicate_orders(spark, raw).count() > 5 * before


def test_order_stream_reads_one_file_and_a_folder_of_parts_alike(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    raw = os.path.join(scratch, "parts")
    os.makedirs(raw)
    for name in ("raw_payments", "raw_order_items"):
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), os.path.join(raw, f"{name}.parquet"))
    orders = spark.read.parquet(os.path.join(source, "raw_orders.parquet"))
    orders.repartition(3).write.parquet(os.path.join(raw, "raw_orders.parquet"))
    whole = {tuple(r) for r in jobs.order_stream_revenue(spark, source).collect()}
    assert whole and whole == {tuple(r) for r in jobs.order_stream_revenue(spark, raw).collect()}
