"""Hand-computed cases for the star fact, cleaning steps, order features and RFM scoring."""

from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.config import DEFAULT
from orderlens.plans import cleaning, customers, star

ORDER_COLS = ("order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
              "order_approved_at string, order_delivered_customer_date string, order_estimated_delivery_date string")


def test_fact_rolls_children_up_before_joining(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", "2017-03-01 10:00:00", "2017-03-01 11:00:00", "2017-03-05 10:00:00",
          "2017-03-10 00:00:00")], ORDER_COLS)
    items = spark.createDataFrame(
        [("o1", 1, "p1", "s1", "2017-03-02 00:00:00", 50.0, 5.0), ("o1", 2, "p2", "s2", "2017-03-02 00:00:00", 50.0, 7.0)],
        "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date string, "
        "price double, freight_value double")
    payments = spark.createDataFrame(
        [("o1", 2, "voucher", 1, 40.0), ("o1", 1, "credit_card", 3, 60.0)],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double")
    reviews = spark.createDataFrame([("r1", "o1", 4), ("r2", "o1", 5)], "review_id string, order_id string, review_score int")
    row = star.fact_orders(orders, items, payments, reviews).first()
    assert row["unit_price"] == Decimal("100.00")
    assert row["quantity"] == 2 and row["freight_value"] == Decimal("12.00")
    assert row["review_score"] == 4  # 4.5 rounds half to even
    assert row["payment_type"] == "credit_card" and row["installments"] == 3
    assert row["product_id"] == "p1" and row["seller_id"] == "s1"
    assert row["gross_profit"] == Decimal("28.00")
    assert row["revenue"] == row["unit_price"] - row["discount_amount"]
    assert row["date_id"] == 20170301


def test_deduplicate_keeps_the_most_advanced_version_in_any_order(spark):
    cols = "order_id string, order_status string, order_purchase_ts timestamp_ntz, order_approved_ts timestamp_ntz, " \
           "order_delivered_ts timestamp_ntz"
    ts = F.col
    base = [
        ("a", "shipped", "2017-01-01 10:00:00", "2017-01-01 11:00:00", None),
        ("a", "delivered", "2017-01-01 10:00:00", "2017-01-01 11:00:00", "2017-01-05 10:00:00"),
        ("a", "delivered", "2017-01-01 10:00:00", "2017-01-01 11:00:00", "2017-01-05 10:00:00"),
        ("b", "canceled", "2017-02-01 10:00:00", None, None),
        ("b", "approved", "2017-02-01 10:00:00", None, None),
    ]
    raw = spark.createDataFrame(base, ",".join(c.split()[0] + " string" for c in cols.split(", ")))
    df = raw.select("order_id", "order_status", *[ts(c).cast("timestamp_ntz").alias(c) for c in
                                                  ("order_purchase_ts", "order_approved_ts", "order_delivered_ts")])
    one = {r["order_id"]: r["order_status"] for r in cleaning.deduplicate(df).collect()}
    two = {r["order_id"]: r["order_status"] for r in cleaning.deduplicate(df.orderBy(F.rand(3)).repartition(3)).collect()}
    assert one == two == {"a": "delivered", "b": "approved"}
    counts = cleaning.dedup_counts(df).first()
    assert counts["identical_removed"] == 1 and counts["conflicting_removed"] == 2


def _imputed_frame(spark, prices):
    rows = [(f"o{i}", Decimal(str(p)) if p is not None else None) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "order_id string, unit_price decimal(18,2)")
    return df.select(
        "order_id", F.lit("c").alias("customer_id"), F.lit(20170101).alias("date_id"), "unit_price",
        F.lit(None).cast("decimal(18,2)").alias("discount_amount"), F.lit(None).cast("decimal(18,2)").alias("freight_value"),
        F.lit(None).cast("int").alias("review_score"), F.lit(None).cast("string").alias("payment_type"),
        F.lit(None).cast("timestamp_ntz").alias("order_delivered_ts"),
    )


def test_impute_fills_price_with_median(spark):
    out = cleaning.impute_orders(_imputed_frame(spark, [10, 20, None, 40, 100])).orderBy("order_id").collect()
    assert out[2]["unit_price"] == Decimal("30.00")
    assert all(r["review_score"] == -1 and r["payment_type"] == "unknown" for r in out)
    assert out[0]["gross_profit"] == Decimal("4.00")  # 0.40 · 10 − 0


def test_winsorize_fences_and_clipping(spark):
    base = _imputed_frame(spark, [10, 20, 30, 40, 1000, None]).withColumn(
        "discount_amount", F.lit(0).cast("decimal(18,2)")).withColumn("freight_value", F.lit(1).cast("decimal(18,2)"))
    base = base.withColumn("revenue", F.col("unit_price")).withColumn("gross_profit", F.col("unit_price"))
    fences = cleaning.fence_stats(base, DEFAULT)
    lo_hi = base.select(fences.getField("unit_price_lo"), fences.getField("unit_price_hi")).first()
    assert tuple(lo_hi) == (-1000.0, 7000.0)  # cents: −10 and 70
    out = {r["order_id"]: r for r in cleaning.winsorize(base.filter(F.col("unit_price").isNotNull())
                                                        .unionByName(base.filter(F.col("unit_price").isNull())))
           .collect()}
    assert out["o4"]["unit_price"] == Decimal("70.00") and out["o4"]["unit_price_outlier_flag"] == 1
    assert "o5" not in out  # NULL price is not positive, so the row is dropped


def test_delivery_delay_and_value_tiers(spark):
    est = "2017-01-10 00:00:00"
    rows = [("d1", "delivered", "2017-01-09 12:00:00", 0.0), ("d2", "delivered", "2017-01-10 12:00:00", 50.0),
            ("d3", "delivered", "2017-01-11 00:00:00", 50.01), ("d4", "shipped", None, 150.0),
            ("d5", "delivered", "2017-01-01 00:00:00", 500.0), ("d6", "delivered", "2017-01-01 00:00:00", 500.01)]
    df = spark.createDataFrame(rows, "order_id string, order_status string, d string, revenue double").select(
        "order_id", "order_status", F.col("d").cast("timestamp_ntz").alias("order_delivered_ts"),
        F.lit(est).cast("timestamp_ntz").alias("estimated_delivery"),
        F.lit("2017-01-01 08:00:00").cast("timestamp_ntz").alias("order_purchase_ts"),
        F.col("revenue").cast("decimal(18,2)").alias("revenue"),
        F.lit(10).cast("decimal(18,2)").alias("unit_price"), F.lit(1).cast("decimal(18,2)").alias("discount_amount"))
    out = {r["order_id"]: r for r in cleaning.order_features(df).collect()}
    assert [out[k]["delivery_delay_days"] for k in ("d1", "d2", "d3", "d4")] == [-1, 0, 1, None]
    assert [out[k]["is_late_delivery"] for k in ("d1", "d2", "d3", "d4")] == [0, 0, 1, 0]
    assert [out[k]["order_value_tier"] for k in ("d1", "d2", "d3", "d4", "d5", "d6")] == [
        None, "low", "medium", "medium", "high", "premium"]
    assert out["d1"]["discount_pct"] == 10.0 and out["d1"]["order_day_of_week"] == "Sunday"


def _delivered(spark, rows):
    df = spark.createDataFrame(rows, "customer_id string, revenue double, ts string")
    return df.select("customer_id", F.lit("delivered").alias("order_status"),
                     F.col("revenue").cast("decimal(18,2)").alias("revenue"),
                     F.col("ts").cast("timestamp_ntz").alias("order_purchase_ts"))


def test_monetary_and_frequency_quartiles(spark):
    ts = "2018-10-01 00:00:00"
    df = _delivered(spark, [(f"c{i}", float(v), ts) for i, v in enumerate([1, 2, 2, 2, 3, 4, 5, 6])])
    m = [r["m_score"] for r in customers.rfm_scores(df).orderBy("customer_id").collect()]
    assert m == [1, 1, 1, 1, 3, 3, 4, 4]
    six = _delivered(spark, [(f"c{i}", 10.0, ts) for i in range(6)])
    f = [r["f_score"] for r in customers.rfm_scores(six).orderBy("customer_id").collect()]
    assert f == [1, 1, 2, 3, 4, 4]


def test_churn_flag_boundaries_and_accounts_without_orders(spark):
    df = _delivered(spark, [("a", 10.0, "2018-04-20 00:00:00"), ("b", 10.0, "2018-04-19 00:00:00")])
    rfm = customers.rfm_scores(df)
    accounts = spark.createDataFrame([("a", "pa"), ("b", "pb"), ("c", "pc")], "customer_id string, customer_unique_id string")
    out = {r["customer_id"]: r for r in customers.enrich_customers(accounts, rfm).collect()}
    assert out["a"]["recency_days"] == 180 and out["a"]["churn_flag"] == 0
    assert out["b"]["recency_days"] == 181 and out["b"]["churn_flag"] == 1
    assert out["c"]["churn_flag"] == 1 and out["c"]["customer_segment"] == "new"
    assert out["c"]["rfm_segment"] == "unknown" and out["c"]["total_orders"] == 0


def test_profile_counts_values_without_copying_rows_per_column(table):
    df = table("code string, weight double, day date", ("b", "0.0", "2018-01-02"), ("a", "-0.0", None), (None, "2.5", None), ("a", "NaN", None))
    profile = cleaning.profile_table(df)
    assert {r["column_name"]: tuple(r)[1:] for r in profile.collect()} == {
        "code": (1, 25.0, 2, "a", True), "weight": (0, 0.0, 3, "-0.0", False), "day": (3, 75.0, 1, "2018-01-02", True)}
    assert {tuple(r)[1:4] for r in cleaning.profile_table(df.limit(0)).collect()} == {(0, None, 0)}
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
