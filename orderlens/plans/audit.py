"""The cleaning audit log, the wide master table and the check of bills against payments.

The audit log has one row per cleaning action: when, which step and table, what was done, how many rows it
touched, and a detail such as the imputed median, the fences or the segment sizes. Every count is an aggregate over
the layer it describes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.exprs import cents, money
from orderlens.operators.joins import fixed
from orderlens.operators.quantiles import quantile_values
from orderlens.operators.stats import scalar
from orderlens.plans.cleaning import MONEY_COLUMNS, dedup_counts, fence_stats
from orderlens.schemas import MONEY

AUDIT_SCHEMA = "timestamp timestamp_ntz, step string, table string, action string, rows_affected bigint, detail string"


def cleaning_audit(wh, run_ts: str | None = None) -> DataFrame:
    spark = wh.spark
    ts = datetime.fromisoformat(run_ts) if run_ts else datetime.now().replace(microsecond=0)
    rows = []

    def log(step, table, action, n, detail=""):
        rows.append((ts, step, table, action, int(n or 0), detail))

    d = dedup_counts(wh.star_fact).first()
    log("deduplicate", "fact_orders", "identical rows removed", d["identical_removed"])
    log("deduplicate", "fact_orders", "conflicting versions removed", d["conflicting_removed"])
    for table, raw, key in (("dim_products", wh.dim_products, "product_id"),
                            ("dim_customers", wh.dim_customers, "customer_id")):
        c = scalar(raw, n=F.count(F.lit(1)), k=F.countDistinct(key))
        log("deduplicate", table, "rows removed", c.value("n") - c.value("k"))

    dd = wh.deduped
    m = scalar(
        dd,
        no_customer=F.count_if(F.col("customer_id").isNull()),
        no_date=F.count_if(F.col("customer_id").isNotNull() & F.col("date_id").isNull()),
    )
    log("impute", "fact_orders", "dropped rows without customer_id", m.value("no_customer"))
    log("impute", "fact_orders", "dropped rows without date_id", m.value("no_date"))
    kept = dd.filter(F.col("customer_id").isNotNull() & F.col("date_id").isNotNull())
    k = scalar(
        kept,
        price=F.count_if(F.col("unit_price").isNull()),
        review=F.count_if(F.col("review_score").isNull()),
        payment=F.count_if(F.col("payment_type").isNull()),
        freight=F.count_if(F.col("freight_value").isNull()),
        discount=F.count_if(F.col("discount_amount").isNull()),
    )
    median = quantile_values(kept, cents("unit_price"), [0.5]).value(0)
    log("impute", "fact_orders", "unit_price filled with median", k.value("price"),
        f"median={median / 100:.2f}" if median is not None else "median=NULL")
    log("impute", "fact_orders", "review_score filled with -1", k.value("review"))
    log("impute", "fact_orders", "payment_type filled with unknown", k.value("payment"))
    log("impute", "fact_orders", "freight_value filled with 0", k.value("freight"))
    log("impute", "fact_orders", "discount_amount filled with 0", k.value("discount"))

    imputed = wh.imputed
    fences = fence_stats(imputed, wh.s)
    counts = {}
    for c in MONEY_COLUMNS:
        lo, hi = fences.getField(f"{c}_lo"), fences.getField(f"{c}_hi")
        counts[f"{c}_low"] = F.count_if(cents(c) < lo)
        counts[f"{c}_high"] = F.count_if(cents(c) > hi)
        counts[f"{c}_lo"] = F.first(lo)
        counts[f"{c}_hi"] = F.first(hi)
    f = scalar(imputed, **counts)
    for c in MONEY_COLUMNS:
        lo, hi = f.value(f"{c}_lo"), f.value(f"{c}_hi")
        low, high = f.value(f"{c}_low"), f.value(f"{c}_high")
        detail = (f"lo={lo / 100:.2f} hi={hi / 100:.2f} low={low} high={high}" if lo is not None else "empty")
        log("winsorize", "fact_orders", f"{c} capped at IQR fences", (low or 0) + (high or 0), detail)
    w = scalar(wh.winsorized, n=F.count(F.lit(1)))
    log("winsorize", "fact_orders", "dropped rows with unit_price <= 0", imputed.count() - w.value("n"))

    sizes = wh.customers_enriched.groupBy("rfm_segment").count().orderBy("rfm_segment").collect()
    detail = ", ".join(f"{r['rfm_segment']}={r['count']}" for r in sizes)
    log("features", "dim_customers", "rfm segments assigned", sum(r["count"] for r in sizes), detail)
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def master_table(wh) -> DataFrame:
    cust = wh.customers_enriched.select(
        "customer_id", "state", "rfm_segment", "customer_segment", "churn_flag", "is_repeat_buyer", "recency",
        "frequency", "monetary",
    )
    prod = wh.products_clean.select("product_id", "category_english", F.col("price").alias("product_price"))
    cal = wh.dim_time.select("date_id", "year", "quarter", "month_name", "day_of_week", "is_weekend")
    ch = wh.dim_channels.select("channel_id", "channel_name", "cac")
    return (
        wh.clean_fact.select("order_id", "customer_id", "product_id", "date_id", "channel_id", "revenue")
        .join(cust, "customer_id", "left")
        .join(prod, "product_id", "left")
        .join(fixed(cal), "date_id", "left")
        .join(fixed(ch), "channel_id", "left")
        .select(
            "order_id", "revenue", "state", "rfm_segment", "customer_segment", "churn_flag", "is_repeat_buyer",
            "recency", "frequency", "monetary", "category_english", "product_price", "year", "quarter",
            "month_name", "day_of_week", "is_weekend", "channel_name", "cac",
        )
    )


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order was billed and what was paid, with the kind of difference.

    Orders come from any of the three tables; repeated copies of a line or payment count once. The three are summed up
    in one aggregate, so none of them is joined.
    """
    empty = F.lit(None).cast(MONEY)
    rows = orders.select("order_id", empty.alias("billed"), empty.alias("paid"), F.lit(1).alias("known")).unionByName(
        items.dropDuplicates(["order_id", "order_item_id"]).select(
            "order_id", (money("price") + money("freight_value")).cast(MONEY).alias("billed"), empty.alias("paid"), F.lit(0).alias("known"))
    ).unionByName(
        payments.dropDuplicates(["order_id", "payment_sequential"]).select(
            "order_id", empty.alias("billed"), money("payment_value").alias("paid"), F.lit(0).alias("known")))
    sums = rows.groupBy("order_id").agg(
        F.sum("billed").cast(MONEY).alias("billed"), F.sum("paid").cast(MONEY).alias("paid"), F.max("known").alias("known"))
    difference = (F.coalesce("paid", F.lit(0)) - F.coalesce("billed", F.lit(0))).cast(MONEY)
    outcome = (
        F.when(F.col("known") == 0, "unknown_order")
        .when(F.col("billed").isNull() & F.col("paid").isNull(), "empty")
        .when(F.col("billed").isNull(), "no_items")
        .when(F.col("paid").isNull(), "unpaid")
        .when(difference == 0, "settled")
        .when(difference < 0, "underpaid")
        .otherwise("overpaid")
    )
    return sums.select("order_id", "billed", "paid", difference.alias("difference"), outcome.alias("outcome"))
