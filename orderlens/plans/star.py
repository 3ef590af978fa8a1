"""Star schema: one fact row per raw order row, and the time, customer, product and channel dimensions.

Items, payments and reviews are rolled up to one row per order *before* they are joined, so an order with many
lines never fans out. The three rollups are hash-partitioned on ``order_id`` by their own aggregation, so the left
joins onto the orders reuse that partitioning.

Exports without discounts or acquisition channels get both drawn from a keyed hash of ``order_id``: the same order gets
the same draw on every run and on any partitioning. Columns ``discount_amount`` and ``channel_id`` of the orders are used
as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings
from orderlens.functions.exprs import (
    cents,
    date_id,
    dec,
    keyed_uniform,
    money,
    parse_ts,
    round_half_away,
    round_money,
)
from orderlens.operators.joins import fixed
from orderlens.operators.stats import scalar
from orderlens.schemas import MONEY

FACT_COLUMNS = (
    "order_id", "customer_id", "product_id", "seller_id", "date_id", "channel_id", "quantity", "unit_price",
    "freight_value", "discount_amount", "revenue", "gross_profit", "order_status", "payment_type", "installments",
    "review_score", "order_purchase_ts", "order_approved_ts", "order_delivered_ts", "estimated_delivery",
)


def order_payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: total paid (the order's price), type of the first payment, most instalments."""
    return payments.groupBy("order_id").agg(
        F.sum(money("payment_value")).cast(MONEY).alias("unit_price"),
        F.min_by("payment_type", "payment_sequential").alias("payment_type"),
        F.max("payment_installments").cast("int").alias("installments"),
    )


def order_item_rollup(items: DataFrame) -> DataFrame:
    """Per order: product and seller of the lowest line number, line count, total freight."""
    first = F.min_by(F.struct("product_id", "seller_id"), "order_item_id")
    return items.groupBy("order_id").agg(
        first.alias("__first"),
        F.count(F.lit(1)).cast("int").alias("quantity"),
        F.sum(money("freight_value")).cast(MONEY).alias("freight_value"),
    ).select("order_id", "__first.product_id", "__first.seller_id", "quantity", "freight_value")


def order_review_rollup(reviews: DataFrame) -> DataFrame:
    """Per reviewed order: mean score rounded half to even to an integer."""
    mean = F.sum(F.col("review_score").cast("long")).cast("double") / F.count("review_score")
    return reviews.groupBy("order_id").agg(F.bround(mean, 0).cast("int").alias("review_score"))


def discount_expr(order_id: Column, unit_price: Column, s: Settings = DEFAULT) -> Column:
    """Simulated discount: a keyed share of orders get a keyed rate of their price, rounded to cents."""
    selected = keyed_uniform("discount", order_id, s.seed) < s.discount_share
    rate = F.lit(s.discount_rate_min) + F.lit(s.discount_rate_span) * keyed_uniform("discount_rate", order_id, s.seed)
    amount = round_money(unit_price.cast("double") * rate)
    return F.when(selected, amount).otherwise(dec("0.00")).cast(MONEY)


def channel_expr(order_id: Column, s: Settings = DEFAULT) -> Column:
    """Simulated acquisition channel: keyed draw compared with the cumulative channel weights."""
    v = keyed_uniform("channel", order_id, s.seed)
    chain = None
    cumulative = 0.0
    for channel_id, _name, _type, _cac, weight in s.channels[:-1]:
        cumulative = round(cumulative + weight, 10)
        chain = F.when(v < cumulative, channel_id) if chain is None else chain.when(v < cumulative, channel_id)
    last = s.channels[-1][0]
    return chain.otherwise(last) if chain is not None else F.lit(last)


def simulated_discounts(orders: DataFrame, payments: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    ids = orders.select("order_id").distinct()
    priced = ids.join(order_payment_rollup(payments).select("order_id", "unit_price"), "order_id", "left")
    return priced.select(
        "order_id", "unit_price", discount_expr(F.col("order_id"), F.col("unit_price"), s).alias("discount_amount")
    )


def simulated_channels(orders: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    return orders.select("order_id").distinct().select("order_id", channel_expr(F.col("order_id"), s).alias("channel_id"))


def gross_profit_expr(unit_price: Column, freight: Column, s: Settings = DEFAULT) -> Column:
    return F.round(dec(s.margin) * unit_price - freight, 2).cast(MONEY)


def fact_orders(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame, s: Settings = DEFAULT
) -> DataFrame:
    """The star fact: one row per raw order row; repeated and conflicting versions stay for the cleaning step."""
    parsed = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        parse_ts("order_purchase_timestamp").alias("order_purchase_ts"),
        parse_ts("order_approved_at").alias("order_approved_ts"),
        parse_ts("order_delivered_customer_date").alias("order_delivered_ts"),
        parse_ts("order_estimated_delivery_date").alias("estimated_delivery"),
        *[c for c in ("discount_amount", "channel_id") if c in orders.columns],
    )
    joined = (
        parsed.join(order_payment_rollup(payments), "order_id", "left")
        .join(order_item_rollup(items), "order_id", "left")
        .join(order_review_rollup(reviews), "order_id", "left")
    )
    given = orders.columns
    discount = (money("discount_amount") if "discount_amount" in given
                else discount_expr(F.col("order_id"), F.col("unit_price"), s))
    channel = F.col("channel_id") if "channel_id" in given else channel_expr(F.col("order_id"), s)
    return joined.select(
        "order_id",
        "customer_id",
        "product_id",
        "seller_id",
        date_id("order_purchase_ts").alias("date_id"),
        channel.alias("channel_id"),
        "quantity",
        "unit_price",
        "freight_value",
        discount.alias("discount_amount"),
        (F.col("unit_price") - discount).cast(MONEY).alias("revenue"),
        gross_profit_expr(F.col("unit_price"), F.col("freight_value"), s).alias("gross_profit"),
        "order_status",
        "payment_type",
        "installments",
        "review_score",
        "order_purchase_ts",
        "order_approved_ts",
        "order_delivered_ts",
        "estimated_delivery",
    )


def dim_time(spark: SparkSession, start: str = DEFAULT.calendar_start, end: str = DEFAULT.calendar_end) -> DataFrame:
    """One row per calendar day, both ends included (a table of fixed size, safe to broadcast)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        date_id(d).alias("date_id"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        F.lit(0).alias("is_holiday"),
    )


def dim_channels(spark: SparkSession, s: Settings = DEFAULT) -> DataFrame:
    rows = [(cid, name, ctype, cac) for cid, name, ctype, cac, _w in s.channels]
    df = spark.createDataFrame(rows, "channel_id string, channel_name string, channel_type string, cac string")
    return df.withColumn("cac", F.col("cac").cast(MONEY))


def dim_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Buyer accounts with location and the date of the account's first purchase of any status."""
    first = (
        orders.select("customer_id", parse_ts("order_purchase_timestamp").alias("ts"))
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.to_date(F.min("ts")).alias("first_purchase_date"))
    )
    return customers.join(first, "customer_id", "left").select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
        F.col("customer_zip_code_prefix").alias("zip_code"),
        "first_purchase_date",
        F.lit("new").alias("customer_segment"),
    )


def dim_products(products: DataFrame, categories: DataFrame, items: DataFrame) -> DataFrame:
    """Products with renamed attributes, English category and the median price they sold at."""
    prices = items.groupBy("product_id").agg(
        (round_half_away(F.percentile(cents("price").cast("double"), 0.5), 0) / 100).cast(MONEY).alias("price")
    )
    translated = products.join(fixed(categories), "product_category_name", "left")
    return translated.join(prices, "product_id", "left").select(
        "product_id",
        F.col("product_category_name").alias("category_name"),
        F.col("product_category_name_english").alias("category_english"),
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_desc_length"),
        F.col("product_photos_qty").alias("photos_qty"),
        F.col("product_weight_g").alias("weight_g"),
        F.col("product_length_cm").alias("length_cm"),
        F.col("product_height_cm").alias("height_cm"),
        F.col("product_width_cm").alias("width_cm"),
        "price",
        F.lit(1).alias("is_active"),
    )


def warehouse_checks(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """One-row health check of a freshly built star: totals, distinct keys, orphans, missing dates, date range."""
    delivered = F.col("order_status") == "delivered"
    known = customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    orphan_rows = fact.join(known, "customer_id", "left_anti")
    orphan_count = scalar(orphan_rows, n=F.count(F.lit(1))).getField("n")
    purchase_date = F.when(F.col("date_id").isNotNull(), F.to_date("order_purchase_ts"))
    return fact.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(delivered).alias("delivered_orders"),
        F.sum(F.when(delivered, F.col("revenue"))).cast(MONEY).alias("delivered_revenue"),
        (round_half_away(F.sum(F.when(delivered, cents("revenue"))).cast("double")
                         / F.count(F.when(delivered, F.col("revenue"))), 0) / 100.0).alias("avg_delivered_revenue"),
        F.countDistinct("customer_id").alias("distinct_customers"),
        F.countDistinct("product_id").alias("distinct_products"),
        F.count_if(F.col("date_id").isNull()).alias("null_date_id"),
        F.count_if(F.col("revenue") < 0).alias("negative_revenue"),
        F.min(purchase_date).alias("first_date"),
        F.max(purchase_date).alias("last_date"),
    ).select(
        F.col("total_orders").cast("long"),
        F.col("delivered_orders").cast("long"),
        "delivered_revenue",
        "avg_delivered_revenue",
        F.col("distinct_customers").cast("long"),
        F.col("distinct_products").cast("long"),
        orphan_count.cast("long").alias("orphan_orders"),
        F.col("null_date_id").cast("long"),
        F.col("negative_revenue").cast("long"),
        "first_date",
        "last_date",
    )
