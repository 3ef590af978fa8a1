"""The fourteen revenue reports over the clean warehouse.

All reports read delivered orders of the clean fact except ``status_breakdown``. Windows without a partition run
only over grouped rows whose number is bounded by the calendar or by a fixed list (months, categories, states,
channels, buyer types) or the first rows of a top-k report. No task ever sorts a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.exprs import (
    cents,
    int_mean_2dp,
    money_mean_2dp,
    money_pct,
    pct,
    round_half_away,
    scaled_mean_2dp,
    year_month,
)
from orderlens.operators.joins import fixed
from orderlens.operators.materialize import materialize
from orderlens.operators.ranking import rows_ahead, rows_behind, top_k
from orderlens.operators.stats import scalar
from orderlens.schemas import MONEY


def _delivered(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_status") == "delivered")


def _money_sum(c: str, alias: str):
    return F.sum(c).cast(MONEY).alias(alias)


def revenue_kpis(fact: DataFrame) -> DataFrame:
    d = _delivered(fact)
    agg = d.agg(
        F.count("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("total_customers"),
        _money_sum("revenue", "total_revenue"),
        _money_sum("gross_profit", "total_gross_profit"),
        money_mean_2dp("revenue").alias("avg_order_value"),
        _money_sum("discount_amount", "total_discounts_given"),
        F.sum("unit_price").cast(MONEY).alias("__price"),
    )
    return agg.select(
        F.col("total_orders").cast("long"),
        F.col("total_customers").cast("long"),
        "total_revenue",
        "total_gross_profit",
        "avg_order_value",
        money_pct(F.col("total_gross_profit"), F.col("total_revenue")).alias("gross_margin_pct"),
        "total_discounts_given",
        money_pct(F.col("total_discounts_given"), F.col("__price")).alias("discount_rate_pct"),
    )


def _monthly(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    d = _delivered(fact).join(fixed(dim_time.select("date_id", "full_date", "year", "month_name")), "date_id")
    return d.groupBy(year_month("full_date").alias("year_month"), "month_name", "year").agg(
        F.count("order_id").cast("long").alias("total_orders"),
        F.countDistinct("customer_id").cast("long").alias("unique_customers"),
        _money_sum("revenue", "monthly_revenue"),
        money_mean_2dp("revenue").alias("avg_order_value"),
        _money_sum("gross_profit", "monthly_gross_profit"),
    )


def monthly_growth(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Monthly delivered revenue, growth against the previous month present, and cumulative revenue."""
    m = _monthly(fact, dim_time)
    # One row per month present: the window is bounded by the calendar.
    w = Window.orderBy("year_month")
    prev = F.lag("monthly_revenue").over(w)
    return m.select(
        "year_month", "month_name", "year", "total_orders", "unique_customers", "monthly_revenue", "avg_order_value",
        "monthly_gross_profit",
        prev.cast(MONEY).alias("prev_month_revenue"),
        pct(cents("monthly_revenue") - cents(prev), cents(prev)).alias("mom_growth_pct"),
        F.sum("monthly_revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY).alias(
            "cumulative_revenue"
        ),
    )


def aov_by_segment_channel(fact: DataFrame, customers: DataFrame, channels: DataFrame) -> DataFrame:
    d = (
        _delivered(fact)
        .join(customers.select("customer_id", "customer_segment"), "customer_id")
        .join(fixed(channels.select("channel_id", "channel_name")), "channel_id")
    )
    return d.groupBy("customer_segment", "channel_name").agg(
        F.count("order_id").cast("long").alias("total_orders"),
        money_mean_2dp("revenue").alias("avg_order_value"),
        F.min("revenue").cast(MONEY).alias("min_order_value"),
        F.max("revenue").cast(MONEY).alias("max_order_value"),
        money_mean_2dp("discount_amount").alias("avg_discount"),
        scaled_mean_2dp("discount_pct").alias("avg_discount_pct"),
    )


def _by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    return (
        _delivered(fact)
        .join(products.select("product_id", F.col("category_english").alias("category")), "product_id")
        .filter(F.col("category") != "unknown")
    )


def category_profit(fact: DataFrame, products: DataFrame, k: int = 30) -> DataFrame:
    g = _by_category(fact, products).groupBy("category").agg(
        F.count("order_id").cast("long").alias("total_orders"),
        _money_sum("revenue", "total_revenue"),
        _money_sum("gross_profit", "total_gross_profit"),
        money_mean_2dp("revenue").alias("avg_order_value"),
        _money_sum("freight_value", "total_freight_cost"),
        money_mean_2dp("freight_value").alias("avg_freight_per_order"),
    )
    # Categories come from a fixed list, so ranking the grouped rows in one window is cheap.
    ranked = g.withColumn("profit_rank", F.rank().over(Window.orderBy(F.col("total_gross_profit").desc())))
    top = top_k(ranked, k, [F.col("total_gross_profit").desc(), F.col("category").asc()])
    return top.select(
        "category", "total_orders", "total_revenue", "total_gross_profit", "avg_order_value",
        money_pct(F.col("total_gross_profit"), F.col("total_revenue")).alias("gross_margin_pct"),
        "total_freight_cost", "avg_freight_per_order", F.col("profit_rank").cast("int"),
    )


def top_products(fact: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """Top products by revenue with revenue, volume and profit ranks taken over all products.

    Orders are summed per product before the join, so a very popular product is one row there.
    """
    sums = _delivered(fact).groupBy("product_id").agg(
        F.count("order_id").cast("long").alias("total_orders"),
        _money_sum("revenue", "total_revenue"),
        money_mean_2dp("revenue").alias("avg_selling_price"),
        _money_sum("gross_profit", "total_gross_profit"),
        int_mean_2dp("review_score").alias("avg_review_score"),
        F.count_if(F.col("has_discount") == 1).cast("long").alias("discounted_orders"),
    )
    per_product = materialize(sums.join(products.select("product_id", "category_english"), "product_id"))
    top = materialize(top_k(per_product, k, [F.col("total_revenue").desc(), F.col("product_id").asc()]))
    return top.select(
        "product_id", "category_english", "total_orders", "total_revenue", "avg_selling_price",
        "total_gross_profit", "avg_review_score", "discounted_orders",
        F.rank().over(Window.orderBy(F.col("total_revenue").desc())).cast("int").alias("revenue_rank"),
        (rows_ahead(per_product, top, "total_orders") + 1).cast("int").alias("volume_rank"),
        (rows_ahead(per_product, top, "total_gross_profit") + 1).cast("int").alias("profit_rank"),
    )


PERFORMANCE_TIERS = ("top performer", "solid", "average", "underperformer")


def category_tiers(fact: DataFrame, products: DataFrame) -> DataFrame:
    g = _by_category(fact, products).groupBy("category").agg(
        F.count("order_id").cast("long").alias("total_orders"),
        F.countDistinct("customer_id").cast("long").alias("unique_buyers"),
        _money_sum("revenue", "total_revenue"),
        money_mean_2dp("revenue").alias("avg_order_value"),
        _money_sum("gross_profit", "total_gross_profit"),
        int_mean_2dp("review_score").alias("avg_review"),
        scaled_mean_2dp("discount_pct").alias("avg_discount_pct"),
        F.sum("is_late_delivery").cast("long").alias("late_deliveries"),
    )
    # Categories come from a fixed list: one small window.
    bucket = F.ntile(4).over(Window.orderBy(F.col("total_revenue").desc(), F.col("category").asc()))
    tier = F.element_at(F.array(*[F.lit(t) for t in PERFORMANCE_TIERS]), bucket)
    return g.select(
        "category", "total_orders", "unique_buyers", "total_revenue", "avg_order_value", "total_gross_profit",
        "avg_review", "avg_discount_pct", "late_deliveries",
        pct(F.col("late_deliveries"), F.col("total_orders")).alias("late_delivery_pct"),
        tier.alias("performance_tier"),
    )


def region_revenue(fact: DataFrame, customers: DataFrame) -> DataFrame:
    d = _delivered(fact).join(customers.select("customer_id", "state"), "customer_id").filter(
        F.col("state") != "unknown"
    )
    g = d.groupBy("state").agg(
        F.countDistinct("customer_id").cast("long").alias("unique_customers"),
        F.count("order_id").cast("long").alias("total_orders"),
        _money_sum("revenue", "total_revenue"),
        money_mean_2dp("revenue").alias("avg_order_value"),
        _money_sum("gross_profit", "total_gross_profit"),
        money_mean_2dp("freight_value").alias("avg_freight"),
        int_mean_2dp("review_score").alias("avg_review_score"),
    )
    # One row per state: the windows below see a bounded number of rows.
    everything = Window.partitionBy()
    return g.select(
        "state", "unique_customers", "total_orders", "total_revenue", "avg_order_value", "total_gross_profit",
        "avg_freight", "avg_review_score",
        pct(cents("total_revenue"), F.sum(cents("total_revenue")).over(everything)).alias("revenue_share_pct"),
        F.rank().over(Window.orderBy(F.col("total_revenue").desc())).cast("int").alias("revenue_rank"),
    )


def buyer_type(orders: str = "order_count"):
    n = F.col(orders)
    return (
        F.when(n == 1, "one-time").when(n == 2, "two-time").when(n <= 5, "regular").otherwise("vip")
    )


def repeat_rate(fact: DataFrame) -> DataFrame:
    accounts = _delivered(fact).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("revenue").cast(MONEY).alias("lifetime_revenue")
    )
    g = accounts.groupBy(buyer_type().alias("buyer_type")).agg(
        F.count(F.lit(1)).cast("long").alias("customer_count"),
        money_mean_2dp("lifetime_revenue").alias("avg_lifetime_revenue"),
        _money_sum("lifetime_revenue", "total_revenue_contributed"),
    )
    everything = Window.partitionBy()
    return g.select(
        "buyer_type", "customer_count",
        pct(F.col("customer_count"), F.sum("customer_count").over(everything)).alias("pct_of_customers"),
        "avg_lifetime_revenue", "total_revenue_contributed",
        pct(cents("total_revenue_contributed"), F.sum(cents("total_revenue_contributed")).over(everything)).alias(
            "pct_of_total_revenue"
        ),
    )


def channel_performance(fact: DataFrame, channels: DataFrame) -> DataFrame:
    d = _delivered(fact).join(fixed(channels.select("channel_id", "channel_name", "cac")), "channel_id")
    g = d.groupBy("channel_name", "cac").agg(
        F.countDistinct("customer_id").cast("long").alias("customers_acquired"),
        F.count("order_id").cast("long").alias("total_orders"),
        _money_sum("revenue", "total_revenue"),
        money_mean_2dp("revenue").alias("avg_order_value"),
        _money_sum("gross_profit", "total_gross_profit"),
        scaled_mean_2dp("discount_pct").alias("avg_discount_pct"),
    )
    ltv = F.when(
        F.col("customers_acquired") > 0, cents("total_revenue").cast("double") / F.col("customers_acquired") / 100.0
    )
    cac = F.col("cac").cast("double")
    spend = (F.col("cac") * F.col("customers_acquired")).cast(MONEY)
    return g.select(
        "channel_name", "customers_acquired", "total_orders", "total_revenue", "avg_order_value",
        "total_gross_profit", "avg_discount_pct",
        F.col("cac").alias("cost_per_acquisition"),
        spend.alias("total_acquisition_cost"),
        round_half_away(ltv, 2).alias("avg_customer_ltv"),
        round_half_away(F.when(cac != 0, ltv / cac), 2).alias("ltv_cac_ratio"),
        round_half_away(
            F.when(cents(spend) != 0, cents("total_revenue").cast("double") / cents(spend).cast("double")), 2
        ).alias("revenue_per_cac_dollar"),
    )


def status_breakdown(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("order_status").agg(
        F.count(F.lit(1)).cast("long").alias("order_count"),
        _money_sum("revenue", "revenue_at_status"),
        money_mean_2dp("revenue").alias("avg_order_value"),
        _money_sum("discount_amount", "total_discounts"),
        int_mean_2dp("review_score").alias("avg_review_score"),
    )
    return g.select(
        "order_status", "order_count",
        pct(F.col("order_count"), F.sum("order_count").over(Window.partitionBy())).alias("pct_of_orders"),
        "revenue_at_status", "avg_order_value", "total_discounts", "avg_review_score",
    )


def first_purchase_cohorts(fact: DataFrame) -> DataFrame:
    """Accounts grouped by the month of their first delivered order: one aggregation per account, one per month."""
    accounts = _delivered(fact).groupBy("customer_id").agg(
        F.min("order_purchase_ts").alias("first_order"), F.sum("revenue").cast(MONEY).alias("lifetime_revenue")
    )
    return accounts.groupBy(year_month("first_order").alias("cohort_month")).agg(
        F.count(F.lit(1)).cast("long").alias("cohort_size"),
        money_mean_2dp("lifetime_revenue").alias("avg_customer_revenue"),
    )


def rolling_revenue(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    m = _monthly(fact, dim_time)
    last3 = Window.orderBy("year_month").rowsBetween(-2, 0)
    return m.select(
        "year_month", "monthly_revenue",
        round_half_away(F.sum(cents("monthly_revenue")).over(last3).cast("double")
                        / F.count("monthly_revenue").over(last3), 0).alias("__avg_c"),
        F.sum("monthly_revenue").over(last3).cast(MONEY).alias("rolling_3m_total"),
        F.rank().over(Window.orderBy(F.col("monthly_revenue").desc())).cast("int").alias("revenue_rank"),
    ).select(
        "year_month", "monthly_revenue", (F.col("__avg_c") / 100.0).alias("rolling_3m_avg"), "rolling_3m_total",
        "revenue_rank",
    )


def _share_behind(n: Column) -> Column:
    """Percentage of the other ``n`` - 1 rows that lie behind, 0 for a single row."""
    return F.coalesce(pct(F.col("__behind"), n - 1), F.lit(0.0))


def order_ranking(fact: DataFrame, k: int = 100) -> DataFrame:
    """The largest delivered orders with their global percentile, rank within value tier and running count."""
    d = _delivered(fact).select("order_id", "customer_id", "revenue", "order_value_tier", "order_status")
    top = materialize(top_k(d, k, [F.col("revenue").desc(), F.col("order_id").asc()]))
    behind, n = rows_behind(d, top, "revenue"), scalar(d, n=F.count("revenue")).getField("n")
    in_tier = Window.partitionBy("order_value_tier").orderBy(F.col("revenue").desc())
    # Orders of equal revenue with a smaller order_id are among the top rows too.
    same = Window.partitionBy("revenue").orderBy("order_id")
    return top.withColumn("__behind", behind).select(
        "order_id", "customer_id", "revenue", "order_value_tier", "order_status",
        _share_behind(n).alias("revenue_percentile"),
        F.rank().over(in_tier).cast("int").alias("rank_within_tier"),
        (F.col("__behind") + F.row_number().over(same)).cast("long").alias("cumulative_order_count"),
    )


def customer_ranking(fact: DataFrame, customers: DataFrame, k: int = 50) -> DataFrame:
    """The accounts with the highest lifetime revenue, with rank, percentile and share over all accounts."""
    sums = _delivered(fact).groupBy("customer_id").agg(
        F.count("order_id").cast("long").alias("total_orders"),
        _money_sum("revenue", "lifetime_revenue"),
        money_mean_2dp("revenue").alias("avg_order_value"),
        _money_sum("gross_profit", "lifetime_gross_profit"),
        int_mean_2dp("review_score").alias("avg_review_score"),
        scaled_mean_2dp("discount_pct").alias("avg_discount_pct"),
        F.min("order_purchase_ts").alias("first_order"),
        F.max("order_purchase_ts").alias("last_order"),
    )
    profile = customers.select("customer_id", "state", "rfm_segment", "customer_segment", "churn_flag")
    accounts = materialize(sums.join(profile, "customer_id"))
    top = materialize(top_k(accounts, k, [F.col("lifetime_revenue").desc(), F.col("customer_id").asc()]))
    all_of = scalar(accounts, c=F.sum(cents("lifetime_revenue")), n=F.count("lifetime_revenue"))
    behind = rows_behind(accounts, top, "lifetime_revenue")
    return top.withColumn("__behind", behind).select(
        "customer_id", "state", "rfm_segment", "customer_segment", "churn_flag", "total_orders", "lifetime_revenue",
        "avg_order_value", "lifetime_gross_profit", "avg_review_score", "avg_discount_pct", "first_order",
        "last_order",
        F.dense_rank().over(Window.orderBy(F.col("lifetime_revenue").desc())).cast("int").alias("ltv_rank"),
        _share_behind(all_of.getField("n")).alias("ltv_percentile"),
        pct(cents("lifetime_revenue"), all_of.getField("c"), 4).alias("revenue_share_pct"),
    )


def revenue_change_drivers(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each month's change in delivered revenue per category, split into order volume, category mix and order value.

    A month is compared with the latest earlier month that has orders. Volume is what the change in all orders would
    have brought at the earlier mix and order value, mix what the category's changed share of orders brought at the
    earlier order value, and value the change in order value itself. A category that is new or gone has no value
    effect. Each effect is one division of whole numbers, so exact ties round away from zero.
    """
    categories = products.select("product_id", F.col("category_english").alias("category"))
    sold = _delivered(fact).join(categories, "product_id", "left").groupBy(
        F.trunc("order_purchase_ts", "month").alias("order_month"), F.coalesce("category", F.lit("unknown")).alias("category"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(cents("revenue")).alias("r"))
    # One row per month and category from here on: bounded by the calendar and the category list.
    sold = materialize(sold)
    months = sold.groupBy("order_month").agg(F.sum("n").alias("all")).withColumns({
        "all_before": F.lag("all").over(Window.orderBy("order_month")),
        "month_before": F.lag("order_month").over(Window.orderBy("order_month")),
    }).filter(F.col("month_before").isNotNull())
    now = months.join(sold, "order_month").select("order_month", "category", F.col("n").alias("n1"), F.col("r").alias("r1"))
    before = months.select("order_month", F.col("month_before").alias("m")).join(
        sold.withColumnRenamed("order_month", "m"), "m").select("order_month", "category", F.col("n").alias("n0"), F.col("r").alias("r0"))
    both = now.join(before, ["order_month", "category"], "full").na.fill(0, ["n1", "r1", "n0", "r0"]).join(
        months.select("order_month", F.col("all").alias("all1"), F.col("all_before").alias("all0")), "order_month")
    n0, n1, r0, r1, all0, all1 = (F.col(c).cast("decimal(20,0)") for c in ("n0", "n1", "r0", "r1", "all0", "all1"))
    shared = (F.col("n0") > 0) & (F.col("n1") > 0)
    effect = lambda over, under: (round_half_away(over.cast("double") / under.cast("double"), 0) / 100).cast(MONEY)
    return both.select(
        "order_month", "category", ((r1 - r0) / 100).cast(MONEY).alias("revenue_change"),
        effect((all1 - all0) * r0, all0).alias("volume_effect"),
        F.when(F.col("n0") == 0, effect(r1, F.lit(1))).otherwise(effect((n1 * all0 - all1 * n0) * r0, all0 * n0)).alias("mix_effect"),
        F.when(shared, effect(r1 * n0 - n1 * r0, n0)).otherwise(F.lit(0).cast(MONEY)).alias("value_effect"),
    )
