"""Revenue leakage: money lost to discounts, cancellations, pricing, late delivery, freight and high-value discounts.

Every analysis reads one shared order table (``leakage_orders``). Each source is a single aggregation with
conditional sums, so the whole analysis is a handful of scans. The six sources overlap on purpose (one discount can
count under several rules); overlap-free totals are reported beside the headline where they differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings
from orderlens.functions.exprs import (
    cents,
    dec,
    int_mean, int_mean_2dp,
    money_mean,
    money_mean_2dp,
    pct,
    round_half_away,
    scaled_mean_2dp,
)
from orderlens.operators.joins import fixed
from orderlens.operators.materialize import materialize
from orderlens.operators.quantiles import grouped_quantiles, quantile_value
from orderlens.operators.stats import scalar
from orderlens.operators.ranking import top_k
from orderlens.schemas import MONEY

CANCELLED = ("canceled", "unavailable")
LEAKAGE_ORDER_COLUMNS = (
    "order_id", "order_status", "unit_price", "discount_amount", "discount_pct", "revenue", "freight_value",
    "quantity", "is_late_delivery", "state", "rfm_segment", "customer_segment", "churn_flag",
    "customer_total_orders", "customer_monetary", "category", "weight_g", "channel_name", "cac",
)


def leakage_orders(
    clean: DataFrame, customers: DataFrame, products: DataFrame, channels: DataFrame, s: Settings = DEFAULT
) -> DataFrame:
    """Clean orders (all statuses) with customer, product and channel attributes; no match gives NULL."""
    cust = customers.select(
        "customer_id", "state", "rfm_segment", "customer_segment", "churn_flag",
        F.col("total_orders").alias("customer_total_orders"), F.col("total_revenue").alias("customer_monetary"),
    )
    prod = products.select("product_id", F.col("category_english").alias("category"), "weight_g")
    return (
        clean.select(
            "order_id", "customer_id", "product_id", "channel_id", "order_status", "unit_price", "discount_amount",
            "discount_pct", "revenue", "freight_value", "quantity", "is_late_delivery", "delivery_delay_days",
            "review_score",
        )
        .join(cust, "customer_id", "left")
        .join(prod, "product_id", "left")
        .join(fixed(channels.select("channel_id", "channel_name", "cac")), "channel_id", "left")
    )


def _delivered(lo: DataFrame) -> DataFrame:
    return lo.filter(F.col("order_status") == "delivered")


def _rules(s: Settings) -> dict[str, Column]:
    discounted = F.col("discount_amount") > 0
    return {
        "a": F.col("discount_pct") > s.deep_discount_pct,
        "b": (F.col("unit_price") > s.expensive_price) & discounted,
        "c": F.col("rfm_segment").isin("champions", "loyal") & discounted,
    }


def _zero_sum(cond: Column, c: str) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0)).cast(MONEY)


def _discount_amount(s: Settings, rows: Column) -> Column:
    a, b, c = (_zero_sum(rows & rule, "discount_amount") for rule in _rules(s).values())
    return (a + b + c).cast(MONEY)


def discount_leakage(lo: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    r = _rules(s)
    any_rule = r["a"] | r["b"] | r["c"]
    return _delivered(lo).agg(
        _discount_amount(s, F.lit(True)).alias("amount"),
        (F.count_if(r["a"]) + F.count_if(r["b"])).cast("long").alias("orders_affected"),
        scaled_mean_2dp(F.when(r["a"], F.col("discount_pct"))).alias("avg_discount_pct_a"),
        F.countDistinct(F.when(r["c"], F.col("customer_id"))).cast("long").alias("loyal_customers_discounted"),
        _zero_sum(any_rule, "discount_amount").alias("distinct_amount"),
        F.count_if(any_rule).cast("long").alias("distinct_orders"),
    )


def discount_by_channel(lo: DataFrame) -> DataFrame:
    return _delivered(lo).filter(F.col("discount_amount") > 0).groupBy("channel_name").agg(
        F.count(F.lit(1)).cast("long").alias("discounted_orders"),
        F.sum("discount_amount").cast(MONEY).alias("total_discount"),
        scaled_mean_2dp("discount_pct").alias("avg_discount_pct"),
    )


def _cancelled() -> Column:
    return F.col("order_status").isin(*CANCELLED)


def cancellation_leakage(lo: DataFrame) -> DataFrame:
    c = lo.filter(_cancelled())
    return c.agg(
        F.count(F.lit(1)).cast("long").alias("cancelled_orders"),
        _zero_sum(_cancelled(), "unit_price").alias("amount"),
        money_mean_2dp("unit_price").alias("avg_cancelled_value"),
    )


def cancellation_by_category(lo: DataFrame) -> DataFrame:
    g = lo.filter(F.col("category").isNotNull()).groupBy("category").agg(
        F.count_if(_cancelled()).cast("long").alias("cancelled_orders"),
        F.sum(F.when(_cancelled(), F.col("unit_price"))).cast(MONEY).alias("revenue_lost"),
        F.count(F.lit(1)).cast("long").alias("total_orders"),
    )
    return g.filter(F.col("cancelled_orders") > 0).select(
        "category", "cancelled_orders", "revenue_lost", "total_orders",
        pct(F.col("cancelled_orders"), F.col("total_orders")).alias("cancellation_rate_pct"),
    )


def cancellation_by_channel(lo: DataFrame) -> DataFrame:
    return lo.filter(_cancelled()).groupBy("channel_name").agg(
        F.count(F.lit(1)).cast("long").alias("cancelled_orders"),
        F.sum("unit_price").cast(MONEY).alias("revenue_lost"),
    )


def cancellations_by_segment(lo: DataFrame) -> DataFrame:
    """Canceled or unavailable orders, price lost and cancellation rate per customer lifecycle segment.

    Orders whose buyer account is not among the clean customers form a NULL segment, so the rows add up to all
    clean orders.
    """
    return lo.groupBy("customer_segment").agg(
        F.count_if(_cancelled()).cast("long").alias("cancelled_orders"),
        F.coalesce(F.sum(F.when(_cancelled(), F.col("unit_price"))), F.lit(0)).cast(MONEY).alias("revenue_lost"),
        F.count(F.lit(1)).cast("long").alias("total_orders"),
    ).withColumn("cancellation_rate_pct", pct(F.col("cancelled_orders"), F.col("total_orders")))


def product_price_stats(lo: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Price spread per product sold in at least ``pricing_min_orders`` delivered orders.

    The deviation comes from exact integer sums of cents, so it does not depend on summation order.
    """
    c = cents("unit_price")
    g = _delivered(lo).filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("order_count"),
        F.min("category").alias("category"),
        money_mean("unit_price").alias("mean_price"),
        (F.percentile(c.cast("double"), 0.5) / 100.0).alias("median_price"),
        F.sum(c.cast("decimal(38,0)")).alias("__s"),
        F.sum((c * c).cast("decimal(38,0)")).alias("__ss"),
        (F.min("unit_price").cast("double")).alias("min_price"),
        (F.max("unit_price").cast("double")).alias("max_price"),
    ).filter(F.col("order_count") >= s.pricing_min_orders)
    n = F.col("order_count").cast("decimal(38,0)")
    variance = ((n * F.col("__ss") - F.col("__s") * F.col("__s")).cast("double")
                / (F.col("order_count").cast("double") * (F.col("order_count") - 1).cast("double")))
    std = F.sqrt(variance) / 100.0
    return g.select(
        "product_id", "order_count", "category", "mean_price", "median_price", std.alias("std_price"),
        "min_price", "max_price",
    ).select(
        "*",
        F.when(F.col("mean_price") != 0, round_half_away(F.col("std_price") / F.col("mean_price"), 4))
        .otherwise(F.lit(0.0)).alias("cv"),
        F.when(F.col("median_price") != 0, round_half_away(
            F.lit(100.0) * (F.col("max_price") - F.col("min_price")) / F.col("median_price"), 2))
        .otherwise(F.lit(0.0)).alias("price_range_pct"),
    )


def anomalies_by_spread(lo: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """The pricing anomalies with each product's price range, for callers that compare several ranges."""
    stats = product_price_stats(lo, s).filter(F.col("price_range_pct") > s.pricing_range_pct).select(
        "product_id", "category", "median_price", "price_range_pct"
    )
    stats = materialize(stats)
    # One row per product and price, so a very popular product isn't gathered row by row.
    prices = _delivered(lo).groupBy("product_id", "unit_price").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("quantity").alias("__quantity")
    )
    median_c = F.col("median_price") * 100.0
    low = cents("unit_price").cast("double") < F.lit(s.pricing_below_median) * median_c
    lost_c = F.when(low, (median_c - cents("unit_price")) * F.col("__quantity"))
    g = prices.join(stats, "product_id").groupBy("product_id", "category", "median_price", "price_range_pct").agg(
        F.coalesce(F.sum(F.when(low, F.col("__n"))), F.lit(0)).cast("long").alias("anomalous_orders"),
        F.coalesce(F.sum(lost_c), F.lit(0.0)).alias("__lost_c"),
    )
    return g.select(
        "product_id", "category", "median_price", "price_range_pct", "anomalous_orders",
        (round_half_away(F.col("__lost_c"), 0) / 100.0).alias("leakage"),
    )


def pricing_anomalies(lo: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Per product with a wide price range: orders priced below a share of the median and the revenue lost."""
    return anomalies_by_spread(lo, s).drop("price_range_pct")


def pricing_sum(products: Column) -> Column:
    """Revenue lost over the anomalies' rows that ``products`` picks, summed in whole cents."""
    lost = F.coalesce(F.sum(F.when(products, F.col("leakage") * 100)), F.lit(0.0))
    return (round_half_away(lost, 0) / 100).cast(MONEY)


def _late_amount(s: Settings, rows: Column) -> Column:
    share = dec(s.late_claim_rate) * dec(s.late_refund_rate)
    late = rows & (F.col("is_late_delivery") == 1)
    return F.coalesce(F.round(share * F.sum(F.when(late, F.col("revenue"))), 2), F.lit(0)).cast(MONEY)


def late_delivery_leakage(lo: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    late = F.col("is_late_delivery") == 1
    return _delivered(lo).agg(
        F.count_if(late).cast("long").alias("late_orders"),
        pct(F.count_if(late), F.count(F.lit(1))).alias("late_rate_pct"),
        round_half_away(int_mean(F.when(late, F.col("delivery_delay_days"))), 1).alias("avg_delay_days"),
        F.max(F.when(late, F.col("delivery_delay_days"))).cast("int").alias("max_delay_days"),
        _late_amount(s, F.lit(True)).alias("amount"),
    )


def late_review_impact(lo: DataFrame) -> DataFrame:
    reviewed = _delivered(lo).filter(F.col("review_score") > 0)
    on_time = int_mean(F.when(F.col("is_late_delivery") == 0, F.col("review_score")))
    late = int_mean(F.when(F.col("is_late_delivery") == 1, F.col("review_score")))
    return reviewed.agg(
        round_half_away(on_time, 2).alias("avg_review_on_time"),
        round_half_away(late, 2).alias("avg_review_late"),
        round_half_away(on_time - late, 2).alias("review_drop"),
    )


def late_by_state(lo: DataFrame) -> DataFrame:
    g = _delivered(lo).filter(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.sum("is_late_delivery").cast("long").alias("late_orders"),
        int_mean("delivery_delay_days").alias("avg_delay_days"),
        F.sum("revenue").cast(MONEY).alias("revenue_at_risk"),
    )
    return g.select(
        "state", "total_orders", "late_orders", pct(F.col("late_orders"), F.col("total_orders")).alias("late_rate_pct"),
        "avg_delay_days", "revenue_at_risk",
    )


def late_by_category(lo: DataFrame) -> DataFrame:
    """Delivered orders, late orders, late rate and delays per product category, to see where lateness sits."""
    late = F.col("is_late_delivery") == 1
    g = _delivered(lo).filter(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.count_if(late).cast("long").alias("late_orders"),
        int_mean_2dp("delivery_delay_days").alias("avg_delay_days"),
        int_mean_2dp(F.when(late, F.col("delivery_delay_days"))).alias("avg_late_delay_days"),
        F.coalesce(F.sum(F.when(late, F.col("revenue"))), F.lit(0)).cast(MONEY).alias("late_revenue"),
    )
    return g.select(
        "category", "total_orders", "late_orders", pct(F.col("late_orders"), F.col("total_orders")).alias("late_rate_pct"),
        "avg_delay_days", "avg_late_delay_days", "late_revenue",
    )


def _heavy_freight_median(delivered: DataFrame, s: Settings) -> Column:
    """Median freight in cents of heavy orders that paid some."""
    paid = (F.col("weight_g") > s.heavy_weight_g) & (F.col("freight_value") > 0)
    return quantile_value(delivered, F.when(paid, cents("freight_value")), 0.5)


def _freight_amounts(s: Settings, median_c: Column, rows: Column) -> tuple[Column, Column, Column]:
    """Lost on heavy orders shipped free, on freight above its share of the price, and on both with the latter floored at 0."""
    free = rows & (F.col("weight_g") > s.heavy_weight_g) & (F.col("freight_value") == 0)
    excess = F.col("freight_value") - dec(s.freight_ratio) * F.col("unit_price")
    a_c = F.count_if(free) * F.coalesce(median_c, F.lit(0.0))
    b_c = (F.coalesce(F.sum(F.when(rows & (excess > 0), excess)), F.lit(0)) * 100).cast("double")
    return tuple(round_half_away(c, 0) / 100.0 for c in (a_c, b_c, a_c + F.greatest(b_c, F.lit(0.0))))


def freight_leakage(lo: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    d = _delivered(lo)
    amount_a, amount_b, amount = _freight_amounts(s, _heavy_freight_median(d, s), F.lit(True))
    orders_a = F.count_if((F.col("weight_g") > s.heavy_weight_g) & (F.col("freight_value") == 0))
    orders_b = F.count_if(F.col("freight_value") > dec(s.freight_ratio) * F.col("unit_price"))
    return d.agg(
        orders_a.alias("orders_a"), amount_a.alias("amount_a"), orders_b.alias("orders_b"), amount_b.alias("amount_b"),
        (orders_a + orders_b).alias("orders_affected"), amount.alias("amount"),
    )


def freight_by_category(lo: DataFrame, k: int = 15) -> DataFrame:
    g = _delivered(lo).filter(F.col("category").isNotNull()).groupBy("category").agg(
        money_mean("freight_value").alias("avg_freight"),
        money_mean("unit_price").alias("avg_price"),
        F.sum("freight_value").cast(MONEY).alias("total_freight"),
    )
    return top_k(g, k, [F.col("avg_freight").desc(), F.col("category").asc()])


def freight_spread_by_category(lo: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """How far freight varies inside each product category, and which orders sit above the category's fence.

    Products of one category ship at similar cost, so a wide spread, or many delivered orders whose freight lies
    above ``Q3 + iqr_factor·IQR`` of their own category, points at freight billed inconsistently. Quartiles are
    exact, on whole cents, with linear interpolation; the fences, one row per category, are joined back to the orders.
    """
    d = _delivered(lo).filter(F.col("category").isNotNull() & F.col("freight_value").isNotNull())
    c = cents("freight_value")
    quartiles = grouped_quantiles(d, ["category"], {"__q": (c, [0.25, 0.5, 0.75])})
    g = d.groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        money_mean("freight_value").alias("avg_freight"),
        F.sum(c.cast("decimal(38,0)")).alias("__s"),
        F.sum((c * c).cast("decimal(38,0)")).alias("__ss"),
    ).join(quartiles, "category")
    n = F.col("total_orders").cast("decimal(38,0)")
    variance = ((n * F.col("__ss") - F.col("__s") * F.col("__s")).cast("double")
                / (F.col("total_orders").cast("double") * (F.col("total_orders") - 1).cast("double")))
    q1, q3 = F.col("__q")[0], F.col("__q")[2]
    stats = g.select(
        "category", "total_orders", "avg_freight",
        (q1 / 100.0).alias("q1_freight"),
        (F.col("__q")[1] / 100.0).alias("median_freight"),
        (q3 / 100.0).alias("q3_freight"),
        ((q3 - q1) / 100.0).alias("iqr_freight"),
        ((q3 + F.lit(s.iqr_factor) * (q3 - q1)) / 100.0).alias("upper_fence"),
        F.when((F.col("total_orders") > 1) & (F.col("__s") != 0),
               round_half_away(F.sqrt(variance) * F.col("total_orders") / F.col("__s").cast("double"), 4))
        .alias("freight_cv"),
    )
    stats = materialize(stats)
    fences = stats.select("category", "upper_fence")
    above = F.col("freight_value").cast("double") > F.col("upper_fence")
    excess = F.when(above, cents("freight_value").cast("double") - F.col("upper_fence") * 100.0)
    outliers = d.select("category", "freight_value").join(fences, "category").groupBy("category").agg(
        F.count_if(above).cast("long").alias("outlier_orders"),
        F.coalesce(F.sum(excess), F.lit(0.0)).alias("__excess_c"),
    )
    return stats.join(outliers, "category", "left").select(
        "category", "total_orders", "avg_freight", "q1_freight", "median_freight", "q3_freight", "iqr_freight",
        "upper_fence", "freight_cv", "outlier_orders",
        pct(F.col("outlier_orders"), F.col("total_orders")).alias("outlier_rate_pct"),
        (round_half_away(F.col("__excess_c"), 0) / 100.0).alias("outlier_excess"),
    )


def high_value_rows(lo: DataFrame, s: Settings = DEFAULT) -> tuple[DataFrame, Column]:
    """Delivered rows with NULL customer revenue read as 0, and the threshold on customer revenue (in cents)."""
    d = _delivered(lo).withColumn("customer_monetary", F.coalesce(F.col("customer_monetary"), F.lit(0)).cast(MONEY))
    t = quantile_value(d, cents("customer_monetary"), s.high_value_quantile)
    return d, t


def _high_value_discount(threshold_c: Column) -> Column:
    monetary = cents(F.coalesce(F.col("customer_monetary"), F.lit(0))).cast("double")
    return (monetary >= threshold_c) & (F.col("discount_amount") > 0)


def high_ltv_discount_leakage(lo: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    d, t = high_value_rows(lo, s)
    high = cents("customer_monetary").cast("double") >= t
    hit = high & (F.col("discount_amount") > 0)
    return d.agg(
        F.count_if(hit).cast("long").alias("discounted_orders"),
        F.coalesce(F.sum(F.when(hit, F.col("discount_amount"))), F.lit(0)).cast(MONEY).alias("amount"),
        F.countDistinct(F.when(high, F.col("customer_id"))).cast("long").alias("high_value_customers"),
    ).select((t / 100.0).alias("threshold"), "discounted_orders", "amount", "high_value_customers")


def high_ltv_by_segment(lo: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    d, t = high_value_rows(lo, s)
    hit = (cents("customer_monetary").cast("double") >= t) & (F.col("discount_amount") > 0)
    return d.filter(hit).groupBy("rfm_segment").agg(
        F.countDistinct("customer_id").cast("long").alias("customers"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("discount_amount").cast(MONEY).alias("total_discount"),
        scaled_mean_2dp("discount_pct").alias("avg_discount_pct"),
    )


def leakage_details(lo: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Each flagged order once per source, in one scan: the matching source tags are exploded."""
    r = _rules(s)
    _, t = high_value_rows(lo, s)
    delivered = F.col("order_status") == "delivered"
    excess = F.col("freight_value") - dec(s.freight_ratio) * F.col("unit_price")
    tags = F.array_compact(F.array(
        F.when(delivered & (r["a"] | r["b"]), F.lit("discount")),
        F.when(_cancelled(), F.lit("cancellation")),
        F.when(delivered & (F.col("is_late_delivery") == 1), F.lit("late_delivery")),
        F.when(delivered & (excess > 0), F.lit("freight")),
        F.when(delivered & _high_value_discount(t), F.lit("high_ltv_discount")),
    ))
    return lo.select(F.explode(tags).alias("source"), "order_id", "revenue", "unit_price")


# The labels of the summary's rows, by the analysis that defines each amount.
SOURCES = {
    "discount_leakage": "L1 — Excessive discounts",
    "cancellation_leakage": "L2 — Cancellation losses",
    "pricing_anomalies": "L3 — Pricing anomalies",
    "late_delivery_leakage": "L4 — Late delivery refund risk",
    "freight_leakage": "L5 — Freight billing mismatches",
    "high_ltv_discount_leakage": "L6 — High-LTV customer discounts",
}


def _amounts(lo: DataFrame, scenarios: dict[str, Settings], spread: DataFrame | None) -> DataFrame:
    """Scenario, source, amount and delivered revenue, for thresholds that differ in few places.

    All sums but those of pricing come from one scan of the orders, however many scenarios there are. The quantiles
    that freight and high-value discounts need are found once for all scenarios that share their thresholds.
    """
    delivered = F.col("order_status") == "delivered"
    medians, thresholds, sums = {}, {}, {"revenue": F.sum(F.when(delivered, F.col("revenue"))).cast(MONEY)}
    for i, s in enumerate(scenarios.values()):
        if s.heavy_weight_g not in medians:
            medians[s.heavy_weight_g] = _heavy_freight_median(_delivered(lo), s)
        if s.high_value_quantile not in thresholds:
            thresholds[s.high_value_quantile] = high_value_rows(lo, s)[1]
        for source, amount in (
            ("discount_leakage", _discount_amount(s, delivered)),
            ("cancellation_leakage", _zero_sum(_cancelled(), "unit_price")),
            ("late_delivery_leakage", _late_amount(s, delivered)),
            ("freight_leakage", _freight_amounts(s, medians[s.heavy_weight_g], delivered)[2]),
            ("high_ltv_discount_leakage",
             _zero_sum(delivered & _high_value_discount(thresholds[s.high_value_quantile]), "discount_amount")),
        ):
            sums[f"{source}_{i}"] = amount.cast(MONEY)
    found = scalar(lo, **sums)

    if spread is None:
        spread = materialize(anomalies_by_spread(lo, min(scenarios.values(), key=lambda s: s.pricing_range_pct)))
    lost = scalar(spread, **{
        f"pricing_anomalies_{i}": pricing_sum(F.col("price_range_pct") > s.pricing_range_pct)
        for i, s in enumerate(scenarios.values())
    })
    rows = [
        F.struct(F.lit(name).alias("scenario"), F.lit(label).alias("source"),
                 (lost if source == "pricing_anomalies" else found).getField(f"{source}_{i}").alias("amount"),
                 found.getField("revenue").alias("total_revenue"))
        for i, name in enumerate(scenarios) for source, label in SOURCES.items()
    ]
    return lo.sparkSession.range(1).select(F.inline(F.array(*rows)))


def leakage_scenarios(lo: DataFrame, scenarios: dict[str, Settings], spread: DataFrame | None = None) -> DataFrame:
    """Per named set of thresholds: the six sources and their TOTAL, each with its share of delivered revenue (3 places).

    ``spread`` may hold the anomalies that ``anomalies_by_spread`` found before, for the smallest range of the sets.
    """
    amounts = _amounts(lo, scenarios, spread)
    total = amounts.groupBy("scenario", "total_revenue").agg(F.sum("amount").cast(MONEY).alias("amount"))
    rows = amounts.unionByName(total.withColumn("source", F.lit("TOTAL")))
    return rows.withColumn("pct_of_revenue", pct(cents("amount"), cents("total_revenue"), 3)).select(
        "scenario", "source", "amount", "total_revenue", "pct_of_revenue")


def leakage_summary(lo: DataFrame, s: Settings = DEFAULT, spread: DataFrame | None = None) -> DataFrame:
    """The six sources plus TOTAL, each with its share of delivered revenue (3 places)."""
    return leakage_scenarios(lo, {"": s}, spread).drop("scenario")


def revenue_composition(summary: DataFrame) -> DataFrame:
    """The summary's six sources and what is left of delivered revenue, each with its share."""
    retained = summary.filter("source = 'TOTAL'").select(
        F.lit("retained").alias("component"), (F.col("total_revenue") - F.col("amount")).cast(MONEY).alias("amount"),
        "total_revenue")
    sources = summary.filter("source <> 'TOTAL'").select(F.col("source").alias("component"), "amount", "total_revenue")
    return sources.unionByName(retained).select(
        "component", "amount", pct(cents("amount"), cents("total_revenue"), 2).alias("share_pct"))
