"""Customer lifetime value (CLV) per person and its rollups.

``clv_mart`` aggregates delivered orders per person in one pass; the attributes of a person's earliest order come
from ``min_by`` with a (purchase time, order id) key rather than a window, so the choice is exact and order-free.
Tier edges are exact percentiles over all persons (``approx_clv_tiers`` offers approximate edges). The Pareto curve
uses the distributed ``running_totals`` instead of a window over every person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings
from orderlens.functions.exprs import (
    cents,
    dec,
    floor_days,
    int_mean_2dp,
    money_mean_2dp,
    pct,
    round_half_away,
    scaled_mean_2dp,
)
from orderlens.operators.joins import fixed, join_null_safe
from orderlens.operators.materialize import materialize
from orderlens.operators.ranking import running_totals
from orderlens.operators.quantiles import grouped_quantiles, quantile_value, quantile_values
from orderlens.operators.stats import scalar
from orderlens.schemas import MONEY

TIERS = ("platinum", "gold", "silver", "bronze", "low")
TIER_EDGES = (0.90, 0.75, 0.50, 0.25)


def lifespan_years(orders: Column, s: Settings = DEFAULT) -> Column:
    chain = None
    for minimum, years in s.lifespans:
        chain = F.when(orders >= minimum, years) if chain is None else chain.when(orders >= minimum, years)
    return chain.otherwise(s.lifespans[-1][1]).cast("double")


def customer_stats(
    clean: DataFrame, customers: DataFrame, channels: DataFrame, s: Settings = DEFAULT
) -> DataFrame:
    """Per person: order counts and sums, and the segment, state and channel of the earliest order."""
    d = (
        clean.filter((F.col("order_status") == "delivered") & F.col("order_purchase_ts").isNotNull())
        .join(customers.select("customer_id", "customer_unique_id", "rfm_segment", "customer_segment",
                                       "state"), "customer_id")
        .join(fixed(channels.select("channel_id", "channel_name", "cac")), "channel_id")
    )
    first = F.min_by(
        F.struct("rfm_segment", "customer_segment", "state", "channel_id", "channel_name", "cac"),
        F.struct("order_purchase_ts", "order_id"),
    )
    return d.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.sum("gross_profit").cast(MONEY).alias("total_gross_profit"),
        money_mean_2dp("revenue").alias("avg_order_value"),
        scaled_mean_2dp("discount_pct").alias("avg_discount_pct"),
        F.sum("discount_amount").cast(MONEY).alias("total_discounts"),
        F.min("order_purchase_ts").alias("first_order"),
        F.max("order_purchase_ts").alias("last_order"),
        first.alias("__first"),
    ).select("*", "__first.*").drop("__first")


def customer_clv(stats: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    aov = (round_half_away(cents("total_revenue").cast("double") / F.col("total_orders"), 0) / 100).cast(MONEY)
    freq = round_half_away(F.col("total_orders") / F.lit(s.data_span_years), 4)
    life = lifespan_years(F.col("total_orders"), s)
    out = stats.withColumns({"aov": aov, "purchase_frequency": freq, "customer_lifespan": life})
    # decimals keep exact ties, such as 167.775, that doubles would round down
    years = F.col("purchase_frequency").cast("decimal(10,4)") * F.col("customer_lifespan").cast("decimal(6,2)")
    clv = F.round(F.col("aov").cast("decimal(14,2)") * years * dec(s.clv_margin), 2).cast(MONEY)
    out = out.withColumn("clv", clv)
    return out.withColumns(
        {
            "active_days": floor_days("last_order", "first_order"),
            "ltv_cac_ratio": F.when(
                F.col("cac") > 0, round_half_away(F.col("clv").cast("double") / F.col("cac").cast("double"), 2)
            ),
        }
    )


def tier_expr(value_cents: Column, edges) -> Column:
    """Tier by edges for p90, p75, p50 and p25 (in that order); a value on an edge takes the higher tier."""
    chain = None
    for label, i in zip(TIERS[:-1], range(4)):
        cond = value_cents >= edges.getItem(i)
        chain = F.when(cond, label) if chain is None else chain.when(cond, label)
    return chain.otherwise(TIERS[-1])


def with_tiers(clv: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    v = cents("clv").cast("double")
    if approx_accuracy:
        edges = scalar(clv, e=F.percentile_approx(v, list(TIER_EDGES), approx_accuracy)).getField("e")
    else:
        edges = quantile_values(clv, v, TIER_EDGES)
    return clv.withColumn("clv_tier", tier_expr(v, edges))


MART_COLUMNS = (
    "customer_unique_id", "total_orders", "total_revenue", "total_gross_profit", "avg_order_value",
    "avg_discount_pct", "total_discounts", "first_order", "last_order", "rfm_segment", "customer_segment", "state",
    "channel_id", "channel_name", "cac", "aov", "purchase_frequency", "customer_lifespan", "clv", "active_days",
    "ltv_cac_ratio", "clv_tier",
)


def clv_mart(clean: DataFrame, customers: DataFrame, channels: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Per-person lifetime value with its tier. The values are written once, so the tier edges and the mart read
    the stored table rather than recomputing the joins; the tier is then a projection with literal edges."""
    values = materialize(customer_clv(customer_stats(clean, customers, channels, s), s))
    return with_tiers(values).select(*MART_COLUMNS)


def clv_by_segment(mart: DataFrame) -> DataFrame:
    total = scalar(mart, c=F.sum(cents("clv"))).getField("c")
    medians = grouped_quantiles(mart, ["rfm_segment"], {"__m": (cents("clv"), [0.5])})
    g = mart.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        money_mean_2dp("clv").alias("avg_clv"),
        F.sum("clv").cast(MONEY).alias("total_clv"),
        money_mean_2dp("aov").alias("avg_aov"),
        scaled_mean_2dp("purchase_frequency", 4).alias("avg_frequency"),
        scaled_mean_2dp("customer_lifespan", 2).alias("avg_lifespan"),
        int_mean_2dp("total_orders").alias("avg_orders"),
        money_mean_2dp("total_revenue").alias("avg_revenue"),
        scaled_mean_2dp("avg_discount_pct", 2).alias("avg_discount_pct"),
        F.sum(cents("clv")).alias("__c"),
    )
    g = join_null_safe(g, medians, ["rfm_segment"], "left")
    return g.select(
        "rfm_segment", "customers", "avg_clv",
        (round_half_away(F.col("__m")[0], 0) / 100.0).alias("median_clv"),
        "total_clv", "avg_aov", "avg_frequency", "avg_lifespan", "avg_orders", "avg_revenue", "avg_discount_pct",
        pct(F.col("__c"), total).alias("clv_share_pct"),
    )


def clv_by_state(mart: DataFrame) -> DataFrame:
    """Persons, lifetime value and revenue per customer state, with each state's share of all CLV."""
    total = scalar(mart, c=F.sum(cents("clv"))).getField("c")
    g = mart.groupBy("state").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        money_mean_2dp("clv").alias("avg_clv"),
        F.sum("clv").cast(MONEY).alias("total_clv"),
        money_mean_2dp("total_revenue").alias("avg_revenue"),
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
        int_mean_2dp("total_orders").alias("avg_orders"),
        F.sum(cents("clv")).alias("__c"),
    )
    return g.withColumn("clv_share_pct", pct(F.col("__c"), total)).drop("__c")


def health(ratio: Column) -> Column:
    return (
        F.when(ratio.isNull(), "n/a").when(ratio >= 3, "invest").when(ratio >= 1, "monitor").otherwise("review")
    )


def clv_by_channel(mart: DataFrame) -> DataFrame:
    g = mart.groupBy("channel_name", "cac").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        money_mean_2dp("clv").alias("avg_clv"),
        F.sum("clv").cast(MONEY).alias("total_clv"),
        money_mean_2dp("aov").alias("avg_aov"),
        int_mean_2dp("total_orders").alias("avg_orders"),
        (round_half_away(
            F.sum(F.round(F.col("purchase_frequency") * 10000).cast("long")).cast("double")
            / F.count("purchase_frequency"), 0) / 10000.0).alias("avg_frequency"),
        scaled_mean_2dp("customer_lifespan", 2).alias("avg_lifespan"),
        money_mean_2dp("total_revenue").alias("avg_revenue"),
    )
    cac = F.col("cac").cast("double")
    spend = (F.col("cac") * F.col("customers")).cast(MONEY)
    monthly = round_half_away(
        F.when(F.col("avg_lifespan") != 0, F.col("avg_clv") / (F.lit(12.0) * F.col("avg_lifespan"))), 4
    )
    ratio = F.when(cac != 0, round_half_away(F.col("avg_clv") / cac, 2))
    out = g.select(
        "channel_name", "cac", "customers", "avg_clv", "total_clv", "avg_aov", "avg_orders", "avg_frequency",
        "avg_lifespan", "avg_revenue", ratio.alias("ltv_cac_ratio"), spend.alias("total_spend"),
        monthly.alias("monthly_clv"),
    )
    payback = F.when(cac == 0, F.lit(0.0)).otherwise(
        round_half_away(F.when(F.col("monthly_clv") != 0, cac / F.col("monthly_clv")), 1)
    )
    roi = F.when(
        cents("total_spend") != 0,
        round_half_away(F.lit(100.0) * (cents("total_clv") - cents("total_spend")).cast("double")
                        / cents("total_spend").cast("double"), 1),
    )
    return out.withColumns({"payback_months": payback, "roi_pct": F.when(cac != 0, roi)}).withColumn(
        "health", health(F.col("ltv_cac_ratio"))
    )


def pareto_curve(mart: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    total = scalar(mart, c=F.sum(cents("total_revenue")), n=F.count(F.lit(1)))
    curve = running_totals(
        mart.select("customer_unique_id", "total_revenue"),
        [F.col("total_revenue").desc(), F.col("customer_unique_id").asc()],
        sums={"__cum_c": cents("total_revenue")},
        position="position",
        buckets=s.rank_buckets,
    )
    return curve.select(
        "customer_unique_id",
        F.col("position").cast("long"),
        "total_revenue",
        (F.col("__cum_c") / 100).cast(MONEY).alias("cumulative_revenue"),
        pct(F.col("__cum_c"), total.getField("c"), None).alias("cumulative_pct"),
        (F.lit(100.0) * F.col("position") / total.getField("n")).alias("rank_pct"),
    )


def pareto_summary(curve: DataFrame) -> DataFrame:
    stats = scalar(curve, n=F.count(F.lit(1)), c=F.sum(cents("total_revenue")))
    n_lit, c_lit = stats.getField("n"), stats.getField("c")
    shares = {}
    for p, name in (("0.05", "top_5_share"), ("0.20", "top_20_share"), ("0.50", "top_50_share")):
        k = F.floor(n_lit * dec(p))
        shares[name] = F.coalesce(
            round_half_away(pct(F.sum(F.when(F.col("position") <= k, cents("total_revenue"))), c_lit, None), 1),
            F.lit(0.0),
        )
    return curve.agg(
        round_half_away(F.lit(100.0) * F.count_if(F.col("cumulative_pct") <= 80) / n_lit, 1).alias(
            "pct_persons_for_80"),
        *[v.alias(k) for k, v in shares.items()],
    )


def clv_histogram(mart: DataFrame, bins: int = 50) -> DataFrame:
    p95 = quantile_value(mart, cents("clv"), 0.95)
    kept = mart.filter(cents("clv").cast("double") <= p95).select(F.col("clv").cast("double").alias("v"))
    rng = scalar(kept, lo=F.min("v"), hi=F.max("v"))
    lo, hi = rng.getField("lo"), rng.getField("hi")
    width = (hi - lo) / bins
    bin_of = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((F.col("v") - lo) / width), F.lit(bins - 1))
    ).cast("int")
    counts = kept.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).cast("long").alias("count"))
    n_bins = F.when(hi == lo, F.lit(1)).otherwise(F.lit(bins))
    all_bins = counts.sparkSession.range(1).select(F.explode(F.sequence(F.lit(0), n_bins - 1)).alias("bin")).filter(
        lo.isNotNull()
    )
    edges = F.when(hi == lo, F.lit(0.0)).otherwise(width)
    return all_bins.join(counts, "bin", "left").select(
        F.col("bin").cast("int"),
        (lo + F.col("bin") * edges).alias("bin_start"),
        (lo + F.col("bin") * edges + edges).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def clv_tier_stats(mart: DataFrame) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(t) for t in TIERS]), F.col("clv_tier")).cast("int")
    return mart.groupBy("clv_tier").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        money_mean_2dp("clv").alias("avg_clv"),
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
    ).select("clv_tier", order.alias("tier_order"), "customers", "avg_clv", "total_revenue")


def clv_summary(mart: DataFrame, by_segment: DataFrame, by_channel: DataFrame) -> DataFrame:
    seg = scalar(by_segment, b=F.min(F.struct((-F.col("avg_clv")).alias("k"), F.col("rfm_segment"))))
    rated = by_channel.filter(F.col("ltv_cac_ratio").isNotNull())
    ch = scalar(
        rated,
        best=F.min(F.struct((-F.col("ltv_cac_ratio")).alias("k"), F.col("channel_name"))),
        worst=F.min(F.struct(F.col("ltv_cac_ratio").alias("k"), F.col("channel_name"))),
    )
    best_seg = seg.value("b")
    best_ch, worst_ch = ch.value("best"), ch.value("worst")
    median_c = quantile_value(mart, cents("clv"), 0.5)
    return mart.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        money_mean_2dp("clv").alias("avg_clv"),
        (round_half_away(median_c, 0) / 100.0).alias("median_clv"),
        F.max("clv").cast(MONEY).alias("max_clv"),
        F.sum("clv").cast(MONEY).alias("total_clv"),
        money_mean_2dp("aov").alias("avg_aov"),
        scaled_mean_2dp("purchase_frequency", 4).alias("avg_frequency"),
        scaled_mean_2dp("customer_lifespan", 2).alias("avg_lifespan"),
    ).select(
        "*",
        F.lit(best_seg["rfm_segment"] if best_seg else None).cast("string").alias("best_segment"),
        F.lit(best_ch["channel_name"] if best_ch else None).cast("string").alias("best_channel"),
        F.lit(worst_ch["channel_name"] if worst_ch else None).cast("string").alias("worst_channel"),
    )
