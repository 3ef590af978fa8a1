"""Cleaning the star fact into the clean fact, and cleaning products and customers.

The fact goes through four steps, each statistic taken on the previous step's output:

1. ``deduplicate``: identical rows collapse and one version per order remains, the most advanced one;
2. ``impute_orders``: unusable rows are dropped and missing values filled (median price, sentinels);
3. ``winsorize``: the four money columns are flagged and clipped at interquartile fences;
4. ``order_features``: delivery, value-tier, discount and calendar features.

Deduplication is an aggregation (``min`` of a struct whose leading fields encode the version order), so Spark
combines copies map-side and an order with very many copies never lands whole in one task.
Statistics (median, fences) are scalar subqueries: computed once, used as literals, never collected to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.config import DEFAULT, Settings
from orderlens.functions.exprs import (
    cents,
    dec,
    epoch_micros,
    floor_days,
    pct,
    round_half_away,
)
from orderlens.operators.materialize import materialize
from orderlens.operators.quantiles import quantile_value, quantiles_of
from orderlens.operators.stats import scalar
from orderlens.plans.star import FACT_COLUMNS, gross_profit_expr
from orderlens.schemas import MONEY

MONEY_COLUMNS = ("unit_price", "revenue", "freight_value", "gross_profit")
LATEST = 9_223_372_036_854_775_807


def _latest_first(ts: str) -> Column:
    """Sort key under which later timestamps come first and NULL counts as the earliest."""
    return F.coalesce(-epoch_micros(ts), F.lit(LATEST))


def deduplicate(fact: DataFrame) -> DataFrame:
    """One row per order_id: latest delivery, then latest approval, then latest purchase, then smallest status.

    Identical rows are equal in every field of the struct, so they collapse in the same aggregation; the
    remaining fields make the choice total, so the result never depends on row order.
    """
    others = [c for c in fact.columns if c not in ("order_id", "order_status")]
    version = F.struct(
        _latest_first("order_delivered_ts").alias("__k1"),
        _latest_first("order_approved_ts").alias("__k2"),
        _latest_first("order_purchase_ts").alias("__k3"),
        F.col("order_status"),
        *[F.col(c) for c in others],
    )
    best = fact.groupBy("order_id").agg(F.min(version).alias("__best"))
    return best.select("order_id", *[F.col(f"__best.{c}").alias(c) for c in fact.columns if c != "order_id"]).select(
        *fact.columns
    )


def dedup_counts(fact: DataFrame) -> DataFrame:
    """One row: stored rows, identical copies removed and conflicting versions removed."""
    distinct_rows = scalar(fact.distinct(), n=F.count(F.lit(1))).getField("n")
    return fact.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("order_id").alias("orders"),
    ).select(
        "rows",
        (F.col("rows") - distinct_rows).alias("identical_removed"),
        (distinct_rows - F.col("orders")).alias("conflicting_removed"),
    )


def impute_orders(deduped: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Drop rows without a customer or a purchase date, then fill missing values and recompute revenue and profit."""
    kept = deduped.filter(F.col("customer_id").isNotNull()).filter(F.col("date_id").isNotNull())
    median_price = quantile_value(kept, cents("unit_price"), 0.5)
    median_money = (round_half_away(median_price, 0) / 100).cast(MONEY)
    unit_price = F.coalesce(F.col("unit_price"), median_money).cast(MONEY)
    discount = F.coalesce(F.col("discount_amount"), dec("0.00")).cast(MONEY)
    freight = F.coalesce(F.col("freight_value"), dec("0.00")).cast(MONEY)
    return kept.withColumns(
        {
            "unit_price": unit_price,
            "discount_amount": discount,
            "freight_value": freight,
            "review_score": F.coalesce(F.col("review_score"), F.lit(-1)).cast("int"),
            "payment_type": F.coalesce(F.col("payment_type"), F.lit("unknown")),
            "has_delivery_date": F.col("order_delivered_ts").isNotNull().cast("int"),
        }
    ).withColumns(
        {
            "revenue": (F.col("unit_price") - F.col("discount_amount")).cast(MONEY),
            "gross_profit": gross_profit_expr(F.col("unit_price"), F.col("freight_value"), s),
        }
    )


def fence_stats(imputed: DataFrame, s: Settings = DEFAULT, approx_accuracy: int | None = None) -> Column:
    """Scalar struct with, per money column, ``<c>_lo`` and ``<c>_hi`` fences in cents (rounded to a cent)."""
    if approx_accuracy:
        stats = scalar(imputed, **{c: F.percentile_approx(cents(c).cast("double"), [0.25, 0.75], approx_accuracy)
                                   for c in MONEY_COLUMNS})
        quartiles = {c: stats.getField(c) for c in MONEY_COLUMNS}
    else:
        quartiles = quantiles_of(imputed, {c: (cents(c), [0.25, 0.75]) for c in MONEY_COLUMNS})
    out = {}
    for c in MONEY_COLUMNS:
        q = quartiles[c]
        p25, p75 = q.getItem(0), q.getItem(1)
        iqr = p75 - p25
        out[f"{c}_p25"] = p25
        out[f"{c}_p75"] = p75
        out[f"{c}_lo"] = round_half_away(p25 - F.lit(s.iqr_factor) * iqr, 0)
        out[f"{c}_hi"] = round_half_away(p75 + F.lit(s.iqr_factor) * iqr, 0)
    return F.struct(*[v.alias(k) for k, v in out.items()])


def winsorize(imputed: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Flag values outside the interquartile fences, clip them, floor revenue at 0, drop non-positive prices."""
    fences = fence_stats(imputed, s)
    out = imputed
    flags, clipped = {}, {}
    for c in MONEY_COLUMNS:
        v = cents(c)
        lo, hi = fences.getField(f"{c}_lo"), fences.getField(f"{c}_hi")
        flags[f"{c}_outlier_flag"] = F.when((v < lo) | (v > hi), 1).otherwise(0)
        clipped[c] = (
            F.when(v < lo, (lo / 100).cast(MONEY)).when(v > hi, (hi / 100).cast(MONEY)).otherwise(F.col(c))
        ).cast(MONEY)
    out = out.withColumns(flags).withColumns(clipped)
    out = out.withColumn(
        "revenue", F.when(F.col("revenue") < 0, dec("0.00")).otherwise(F.col("revenue")).cast(MONEY)
    )
    return out.filter(F.col("unit_price") > 0)


def value_tier(revenue: Column, s: Settings = DEFAULT) -> Column:
    """Right-closed revenue bands; 0 (or less) has no tier."""
    chain = None
    for label, upper in s.value_tiers:
        cond = revenue <= upper
        chain = F.when(revenue <= 0, F.lit(None)).when(cond, label) if chain is None else chain.when(cond, label)
    return chain.otherwise("premium")


def order_features(winsorized: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Delivery delay and lateness, value tier, discount share and purchase calendar fields."""
    as_of = F.lit(s.as_of).cast("timestamp_ntz")
    delay = floor_days("order_delivered_ts", "estimated_delivery")
    purchase = F.col("order_purchase_ts")
    return winsorized.withColumns(
        {
            "delivery_delay_days": delay,
            "is_late_delivery": F.when((delay > 0) & (F.col("order_status") == "delivered"), 1).otherwise(0),
            "order_value_tier": value_tier(F.col("revenue"), s),
            "has_discount": F.when(F.col("discount_amount") > 0, 1).otherwise(0),
            "discount_pct": F.when(
                F.col("unit_price") > 0, pct(cents("discount_amount"), cents("unit_price"), 2)
            ).otherwise(F.lit(0.0)),
            "order_hour": F.hour(purchase),
            "order_day_of_week": F.date_format(purchase, "EEEE"),
            "order_month": F.month(purchase),
            "order_quarter": F.quarter(purchase),
            "order_year": F.year(purchase),
            "days_since_purchase": floor_days(as_of, purchase),
        }
    )


CLEAN_COLUMNS = FACT_COLUMNS + (
    "has_delivery_date", "unit_price_outlier_flag", "revenue_outlier_flag", "freight_value_outlier_flag",
    "gross_profit_outlier_flag", "delivery_delay_days", "is_late_delivery", "order_value_tier", "has_discount",
    "discount_pct", "order_hour", "order_day_of_week", "order_month", "order_quarter", "order_year",
    "days_since_purchase",
)


def clean_fact(star_fact: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """The four cleaning steps in order."""
    return order_features(winsorize(impute_orders(deduplicate(star_fact), s), s), s).select(*CLEAN_COLUMNS)


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """Collapse identical rows and keep one row per key: the smallest row, so the choice never depends on order."""
    others = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.min(F.struct(*others)).alias("__row"))
    return best.select(key, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*df.columns)


def impute_products(dim_products: DataFrame) -> DataFrame:
    """Deduplicate products; 'unknown' categories, median sizes, weight and price, zero photos."""
    products = materialize(one_per_key(dim_products, "product_id"))
    sizes = ("weight_g", "length_cm", "height_cm", "width_cm")
    medians = quantiles_of(products, {**{c: (F.col(c), [0.5]) for c in sizes}, "price": (cents("price"), [0.5])})
    fills = {c: F.coalesce(F.col(c), medians[c].getItem(0)) for c in sizes}
    fills["price"] = F.coalesce(
        F.col("price"), (round_half_away(medians["price"].getItem(0), 0) / 100).cast(MONEY)
    ).cast(MONEY)
    fills["category_name"] = F.coalesce(F.col("category_name"), F.lit("unknown"))
    fills["category_english"] = F.coalesce(F.col("category_english"), F.lit("unknown"))
    fills["photos_qty"] = F.coalesce(F.col("photos_qty"), F.lit(0)).cast("int")
    return products.withColumns(fills)


def impute_customers(dim_customers: DataFrame) -> DataFrame:
    """Deduplicate accounts; missing city and state become 'unknown'; text is kept as given."""
    customers = one_per_key(dim_customers, "customer_id")
    return customers.withColumns(
        {
            "city": F.coalesce(F.col("city"), F.lit("unknown")),
            "state": F.coalesce(F.col("state"), F.lit("unknown")),
        }
    )


def _value_text(field: T.StructField) -> Column:
    """Text that is equal just where two values of the column are."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        value = F.when(value == 0, F.lit(0.0)).otherwise(value)  # 0.0 and -0.0 are equal
    elif isinstance(field.dataType, T.TimestampType):
        value = F.unix_micros(value)  # two instants may share a local time
    return value.cast("string")


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: NULL count and share, distinct non-NULL values, smallest value as a sample, high-NULL flag.

    One aggregate over the table gives NULLs and samples of every column. Distinct values are counted from (column, value)
    pairs, so that no task sorts a copy of its rows for every column.
    """
    aggs = []
    for c in df.columns:
        aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n__{c}"), F.min(F.col(f"`{c}`").cast("string")).alias(f"s__{c}")]
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    items = ", ".join(f"{i}, '{c}', `n__{c}`, `s__{c}`" for i, c in enumerate(df.columns))
    counted = wide.selectExpr("__rows", f"stack({len(df.columns)}, {items}) as (__place, column_name, null_count, sample_value)")
    pairs = df.select(F.posexplode(F.array(*[_value_text(f) for f in df.schema.fields])).alias("__place", "__value"))
    distinct = pairs.filter(F.col("__value").isNotNull()).distinct().groupBy("__place").agg(F.count(F.lit(1)).alias("__distinct"))
    long = counted.join(distinct, "__place", "left").withColumn("unique_count", F.coalesce("__distinct", F.lit(0)))
    null_pct = pct(F.col("null_count"), F.col("__rows"), 2)
    return long.select(
        "column_name",
        F.col("null_count").cast("long"),
        null_pct.alias("null_pct"),
        F.col("unique_count").cast("long"),
        "sample_value",
        (null_pct > 20).alias("high_null"),
    )


def clean_checks(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The nine pass/fail rules on the clean layer; failures are reported as rows, never raised."""
    fact_stats = scalar(
        fact,
        null_customer_id=F.count_if(F.col("customer_id").isNull()),
        null_date_id=F.count_if(F.col("date_id").isNull()),
        negative_revenue=F.count_if(F.col("revenue") < 0),
        nonpositive_price=F.count_if(F.col("unit_price") <= 0),
        bad_review_score=F.count_if(~F.coalesce(F.col("review_score").isin(-1, 1, 2, 3, 4, 5), F.lit(False))),
        value_tiers=F.when(F.countDistinct("order_value_tier") == 4, 0).otherwise(1),
    )
    product_stats = scalar(products, null_category=F.count_if(F.col("category_english").isNull()))
    customer_stats = scalar(
        customers,
        null_rfm_segment=F.count_if(F.col("rfm_segment").isNull()),
        bad_churn_flag=F.count_if(~F.coalesce(F.col("churn_flag").isin(0, 1), F.lit(False))),
    )
    checks = [
        ("null_customer_id", fact_stats), ("null_date_id", fact_stats), ("negative_revenue", fact_stats),
        ("nonpositive_price", fact_stats), ("bad_review_score", fact_stats), ("null_category", product_stats),
        ("null_rfm_segment", customer_stats), ("bad_churn_flag", customer_stats), ("value_tiers", fact_stats),
    ]
    spark = fact.sparkSession
    names = spark.createDataFrame([(n,) for n, _ in checks], "check_name string")
    value = None
    for n, st in checks:
        v = st.getField(n).cast("long")
        value = F.when(F.col("check_name") == n, v) if value is None else value.when(F.col("check_name") == n, v)
    return names.select("check_name", value.alias("violations")).select(
        "check_name", "violations", (F.col("violations") == 0).alias("passed")
    )
