"""Recency, frequency and monetary (RFM) scores, segments and the enriched customer table.

Scores are quartiles. Recency and monetary use value quartiles: the three inner edges are exact percentiles over
accounts, and a value scores by how many edges lie strictly below it, so equal values always share a score.
Frequency takes few distinct values, so it is scored on its row rank instead (ties broken by the account key):
``f = max(1, ceil(4·(rank − 1) / (n − 1)))``. The rank comes from the distributed ``running_totals``, never from a
single-partition window.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings
from orderlens.functions.exprs import ceil_div, cents, floor_days, money_mean_2dp, pct
from orderlens.operators.joins import fixed
from orderlens.operators.ranking import running_totals
from orderlens.operators.materialize import materialize
from orderlens.operators.quantiles import grouped_quantiles, quantiles_of
from orderlens.operators.stats import scalar
from orderlens.schemas import MONEY

SEGMENTS = ("champions", "loyal", "potential_loyal", "at_risk", "lost", "need_attention")


def rfm_metrics(clean: DataFrame, s: Settings = DEFAULT, key: str = "customer_id") -> DataFrame:
    """Delivered orders per customer key: counts, revenue, first and last order and recency in whole days."""
    as_of = F.lit(s.as_of).cast("timestamp_ntz")
    delivered = clean.filter(F.col("order_status") == "delivered")
    agg = delivered.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        money_mean_2dp("revenue").alias("avg_order_value"),
        F.min("order_purchase_ts").alias("first_order_date"),
        F.max("order_purchase_ts").alias("last_order_date"),
    )
    recency = floor_days(as_of, "last_order_date")
    return agg.withColumns(
        {
            "frequency": F.col("total_orders"),
            "monetary": F.col("total_revenue"),
            "recency_days": recency,
            "recency": recency,
        }
    )


def _edges_below(value: Column, edges: Column) -> Column:
    return sum((value > edges.getItem(i)).cast("int") for i in range(3))


def rfm_segment(r: Column, f: Column) -> Column:
    return (
        F.when((r >= 4) & (f >= 4), "champions")
        .when((r >= 3) & (f >= 3), "loyal")
        .when((r >= 3) & (f <= 2), "potential_loyal")
        .when((r <= 2) & (f >= 3), "at_risk")
        .when((r == 1) & (f == 1), "lost")
        .otherwise("need_attention")
    )


def _scores(recency: Column, monetary: Column, rank: Column, n: Column, r_edges: Column, m_edges: Column) -> list[Column]:
    """The three quartile scores, given the edges of recency and revenue and the rank by frequency among ``n`` rows."""
    f_score = F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil_div(4 * (rank - 1), n - 1).cast("int")))
    return [
        (4 - _edges_below(recency.cast("double"), r_edges)).cast("int").alias("r_score"),
        f_score.cast("int").alias("f_score"),
        (1 + _edges_below(cents(monetary).cast("double"), m_edges)).cast("int").alias("m_score"),
    ]


def rfm_scores(clean: DataFrame, s: Settings = DEFAULT, key: str = "customer_id") -> DataFrame:
    # Written once: the quantile edges, the count and the frequency ranking all read it.
    metrics = materialize(rfm_metrics(clean, s, key))
    quartiles = [0.25, 0.5, 0.75]
    edges = quantiles_of(metrics, {"m": (cents("monetary"), quartiles), "r": (F.col("recency"), quartiles)},
                         also={"n": F.count(F.lit(1))})
    n = edges["n"]
    ranked = running_totals(metrics, [F.col("frequency").asc(), F.col(key).asc()], position="__f_rank",
                            buckets=s.rank_buckets)
    scored = ranked.select("*", *_scores(F.col("recency"), F.col("monetary"), F.col("__f_rank"), n, edges["r"], edges["m"]))
    return scored.withColumns(
        {
            "rfm_score": F.concat(
                F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
            ),
            "rfm_segment": rfm_segment(F.col("r_score"), F.col("f_score")),
        }
    ).select(
        key, F.col("total_orders").cast("long"), F.col("frequency").cast("long"), "total_revenue", "monetary",
        "avg_order_value", "first_order_date", "last_order_date", "recency_days", "recency", "r_score", "f_score",
        "m_score", "rfm_score", "rfm_segment",
    )


def enrich_customers(customers: DataFrame, rfm: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Every clean account with its RFM fields, repeat and churn flags and lifecycle segment.

    Accounts without a delivered order count as churned new customers with no RFM score.
    """
    joined = customers.join(rfm, "customer_id", "left")
    has = F.col("rfm_segment").isNotNull()
    churn = F.when(has, F.when(F.col("recency_days") > s.churn_days, 1).otherwise(0)).otherwise(1)
    repeat = F.when(has & (F.col("total_orders") > 1), 1).otherwise(0)
    segment = (
        F.when(~has, "new")
        .when(churn == 1, "churned")
        .when(F.col("rfm_segment") == "champions", "vip")
        .when(F.col("total_orders") > 1, "returning")
        .otherwise("new")
    )
    return joined.withColumns(
        {
            "total_orders": F.coalesce(F.col("total_orders"), F.lit(0)).cast("long"),
            "frequency": F.coalesce(F.col("frequency"), F.lit(0)).cast("long"),
            "total_revenue": F.coalesce(F.col("total_revenue"), F.lit(0)).cast(MONEY),
            "monetary": F.coalesce(F.col("monetary"), F.lit(0)).cast(MONEY),
            "rfm_segment": F.coalesce(F.col("rfm_segment"), F.lit("unknown")),
            "is_repeat_buyer": repeat.cast("int"),
            "churn_flag": churn.cast("int"),
            "customer_segment": segment,
        }
    )


def dataset_summary(clean: DataFrame, customers: DataFrame) -> DataFrame:
    delivered = F.col("order_status") == "delivered"
    f = scalar(
        clean,
        orders=F.count(F.lit(1)),
        delivered_orders=F.count_if(delivered),
        delivered_revenue=F.sum(F.when(delivered, F.col("revenue"))).cast(MONEY),
        avg_delivered_revenue=money_mean_2dp(F.when(delivered, F.col("revenue"))),
        discounted_orders=F.count_if(F.col("has_discount") == 1),
        late_orders=F.count_if(F.col("is_late_delivery") == 1),
    )
    return customers.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_repeat_buyer") == 1).alias("repeat_customers"),
        F.count_if(F.col("churn_flag") == 1).alias("churned_customers"),
    ).select(
        f.getField("orders").cast("long").alias("orders"),
        f.getField("delivered_orders").cast("long").alias("delivered_orders"),
        f.getField("delivered_revenue").alias("delivered_revenue"),
        f.getField("avg_delivered_revenue").alias("avg_delivered_revenue"),
        f.getField("discounted_orders").cast("long").alias("discounted_orders"),
        pct(f.getField("discounted_orders"), f.getField("orders")).alias("discounted_pct"),
        f.getField("late_orders").cast("long").alias("late_orders"),
        F.col("customers").cast("long"),
        F.col("repeat_customers").cast("long"),
        pct(F.col("repeat_customers"), F.col("customers")).alias("repeat_pct"),
        F.col("churned_customers").cast("long"),
        pct(F.col("churned_customers"), F.col("customers")).alias("churned_pct"),
    )


def value_distribution(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Count and share of customers per RFM segment and of orders per value tier."""
    seg = customers.groupBy(F.col("rfm_segment").alias("value")).agg(F.count(F.lit(1)).alias("count")).withColumn(
        "dimension", F.lit("rfm_segment")
    )
    tier = (
        clean.filter(F.col("order_value_tier").isNotNull())
        .groupBy(F.col("order_value_tier").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("dimension", F.lit("order_value_tier"))
    )
    both = seg.unionByName(tier)
    # Grouped rows only: a handful of segments and tiers, so the window is tiny.
    base = F.sum("count").over(Window.partitionBy("dimension"))
    return both.select(
        "dimension", "value", F.col("count").cast("long"), pct(F.col("count"), base).alias("share_pct")
    )


def history_dates(first_month: str, as_of: str) -> list[str]:
    """The first day of every month from ``first_month`` to ``as_of``, and ``as_of`` itself."""
    months = pd.date_range(first_month, as_of, freq="MS")
    return [str(d.date()) for d in months.union([pd.Timestamp(as_of)])]


def segment_history(clean: DataFrame, customers: DataFrame, s: Settings = DEFAULT, first_month: str = "2016-10-01") -> DataFrame:
    """Every person's order count, revenue, recency, RFM score and segment at each month's start, with the segment before.

    Orders are read once: they are summed per person and the first date that sees them, and the person's state at a
    date adds up those of at most one row per date. The quantiles and ranks of all dates are found together.
    """
    dates = history_dates(first_month, s.as_of)
    starts = F.array(*[F.lit(d).cast("timestamp_ntz") for d in dates])
    seen_from = F.size(F.filter(starts, lambda d: d <= F.col("order_purchase_ts"))) + 1
    seen = clean.filter("order_status = 'delivered'").join(customers.select("customer_id", "customer_unique_id"), "customer_id").select(
        "customer_unique_id", "order_purchase_ts", "revenue", seen_from.alias("at")).filter(F.col("at") <= len(dates))
    steps = seen.groupBy("customer_unique_id", "at").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").cast(MONEY).alias("revenue"), F.max("order_purchase_ts").alias("last"))
    known = steps.groupBy("customer_unique_id").agg(F.collect_list(F.struct("at", "n", "revenue", "last")).alias("steps")).select(
        "customer_unique_id", "steps",
        F.explode(F.sequence(F.array_min(F.transform("steps", lambda x: x["at"])), F.lit(len(dates)))).alias("at"))
    upto = F.filter("steps", lambda x: x["at"] <= F.col("at"))
    total = lambda field, kind: F.aggregate(upto, F.lit(0).cast(kind), lambda a, x: (a + x[field]).cast(kind))
    states = materialize(known.select(
        "at", "customer_unique_id", total("n", "long").alias("total_orders"), total("revenue", MONEY).alias("total_revenue"),
        floor_days(F.element_at(starts, F.col("at")), F.array_max(F.transform(upto, lambda x: x["last"]))).alias("recency_days")))

    quartiles = [0.25, 0.5, 0.75]
    edges = grouped_quantiles(states, ["at"], {"m": (cents("total_revenue"), quartiles), "r": (F.col("recency_days"), quartiles)})
    per_date = edges.join(states.groupBy("at").agg(F.count(F.lit(1)).alias("persons")), "at")
    ranked = running_totals(states, [F.col("total_orders").asc(), F.col("customer_unique_id").asc()], position="__rank",
                            partition_by=["at"], buckets=s.rank_buckets).join(fixed(per_date), "at")
    scored = ranked.select(
        "at", F.to_date(F.element_at(starts, F.col("at"))).alias("as_of"), "customer_unique_id", "total_orders", "total_revenue",
        "recency_days", *_scores(F.col("recency_days"), F.col("total_revenue"), F.col("__rank"), F.col("persons"), F.col("r"), F.col("m")))
    before = F.lag("rfm_segment").over(Window.partitionBy("customer_unique_id").orderBy("at"))
    return scored.withColumns({
        "rfm_score": F.concat("r_score", "f_score", "m_score"), "rfm_segment": rfm_segment(F.col("r_score"), F.col("f_score")),
    }).select("as_of", "customer_unique_id", "total_orders", "total_revenue", "recency_days", "rfm_score", "rfm_segment",
              before.alias("previous_segment"))


def segment_moves(history: DataFrame) -> DataFrame:
    """Persons per date, segment before and segment."""
    return history.groupBy("as_of", "previous_segment", "rfm_segment").agg(F.count(F.lit(1)).alias("persons"))
