"""Evaluation and risk reporting for any scored table (label column plus a probability column).

ROC-AUC is exact: the share of (positive, negative) pairs ranked correctly, ties counting half. It is computed from
a table of distinct scores with distributed running totals, so no pair is ever materialized and no task sorts all
rows. The ROC curve keeps every distinct score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings
from orderlens.functions.exprs import keyed_uniform, money_mean_2dp, pct, round_half_away
from orderlens.operators.ranking import running_totals
from orderlens.operators.stats import scalar
from orderlens.schemas import MONEY

TIERS = ("high", "medium", "low")


def stand_in_scores(features: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """A reproducible score that uses the label on purpose, to exercise every metric and tier.

    It is not a model; its AUC says nothing about model quality.
    """
    p = F.lit(0.25) * F.col("churn_flag") + F.lit(0.75) * keyed_uniform("score", F.col("customer_unique_id"), s.seed)
    return features.select("customer_unique_id", "churn_flag", round_half_away(p, 4).alias("churn_probability"))


def _score_table(scored: DataFrame, label: str, prob: str) -> DataFrame:
    return scored.groupBy(F.col(prob).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def roc_auc_expr_table(scored: DataFrame, label: str = "churn_flag", prob: str = "churn_probability") -> DataFrame:
    """One row: exact ROC-AUC (unrounded), NULL when a class is empty."""
    table = running_totals(
        _score_table(scored, label, prob), [F.col("score").asc()], sums={"neg_upto": F.col("neg")}, position=None
    )
    correct = F.col("pos") * (F.col("neg_upto") - F.col("neg")) + F.col("pos") * F.col("neg") * 0.5
    return table.agg(
        F.sum(correct).alias("__c"), F.sum("pos").alias("__p"), F.sum("neg").alias("__n")
    ).select(F.when((F.col("__p") > 0) & (F.col("__n") > 0),
                    F.col("__c") / (F.col("__p").cast("double") * F.col("__n"))).alias("roc_auc"))


def _confusion_counts(scored: DataFrame, label: str, prob: str, threshold: float):
    pred = F.col(prob) >= threshold
    actual = F.col(label) == 1
    return scalar(
        scored,
        tp=F.count_if(pred & actual), fp=F.count_if(pred & ~actual),
        fn=F.count_if(~pred & actual), tn=F.count_if(~pred & ~actual),
    )


def classification_metrics(
    scored: DataFrame, label: str = "churn_flag", prob: str = "churn_probability", threshold: float = 0.5
) -> DataFrame:
    c = _confusion_counts(scored, label, prob, threshold)
    tp, fp, fn, tn = (c.getField(k).cast("double") for k in ("tp", "fp", "fn", "tn"))

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b != 0, a / b).otherwise(F.lit(0.0))

    auc = roc_auc_expr_table(scored, label, prob)
    return auc.select(
        round_half_away(ratio(tp + tn, tp + tn + fp + fn), 4).alias("accuracy"),
        round_half_away(ratio(tp, tp + fp), 4).alias("precision"),
        round_half_away(ratio(tp, tp + fn), 4).alias("recall"),
        round_half_away(ratio(2 * tp, 2 * tp + fp + fn), 4).alias("f1"),
        round_half_away(F.col("roc_auc"), 4).alias("roc_auc"),
    )


def confusion_matrix(
    scored: DataFrame, label: str = "churn_flag", prob: str = "churn_probability", threshold: float = 0.5
) -> DataFrame:
    counts = scored.groupBy(
        F.col(label).cast("int").alias("actual"), (F.col(prob) >= threshold).cast("int").alias("predicted")
    ).agg(F.count(F.lit(1)).alias("count"))
    grid = scored.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted")) for a in (0, 1) for p in (0, 1)
    ])))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def roc_curve(scored: DataFrame, label: str = "churn_flag", prob: str = "churn_probability") -> DataFrame:
    table = _score_table(scored, label, prob)
    totals = scalar(table, p=F.sum("pos"), n=F.sum("neg"))
    curve = running_totals(
        table, [F.col("score").desc()], sums={"tp": F.col("pos"), "fp": F.col("neg")}, position=None
    )
    p, n = totals.getField("p"), totals.getField("n")
    return curve.select(
        F.col("score").alias("threshold"),
        F.when(n > 0, F.col("fp") / n.cast("double")).alias("fpr"),
        F.when(p > 0, F.col("tp") / p.cast("double")).alias("tpr"),
    )


def risk_tier(prob: Column, s: Settings = DEFAULT) -> Column:
    lo, hi = s.risk_edges
    return F.when(prob <= lo, "low").when(prob <= hi, "medium").otherwise("high")


def risk_tiers(scored: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    return scored.select(
        "customer_unique_id", "churn_probability", risk_tier(F.col("churn_probability"), s).alias("churn_risk_tier")
    )


def risk_calibration(tiers: DataFrame, mart: DataFrame, labels: DataFrame) -> DataFrame:
    """Per tier: persons, share, actual churn rate, mean CLV and mean revenue."""
    j = tiers.join(mart.select("customer_unique_id", "clv", "total_revenue"), "customer_unique_id").join(
        labels.select("customer_unique_id", "churn_flag"), "customer_unique_id", "left"
    )
    n = scalar(j, n=F.count(F.lit(1))).getField("n")
    order = F.array_position(F.array(*[F.lit(t) for t in TIERS]), F.col("churn_risk_tier")).cast("int")
    return j.groupBy("churn_risk_tier").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        round_half_away(F.lit(100.0) * F.sum("churn_flag") / F.count("churn_flag"), 2).alias("actual_churn_rate"),
        money_mean_2dp("clv").alias("avg_clv"),
        money_mean_2dp("total_revenue").alias("avg_revenue"),
    ).select(
        "churn_risk_tier", order.alias("tier_order"), "customers", pct(F.col("customers"), n).alias("share_pct"),
        "actual_churn_rate", "avg_clv", "avg_revenue",
    )


def _high(tiers: DataFrame, mart: DataFrame) -> DataFrame:
    return tiers.filter(F.col("churn_risk_tier") == "high").join(
        mart.select("customer_unique_id", "rfm_segment", "clv", "total_revenue"), "customer_unique_id"
    )


def high_risk_by_segment(tiers: DataFrame, mart: DataFrame) -> DataFrame:
    return _high(tiers, mart).groupBy("rfm_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum("total_revenue").cast(MONEY).alias("revenue_at_risk"),
    )


def revenue_at_risk(tiers: DataFrame, mart: DataFrame) -> DataFrame:
    return _high(tiers, mart).agg(
        F.count(F.lit(1)).cast("long").alias("high_risk_count"),
        money_mean_2dp("clv").alias("avg_clv"),
        money_mean_2dp("total_revenue").alias("avg_revenue"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(MONEY).alias("total_revenue_at_risk"),
    )


def score_histogram(scored: DataFrame, bins: int = 50, label: str = "churn_flag",
                    prob: str = "churn_probability") -> DataFrame:
    """Equal-width bins of the score for each label over that label's own range; empty bins included."""
    ranges = scored.groupBy(F.col(label).cast("int").alias("churn_flag")).agg(
        F.min(prob).alias("lo"), F.max(prob).alias("hi")
    )
    width = (F.col("hi") - F.col("lo")) / bins
    rows = scored.select(F.col(label).cast("int").alias("churn_flag"), F.col(prob).alias("p")).join(
        F.broadcast(ranges), "churn_flag"
    )
    bin_of = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("p") - F.col("lo")) / width), F.lit(bins - 1))
    ).cast("int")
    counts = rows.groupBy("churn_flag", bin_of.alias("bin")).agg(F.count(F.lit(1)).cast("long").alias("count"))
    n_bins = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.lit(bins))
    step = F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise(width)
    grid = ranges.select(
        "churn_flag", "lo", step.alias("w"), F.explode(F.sequence(F.lit(0), n_bins - 1)).alias("bin")
    )
    return grid.join(counts, ["churn_flag", "bin"], "left").select(
        "churn_flag", F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_start"),
        (F.col("lo") + F.col("bin") * F.col("w") + F.col("w")).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
