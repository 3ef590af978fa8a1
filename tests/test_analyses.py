"""Hand-computed cases for reports, leakage, cohorts, lifetime value and evaluation."""

import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.plans import clv, cohorts, evaluation, leakage, reports, star


def _fact(spark, rows):
    """rows: (order_id, customer_id, purchase text, revenue)."""
    df = spark.createDataFrame(rows, "order_id string, customer_id string, ts string, revenue double")
    ts = F.col("ts").cast("timestamp_ntz")
    return df.select(
        "order_id", "customer_id", F.lit("delivered").alias("order_status"), ts.alias("order_purchase_ts"),
        (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).alias("date_id"),
        F.col("revenue").cast("decimal(18,2)").alias("revenue"),
        F.col("revenue").cast("decimal(18,2)").alias("gross_profit"),
    )


def test_monthly_growth_and_rolling_revenue_follow_present_months(spark):
    fact = _fact(spark, [("a", "c1", "2017-01-15 10:00:00", 100.0), ("b", "c2", "2017-02-15 10:00:00", 150.0),
                         ("c", "c3", "2017-04-15 10:00:00", 50.0)])
    cal = star.dim_time(spark, "2017-01-01", "2017-12-31")
    growth = [r["mom_growth_pct"] for r in reports.monthly_growth(fact, cal).orderBy("year_month").collect()]
    assert growth == [None, 50.0, -66.67]
    rolling = reports.rolling_revenue(fact, cal).orderBy("year_month").collect()
    assert [r["rolling_3m_avg"] for r in rolling] == [100.0, 125.0, 100.0]
    assert [r["revenue_rank"] for r in rolling] == [2, 1, 3]
    cohort = reports.first_purchase_cohorts(fact).orderBy("cohort_month").first()
    assert cohort["cohort_month"] == "2017-01"


def _lo(spark, rows):
    """rows: (order_id, customer_id, status, price, discount, pct, segment, late, delay, freight, weight, qty, product)."""
    schema = ("order_id string, customer_id string, order_status string, unit_price double, discount_amount double, "
              "discount_pct double, rfm_segment string, is_late_delivery int, delivery_delay_days int, "
              "freight_value double, weight_g double, quantity int, product_id string")
    df = spark.createDataFrame(rows, schema)
    money = ("unit_price", "discount_amount", "freight_value")
    out = df.select(*[F.col(c).cast("decimal(18,2)").alias(c) if c in money else F.col(c) for c in df.columns])
    return out.withColumns({
        "revenue": (F.col("unit_price") - F.col("discount_amount")).cast("decimal(18,2)"),
        "customer_monetary": F.lit(0).cast("decimal(18,2)"), "category": F.lit("x"), "channel_name": F.lit("ch"),
        "review_score": F.lit(5), "state": F.lit("S"),
    })


def _row(oid, price, discount=0.0, pct=0.0, segment="lost", late=0, delay=0, freight=0.0, weight=100.0, qty=1,
         product="p", status="delivered", customer="c"):
    return (oid, customer, status, price, discount, pct, segment, late, delay, freight, weight, qty, product)


def test_discount_rules_overlap_and_distinct_totals(spark):
    lo = _lo(spark, [_row("o1", 300.0, 90.0, 30.0, "champions")])
    r = leakage.discount_leakage(lo).first()
    assert r["amount"] == Decimal("270.00") and r["orders_affected"] == 2
    assert r["distinct_amount"] == Decimal("90.00") and r["distinct_orders"] == 1


def test_pricing_anomaly_leakage(spark):
    prices = [50.0, 100.0, 100.0, 100.0, 120.0]
    lo = _lo(spark, [_row(f"o{i}", p, qty=2 if i == 0 else 1) for i, p in enumerate(prices)])
    stats = leakage.product_price_stats(lo).first()
    assert stats["price_range_pct"] == 70.0
    assert leakage.pricing_anomalies(lo).first()["leakage"] == 100.0


def test_late_delivery_refund_estimate(spark):
    lo = _lo(spark, [_row("a", 100.0, late=1, delay=3), _row("b", 200.0, late=1, delay=5), _row("c", 10.0)])
    r = leakage.late_delivery_leakage(lo).first()
    assert r["amount"] == Decimal("9.60") and r["late_orders"] == 2 and r["max_delay_days"] == 5


def test_freight_cases(spark):
    lo = _lo(spark, [_row("a", 100.0, freight=0.0, weight=6000.0), _row("b", 100.0, freight=40.0, weight=6000.0)])
    r = leakage.freight_leakage(lo).first()
    assert r["amount_a"] == 40.0 and r["amount_b"] == 10.0 and r["amount"] == 50.0 and r["orders_affected"] == 2


def test_freight_spread_quartiles_and_fence(spark):
    freights = [10.0, 12.0, 14.0, 16.0, 100.0, None]
    rows = [_row(f"o{i}", 50.0, freight=f) for i, f in enumerate(freights)]
    rows.append(_row("x", 50.0, status="canceled", freight=500.0))
    lo = _lo(spark, rows).withColumn("freight_value", F.col("freight_value").cast("decimal(18,2)"))
    r = leakage.freight_spread_by_category(lo).first()
    assert r["total_orders"] == 5 and r["avg_freight"] == 30.4
    assert (r["q1_freight"], r["median_freight"], r["q3_freight"], r["iqr_freight"]) == (12.0, 14.0, 16.0, 4.0)
    assert r["upper_fence"] == 22.0 and r["outlier_orders"] == 1 and r["outlier_rate_pct"] == 20.0
    assert r["outlier_excess"] == 78.0
    assert r["freight_cv"] == round(statistics.stdev([10, 12, 14, 16, 100]) / 30.4, 4)


def test_late_by_category_counts_late_rows_only_for_late_figures(spark):
    lo = _lo(spark, [_row("a", 100.0, late=1, delay=4), _row("b", 50.0, delay=-3), _row("c", 30.0, late=1, delay=2),
                     _row("d", 70.0, status="canceled", late=1, delay=9)])
    r = leakage.late_by_category(lo).first()
    assert (r["total_orders"], r["late_orders"], r["late_rate_pct"]) == (3, 2, 66.67)
    assert r["avg_delay_days"] == 1.0 and r["avg_late_delay_days"] == 3.0 and r["late_revenue"] == Decimal("130.00")


def test_cancellations_by_segment_keeps_unmatched_accounts(spark):
    rows = [_row("a", 100.0, status="canceled"), _row("b", 40.0, status="unavailable"), _row("c", 10.0),
            _row("d", 25.0, status="canceled", customer="gone")]
    lo = _lo(spark, rows).withColumn(
        "customer_segment", F.when(F.col("customer_id") == "c", F.lit("loyal")))
    got = {r["customer_segment"]: r for r in leakage.cancellations_by_segment(lo).collect()}
    assert got["loyal"]["cancelled_orders"] == 2 and got["loyal"]["revenue_lost"] == Decimal("140.00")
    assert got["loyal"]["total_orders"] == 3 and got["loyal"]["cancellation_rate_pct"] == 66.67
    assert got[None]["cancelled_orders"] == 1 and got[None]["cancellation_rate_pct"] == 100.0


def test_cohort_periods_and_retention(spark):
    rows = [("o1", "A", "2017-01-31 10:00:00"), ("o2", "A", "2017-02-01 10:00:00"), ("o3", "B", "2017-01-10 10:00:00"),
            ("o4", "B", "2017-04-10 10:00:00")]
    fact = _fact(spark, [(o, f"acct-{p}", t, 10.0) for o, p, t in rows])
    people = spark.createDataFrame([("acct-A", "A"), ("acct-B", "B")], "customer_id string, customer_unique_id string")
    assigned = cohorts.assign_cohorts(fact, people)
    periods = {r["order_id"]: r["cohort_period"] for r in assigned.collect()}
    assert periods == {"o1": 0, "o2": 1, "o3": 0, "o4": 3}
    ret = {r["cohort_period"]: r["retention_pct"] for r in cohorts.cohort_retention(assigned).collect()}
    assert ret == {0: 100.0, 1: 50.0, 3: 50.0}
    matrix = cohorts.cohort_matrix(cohorts.cohort_retention(assigned)).first()
    assert matrix["p2"] is None and matrix["has_p1"] is True and len([c for c in matrix.asDict() if c[0] == "p"]) == 13


def test_clv_formula_and_pareto_summary(spark):
    stats = spark.createDataFrame([("A", 2, "300.00", "45")], "customer_unique_id string, total_orders long, "
                                  "total_revenue string, cac string").select(
        "customer_unique_id", "total_orders", F.col("total_revenue").cast("decimal(18,2)").alias("total_revenue"),
        F.col("cac").cast("decimal(18,2)").alias("cac"),
        F.lit("2017-01-01 00:00:00").cast("timestamp_ntz").alias("first_order"),
        F.lit("2017-03-01 00:00:00").cast("timestamp_ntz").alias("last_order"))
    r = clv.customer_clv(stats).first()
    assert r["aov"] == Decimal("150.00") and r["purchase_frequency"] == 1.0 and r["customer_lifespan"] == 1.5
    assert r["clv"] == Decimal("90.00") and r["ltv_cac_ratio"] == 2.0
    mart = spark.createDataFrame([(f"p{i}", v) for i, v in enumerate([50.0, 30.0, 10.0, 5.0, 5.0])],
                                 "customer_unique_id string, total_revenue double").withColumn(
        "total_revenue", F.col("total_revenue").cast("decimal(18,2)"))
    curve = clv.pareto_curve(mart)
    s = clv.pareto_summary(curve).first()
    assert (s["pct_persons_for_80"], s["top_5_share"], s["top_20_share"], s["top_50_share"]) == (40.0, 0.0, 50.0, 80.0)
    assert curve.agg(F.max("cumulative_pct")).first()[0] == 100.0


def test_channel_with_zero_cac(spark):
    mart = spark.createDataFrame([("p", "Direct", "0", "10.00", "10.00", 1, 0.5, 1.0, "10.00")],
                                 "customer_unique_id string, channel_name string, cac string, clv string, aov string, "
                                 "total_orders long, purchase_frequency double, customer_lifespan double, "
                                 "total_revenue string")
    for c in ("cac", "clv", "aov", "total_revenue"):
        mart = mart.withColumn(c, F.col(c).cast("decimal(18,2)"))
    r = clv.clv_by_channel(mart).first()
    assert r["ltv_cac_ratio"] is None and r["roi_pct"] is None and r["payback_months"] == 0.0 and r["health"] == "n/a"


def test_classification_metrics_and_tiers(spark):
    scored = spark.createDataFrame([("a", 0, 0.1), ("b", 0, 0.6), ("c", 1, 0.4), ("d", 1, 0.8)],
                                   "customer_unique_id string, churn_flag int, churn_probability double")
    m = evaluation.classification_metrics(scored).first()
    assert (m["accuracy"], m["precision"], m["recall"], m["f1"], m["roc_auc"]) == (0.5, 0.5, 0.5, 0.5, 0.75)
    cm = {(r["actual"], r["predicted"]): r["count"] for r in evaluation.confusion_matrix(scored).collect()}
    assert cm == {(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 1}
    roc = evaluation.roc_curve(scored).orderBy("threshold").first()
    assert (roc["fpr"], roc["tpr"]) == (1.0, 1.0)
    tiers = spark.createDataFrame([(str(p), p) for p in (0.0, 0.33, 0.3301, 0.66, 0.6601)],
                                  "customer_unique_id string, churn_probability double")
    got = [r["churn_risk_tier"] for r in evaluation.risk_tiers(tiers).orderBy("churn_probability").collect()]
    assert got == ["low", "low", "medium", "medium", "high"]


def test_score_histogram_covers_every_bin(spark):
    scored = spark.createDataFrame([(str(i), i % 2, i / 100.0) for i in range(100)],
                                   "customer_unique_id string, churn_flag int, churn_probability double")
    h = evaluation.score_histogram(scored)
    assert h.count() == 100
    assert {r["churn_flag"]: r["n"] for r in h.groupBy("churn_flag").agg(F.sum("count").alias("n")).collect()} == {
        0: 50, 1: 50}


def test_leakage_summary_and_composition_add_up(spark):
    lo = _lo(spark, [_row("a", 100.0, late=1, delay=2), _row("b", 60.0, status="canceled"), _row("c", 300.0, 90.0, 30.0, "champions")])
    got = {r["source"]: r for r in leakage.leakage_summary(lo).collect()}
    # discount 270 (three rules overlap), cancelled 60, late 100 x 0.08 x 0.4, discount of high-value customers 90
    assert {k: float(r["amount"]) for k, r in got.items()} == {
        "L1 — Excessive discounts": 270.0, "L2 — Cancellation losses": 60.0, "L3 — Pricing anomalies": 0.0,
        "L4 — Late delivery refund risk": 3.2, "L5 — Freight billing mismatches": 0.0,
        "L6 — High-LTV customer discounts": 90.0, "TOTAL": 423.2}
    assert got["L4 — Late delivery refund risk"]["pct_of_revenue"] == 1.032 and got["TOTAL"]["total_revenue"] == Decimal("310.00")
    parts = {r["component"]: r for r in leakage.revenue_composition(leakage.leakage_summary(lo)).collect()}
    assert len(parts) == 7 and parts["retained"]["amount"] == Decimal("-113.20")
    assert parts["L2 — Cancellation losses"]["share_pct"] == 19.35 and sum(r["amount"] for r in parts.values()) == Decimal("310.00")
