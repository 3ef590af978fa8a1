"""Hand-computed cases for the dashboard tables and for the churn, cohort and lifetime-value figures behind them."""

import math
from datetime import date
from decimal import Decimal

from orderlens.plans import churn, cleaning, clv, cohorts, evaluation


def _rows(df, key):
    return [tuple(r) for r in df.orderBy(key).collect()]


CLEAN = ("order_id string, customer_id string, channel_id string, order_status string, revenue decimal(18,2), "
         "discount_amount decimal(18,2), freight_value decimal(18,2), gross_profit decimal(18,2), is_late_delivery int")


def _clean(table):
    return table(CLEAN, ("a", "c1", "CH1", "delivered", 90, 10, 5, 30, 1), ("b", "c1", "CH1", "delivered", 210, 0, 15, 60, 0),
                 ("c", "c2", "CH2", "delivered", 100, 0, 0, 10, None), ("d", "c3", "CH2", "canceled", 999, 9, 9, 9, 1))


TIERS = ("category string, total_orders long, total_revenue decimal(18,2), total_gross_profit decimal(18,2), "
         "performance_tier string")


def test_risk_tables(table):
    tiers = table("customer_unique_id string, churn_risk_tier string", ("a", "high"), ("b", "high"), ("c", "low"), ("x", "high"))
    mart = table("customer_unique_id string, rfm_segment string, clv decimal(18,2), total_revenue decimal(18,2)",
                 ("a", "lost", 10, 100), ("b", None, 15.01, 50), ("c", "lost", 5, 5))
    labels = table("customer_unique_id string, churn_flag int", ("a", 1), ("b", 0), ("c", 0))
    assert _rows(evaluation.risk_calibration(tiers, mart, labels), "tier_order") == [
        ("high", 1, 2, 66.67, 50.0, 12.51, 75.0), ("low", 3, 1, 33.33, 0.0, 5.0, 5.0)]
    assert _rows(evaluation.high_risk_by_segment(tiers, mart), "rfm_segment") == [
        (None, 1, Decimal("50.00")), ("lost", 1, Decimal("100.00"))]
    assert tuple(evaluation.revenue_at_risk(tiers, mart).first()) == (2, 12.51, 75.0, Decimal("150.00"))
    nobody = evaluation.revenue_at_risk(tiers.filter("churn_risk_tier = 'low'"), mart).first()
    assert tuple(nobody) == (0, None, None, Decimal("0.00"))


def test_lifetime_value_histogram_stops_at_the_95th_percentile(table):
    got = _rows(clv.clv_histogram(table("clv decimal(18,2)", *[(v,) for v in range(101)]), 5), "bin")
    assert got == [(0, 0.0, 19.0, 19), (1, 19.0, 38.0, 19), (2, 38.0, 57.0, 19), (3, 57.0, 76.0, 19), (4, 76.0, 95.0, 20)]
    assert _rows(clv.clv_histogram(table("clv decimal(18,2)", (4,), (4,)), 5), "bin") == [(0, 4.0, 4.0, 2)]


def test_lifetime_value_summary(table):
    mart = table("clv decimal(18,2), aov decimal(18,2), purchase_frequency double, customer_lifespan double",
                 (10, 5, 0.5, 1), (20, 10, 0.5, 1), (90.03, 15, 1, 1.5), (20.01, 10, 0.5, 1))
    segments = table("rfm_segment string, avg_clv double", ("loyal", 50), ("champions", 50), ("lost", 1))
    channels = table("channel_name string, ltv_cac_ratio double", ("Ads", 2), ("Mail", 9), ("Free", None), ("Abc", 9))
    got = clv.clv_summary(mart, segments, channels).first()
    assert (got["customers"], got["avg_clv"], got["median_clv"], float(got["max_clv"]), float(got["total_clv"])) == (
        4, 35.01, 20.01, 90.03, 140.04)
    assert (got["avg_aov"], got["avg_frequency"], got["avg_lifespan"]) == (10.0, 0.63, 1.13)
    assert (got["best_segment"], got["best_channel"], got["worst_channel"]) == ("champions", "Abc", "Ads")


def test_cohort_metrics(table):
    assigned = table("customer_unique_id string", *[(p,) for p in "aaabbc"])
    retention = table("cohort_month date, cohort_period int, cohort_size long, retention_pct double",
                      (date(2017, 1, 1), 0, 4, 100), (date(2017, 1, 1), 1, 4, 25), (date(2017, 2, 1), 0, 4, 100),
                      (date(2017, 2, 1), 1, 4, 25), (date(2017, 2, 1), 3, 4, 50), (date(2017, 3, 1), 0, 2, 100),
                      (date(2017, 3, 1), 1, 2, 50))
    assert tuple(cohorts.cohort_metrics(assigned, retention).first()) == (
        33.33, 50.0, 0.0, 0.0, 66.67, 2.5, "2017-03", 50.0, "2017-01", 25.0, 3, 3)


def _behaviour(table):
    clean = table(
        "customer_id string, order_status string, review_score int, discount_pct double, freight_value decimal(18,2), "
        "delivery_delay_days int, order_hour int, installments int, has_discount int, is_late_delivery int, order_quarter int, "
        "order_year int",
        ("a1", "delivered", 5, 10, 4, -2, 8, 1, 1, 0, 1, 2017), ("a2", "delivered", -1, 0, 5, None, 9, 2, 0, 1, 1, 2018),
        ("a2", "canceled", 5, 90, 90, 9, 9, 9, 1, 1, 4, 2016), ("none", "delivered", 1, 1, 1, 1, 1, 1, 1, 1, 1, 2017))
    people = table("customer_id string, customer_unique_id string", ("a1", "A"), ("a2", "A"))
    return churn.behaviour_features(clean, people)


def test_behaviour_joins_the_accounts_of_a_person(table):
    assert _rows(_behaviour(table), "customer_unique_id") == [("A", 2.0, 5.0, 4.5, -2.0, 8.5, 1.5, 1, 1, 1, 2)]


def test_churn_features_need_every_account_to_have_churned(table):
    mart = table("customer_unique_id string, total_orders long, total_revenue decimal(18,2), aov decimal(18,2), "
                 "purchase_frequency double, customer_lifespan double, clv decimal(18,2)",
                 ("A", 2, 99, 49.5, 1, 1.5, 29.7), ("B", 1, 10, 10, 0.5, 1, 2), ("unlabelled", 1, 10, 10, 0.5, 1, 2))
    accounts = table("customer_unique_id string, churn_flag int", ("A", 1), ("A", 0), ("B", 1))
    got = churn.churn_feature_table(mart, _behaviour(table), accounts).orderBy("customer_unique_id").collect()
    assert [(r["customer_unique_id"], r["churn_flag"]) for r in got] == [("A", 0), ("B", 1)]
    assert got[0]["log_total_revenue"] == math.log(100) and got[0]["quarters_active"] == 1.0
    assert got[1]["avg_freight"] is None and not {"recency", "recency_days"} & set(got[0].asDict())


def test_column_profile(table):
    rows = [("b", None, 1), ("", None, 1), ("B", "x", 2), (None, None, None)]
    assert _rows(cleaning.profile_table(table("name string, rare string, n int", *rows)), "column_name") == [
        ("n", 1, 25.0, 2, "1", True), ("name", 1, 25.0, 3, "", True), ("rare", 3, 75.0, 1, "x", True)]
