"""Payments, leakage scenarios, own SQL texts and the quality that churn models must reach.

Rows and SQL texts built here are made up for the tests.
"""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import audit, churn
from orderlens.plans.evaluation import classification_metrics


def test_payments_are_set_against_bills(table):
    orders = table("order_id string", *[(o,) for o in "abbcde"])
    items = table("order_id string, order_item_id int, price double, freight_value double", ("a", 1, 10.1, 0.2), ("a", 1, 10.1, 0.2),
                  ("b", 1, 5, 0), ("c", 1, 5, 0), ("x", 1, 1, 1), ("e", 1, 5, 1))
    paid = table("order_id string, payment_sequential int, payment_value double", ("a", 1, 10), ("a", 2, 0.3), ("a", 2, 0.3), ("b", 1, 0),
                 ("d", 1, 3), ("e", 1, 7))
    rows = {r.order_id: (r.billed, r.paid, float(r.difference), r.outcome) for r in audit.payment_reconciliation(orders, items, paid).collect()}
    money = lambda x: Decimal(x).quantize(Decimal("0.01"))
    assert rows == {
        "a": (money("10.30"), money("10.30"), 0, "settled"), "b": (money(5), money(0), -5, "underpaid"), "c": (money(5), None, -5, "unpaid"),
        "d": (None, money(3), 3, "no_items"), "e": (money(6), money(7), 1, "overpaid"), "x": (money(2), None, -2, "unknown_order")}


def test_looser_thresholds_never_find_more_leakage(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = {}
    for r in jobs.leakage_scenarios(spark, folder).collect():
        found.setdefault(r.scenario, {})[r.source] = (r.amount, r.pct_of_revenue)
    assert found["reference"] == {r.source: (r.amount, r.pct_of_revenue) for r in jobs.revenue_leakage_run(spark, folder).collect()}
    assert len(found["reference"]) == 7 and list(found["reference"]) == list(found["low"]) == list(found["high"])
    for source, (amount, _) in found["reference"].items():
        assert found["low"][source][0] <= amount <= found["high"][source][0]
    same = [source for source in found["low"] if found["low"][source] == found["high"][source]]
    assert [s[:2] for s in sorted(same)] == ["L2", "L5", "L6"]


def test_own_sql_is_saved_as_csv_and_described(spark, data_root, scratch):
    folder, texts = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "odd_texts.sql")
    with open(texts, "w", encoding="utf-8") as file:
        file.write("""SELECT * FROM VALUES ('São "X"', 1), (' são', NULL), ('são', 1), ('', 2), (NULL, 2), ('two\\nlines', 3) AS t(name, `a number`)""")
    rows = jobs.sql_workbook_run(spark, folder, [texts], out_dir=os.path.join(scratch, "out")).collect()
    assert sorted(map(tuple, rows)) == [("odd_texts", "a number", 2, 6, 5, 3), ("odd_texts", "name", 1, 6, 4, 4)]
    saved = spark.read.option("header", True).csv(os.path.join(scratch, "out", "odd_texts.csv"))
    assert saved.columns == ["name", "a number"]
    usual = jobs.sql_workbook_run(spark, folder).collect()
    assert {r.result for r in usual} == {"statuses", "cities", "categories"} and len(usual) == 6


@pytest.mark.parametrize("text", ["SELECT nothing FROM fact_orders", "SELEC 1", "SELECT raise_error('stop') FROM fact_orders"])
def test_a_failing_text_is_named(spark, data_root, text):
    with pytest.raises(jobs.SqlTextError, match="'wrong'"):
        jobs.sql_workbook_run(spark, os.path.join(data_root, "sf0.001"), {"fine": "SELECT 1 AS one", "wrong": text}).collect()


def test_the_best_churn_model_tells_who_leaves(spark, data_root):
    """The model with the highest area under the curve is chosen, so one that reaches the floor is enough."""
    experiment = churn.ChurnExperiment(jobs.churn_feature_table(spark, os.path.join(data_root, "sf0.01")))
    aucs = [classification_metrics(experiment.test_scores(name)).select(F.col("roc_auc")).first()[0] for name in ("logistic_regression", "random_forest")]
    assert max(aucs) >= 0.60
