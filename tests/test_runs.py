"""The jobs that write tables, approximate variants within their error bounds, settings, own SQL and exports."""

import os
from decimal import Decimal

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.config import DEFAULT
from orderlens.plans import leakage
from orderlens.plans.churn import FEATURES, ChurnExperiment, ModelConfig
from orderlens.plans.warehouse import Warehouse, release, warehouse
from orderlens.schemas import RAW_TABLES
from orderlens.sources.raw import MissingInput

SMALL_MODELS = ModelConfig(forest_trees=5, forest_depth=3, boosting_rounds=3, logistic_max_iter=50)


@pytest.fixture()
def raw(data_root):
    return os.path.join(data_root, "sf0.001")


def _same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))


def _near_rank(values, found, share):
    """``found`` is one of ``values`` and its rank is within 1 % of all rows from the wanted one."""
    below, upto = sum(v < found for v in values), sum(v <= found for v in values)
    slack = 0.01 * len(values)
    return found in values and below - slack <= share * len(values) <= upto + slack


def test_approximate_fences(spark, raw):
    imputed = warehouse(spark, raw).imputed
    for r in jobs.approx_outlier_fences(spark, raw).collect():
        values = [float(v[0]) for v in imputed.select(r["column_name"]).collect() if v[0] is not None]
        assert _near_rank(values, r["p25"], 0.25) and _near_rank(values, r["p75"], 0.75)
        assert abs(r["lo"] - (r["p25"] - 1.5 * (r["p75"] - r["p25"]))) < 0.006
        assert abs(r["hi"] - (r["p75"] + 1.5 * (r["p75"] - r["p25"]))) < 0.006


def test_approximate_tiers(spark, raw):
    rows = jobs.approx_clv_tiers(spark, raw).collect()
    values = [r["clv"] for r in rows]
    for tier, share in (("platinum", 0.90), ("gold", 0.75), ("silver", 0.50), ("bronze", 0.25)):
        assert _near_rank(values, min(r["clv"] for r in rows if r["clv_tier"] == tier), share)
    order = ["low", "bronze", "silver", "gold", "platinum"]
    ranks = [order.index(r["clv_tier"]) for r in sorted(rows, key=lambda r: r["clv"])]
    assert ranks == sorted(ranks)


def test_approximate_active_persons(spark, raw):
    exact = {r[0]: r[1] for r in jobs.monthly_customers(spark, raw).select("order_month", "active_customers").collect()}
    got = {r["order_month"]: r["active_persons"] for r in jobs.approx_monthly_active_persons(spark, raw).collect()}
    assert got.keys() == exact.keys() and all(abs(got[m] - n) <= 0.05 * n for m, n in exact.items())


def test_cleaning_run_writes_every_table_and_a_true_log(spark, raw, scratch):
    wh = warehouse(spark, raw)
    clean = jobs.warehouse_cleaning(spark, raw, scratch)
    assert _same(clean, wh.clean_fact)
    profiles = {n for n in os.listdir(scratch) if n.startswith("profile_")}
    assert profiles == {f"profile_{t}" for t in ("fact_orders", "dim_time", "dim_channels", "dim_customers", "dim_products")}
    log = {(r["table"], r["action"]): r for r in spark.read.parquet(os.path.join(scratch, "cleaning_audit")).collect()}
    rows, orders = wh.star_fact.count(), wh.star_fact.select("order_id").distinct().count()
    removed = [log["fact_orders", f"{k} removed"]["rows_affected"] for k in ("identical rows", "conflicting versions")]
    assert sum(removed) == rows - orders and removed[0] == rows - wh.star_fact.distinct().count()
    dropped = sum(r["rows_affected"] for (t, a), r in log.items() if a.startswith("dropped rows"))
    assert orders - dropped == clean.count()
    assert log["dim_customers", "rfm segments assigned"]["rows_affected"] == wh.customers_enriched.count()
    for name in ("dim_customers_clean", "dim_products_clean", "clean_checks"):
        assert spark.read.parquet(os.path.join(scratch, name)).count() > 0


def test_master_table_keeps_every_clean_order(spark, raw, scratch):
    wh, got = warehouse(spark, raw), jobs.master_table(spark, raw, scratch)
    assert _same(got.select("order_id", "revenue"), wh.clean_fact)
    one = got.filter("category_english is not null and state is not null").first()
    order = wh.clean_fact.filter(F.col("order_id") == one["order_id"]).first()
    account = wh.customers_enriched.filter(F.col("customer_id") == order["customer_id"]).first()
    product = wh.products_clean.filter(F.col("product_id") == order["product_id"]).first()
    assert (one["state"], one["monetary"], one["churn_flag"]) == (account["state"], account["monetary"], account["churn_flag"])
    assert (one["category_english"], one["product_price"]) == (product["category_english"], product["price"])
    assert one["year"] == order["date_id"] // 10000


def test_report_suite_saves_every_report(spark, raw, scratch):
    rows = jobs.report_suite_run(spark, raw, scratch, csv=True).collect()
    assert [r["report"] for r in rows] == list(jobs.REPORTS)
    for r in rows:
        assert r["row_count"] == getattr(jobs, r["report"])(spark, raw).count()
        assert spark.read.option("header", True).csv(r["path"]).count() == r["row_count"]


def test_leakage_run_writes_details_and_pricing(spark, raw, scratch):
    lo = warehouse(spark, raw).leakage_orders
    summary = {r["source"]: r["amount"] for r in jobs.revenue_leakage_run(spark, raw, scratch).collect()}
    assert summary["TOTAL"] == sum(v for k, v in summary.items() if k != "TOTAL") and len(summary) == 7
    assert summary["L2 — Cancellation losses"] == leakage.cancellation_leakage(lo).first()["amount"]
    details = spark.read.parquet(os.path.join(scratch, "leakage_details"))
    assert _same(leakage.leakage_details(lo), details)
    assert _same(leakage.pricing_anomalies(lo), spark.read.parquet(os.path.join(scratch, "pricing_anomalies")))


def test_churn_run_and_dashboard_refresh(spark, raw, scratch):
    s = DEFAULT.with_(cv_folds=2)
    with pytest.raises(MissingInput):
        jobs.dashboard_refresh(spark, raw, scratch, s=s)
    jobs.revenue_leakage_run(spark, raw, scratch, s=s)
    assert jobs.cohort_analysis_run(spark, raw, scratch, s=s).count() == 1
    for name in ("cohort_retention", "cohort_matrix", "cohort_revenue", "monthly_customers", "retention_curve"):
        assert _same(getattr(jobs, name)(spark, raw, s=s), spark.read.parquet(os.path.join(scratch, name)))
    jobs.clv_run(spark, raw, scratch, s=s)
    people = jobs.churn_run(spark, raw, scratch, s=s, models=SMALL_MODELS).collect()
    assert len(people) == warehouse(spark, raw, s).churn_features.count()
    for p in people:
        assert 0 <= p["churn_probability"] <= 1 and p["churn_prediction"] == int(p["churn_probability"] >= 0.5)
        tier = "low" if p["churn_probability"] <= 0.33 else "medium" if p["churn_probability"] <= 0.66 else "high"
        assert p["churn_risk_tier"] == tier
    models = spark.read.parquet(os.path.join(scratch, "model_comparison")).collect()
    assert len(models) == 3 and all(0 <= m["cv_auc_mean"] <= 1 and m["cv_auc_std"] >= 0 for m in models)
    best = [m for m in models if m["is_best"]]
    assert len(best) == 1 and best[0]["roc_auc"] == max(m["roc_auc"] for m in models)
    assert PipelineModel.load(os.path.join(scratch, "churn_model")).stages

    kpis = jobs.dashboard_refresh(spark, raw, scratch, s=s).first().asDict()
    want = jobs.executive_kpis(spark, raw, s=s).first().asDict()
    by_model = ("high_risk_count", "revenue_at_risk")
    assert {k: v for k, v in kpis.items() if k not in by_model} == {k: v for k, v in want.items() if k not in by_model}
    assert kpis["high_risk_count"] == sum(p["churn_risk_tier"] == "high" for p in people)
    for name in ("revenue_trend", "revenue_waterfall", "channel_revenue", "top_categories", "category_quadrants", "top_regions",
                 "channel_payback"):
        assert _same(getattr(jobs, name)(spark, raw, s=s), spark.read.parquet(os.path.join(scratch, name)))


def test_models_learn_a_clear_rule_and_name_its_feature(spark):
    rows = [(f"p{i}", int(i % 3 == 0), *[float(i % 3 == 0) if f == "avg_freight" else float(i * k % 7) for k, f in enumerate(FEATURES)])
            for i in range(300)]
    columns = ", ".join(f"{f} double" for f in FEATURES)
    features = spark.createDataFrame(rows, f"customer_unique_id string, churn_flag int, {columns}")
    exp = ChurnExperiment(features, DEFAULT.with_(cv_folds=2), SMALL_MODELS)
    for model in ("logistic_regression", "random_forest", "gradient_boosting"):
        scores = exp.test_scores(model).collect()
        assert len(scores) == 60
        assert all((r["churn_probability"] >= 0.5) == (r["churn_flag"] == 1) for r in scores)
    found = exp.feature_importance().orderBy(F.col("avg_importance").desc()).collect()
    assert len(found) == 17 and found[0]["feature"] == "avg_freight"
    assert all(abs(sum(r[c] for r in found) - 1) < 1e-9 for c in ("forest_importance", "boosting_importance"))


def test_settings_reach_the_jobs(spark, raw):
    later = DEFAULT.with_(as_of="2018-10-27 00:00:00")
    recency = lambda s: {r["customer_id"]: r["recency"] for r in jobs.rfm_scores(spark, raw, s).collect()}
    before, after = recency(DEFAULT), recency(later)
    assert before and {after[c] - d for c, d in before.items()} == {10}
    none = jobs.discount_leakage(spark, raw, DEFAULT.with_(discount_share=0.0)).first()
    assert none["amount"] == 0 and jobs.discount_leakage(spark, raw).first()["amount"] > 0


def test_scores_per_person(spark, raw):
    people = jobs.rfm_scores(spark, raw, per_person=True)
    assert people.count() == people.select("customer_unique_id").distinct().count() == jobs.clv_run(spark, raw).count()


def test_discounts_and_channels_of_the_export_are_used(spark, raw, scratch):
    for name in RAW_TABLES:
        if name != "raw_orders":
            os.symlink(os.path.join(raw, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    orders = spark.read.parquet(os.path.join(raw, "raw_orders.parquet"))
    orders.withColumns({"discount_amount": F.lit(1.25), "channel_id": F.lit("CH006")}).write.parquet(
        os.path.join(scratch, "raw_orders.parquet"))
    fact = warehouse(spark, scratch).star_fact
    assert fact.select("discount_amount", "channel_id").distinct().collect() == [(Decimal("1.25"), "CH006")]
    assert fact.filter("unit_price is not null and revenue <> unit_price - 1.25").count() == 0
    months = {r["order_month"]: r["revenue"] for r in jobs.order_stream_revenue(spark, scratch).collect()}
    assert months != {r["order_month"]: r["revenue"] for r in jobs.order_stream_revenue(spark, raw).collect()}
    refreshed = jobs.incremental_fact_refresh(spark, scratch)
    assert _same(refreshed, warehouse(spark, scratch).deduped)


def test_own_sql_and_csv_exports(spark, raw, scratch):
    path = os.path.join(scratch, "by_status.sql")
    with open(path, "w") as out:
        out.write("SELECT order_status, count(*) AS n\nFROM fact_orders_clean GROUP BY 1;\n")
    queries = jobs.sql_files(spark, [path]) | {"channels": "SELECT * FROM dim_channels"}
    saved = {r["report"]: r for r in jobs.sql_run(spark, raw, queries, os.path.join(scratch, "out")).collect()}
    assert saved["channels"]["row_count"] == 6
    assert _same(spark.read.parquet(saved["by_status"]["path"]),
                 warehouse(spark, raw).clean_fact.groupBy("order_status").agg(F.count(F.lit(1)).alias("n")))
    assert not spark.catalog.tableExists("fact_orders_clean")
    for r in jobs.csv_export(spark, raw, os.path.join(scratch, "csv"), ("dim_channels", "clv_customers")).collect():
        assert spark.read.option("header", True).csv(r["path"]).count() == r["row_count"] > 0


def test_layers_can_be_released(spark, raw):
    before = jobs.revenue_kpis(spark, raw).collect()
    assert release(spark) > 0 and release(spark) == 0
    assert jobs.revenue_kpis(spark, raw).collect() == before


def test_clean_orders_need_no_stored_star_fact(spark, raw):
    alone, after = Warehouse(spark, raw), Warehouse(spark, raw)
    after.star_fact
    assert _same(alone.deduped, after.deduped)
    assert "star_fact" not in vars(alone)
