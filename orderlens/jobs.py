"""Entry points: one function per analysis, each taking a session and the folder of raw tables.

Each returns a DataFrame. The ``*_run`` jobs also write their tables; they write under a fresh folder inside the
session's checkpoint folder (``spark.checkpoint.dir``) unless an ``out_dir`` is given, and return where they wrote
through the result's own columns or the documented table layout.
"""

from __future__ import annotations

import os
import re
import uuid
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings
from orderlens.operators.materialize import checkpoint_dir, materialize
from orderlens.plans import churn as churn_plan
from orderlens.plans import (
    audit,
    cleaning,
    clv,
    cohorts,
    customers,
    dashboard,
    demand,
    evaluation,
    leakage,
    persons,
    products,
    quarantine,
    reports,
    reviews,
    sellers,
    star,
)
from orderlens.plans.warehouse import TABLES, Warehouse, warehouse
from orderlens.schemas import RAW_TABLES
from orderlens.sources import raw as raw_source
from orderlens.sources.tables import describe_csv, export_csv, read_table, write_table
from orderlens.streaming.incremental import refresh_orders
from orderlens.streaming.order_stream import run_order_stream


def _wh(spark: SparkSession, raw_dir: str, s: Settings = DEFAULT) -> Warehouse:
    return warehouse(spark, raw_dir, s)


def run_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """``out_dir`` if given, else a new folder for this run inside the shared checkpoint folder."""
    if out_dir:
        return out_dir
    return os.path.join(checkpoint_dir(spark), "orderlens-runs", uuid.uuid4().hex)


# ingest and star schema
def raw_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw_source.ingest_report(raw_source.read_all(spark, raw_dir, RAW_TABLES))


def order_payment_rollup(spark, raw_dir, s: Settings = DEFAULT):
    return star.order_payment_rollup(_wh(spark, raw_dir, s).raw("raw_payments"))


def order_item_rollup(spark, raw_dir, s: Settings = DEFAULT):
    return star.order_item_rollup(_wh(spark, raw_dir, s).raw("raw_order_items"))


def order_review_rollup(spark, raw_dir, s: Settings = DEFAULT):
    return star.order_review_rollup(_wh(spark, raw_dir, s).raw("raw_reviews"))


def simulated_discounts(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return star.simulated_discounts(wh.raw("raw_orders"), wh.raw("raw_payments"), wh.s)


def simulated_channels(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return star.simulated_channels(wh.raw("raw_orders"), wh.s)


def dim_customers(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).dim_customers


def dim_products(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).dim_products


def star_schema_build(spark, raw_dir, out_dir: str | None = None, s: Settings = DEFAULT):
    """Build the star tables, write them (replacing earlier output) and check the written warehouse."""
    wh = _wh(spark, raw_dir, s)
    root = run_folder(spark, out_dir)
    for name, df in (("fact_orders", wh.star_fact), ("dim_time", wh.dim_time), ("dim_customers", wh.dim_customers),
                     ("dim_products", wh.dim_products), ("dim_channels", wh.dim_channels)):
        write_table(df, root, name)
    fact = read_table(spark, root, "fact_orders")
    checks = star.warehouse_checks(fact, read_table(spark, root, "dim_customers"))
    write_table(checks, root, "warehouse_checks")
    return fact


def warehouse_checks(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return star.warehouse_checks(wh.star_fact, wh.dim_customers)


# cleaning
def deduplicate_orders(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).deduped.select(
        "order_id", "customer_id", "order_status", "date_id", "unit_price", "discount_amount", "revenue",
        "freight_value", "order_purchase_ts", "order_approved_ts", "order_delivered_ts",
    )


def impute_orders(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).imputed.select(
        "order_id", "unit_price", "discount_amount", "freight_value", "revenue", "gross_profit", "review_score",
        "payment_type", "quantity", "installments", "has_delivery_date",
    )


def winsorize_orders(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).winsorized.select(
        "order_id", "unit_price", "revenue", "freight_value", "gross_profit", "unit_price_outlier_flag",
        "revenue_outlier_flag", "freight_value_outlier_flag", "gross_profit_outlier_flag",
    )


def approx_outlier_fences(spark, raw_dir, accuracy: int = 10_000, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    f = cleaning.fence_stats(wh.imputed, wh.s, approx_accuracy=accuracy)
    rows = [
        F.struct(F.lit(c).alias("column_name"), (f.getField(f"{c}_p25") / 100).alias("p25"),
                 (f.getField(f"{c}_p75") / 100).alias("p75"), (f.getField(f"{c}_lo") / 100).alias("lo"),
                 (f.getField(f"{c}_hi") / 100).alias("hi"))
        for c in cleaning.MONEY_COLUMNS
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def order_features(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).clean_fact.select(
        "order_id", "delivery_delay_days", "is_late_delivery", "order_value_tier", "has_discount", "discount_pct",
        "order_hour", "order_day_of_week", "order_month", "order_quarter", "order_year", "days_since_purchase",
    )


def impute_products(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).products_clean.select(
        "product_id", "category_name", "category_english", "photos_qty", "weight_g", "length_cm", "height_cm",
        "width_cm", "price",
    )


def impute_customers(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).customers_clean.select(
        "customer_id", "customer_unique_id", "city", "state", "zip_code", "first_purchase_date"
    )


def rfm_scores(spark, raw_dir, s: Settings = DEFAULT, per_person: bool = False):
    """Recency, frequency and revenue scores per buyer account, or per person (who may hold several accounts)."""
    wh = _wh(spark, raw_dir, s)
    if not per_person:
        return wh.rfm
    people = wh.customers_clean.select("customer_id", "customer_unique_id")
    return customers.rfm_scores(wh.clean_fact.join(people, "customer_id"), s, key="customer_unique_id")


def customer_enrichment(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).customers_enriched.select(
        "customer_id", "customer_unique_id", "state", "total_orders", "total_revenue", "recency_days", "r_score",
        "f_score", "m_score", "rfm_score", "rfm_segment", "is_repeat_buyer", "churn_flag", "customer_segment",
    )


def column_profile(spark, raw_dir):
    return cleaning.profile_table(_wh(spark, raw_dir).raw("raw_orders"))


def cleaning_audit(spark, raw_dir, run_ts: str | None = None, s: Settings = DEFAULT):
    return audit.cleaning_audit(_wh(spark, raw_dir, s), run_ts)


def clean_checks(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return cleaning.clean_checks(wh.clean_fact, wh.products_clean, wh.customers_enriched)


def dataset_summary(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return customers.dataset_summary(wh.clean_fact, wh.customers_enriched)


def value_distribution(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return customers.value_distribution(wh.clean_fact, wh.customers_enriched)


def warehouse_cleaning(spark, raw_dir, out_dir: str | None = None, s: Settings = DEFAULT):
    """Profile the star tables, clean them, write the clean layer, the audit log and the check results."""
    wh = _wh(spark, raw_dir, s)
    root = run_folder(spark, out_dir)
    for name, df in (("fact_orders", wh.star_fact), ("dim_customers", wh.dim_customers),
                     ("dim_products", wh.dim_products), ("dim_time", wh.dim_time), ("dim_channels", wh.dim_channels)):
        write_table(cleaning.profile_table(df), root, f"profile_{name}")
    write_table(wh.clean_fact, root, "fact_orders_clean", partition_by=["order_year"])
    write_table(wh.customers_enriched, root, "dim_customers_clean")
    write_table(wh.products_clean, root, "dim_products_clean")
    write_table(wh.customers_clean, root, "customers_clean")
    write_table(audit.cleaning_audit(wh), root, "cleaning_audit")
    write_table(cleaning.clean_checks(wh.clean_fact, wh.products_clean, wh.customers_enriched), root, "clean_checks")
    return spark.read.parquet(os.path.join(root, "fact_orders_clean")).select(*cleaning.CLEAN_COLUMNS)


def master_table(spark, raw_dir, out_dir: str | None = None, s: Settings = DEFAULT):
    """The wide analytical table, written to its own table."""
    root = run_folder(spark, out_dir)
    path = write_table(audit.master_table(_wh(spark, raw_dir, s)), root, "master_table")
    return spark.read.parquet(path)


# revenue reports
def revenue_kpis(spark, raw_dir, s: Settings = DEFAULT):
    return reports.revenue_kpis(_wh(spark, raw_dir, s).clean_fact)


def monthly_growth(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return reports.monthly_growth(wh.clean_fact, wh.dim_time)


def aov_by_segment_channel(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return reports.aov_by_segment_channel(wh.clean_fact, wh.customers_enriched, wh.dim_channels)


def category_profit(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return reports.category_profit(wh.clean_fact, wh.products_clean)


def top_products(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return reports.top_products(wh.clean_fact, wh.products_clean)


def category_tiers(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return reports.category_tiers(wh.clean_fact, wh.products_clean)


def region_revenue(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return reports.region_revenue(wh.clean_fact, wh.customers_enriched)


def repeat_rate(spark, raw_dir, s: Settings = DEFAULT):
    return reports.repeat_rate(_wh(spark, raw_dir, s).clean_fact)


def channel_performance(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return reports.channel_performance(wh.clean_fact, wh.dim_channels)


def status_breakdown(spark, raw_dir, s: Settings = DEFAULT):
    return reports.status_breakdown(_wh(spark, raw_dir, s).clean_fact)


def first_purchase_cohorts(spark, raw_dir, s: Settings = DEFAULT):
    return reports.first_purchase_cohorts(_wh(spark, raw_dir, s).clean_fact)


def rolling_revenue(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return reports.rolling_revenue(wh.clean_fact, wh.dim_time)


def order_ranking(spark, raw_dir, s: Settings = DEFAULT):
    return reports.order_ranking(_wh(spark, raw_dir, s).clean_fact)


def customer_ranking(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return reports.customer_ranking(wh.clean_fact, wh.customers_enriched)


REPORTS = (
    "revenue_kpis", "monthly_growth", "aov_by_segment_channel", "category_profit", "top_products", "category_tiers",
    "region_revenue", "repeat_rate", "channel_performance", "status_breakdown", "first_purchase_cohorts",
    "rolling_revenue", "order_ranking", "customer_ranking",
)


def _save(spark, df: DataFrame, root: str, name: str, csv: bool = False) -> tuple[str, str, int]:
    """Write a result under its name, and a CSV copy beside it if wanted; returns name, path and row count."""
    path = write_table(df, root, name)
    stored = spark.read.parquet(path)
    if csv:
        path = export_csv(stored, os.path.join(root, "csv", name))
    return name, path, stored.count()


SAVED = "report string, path string, row_count bigint"


def report_suite_run(spark, raw_dir, out_dir: str | None = None, csv: bool = False, s: Settings = DEFAULT):
    """Run the fourteen reports in sequence, save each under its own name, and list what was written."""
    root = run_folder(spark, out_dir)
    rows = [_save(spark, globals()[name](spark, raw_dir, s), root, name, csv) for name in REPORTS]
    return spark.createDataFrame(rows, SAVED)


class SqlTextError(ValueError):
    """One of the caller's SQL texts failed; the message names it."""


def _each_result(spark, raw_dir, texts: dict[str, str], s: Settings, save) -> list:
    """``save(name, result)`` for each SQL text. The texts name tables of ``plans.warehouse.TABLES``, in any case.

    Only the tables that they name are built. They are temporary views while the texts run.
    """
    wh = _wh(spark, raw_dir, s)
    named = [t for t in TABLES if any(re.search(rf"\b{t}\b", text, re.IGNORECASE) for text in texts.values())]
    for table in named:
        wh.table(table).createOrReplaceTempView(table)
    done = []
    try:
        for name, text in texts.items():
            try:
                done.append(save(name, spark.sql(text)))
            except PySparkException as failure:
                raise SqlTextError(f"SQL text {name!r} failed: {failure}") from failure
    finally:
        for table in named:
            spark.catalog.dropTempView(table)
    return done


def sql_run(spark, raw_dir, queries: dict[str, str], out_dir: str | None = None, csv: bool = False,
            s: Settings = DEFAULT):
    """Run one's own SQL on the warehouse, save each result as a table under its name, and list what was written.

    ``queries`` maps a name to SQL text; ``sql_files`` reads it from files.
    """
    root = run_folder(spark, out_dir)
    rows = _each_result(spark, raw_dir, queries, s, lambda name, df: _save(spark, df, root, name, csv))
    return spark.createDataFrame(rows, SAVED)


WORKBOOK = {
    "statuses": "SELECT order_status, COUNT(*) AS orders FROM fact_orders GROUP BY order_status",
    "cities": "SELECT city, COUNT(*) AS accounts FROM dim_customers_clean GROUP BY city",
    "categories": """SELECT p.category_english, SUM(f.revenue) AS revenue
        FROM fact_orders_clean f LEFT JOIN dim_products_clean p ON f.product_id = p.product_id
        GROUP BY p.category_english""",
}


def sql_workbook_run(spark, raw_dir, queries: dict[str, str] | list[str] | None = None, out_dir: str | None = None,
                     s: Settings = DEFAULT):
    """Run one's own SQL on the warehouse, save each result as ``<name>.csv`` and describe the saved files.

    ``queries`` maps names to SQL texts or lists paths of .sql files. The result has one row per file and column: the
    column's place, the file's rows, and how many values are filled and distinct, read back from the file. NULL is
    saved as an empty field.
    """
    texts = WORKBOOK if queries is None else queries if isinstance(queries, dict) else sql_files(spark, queries)
    root = run_folder(spark, out_dir)

    def save(name: str, df: DataFrame) -> DataFrame:
        path = export_csv(df, os.path.join(root, f"{name}.csv"))
        return describe_csv(spark, path, df.columns).withColumn("result", F.lit(name))

    described = _each_result(spark, raw_dir, texts, s, save)
    return reduce(DataFrame.unionByName, described).select(
        "result", "column_name", "position", "row_count", "filled", "distinct_filled")


def sql_files(spark, paths: list[str]) -> dict[str, str]:
    """The text of SQL files by file name without its ending, for ``sql_run``."""
    return {os.path.splitext(os.path.basename(p))[0]: spark.read.text(p, wholetext=True).first()[0].rstrip().rstrip(";")
            for p in paths}


def csv_export(spark, raw_dir, out_dir: str | None = None, tables: tuple[str, ...] = tuple(TABLES),
               s: Settings = DEFAULT):
    """Write warehouse tables as CSV files with a header, and list what was written."""
    wh, root = _wh(spark, raw_dir, s), run_folder(spark, out_dir)
    rows = [(t, export_csv(wh.table(t), os.path.join(root, t)), wh.table(t).count()) for t in tables]
    return spark.createDataFrame(rows, SAVED)


# leakage
def leakage_orders(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).leakage_orders.select(*leakage.LEAKAGE_ORDER_COLUMNS)


def _lo(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).leakage_orders


def discount_leakage(spark, raw_dir, s: Settings = DEFAULT):
    return leakage.discount_leakage(_lo(spark, raw_dir, s), s)


def discount_by_channel(spark, raw_dir, s: Settings = DEFAULT):
    return leakage.discount_by_channel(_lo(spark, raw_dir, s))


def cancellation_leakage(spark, raw_dir, s: Settings = DEFAULT):
    return leakage.cancellation_leakage(_lo(spark, raw_dir, s))


def cancellation_by_category(spark, raw_dir, s: Settings = DEFAULT):
    return leakage.cancellation_by_category(_lo(spark, raw_dir, s))


def cancellation_by_channel(spark, raw_dir, s: Settings = DEFAULT):
    return leakage.cancellation_by_channel(_lo(spark, raw_dir, s))


def product_price_stats(spark, raw_dir, s: Settings = DEFAULT):
    return leakage.product_price_stats(_lo(spark, raw_dir, s), s)


def pricing_anomalies(spark, raw_dir, s: Settings = DEFAULT):
    return leakage.pricing_anomalies(_lo(spark, raw_dir, s), s)


def late_delivery_leakage(spark, raw_dir, s: Settings = DEFAULT):
    return leakage.late_delivery_leakage(_lo(spark, raw_dir, s), s)


def late_review_impact(spark, raw_dir, s: Settings = DEFAULT):
    return leakage.late_review_impact(_lo(spark, raw_dir, s))


def late_by_state(spark, raw_dir, s: Settings = DEFAULT):
    return leakage.late_by_state(_lo(spark, raw_dir, s))


def late_by_category(spark, raw_dir, s: Settings = DEFAULT):
    return leakage.late_by_category(_lo(spark, raw_dir, s))


def cancellations_by_segment(spark, raw_dir, s: Settings = DEFAULT):
    return leakage.cancellations_by_segment(_lo(spark, raw_dir, s))


def freight_leakage(spark, raw_dir, s: Settings = DEFAULT):
    return leakage.freight_leakage(_lo(spark, raw_dir, s), s)


def freight_by_category(spark, raw_dir, s: Settings = DEFAULT):
    return leakage.freight_by_category(_lo(spark, raw_dir, s))


def freight_spread_by_category(spark, raw_dir, s: Settings = DEFAULT):
    return leakage.freight_spread_by_category(_lo(spark, raw_dir, s), s)


def high_ltv_discount_leakage(spark, raw_dir, s: Settings = DEFAULT):
    return leakage.high_ltv_discount_leakage(_lo(spark, raw_dir, s), s)


def high_ltv_by_segment(spark, raw_dir, s: Settings = DEFAULT):
    return leakage.high_ltv_by_segment(_lo(spark, raw_dir, s), s)


def leakage_details(spark, raw_dir, s: Settings = DEFAULT):
    return leakage.leakage_details(_lo(spark, raw_dir, s), s)


def revenue_composition(spark, raw_dir, s: Settings = DEFAULT):
    return leakage.revenue_composition(_wh(spark, raw_dir, s).leakage_summary)


def revenue_leakage_run(spark, raw_dir, out_dir: str | None = None, s: Settings = DEFAULT):
    """Per-source summary; writes flagged orders by source, the per-product pricing table and the summary."""
    wh = _wh(spark, raw_dir, s)
    root = run_folder(spark, out_dir)
    write_table(leakage.leakage_details(wh.leakage_orders, s), root, "leakage_details", partition_by=["source"])
    write_table(wh.price_anomalies.drop("price_range_pct"), root, "pricing_anomalies")
    return spark.read.parquet(write_table(wh.leakage_summary, root, "leakage_summary"))


# Looser and stricter readings of the thresholds that rest on judgement; ``reference`` is the settings' own.
LEAKAGE_SCENARIOS = {
    "low": dict(deep_discount_pct=25.0, expensive_price=300.0, pricing_range_pct=75.0, late_claim_rate=0.05,
                late_refund_rate=0.30),
    "reference": {},
    "high": dict(deep_discount_pct=15.0, expensive_price=150.0, pricing_range_pct=25.0, late_claim_rate=0.12,
                 late_refund_rate=0.50),
}


def leakage_scenarios(spark, raw_dir, scenarios: dict[str, dict] | None = None, s: Settings = DEFAULT):
    """The leakage summary under several sets of thresholds, each given as changes to the settings."""
    changed = {name: s.with_(**changes) for name, changes in (scenarios or LEAKAGE_SCENARIOS).items()}
    return leakage.leakage_scenarios(_lo(spark, raw_dir, s), changed).drop("total_revenue")


# cohorts
def assign_cohorts(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).cohort_orders


def cohort_retention(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).cohort_retention


def cohort_revenue(spark, raw_dir, s: Settings = DEFAULT):
    return cohorts.cohort_revenue(_wh(spark, raw_dir, s).cohort_orders)


def cohort_matrix(spark, raw_dir, s: Settings = DEFAULT):
    return cohorts.cohort_matrix(_wh(spark, raw_dir, s).cohort_retention)


def retention_curve(spark, raw_dir, s: Settings = DEFAULT):
    return cohorts.retention_curve(_wh(spark, raw_dir, s).cohort_retention)


def monthly_customers(spark, raw_dir, s: Settings = DEFAULT):
    return cohorts.monthly_customers(_wh(spark, raw_dir, s).cohort_orders)


def approx_monthly_active_persons(spark, raw_dir, rsd: float = 0.01, s: Settings = DEFAULT):
    assigned = _wh(spark, raw_dir, s).cohort_orders
    return assigned.groupBy("order_month").agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("long").alias("active_persons")
    )


def cohort_analysis_run(spark, raw_dir, out_dir: str | None = None, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    root = run_folder(spark, out_dir)
    write_table(wh.cohort_retention, root, "cohort_retention")
    write_table(cohorts.cohort_matrix(wh.cohort_retention), root, "cohort_matrix")
    write_table(cohorts.cohort_revenue(wh.cohort_orders), root, "cohort_revenue")
    write_table(cohorts.monthly_customers(wh.cohort_orders), root, "monthly_customers")
    write_table(cohorts.retention_curve(wh.cohort_retention), root, "retention_curve")
    path = write_table(cohorts.cohort_metrics(wh.cohort_orders, wh.cohort_retention), root, "cohort_metrics")
    return spark.read.parquet(path)


# lifetime value
def clv_run(spark, raw_dir, out_dir: str | None = None, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    root = run_folder(spark, out_dir)
    path = write_table(wh.clv_mart, root, "clv_customers")
    write_table(clv.clv_by_segment(wh.clv_mart), root, "clv_by_segment")
    write_table(clv.clv_by_channel(wh.clv_mart), root, "clv_by_channel")
    write_table(clv.pareto_curve(wh.clv_mart, wh.s), root, "pareto_curve")
    return spark.read.parquet(path)


def clv_by_segment(spark, raw_dir, s: Settings = DEFAULT):
    return clv.clv_by_segment(_wh(spark, raw_dir, s).clv_mart)


def clv_by_state(spark, raw_dir, s: Settings = DEFAULT):
    return clv.clv_by_state(_wh(spark, raw_dir, s).clv_mart)


def clv_by_channel(spark, raw_dir, s: Settings = DEFAULT):
    return clv.clv_by_channel(_wh(spark, raw_dir, s).clv_mart)


def pareto_curve(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return clv.pareto_curve(wh.clv_mart, wh.s)


def pareto_summary(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return clv.pareto_summary(clv.pareto_curve(wh.clv_mart, wh.s))


def clv_histogram(spark, raw_dir, bins: int = 50, s: Settings = DEFAULT):
    return clv.clv_histogram(_wh(spark, raw_dir, s).clv_mart, bins)


def clv_tier_stats(spark, raw_dir, s: Settings = DEFAULT):
    return clv.clv_tier_stats(_wh(spark, raw_dir, s).clv_mart)


def clv_summary(spark, raw_dir, s: Settings = DEFAULT):
    mart = _wh(spark, raw_dir, s).clv_mart
    return clv.clv_summary(mart, clv.clv_by_segment(mart), clv.clv_by_channel(mart))


def approx_clv_tiers(spark, raw_dir, accuracy: int = 10_000, s: Settings = DEFAULT):
    mart = _wh(spark, raw_dir, s).clv_mart
    return clv.with_tiers(mart.drop("clv_tier"), approx_accuracy=accuracy).select(
        "customer_unique_id", "clv", "clv_tier"
    )


# churn
def behaviour_features(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).behaviour


def churn_feature_table(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).churn_features


def stratified_split(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return churn_plan.stratified_split(wh.churn_features, wh.s)


def churn_logistic(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).churn_experiment.test_scores("logistic_regression")


def churn_forest(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).churn_experiment.test_scores("random_forest")


def churn_boosting(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).churn_experiment.test_scores("gradient_boosting")


def churn_cross_validation(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).churn_experiment.cross_validation()


def model_comparison(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).churn_experiment.comparison()


def feature_importance(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).churn_experiment.feature_importance()


def churn_run(spark, raw_dir, out_dir: str | None = None, s: Settings = DEFAULT,
              models: churn_plan.ModelConfig | None = None):
    """Fit the three models with cross-validation, keep the best by test ROC-AUC, save it, score every person."""
    wh = _wh(spark, raw_dir, s)
    exp = churn_plan.ChurnExperiment(wh.churn_features, s, models) if models else wh.churn_experiment
    root = run_folder(spark, out_dir)
    comparison = exp.comparison()
    write_table(comparison, root, "model_comparison")
    best = comparison.filter(F.col("is_best")).select("model").first()["model"]
    exp.model(best).write().overwrite().save(os.path.join(root, "churn_model"))
    path = write_table(churn_plan.churn_predictions(exp, wh.clv_mart, best), root, "churn_predictions")
    return spark.read.parquet(path)


def _scores(spark, raw_dir, s: Settings = DEFAULT):
    return _wh(spark, raw_dir, s).stand_in_scores


def classification_metrics(spark, raw_dir, s: Settings = DEFAULT):
    return evaluation.classification_metrics(_scores(spark, raw_dir, s))


def confusion_matrix(spark, raw_dir, s: Settings = DEFAULT):
    return evaluation.confusion_matrix(_scores(spark, raw_dir, s))


def roc_curve(spark, raw_dir, s: Settings = DEFAULT):
    return evaluation.roc_curve(_scores(spark, raw_dir, s))


def risk_tiers(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return evaluation.risk_tiers(wh.stand_in_scores, wh.s)


def risk_calibration(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return evaluation.risk_calibration(evaluation.risk_tiers(wh.stand_in_scores, wh.s), wh.clv_mart,
                                       wh.churn_features)


def high_risk_by_segment(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return evaluation.high_risk_by_segment(evaluation.risk_tiers(wh.stand_in_scores, wh.s), wh.clv_mart)


def score_histogram(spark, raw_dir, s: Settings = DEFAULT):
    return evaluation.score_histogram(_scores(spark, raw_dir, s))


def revenue_at_risk(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return evaluation.revenue_at_risk(evaluation.risk_tiers(wh.stand_in_scores, wh.s), wh.clv_mart)


# dashboard
def executive_kpis(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    risk = evaluation.revenue_at_risk(evaluation.risk_tiers(wh.stand_in_scores, wh.s), wh.clv_mart)
    return dashboard.executive_kpis(wh.clean_fact, wh.churn_features, risk,
                                    wh.leakage_summary, wh.clv_mart)


def revenue_trend(spark, raw_dir, s: Settings = DEFAULT):
    return dashboard.revenue_trend(monthly_growth(spark, raw_dir, s))


def revenue_waterfall(spark, raw_dir, s: Settings = DEFAULT):
    return dashboard.revenue_waterfall(_wh(spark, raw_dir, s).clean_fact)


def channel_revenue(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return dashboard.channel_revenue(wh.clean_fact, wh.dim_channels)


def top_categories(spark, raw_dir, s: Settings = DEFAULT):
    return dashboard.top_categories(category_tiers(spark, raw_dir, s))


def category_quadrants(spark, raw_dir, s: Settings = DEFAULT):
    return dashboard.category_quadrants(category_tiers(spark, raw_dir, s))


def top_regions(spark, raw_dir, s: Settings = DEFAULT):
    return dashboard.top_regions(region_revenue(spark, raw_dir, s))


def channel_payback(spark, raw_dir, s: Settings = DEFAULT):
    return dashboard.channel_payback(clv_by_channel(spark, raw_dir, s))


def dashboard_refresh(spark, raw_dir, marts_dir: str | None = None, out_dir: str | None = None, s: Settings = DEFAULT):
    """Recompute the dashboard tables from written marts; a missing mart is an error."""
    wh = _wh(spark, raw_dir, s)
    if marts_dir is None:
        marts_dir = run_folder(spark)
        revenue_leakage_run(spark, raw_dir, marts_dir, s=s)
        cohort_analysis_run(spark, raw_dir, marts_dir, s=s)
        clv_run(spark, raw_dir, marts_dir, s=s)
        churn_run(spark, raw_dir, marts_dir, s=s)
    summary = read_table(spark, marts_dir, "leakage_summary")
    read_table(spark, marts_dir, "cohort_metrics")
    mart = read_table(spark, marts_dir, "clv_customers")
    predictions = read_table(spark, marts_dir, "churn_predictions")
    root = out_dir or marts_dir
    tiers = reports.category_tiers(wh.clean_fact, wh.products_clean)
    for name, df in (
        ("revenue_trend", dashboard.revenue_trend(reports.monthly_growth(wh.clean_fact, wh.dim_time))),
        ("revenue_waterfall", dashboard.revenue_waterfall(wh.clean_fact)),
        ("channel_revenue", dashboard.channel_revenue(wh.clean_fact, wh.dim_channels)),
        ("top_categories", dashboard.top_categories(tiers)),
        ("category_quadrants", dashboard.category_quadrants(tiers)),
        ("top_regions", dashboard.top_regions(reports.region_revenue(wh.clean_fact, wh.customers_enriched))),
        ("channel_payback", dashboard.channel_payback(clv.clv_by_channel(mart))),
    ):
        write_table(df, root, name)
    risk = evaluation.revenue_at_risk(predictions.select("customer_unique_id", "churn_risk_tier"), mart)
    kpis = dashboard.executive_kpis(wh.clean_fact, predictions, risk, summary, mart)
    path = write_table(kpis, root, "executive_kpis")
    return spark.read.parquet(path)


# sellers and places
def seller_scorecard(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return sellers.seller_scorecard(wh.raw("raw_order_items"), wh.clean_fact, wh.customers_clean, wh.raw("raw_sellers"))


def delivery_promises(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return sellers.delivery_promises(wh.clean_fact, wh.customers_clean, wh.raw("raw_sellers"))


def freight_audit(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return sellers.freight_audit(*[wh.raw(f"raw_{t}") for t in (
        "orders", "order_items", "customers", "products", "sellers", "geolocation")])


# products, reviews and demand
def similar_products(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return products.similar_products(products.product_buyers(wh.raw("raw_order_items"), wh.clean_fact, wh.customers_clean))


def complaint_words(spark, raw_dir):
    return reviews.complaint_words(_wh(spark, raw_dir).raw("raw_reviews"))


def revenue_change_drivers(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return reports.revenue_change_drivers(wh.clean_fact, wh.products_clean)


def demand_forecast(spark, raw_dir, tested_from: str = "2018-07-02", forecast_from: str = "2018-10-15",
                    out_dir: str | None = None, s: Settings = DEFAULT):
    """Forecast and sold units of eight past weeks; writes the coming weeks' forecast and the summed errors of the past ones."""
    wh = _wh(spark, raw_dir, s)
    root = run_folder(spark, out_dir)
    weekly = spark.read.parquet(write_table(
        demand.weekly_units(wh.raw("raw_orders"), wh.raw("raw_order_items"), wh.products_clean), root, "weekly_units"))
    write_table(demand.forecast_weeks(weekly, forecast_from), root, "forecast")
    tested = spark.read.parquet(write_table(demand.tested_forecast(weekly, tested_from), root, "tested_forecast"))
    write_table(demand.forecast_errors(tested, weekly, tested_from), root, "forecast_errors")
    return tested


# persons over time
def segment_history(spark, raw_dir, out_dir: str | None = None, s: Settings = DEFAULT):
    """Every person's segment at each month's start; also writes how many persons moved between segments."""
    wh = _wh(spark, raw_dir, s)
    root = run_folder(spark, out_dir)
    history = spark.read.parquet(
        write_table(customers.segment_history(wh.clean_fact, wh.customers_clean, s), root, "segment_history"))
    write_table(customers.segment_moves(history), root, "segment_moves")
    return history


def return_propensity(spark, raw_dir, tested_at: str = "2018-04-20 00:00:00", out_dir: str | None = None,
                      s: Settings = DEFAULT):
    """Chance of each person to buy again within 180 days of ``tested_at``, beside who did.

    Also writes the ROC-AUC of that test, and every person's chance as of the settings' date with its model.
    """
    wh = _wh(spark, raw_dir, s)
    root = run_folder(spark, out_dir)
    bought = materialize(persons.purchases(wh.raw("raw_orders"), wh.raw("raw_customers")))
    written = {}
    for name, at in (("tested", tested_at), ("current", s.as_of)):
        model = persons.fit_return_model(bought, at)
        model.write().overwrite().save(os.path.join(root, f"return_model_{name}"))
        scores = persons.return_scores(model, bought, at)
        # nobody can have returned after the current date yet
        written[name] = write_table(scores if name == "tested" else scores.drop("returned"), root, f"return_chances_{name}")
    tested = spark.read.parquet(written["tested"])
    write_table(spark.createDataFrame([(persons.return_auc(tested),)], "roc_auc double"), root, "return_model_quality")
    return tested


def repurchase_timing(spark, raw_dir, s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return persons.repurchase_timing(persons.delivered_orders(wh.clean_fact, wh.customers_clean), s.as_of)


def discount_effect(spark, raw_dir, before: str = "2018-07-19 00:00:00", s: Settings = DEFAULT):
    wh = _wh(spark, raw_dir, s)
    return persons.discount_effect(persons.delivered_orders(wh.clean_fact, wh.customers_clean), before)


def address_history_build(spark, raw_dir, out_dir: str | None = None, s: Settings = DEFAULT):
    """The dimension of persons' former places; also writes every order with the place its buyer lived in at the time."""
    wh = _wh(spark, raw_dir, s)
    root = run_folder(spark, out_dir)
    orders, accounts = wh.raw("raw_orders"), wh.raw("raw_customers")
    history = spark.read.parquet(write_table(persons.address_history(orders, accounts), root, "dim_addresses"))
    write_table(persons.orders_with_address(persons.purchases(orders, accounts), history), root, "order_addresses")
    return history


# raw data checks
def payment_reconciliation(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return audit.payment_reconciliation(wh.raw("raw_orders"), wh.raw("raw_order_items"), wh.raw("raw_payments"))


def raw_quarantine_run(spark, raw_dir, out_dir: str | None = None):
    """Part the raw tables into sound and faulty rows and count the faults per key.

    ``<out_dir>/sound`` is a folder of raw tables that every other job can read; ``<out_dir>/faulty`` holds the other rows
    with their ``reasons``.
    """
    root = run_folder(spark, out_dir)
    names = [name for name in RAW_TABLES if name != "raw_geolocation"]
    checked = {name: materialize(df) for name, df in quarantine.with_reasons(raw_source.read_all(spark, raw_dir, names)).items()}
    for name, df in checked.items():
        write_table(df.filter(F.size("reasons") == 0).drop("reasons"), os.path.join(root, "sound"), f"{name}.parquet")
        write_table(df.filter(F.size("reasons") > 0), os.path.join(root, "faulty"), f"{name}.parquet")
    return quarantine.fault_counts(checked)


# incremental and streaming
def incremental_fact_refresh(spark, raw_dir, files_per_batch: int = 1000, out_dir: str | None = None, s: Settings = DEFAULT):
    """Merge the raw order files that the stored fact lacks, some files at a time, and return the fact."""
    fact = refresh_orders(spark, raw_dir, run_folder(spark, out_dir), files_per_batch, s)
    return fact.select(
        "order_id", "customer_id", "order_status", "date_id", "unit_price", "discount_amount", "revenue",
        "order_purchase_ts", "order_delivered_ts",
    )


def order_stream_revenue(spark, raw_dir, files_per_batch: int = 100, out_dir: str | None = None, s: Settings = DEFAULT):
    """Monthly delivered orders and revenue, brought up to date with the raw order files that arrived since the last run."""
    wh = _wh(spark, raw_dir, s)
    return run_order_stream(spark, raw_dir, wh.raw("raw_payments"), run_folder(spark, out_dir), wh.s, files_per_batch)
