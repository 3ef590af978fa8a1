"""Lazy wiring of the layers: raw tables → star → clean → marts.

A ``Warehouse`` belongs to one session and one raw input folder. Each layer is built on first use; the layers that
many reports share are materialized once with ``checkpoint()`` (reliable storage in ``spark.checkpoint.dir``), so
reports do not recompute three chained statistics each, and a lost executor costs a re-read, not a rebuild.
``warehouse(spark, raw_dir)`` returns the same object for the same session, folder and settings.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlens.config import DEFAULT, Settings
from orderlens.operators.materialize import delete_materialized, materialize
from orderlens.plans import churn, cleaning, clv, cohorts, customers, evaluation, leakage, star
from orderlens.sources.raw import read_raw


# Tables that SQL text and exports name, and the layer that holds each.
TABLES = {
    "fact_orders": "star_fact", "dim_customers": "dim_customers", "dim_products": "dim_products", "dim_time": "dim_time",
    "dim_channels": "dim_channels", "fact_orders_clean": "clean_fact", "dim_customers_clean": "customers_enriched",
    "dim_products_clean": "products_clean", "dim_time_clean": "dim_time", "dim_channels_clean": "dim_channels",
    "clv_customers": "clv_mart",
}


class Warehouse:
    """``tables`` may give raw tables as DataFrames, which then take the place of those in the folder."""

    def __init__(self, spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.raw_dir = raw_dir
        self.s = settings
        self.tables = tables or {}

    def raw(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else read_raw(self.spark, self.raw_dir, name)

    def table(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(f"unknown table {name!r}; known are {sorted(TABLES)}")
        return getattr(self, TABLES[name])

    # star layer
    def _joined_orders(self) -> DataFrame:
        return star.fact_orders(
            self.raw("raw_orders"), self.raw("raw_order_items"), self.raw("raw_payments"), self.raw("raw_reviews"), self.s
        )

    @cached_property
    def star_fact(self) -> DataFrame:
        return materialize(self._joined_orders())

    @cached_property
    def dim_time(self) -> DataFrame:
        return star.dim_time(self.spark, self.s.calendar_start, self.s.calendar_end)

    @cached_property
    def dim_channels(self) -> DataFrame:
        return star.dim_channels(self.spark, self.s)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(self.raw("raw_customers"), self.raw("raw_orders"))

    @cached_property
    def dim_products(self) -> DataFrame:
        return star.dim_products(self.raw("raw_products"), self.raw("raw_categories"), self.raw("raw_order_items"))

    # clean layer
    @cached_property
    def deduped(self) -> DataFrame:
        # Joined rows already lie sorted by order, so they are deduplicated in place. A stored star fact has lost that order
        # and must be shuffled and sorted, but spares the joins.
        return materialize(cleaning.deduplicate(self.star_fact if "star_fact" in vars(self) else self._joined_orders()))

    @cached_property
    def imputed(self) -> DataFrame:
        return cleaning.impute_orders(self.deduped, self.s)

    @cached_property
    def winsorized(self) -> DataFrame:
        return cleaning.winsorize(self.imputed, self.s)

    @cached_property
    def clean_fact(self) -> DataFrame:
        return materialize(cleaning.order_features(self.winsorized, self.s).select(*cleaning.CLEAN_COLUMNS))

    @cached_property
    def products_clean(self) -> DataFrame:
        return materialize(cleaning.impute_products(self.dim_products))

    @cached_property
    def customers_clean(self) -> DataFrame:
        return materialize(cleaning.impute_customers(self.dim_customers))

    @cached_property
    def rfm(self) -> DataFrame:
        return customers.rfm_scores(self.clean_fact, self.s)

    @cached_property
    def customers_enriched(self) -> DataFrame:
        return materialize(customers.enrich_customers(self.customers_clean, self.rfm, self.s))

    # marts
    @cached_property
    def leakage_orders(self) -> DataFrame:
        return materialize(
            leakage.leakage_orders(self.clean_fact, self.customers_enriched, self.products_clean, self.dim_channels,
                                   self.s)
        )

    @cached_property
    def price_anomalies(self) -> DataFrame:
        return materialize(leakage.anomalies_by_spread(self.leakage_orders, self.s))

    @cached_property
    def leakage_summary(self) -> DataFrame:
        return materialize(leakage.leakage_summary(self.leakage_orders, self.s, self.price_anomalies))

    @cached_property
    def clv_mart(self) -> DataFrame:
        return clv.clv_mart(self.clean_fact, self.customers_enriched, self.dim_channels, self.s)

    @cached_property
    def cohort_orders(self) -> DataFrame:
        return materialize(cohorts.assign_cohorts(self.clean_fact, self.customers_clean))

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return materialize(cohorts.cohort_retention(self.cohort_orders))

    @cached_property
    def behaviour(self) -> DataFrame:
        return churn.behaviour_features(self.clean_fact, self.customers_clean, self.s)

    @cached_property
    def churn_features(self) -> DataFrame:
        return materialize(churn.churn_feature_table(self.clv_mart, self.behaviour, self.customers_enriched))

    @cached_property
    def churn_experiment(self) -> "churn.ChurnExperiment":
        return churn.ChurnExperiment(self.churn_features, self.s)

    @cached_property
    def stand_in_scores(self) -> DataFrame:
        return materialize(evaluation.stand_in_scores(self.churn_features, self.s))


_WAREHOUSES: dict[tuple, tuple[tuple, Warehouse]] = {}


def _state_of_inputs(spark: SparkSession, raw_dir: str) -> tuple:
    """Name, change time, size and number of files of every raw table in the folder."""
    top = spark._jvm.org.apache.hadoop.fs.Path(raw_dir)
    store = top.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for entry in store.listStatus(top) if store.exists(top) else []:
        if entry.getPath().getName().startswith("raw_"):
            size = store.getContentSummary(entry.getPath())
            found.append((entry.getPath().getName(), entry.getModificationTime(), size.getLength(), size.getFileCount()))
    return tuple(sorted(found))


def warehouse(spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT) -> Warehouse:
    """The session's layers over a raw folder; they are built anew once a raw table has changed."""
    key = (spark.sparkContext.applicationId, os.path.abspath(raw_dir), settings)
    state = _state_of_inputs(spark, raw_dir)
    if key not in _WAREHOUSES or _WAREHOUSES[key][0] != state:
        _WAREHOUSES[key] = state, Warehouse(spark, raw_dir, settings)
    return _WAREHOUSES[key][1]


def release(spark: SparkSession) -> int:
    """Forget the session's layers and delete the tables written for them; returns how many were deleted.

    DataFrames built on those layers can't be read afterwards; the next job builds its layers anew.
    """
    for key in [k for k in _WAREHOUSES if k[0] == spark.sparkContext.applicationId]:
        del _WAREHOUSES[key]
    return delete_materialized(spark)
