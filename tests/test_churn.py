"""Churn split, folds and one fitted model on the given tables; held-out ROC-AUC must reach 0.60."""

import os
import threading
import time
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from orderlens.config import DEFAULT
from orderlens.plans import churn, evaluation
from orderlens.plans.warehouse import warehouse


def _features(spark, data_root):
    return warehouse(spark, os.path.join(data_root, "sf0.01")).churn_features


def test_split_sizes_are_exact_and_independent_of_order(spark, data_root):
    features = _features(spark, data_root)
    split = churn.stratified_split(features, DEFAULT)
    again = churn.stratified_split(features.orderBy(F.rand(5)).repartition(5), DEFAULT)
    a = {r["customer_unique_id"]: r["is_test"] for r in split.collect()}
    b = {r["customer_unique_id"]: r["is_test"] for r in again.collect()}
    assert a == b
    counts = {(r["churn_flag"], r["is_test"]): r["count"] for r in split.groupBy("churn_flag", "is_test").count().collect()}
    for label in (0, 1):
        m = counts.get((label, True), 0) + counts.get((label, False), 0)
        assert abs(counts.get((label, True), 0) - round(m * 0.2)) <= 1
    assert len(a) == features.count()


def test_folds_keep_the_class_ratio(spark, data_root):
    features = _features(spark, data_root)
    folds = churn.assign_folds(features.select("customer_unique_id", "churn_flag"), DEFAULT)
    per = folds.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.avg("churn_flag").alias("rate")).collect()
    assert len(per) == 5
    assert max(r["n"] for r in per) - min(r["n"] for r in per) <= 2
    assert max(r["rate"] for r in per) - min(r["rate"] for r in per) < 0.01


def test_logistic_model_ranks_held_out_rows(spark, data_root):
    exp = churn.ChurnExperiment(_features(spark, data_root), DEFAULT)
    scores = exp.test_scores("logistic_regression")
    auc = evaluation.classification_metrics(scores).first()["roc_auc"]
    assert auc >= 0.60
    assert scores.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_training_rows_are_dealt_into_few_bounded_parts(spark):
    assert [churn.training_parts(n, 12) for n in (0, 20_000, 155_000, 1_500_000, 9_300_000)] == [1, 1, 4, 12, 19]


def test_hold_out_models_and_folds_are_fitted_together(spark, monkeypatch):
    running, most = [], []

    def fit(name, train, cfg):
        running.append(name)
        time.sleep(0.3)
        most.append(len(running))
        running.remove(name)
        return name

    features = spark.createDataFrame([(f"p{i}", i % 2) for i in range(20)], "customer_unique_id string, churn_flag int")
    exp = churn.ChurnExperiment(features, DEFAULT.with_(cv_folds=1, cv_parallelism=6))
    monkeypatch.setattr(churn, "fit", fit)
    monkeypatch.setattr(exp, "_fold_auc", lambda name, folded, k: fit(name, folded, None) and 0.5)
    exp.fit_all(folds=True)
    assert max(most) == 6 and exp.cross_validation().count() == 3 and exp.model("random_forest") == "random_forest"


def _labelled(spark):
    return spark.createDataFrame([(f"p{i}", i % 2) for i in range(20)], "customer_unique_id string, churn_flag int")


def test_no_boosted_fit_waits_for_another(spark, monkeypatch):
    exp = churn.ChurnExperiment(_labelled(spark), DEFAULT)
    together = threading.Barrier(DEFAULT.cv_folds + 1, timeout=20)

    def fit(name, train, cfg):
        if name == "gradient_boosting":
            together.wait()  # breaks unless the hold-out fit and all folds get here
        return name

    monkeypatch.setattr(churn, "fit", fit)
    monkeypatch.setattr(exp, "_fold_auc", lambda name, folded, k: fit(name, folded, None) and 0.5)
    exp.fit_all(folds=True)
    assert exp.cross_validation().count() == 3


def test_feature_importance_fits_its_models_together(spark, monkeypatch):
    exp = churn.ChurnExperiment(_labelled(spark), DEFAULT)
    together = threading.Barrier(len(churn.MODELS), timeout=20)
    weights = SimpleNamespace(toArray=lambda: np.full(len(churn.FEATURES), 0.25))

    def fit(name, train, cfg):
        together.wait()
        return SimpleNamespace(stages=[SimpleNamespace(featureImportances=weights, coefficients=weights)])

    monkeypatch.setattr(churn, "fit", fit)
    rows = exp.feature_importance().collect()
    assert len(rows) == len(churn.FEATURES) and {r["avg_importance"] for r in rows} == {0.25}


def test_boosted_fits_that_run_together_share_the_cores(spark, monkeypatch):
    rows = spark.createDataFrame([(f"p{i}", i % 2) for i in range(400)], "customer_unique_id string, churn_flag int")
    cores = spark.sparkContext.defaultParallelism
    parts = {}

    class Stages:
        def __init__(self, stages):
            self.model = type(stages[-1]).__name__

        def fit(self, dealt):
            parts.setdefault(self.model, set()).add(dealt.rdd.getNumPartitions())

    monkeypatch.setattr(churn, "Pipeline", Stages)
    monkeypatch.setattr(churn, "SMALLEST_PART", 1)
    exp = churn.ChurnExperiment(rows, DEFAULT)
    monkeypatch.setattr(exp, "_fold_auc", lambda name, folded, k: churn.fit(name, folded, exp.cfg) and 0.5)
    exp.fit_all(folds=True)
    assert parts["GBTClassifier"] == {-(-cores // (DEFAULT.cv_folds + 1))}
    assert parts["RandomForestClassifier"] == {cores}


def test_forests_remember_nodes_of_bounded_tables_and_stay_the_same(spark, monkeypatch):
    cfg = churn.ModelConfig(forest_trees=5, forest_min_leaf=2)
    rows = spark.range(300).select(
        F.concat(F.lit("p"), "id").alias("customer_unique_id"), (F.col("id") % 7 < 3).cast("int").alias("churn_flag"),
        *[((F.col("id") * (i + 3)) % 31).cast("double").alias(c) for i, c in enumerate(churn.FEATURES)],
    )
    cached = churn.fit("random_forest", rows, cfg).stages[-1]
    assert cached.getCacheNodeIds()
    monkeypatch.setattr(churn, "CACHED_NODE_IDS", 300 * 5 - 1)
    searched = churn.fit("random_forest", rows, cfg).stages[-1]
    assert not searched.getCacheNodeIds()
    assert [t.toDebugString.split("\n")[1:] for t in cached.trees] == [t.toDebugString.split("\n")[1:] for t in searched.trees]
