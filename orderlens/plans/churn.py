"""Churn prediction with MLlib: person features, a keyed stratified split, three models and cross-validation.

The label is ``recency > 180 days`` rolled up to the person (churned only if every account is), so recency is never
a feature. Imputation and scaling are stages of each pipeline and are fitted on training rows only. Train/test and
fold membership come from a keyed hash ranked within each label with the distributed ``running_totals``, so the
split is exact in size, reproducible, and independent of partitioning.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, Settings
from orderlens.functions.exprs import int_mean, keyed_uniform, money_mean, scaled_mean
from orderlens.operators.materialize import materialize
from orderlens.operators.ranking import running_totals
from orderlens.operators.stats import scalar
from orderlens.plans.evaluation import classification_metrics, risk_tier, roc_auc_expr_table

FEATURES = (
    "total_orders", "total_revenue", "aov", "purchase_frequency", "customer_lifespan", "clv", "avg_review_score",
    "avg_freight", "avg_delivery_delay", "total_late_deliveries", "avg_order_hour", "quarters_active",
    "avg_installments", "total_discounted_orders", "log_total_revenue", "log_clv", "log_total_orders",
)
MODELS = ("logistic_regression", "random_forest", "gradient_boosting")
SMALLEST_PART, LARGEST_PART = 50_000, 500_000  # training rows of one task
CACHED_NODE_IDS = 100_000_000  # rows times trees; above it (400 MB), forests find each row's node anew on every level


def behaviour_features(clean: DataFrame, customers_clean: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    d = clean.filter(F.col("order_status") == "delivered").join(
        customers_clean.select("customer_id", "customer_unique_id"), "customer_id"
    )
    return d.groupBy("customer_unique_id").agg(
        int_mean("review_score").alias("avg_review_score"),
        scaled_mean("discount_pct", 2).alias("avg_discount_pct"),
        money_mean("freight_value").alias("avg_freight"),
        int_mean("delivery_delay_days").alias("avg_delivery_delay"),
        int_mean("order_hour").alias("avg_order_hour"),
        int_mean("installments").alias("avg_installments"),
        F.sum("has_discount").cast("long").alias("total_discounted_orders"),
        F.sum("is_late_delivery").cast("long").alias("total_late_deliveries"),
        F.countDistinct("order_quarter").cast("long").alias("quarters_active"),
        F.countDistinct("order_year").cast("long").alias("years_active"),
    )


def churn_feature_table(mart: DataFrame, behaviour: DataFrame, customers_enriched: DataFrame) -> DataFrame:
    labels = customers_enriched.groupBy("customer_unique_id").agg(F.min("churn_flag").cast("int").alias("churn_flag"))
    j = (
        mart.select("customer_unique_id", "total_orders", "total_revenue", "aov", "purchase_frequency",
                    "customer_lifespan", "clv")
        .join(behaviour, "customer_unique_id", "left")
        .join(labels, "customer_unique_id", "left")
        .filter(F.col("churn_flag").isNotNull())
    )

    def d(c: str):
        return F.col(c).cast("double")

    return j.select(
        "customer_unique_id", "churn_flag",
        *[d(c).alias(c) for c in FEATURES[:14]],
        F.log1p(d("total_revenue")).alias("log_total_revenue"),
        F.log1p(d("clv")).alias("log_clv"),
        F.log1p(d("total_orders")).alias("log_total_orders"),
    )


def _within_label_position(df: DataFrame, salt: str, s: Settings) -> DataFrame:
    return running_totals(
        df.withColumn("__u", keyed_uniform(salt, F.col("customer_unique_id"), s.seed)),
        [F.col("__u").asc(), F.col("customer_unique_id").asc()],
        position="__pos",
        partition_by=["churn_flag"],
        buckets=s.rank_buckets,
    ).drop("__u")


def stratified_split(features: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """``is_test`` for round(m · test_share) persons of each label class of m persons."""
    ranked = _within_label_position(features.select("customer_unique_id", "churn_flag"), "split", s)
    sizes = features.groupBy("churn_flag").agg(F.count(F.lit(1)).alias("__m"))
    cut = F.floor(F.col("__m") * F.lit(s.test_share) + 0.5)
    return ranked.join(F.broadcast(sizes), "churn_flag").select(
        "customer_unique_id", "churn_flag", (F.col("__pos") <= cut).alias("is_test")
    )


def assign_folds(train: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Fold 0..k−1 by keyed rank within each label, so every fold keeps the class ratio."""
    ranked = _within_label_position(train, "fold", s)
    return ranked.withColumn("fold", F.pmod(F.col("__pos") - 1, F.lit(s.cv_folds)).cast("int")).drop("__pos")


def with_balanced_weights(train: DataFrame) -> DataFrame:
    """Weight n / (2 · rows of the class) per row."""
    counts = scalar(train, n=F.count(F.lit(1)), pos=F.count_if(F.col("churn_flag") == 1))
    n, pos = counts.value("n"), counts.value("pos")
    neg = n - pos
    w1 = n / (2.0 * pos) if pos else 0.0
    w0 = n / (2.0 * neg) if neg else 0.0
    return train.withColumn("weight", F.when(F.col("churn_flag") == 1, F.lit(w1)).otherwise(F.lit(w0)))


@dataclass(frozen=True)
class ModelConfig:
    logistic_c: float = 0.1
    logistic_max_iter: int = 1000
    forest_trees: int = 200
    forest_depth: int = 8
    forest_min_leaf: int = 20
    boosting_rounds: int = 200
    boosting_depth: int = 4
    boosting_step: float = 0.05
    boosting_subsample: float = 0.8
    seed: int = 42
    boosted_at_once: int = 1  # boosted fits that share the cluster's cores


def _stages(model: str, n_train: int, cfg: ModelConfig) -> list:
    imputed = [f"{c}__imp" for c in FEATURES]
    stages = [
        Imputer(strategy="median", inputCols=list(FEATURES), outputCols=imputed),
        VectorAssembler(inputCols=imputed, outputCol="raw_features"),
    ]
    if model == "logistic_regression":
        stages += [
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="features", labelCol="label", weightCol="weight", maxIter=cfg.logistic_max_iter,
                regParam=1.0 / (cfg.logistic_c * max(n_train, 1)), elasticNetParam=0.0, standardization=False,
            ),
        ]
    elif model == "random_forest":
        stages.append(RandomForestClassifier(
            featuresCol="raw_features", labelCol="label", weightCol="weight", numTrees=cfg.forest_trees,
            maxDepth=cfg.forest_depth, minInstancesPerNode=cfg.forest_min_leaf, featureSubsetStrategy="sqrt",
            seed=cfg.seed, cacheNodeIds=n_train * cfg.forest_trees <= CACHED_NODE_IDS,
        ))
    elif model == "gradient_boosting":
        stages.append(GBTClassifier(
            featuresCol="raw_features", labelCol="label", maxIter=cfg.boosting_rounds, maxDepth=cfg.boosting_depth,
            stepSize=cfg.boosting_step, subsamplingRate=cfg.boosting_subsample, seed=cfg.seed,
        ))
    else:
        raise ValueError(f"unknown model {model!r}")
    return stages


def training_parts(rows: int, cores: int) -> int:
    """Into how many parts to deal the training rows.

    Trees grow level by level, each level in a short job to which every part sends the statistics of all open nodes. So
    small parts cost more than they save; large ones are bounded for memory's sake.
    """
    return max(1, math.ceil(rows / LARGEST_PART), min(cores, math.ceil(rows / SMALLEST_PART)))


def fit(model: str, train: DataFrame, cfg: ModelConfig = ModelConfig()) -> PipelineModel:
    prepared = with_balanced_weights(train).withColumn("label", F.col("churn_flag").cast("double"))
    n = scalar(prepared, n=F.count(F.lit(1))).value("n")
    cores = train.sparkSession.sparkContext.defaultParallelism
    if model == "gradient_boosting":  # very many short jobs, so fits that run together take a share of the cores each
        cores = math.ceil(cores / cfg.boosted_at_once)
    parts = training_parts(n, cores)
    # sorted, because the draws of the trees go by the order of rows
    dealt = prepared.repartition(parts, "customer_unique_id").sortWithinPartitions("customer_unique_id").persist()
    try:
        return Pipeline(stages=_stages(model, n, cfg)).fit(dealt)
    finally:
        dealt.unpersist()


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(rows.withColumn("weight", F.lit(1.0)).withColumn("label", F.col("churn_flag").cast("double")))
    return out.select(
        "customer_unique_id", "churn_flag", vector_to_array("probability").getItem(1).alias("churn_probability")
    )


class ChurnExperiment:
    """Features, split, fitted models and their test scores, built once and reused by every churn report."""

    def __init__(self, features: DataFrame, s: Settings = DEFAULT, cfg: ModelConfig = ModelConfig()):
        self.s, self.cfg = s, cfg
        self.features = materialize(features)
        split = stratified_split(self.features, s)
        labelled = self.features.join(split.select("customer_unique_id", "is_test"), "customer_unique_id")
        self.split = materialize(labelled)
        self.train = self.split.filter(~F.col("is_test")).drop("is_test")
        self.test = self.split.filter(F.col("is_test")).drop("is_test")
        self._models: dict[str, PipelineModel] = {}
        self._scores: dict[str, DataFrame] = {}
        self._cv: DataFrame | None = None

    def model(self, name: str) -> PipelineModel:
        if name not in self._models:
            self._models[name] = fit(name, self.train, replace(self.cfg, boosted_at_once=1))
        return self._models[name]

    def test_scores(self, name: str) -> DataFrame:
        if name not in self._scores:
            self._scores[name] = materialize(score(self.model(name), self.test))
        return self._scores[name]

    def _fold_auc(self, name: str, folded: DataFrame, k: int) -> float | None:
        fitted = fit(name, folded.filter(F.col("fold") != k), self.cfg)
        return roc_auc_expr_table(score(fitted, folded.filter(F.col("fold") == k))).first()["roc_auc"]

    def fit_all(self, hold_out: bool = True, folds: bool = False) -> None:
        """Fit what is missing of the three hold-out models and the models of the folds.

        All are fitted concurrently, as ``CrossValidator(parallelism=...)`` does, because the many short jobs of one fit
        leave most of a cluster idle. The slowest kind, boosting, goes first.
        """
        folds = folds and self._cv is None
        boosted = (hold_out and "gradient_boosting" not in self._models) + (self.s.cv_folds if folds else 0)
        self.cfg = replace(self.cfg, boosted_at_once=max(1, min(boosted, self.s.cv_parallelism)))
        folded = materialize(assign_folds(self.train, self.s)) if folds else None
        with ThreadPoolExecutor(max_workers=max(1, self.s.cv_parallelism)) as pool:
            models, aucs = {}, {}
            for name in reversed(MODELS):
                if hold_out and name not in self._models:
                    models[name] = pool.submit(fit, name, self.train, self.cfg)
                if folds:
                    aucs[name] = [pool.submit(self._fold_auc, name, folded, k) for k in range(self.s.cv_folds)]
            self._models.update({name: model.result() for name, model in models.items()})
            if folds:
                self._cv = self._cv_table({name: [auc.result() for auc in aucs[name]] for name in MODELS})

    def _cv_table(self, aucs: dict[str, list[float | None]]) -> DataFrame:
        rows = []
        for name, found in aucs.items():
            valid = [a for a in found if a is not None]
            mean = sum(valid) / len(valid) if valid else None
            std = math.sqrt(sum((a - mean) ** 2 for a in valid) / len(valid)) if valid else None
            rows.append((name, None if mean is None else round(mean, 4), None if std is None else round(std, 4)))
        return self.features.sparkSession.createDataFrame(rows, "model string, cv_auc_mean double, cv_auc_std double")

    def cross_validation(self) -> DataFrame:
        """Mean and population deviation of fold ROC-AUC per model."""
        self.fit_all(hold_out=False, folds=True)
        return self._cv

    def comparison(self, with_cv: bool = True) -> DataFrame:
        self.fit_all(folds=with_cv)
        parts = []
        for name in MODELS:
            parts.append(classification_metrics(self.test_scores(name)).select(F.lit(name).alias("model"), "*"))
        metrics = parts[0].unionByName(parts[1]).unionByName(parts[2])
        if with_cv:
            metrics = metrics.join(self.cross_validation(), "model", "left")
        else:
            metrics = metrics.withColumn("cv_auc_mean", F.lit(None).cast("double")).withColumn(
                "cv_auc_std", F.lit(None).cast("double"))
        metrics = materialize(metrics)
        order = F.array_position(F.array(*[F.lit(m) for m in MODELS]), F.col("model"))
        best = scalar(metrics, b=F.min(F.struct(
            (-F.coalesce(F.col("roc_auc"), F.lit(-1.0))).alias("k"), order.alias("o"), F.col("model")
        ))).value("b")["model"]
        return metrics.withColumn("is_best", F.col("model") == best).select(
            "model", "accuracy", "precision", "recall", "f1", "roc_auc", "cv_auc_mean", "cv_auc_std", "is_best"
        )

    def best_model_name(self) -> str:
        rows = self.comparison(with_cv=False).filter(F.col("is_best")).select("model").first()
        return rows["model"]

    def feature_importance(self) -> DataFrame:
        self.fit_all()
        forest = self.model("random_forest").stages[-1].featureImportances.toArray()
        boosting = self.model("gradient_boosting").stages[-1].featureImportances.toArray()
        coefs = self.model("logistic_regression").stages[-1].coefficients.toArray()
        rows = [
            (f, float(forest[i]), float(boosting[i]), float(abs(coefs[i])),
             float((forest[i] + boosting[i] + abs(coefs[i])) / 3.0))
            for i, f in enumerate(FEATURES)
        ]
        spark = self.features.sparkSession
        return spark.createDataFrame(
            rows, "feature string, forest_importance double, boosting_importance double, "
                  "logistic_abs_coef double, avg_importance double",
        )


def churn_predictions(exp: ChurnExperiment, mart: DataFrame, model_name: str | None = None) -> DataFrame:
    """Every person scored by the chosen model, with class, risk tier and descriptive mart columns."""
    name = model_name or exp.best_model_name()
    scored = score(exp.model(name), exp.features)
    p = F.round(F.col("churn_probability"), 4)
    return scored.select("customer_unique_id", "churn_flag", p.alias("churn_probability")).join(
        mart.select("customer_unique_id", "total_orders", "total_revenue", "clv", "rfm_segment", "customer_segment",
                    "channel_name", "state", "active_days"),
        "customer_unique_id",
    ).select(
        "customer_unique_id", "churn_flag", "churn_probability",
        (F.col("churn_probability") >= 0.5).cast("int").alias("churn_prediction"),
        risk_tier(F.col("churn_probability"), exp.s).alias("churn_risk_tier"),
        "total_orders", "total_revenue", "clv", "rfm_segment", "customer_segment", "channel_name", "state",
        "active_days",
    )
