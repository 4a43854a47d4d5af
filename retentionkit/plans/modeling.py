"""The modelling job: inputs, split, encoding, weights, both models, scores and SHAP.

A ``ModelingRun`` holds one run's artefacts over one feature table. Each stage is
computed on first use and written (tables as Parquet, models with MLlib's writer) under
a fresh folder in the cluster's shared folder, so later stages and reports read it
instead of refitting, and a lost executor never loses a finished stage.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT_CONFIG, RetentionConfig
from retentionkit.operators import explain, modeling
from retentionkit.plans.reports import features_for
from retentionkit.sources.store import TableStore


class ModelingRun:
    def __init__(self, spark: SparkSession, features: DataFrame,
                 cfg: RetentionConfig = DEFAULT_CONFIG, num_trees: int = 200,
                 max_depth: int = 10, drop: tuple[str, ...] = ()):
        self.spark = spark
        self.features = features
        self.cfg = cfg
        self.num_trees = num_trees
        self.max_depth = max_depth
        self.drop = drop
        self.store = TableStore.fresh(spark, "models")
        self._lock = threading.RLock()

    @cached_property
    def inputs(self) -> DataFrame:
        return self.store.write(modeling.model_inputs(self.features, self.drop), "models", "model_inputs")

    @cached_property
    def sides(self) -> DataFrame:
        """The inputs with their split side, so that no later step joins users to users."""
        return self.store.write(
            modeling.mark_test_rows(self.inputs, self.cfg.test_fraction, self.cfg.seed),
            "models", "sides")

    @cached_property
    def split(self) -> DataFrame:
        return self.sides.select("user_id", modeling.LABEL, "is_test")

    @cached_property
    def encoding(self) -> modeling.Encoding:
        return modeling.fit_encoding(self.sides.where(~F.col("is_test")))

    @cached_property
    def design(self) -> DataFrame:
        """Every user's encoded vector and split side."""
        data = modeling.design_matrix(self.sides, self.encoding).select(
            "user_id", modeling.LABEL, "is_test", "features")
        return self.store.write(data, "models", "design")

    @cached_property
    def weights(self) -> DataFrame:
        train = self.split.where(~F.col("is_test")).select("user_id", modeling.LABEL)
        return modeling.balanced_weights(train).select("user_id", modeling.LABEL, "weight")

    @cached_property
    def train(self) -> DataFrame:
        data = modeling.balanced_weights(self.design.where(~F.col("is_test")))
        return self.store.write(data, "models", "train")

    @cached_property
    def test(self) -> DataFrame:
        return self.design.where(F.col("is_test"))

    def _fit_logistic(self) -> str:
        path = self.store.path("models", "logistic")
        modeling.fit_logistic(self.train).write().save(path)
        return path

    def _fit_forest(self) -> str:
        path = self.store.path("models", "random_forest")
        modeling.fit_forest(self.train, num_trees=self.num_trees, max_depth=self.max_depth,
                            seed=self.cfg.seed).write().save(path)
        return path

    @cached_property
    def model_paths(self) -> dict[str, str]:
        """Fit and save both models; the two independent fits share the cluster."""
        self.train  # written before the fits start, so both read the same table
        with ThreadPoolExecutor(max_workers=2) as pool:
            futures = {"logistic": pool.submit(self._fit_logistic),
                       "random_forest": pool.submit(self._fit_forest)}
            return {name: fut.result() for name, fut in futures.items()}

    @cached_property
    def logistic(self) -> LogisticRegressionModel:
        return LogisticRegressionModel.load(self.model_paths["logistic"])

    @cached_property
    def forest_path(self) -> str:
        return self.model_paths["random_forest"]

    @cached_property
    def forest(self) -> RandomForestClassificationModel:
        return RandomForestClassificationModel.load(self.forest_path)

    @cached_property
    def forest_paths(self) -> list[explain.LeafPaths]:
        return explain.forest_paths(explain.read_forest_nodes(
            self.spark, self.forest_path, self.num_trees, self.max_depth))

    @cached_property
    def scores(self) -> DataFrame:
        scored = modeling.score(self.logistic, self.test, "logistic").unionByName(
            modeling.score(self.forest, self.test, "random_forest"))
        return self.store.write(scored, "models", "scores")

    @cached_property
    def shap(self) -> DataFrame:
        data = self.train.select("user_id", vector_to_array("features").alias("x"))
        values = explain.shap_values(data, self.forest_paths, self.encoding.names)
        return self.store.write(values, "models", "shap_values")

    def metrics(self) -> DataFrame:
        """Test quality of both models, one row per model."""
        auc = modeling.roc_auc(self.scores)
        report = modeling.classification_report(self.scores)
        per_model = report.groupBy("model").agg(
            F.max(F.when(F.col("label") == "accuracy", F.col("support"))).alias("test_users"),
            F.max(F.when(F.col("label") == "accuracy", F.col("f1"))).alias("accuracy"),
            F.max(F.when(F.col("label") == "1", F.col("precision"))).alias("precision_churn"),
            F.max(F.when(F.col("label") == "1", F.col("recall"))).alias("recall_churn"),
            F.max(F.when(F.col("label") == "1", F.col("f1"))).alias("f1_churn"))
        return per_model.join(auc, "model").select(
            "model", "test_users", "auc", "accuracy", "precision_churn", "recall_churn", "f1_churn")


_RUNS: dict[tuple, ModelingRun] = {}
_RUNS_LOCK = threading.Lock()


def run_for(spark: SparkSession, folder: str) -> ModelingRun:
    """The modelling run over the feature table built from ``folder``, one per application."""
    features = features_for(spark, folder)
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), id(features))
    with _RUNS_LOCK:
        run = _RUNS.get(key)
        if run is None:
            run = ModelingRun(spark, features)
            _RUNS[key] = run
    return run


def model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return run_for(spark, folder).inputs


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return run_for(spark, folder).split


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    run = run_for(spark, folder)
    return modeling.encode_features_long(run.inputs, run.encoding)


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    return run_for(spark, folder).weights


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    run = run_for(spark, folder)
    return modeling.coefficients_table(spark, run.logistic, run.encoding.names)


def fit_forest(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.tree_shapes(spark, run_for(spark, folder).forest)


def score_users(spark: SparkSession, folder: str) -> DataFrame:
    return run_for(spark, folder).scores


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.classification_report(run_for(spark, folder).scores)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.roc_auc(run_for(spark, folder).scores)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.confusion_matrix(run_for(spark, folder).scores)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    run = run_for(spark, folder)
    return modeling.feature_importance(spark, run.forest, run.encoding.names)


def shap_values(spark: SparkSession, folder: str) -> DataFrame:
    return run_for(spark, folder).shap


def shap_global_importance(spark: SparkSession, folder: str) -> DataFrame:
    return explain.shap_global_importance(run_for(spark, folder).shap)


def shap_summary(spark: SparkSession, folder: str) -> DataFrame:
    return explain.shap_summary(run_for(spark, folder).shap)


def shap_dependence(spark: SparkSession, folder: str) -> DataFrame:
    return explain.shap_dependence(run_for(spark, folder).shap)


def churn_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Both models fitted on one split, compared on the test users; written as a table."""
    run = run_for(spark, folder)
    return run.store.write(run.metrics(), "models", "model_comparison")
