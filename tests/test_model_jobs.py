"""Laws of the modelling and approximate jobs over a real feature table."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from retentionkit.plans import modeling, reports
from tests.conftest import data_folder

FOLDER = data_folder("sf0.01")


@pytest.fixture(scope="module")
def run(spark):
    return modeling.run_for(spark, FOLDER)


def test_forest_shapes(spark, run):
    rows = modeling.fit_forest(spark, FOLDER).collect()
    assert sorted(r["tree_id"] for r in rows) == list(range(200))
    assert all(r["nodes"] == 2 * r["leaves"] - 1 and 0 <= r["depth"] <= 10 for r in rows)


def test_logistic_objective_is_at_its_minimum(spark, run):
    coefs = {r["feature"]: r["coefficient"] for r in modeling.fit_logistic(spark, FOLDER).collect()}
    beta = np.array([coefs[n] for n in run.encoding.names] + [coefs["intercept"]])
    data = run.train.select(vector_to_array("features").alias("x"), "churned", "weight").collect()
    X = np.hstack([np.array([r["x"] for r in data]), np.ones((len(data), 1))])
    y = np.array([r["churned"] for r in data])
    w = np.array([r["weight"] for r in data])

    def objective(b):
        z = X @ b
        return np.sum(w * (np.logaddexp(0, z) - y * z)) + 0.5 * np.sum(b[:-1] ** 2)

    b = beta.copy()
    for _ in range(30):  # Newton's method from the fitted point reaches the exact minimum
        p = 1 / (1 + np.exp(-(X @ b)))
        g = X.T @ (w * (p - y))
        g[:-1] += b[:-1]
        h = (X * (w * p * (1 - p))[:, None]).T @ X
        h[:-1, :-1] += np.eye(len(b) - 1)
        b = b - np.linalg.solve(h, g)
    assert (objective(beta) - objective(b)) / objective(b) < 1e-6


def test_scores_and_metrics_agree(spark, run):
    scores = modeling.score_users(spark, FOLDER).collect()
    test_users = run.split.where("is_test").count()
    assert len(scores) == 2 * test_users
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in scores)
    auc = {r["model"]: r["auc"] for r in modeling.roc_auc(spark, FOLDER).collect()}
    for model in ("logistic", "random_forest"):
        s = [(r["churn_probability"], r["churned"]) for r in scores if r["model"] == model]
        pos = np.array([p for p, y in s if y == 1])
        neg = np.array([p for p, y in s if y == 0])
        want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) \
            / (len(pos) * len(neg))
        assert abs(auc[model] - want) < 1e-12
    cm = modeling.confusion_matrix(spark, FOLDER).groupBy("model").agg(F.sum("users").alias("n")).collect()
    assert all(r["n"] == test_users for r in cm)
    comparison = {r["model"]: r for r in modeling.churn_model_comparison(spark, FOLDER).collect()}
    assert comparison["random_forest"]["test_users"] == test_users
    assert abs(comparison["logistic"]["auc"] - auc["logistic"]) < 1e-12


def test_importance_ranked_and_normalised(spark, run):
    rows = modeling.feature_importance(spark, FOLDER).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == 20
    values = [r["importance"] for r in rows]
    assert values == sorted(values, reverse=True) and sum(values) <= 1 + 1e-9


def test_shap_additivity_and_summaries(spark, run):
    shap = modeling.shap_values(spark, FOLDER)
    per_user = shap.groupBy("user_id").agg((F.sum("shap_value") + F.first("base_value")).alias("s"))
    prob = run.forest.transform(run.train).select("user_id", vector_to_array("probability")[1].alias("p"))
    worst = per_user.join(prob, "user_id").select(F.max(F.abs(F.col("s") - F.col("p")))).first()[0]
    assert worst < 1e-6
    n_train = run.split.where("not is_test").count()
    assert shap.count() == n_train * len(run.encoding.names)
    top = modeling.shap_global_importance(spark, FOLDER).orderBy("rank").collect()
    direct = shap.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("m")) \
        .orderBy(F.desc("m"), "feature").limit(10).collect()
    assert [r["feature"] for r in top] == [r["feature"] for r in direct]
    summary = modeling.shap_summary(spark, FOLDER).collect()
    assert len(summary) == 20 and all(r["min_shap"] <= r["mean_shap"] <= r["max_shap"] for r in summary)
    dep = modeling.shap_dependence(spark, FOLDER).agg(F.sum("users")).first()[0]
    assert dep == n_train


def test_approximate_reports(spark):
    exact = {r["table_name"]: r["distinct_users"] for r in reports.distinct_users_by_table(spark, FOLDER).collect()}
    approx = {r["table_name"]: r["distinct_users"]
              for r in reports.approx_distinct_users_by_table(spark, FOLDER).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    features = reports.features_for(spark, FOLDER)
    for r in reports.approx_feature_quantiles(spark, FOLDER).collect():
        values = sorted(x[0] for x in features.where(F.col("churned") == r["churned"])
                        .select(F.col(r["feature"]).cast("double")).collect() if x[0] is not None)
        assert r["users"] == len(values)
        if not values:
            assert r["p50"] is None
            continue
        for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * len(values)) for k in ranks) <= max(1, 0.01 * len(values))


def test_sanity_audit_collects_every_check(spark):
    checks = {r["check"] for r in reports.sanity_audit(spark, FOLDER).collect()}
    assert checks == {"row_counts", "distinct_users", "orphans", "known_flag_violations", "date_coverage",
                      "rule_violations", "numeric_ranges", "value_counts", "assignment_counts",
                      "label_balance", "sample_join"}
