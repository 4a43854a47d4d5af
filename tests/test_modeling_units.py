"""Split, weights, metrics and the logistic optimum on small rows built here.

Ids, labels and scores are made up for the test.
"""

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from retentionkit.operators import modeling


def test_split_counts_and_stability(spark):
    rows = [(f"user-{i}", int(i % 3 == 0)) for i in range(1003)]
    df = spark.createDataFrame(rows, "user_id string, churned int")
    a = modeling.stratified_split(df, 0.25, 42)
    got = a.collect()
    n_test = sum(r["is_test"] for r in got)
    assert n_test == math.ceil(1003 / 4)
    for cls in (0, 1):
        size = sum(1 for r in got if r["churned"] == cls)
        test = sum(1 for r in got if r["churned"] == cls and r["is_test"])
        assert abs(test - size / 4) < 1
    b = modeling.stratified_split(df.repartition(7).orderBy(F.rand(1)), 0.25, 42)
    assert sorted(map(tuple, got)) == sorted(map(tuple, b.collect()))


def test_test_count_rule():
    assert modeling._test_counts({0: 5, 1: 5}, 0.25) == {0: 2, 1: 1}
    q = modeling._test_counts({0: 7, 1: 2}, 0.25)
    assert sum(q.values()) == 3 and abs(q[0] - 7 / 4) < 1 and abs(q[1] - 2 / 4) < 1


def test_balanced_weights_sum_per_class(spark):
    df = spark.createDataFrame([(f"u{i}", int(i < 10)) for i in range(40)], "user_id string, churned int")
    w = modeling.balanced_weights(df).groupBy("churned").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r["s"] - 20.0) < 1e-12 for r in w)


def _scored(spark, rows):
    return spark.createDataFrame(rows, "user_id string, model string, churned int, "
                                       "churn_probability double, predicted int")


def test_auc_matches_pair_count(spark):
    rng = np.random.default_rng(1)
    y = rng.integers(0, 2, 400)
    p = np.round(rng.random(400), 2)  # rounded so that ties occur
    rows = [(str(i), "m", int(y[i]), float(p[i]), int(p[i] > 0.5)) for i in range(400)]
    got = modeling.roc_auc(_scored(spark, rows), bins=8).first()["auc"]
    pos, neg = p[y == 1], p[y == 0]
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert abs(got - want) < 1e-12


def test_auc_null_with_one_class(spark):
    rows = [("a", "m", 1, 0.3, 0), ("b", "m", 1, 0.9, 1)]
    assert modeling.roc_auc(_scored(spark, rows)).first()["auc"] is None


def test_report_and_confusion(spark):
    rows = [("a", "m", 1, 0.9, 1), ("b", "m", 1, 0.2, 0), ("c", "m", 0, 0.7, 1), ("d", "m", 0, 0.1, 0),
            ("e", "m", 0, 0.3, 0)]
    cm = {(r["actual"], r["predicted"]): r["users"] for r in modeling.confusion_matrix(_scored(spark, rows)).collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 1}
    rep = {r["label"]: r for r in modeling.classification_report(_scored(spark, rows)).collect()}
    assert rep["1"]["precision"] == 0.5 and rep["1"]["recall"] == 0.5 and rep["1"]["support"] == 2
    assert abs(rep["0"]["precision"] - 2 / 3) < 1e-12 and abs(rep["0"]["recall"] - 2 / 3) < 1e-12
    assert rep["accuracy"]["f1"] == 0.6 and rep["accuracy"]["precision"] is None
    assert abs(rep["weighted avg"]["recall"] - 0.6) < 1e-12


def test_logistic_reaches_the_penalised_optimum(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(300, 3)) * np.array([1.0, 10.0, 0.1])
    y = (X @ np.array([1.0, -0.2, 4.0]) + rng.normal(size=300) > 0).astype(int)
    w = np.where(y == 1, 1.2, 0.8)
    df = spark.createDataFrame([(int(y[i]), float(w[i]), X[i].tolist()) for i in range(300)],
                               "churned int, weight double, x array<double>") \
        .withColumn("features", array_to_vector("x"))
    model = modeling.fit_logistic(df)
    b = model.coefficients.toArray()
    b0 = model.intercept
    p = 1 / (1 + np.exp(-(X @ b + b0)))
    grad_b = X.T @ (w * (p - y)) + b
    grad_0 = np.sum(w * (p - y))
    assert np.max(np.abs(np.append(grad_b, grad_0))) < 1e-4


@pytest.mark.parametrize("bucket_rows", [1, 7, 10000])
def test_split_equals_brute_force_order(spark, bucket_rows):
    import hashlib
    rows = [(f"id-{i:04d}", int(i % 5 == 0)) for i in range(613)] + [("odd id ✓", 1), ("", 0)]
    df = spark.createDataFrame(rows, "user_id string, churned int")
    got = {r["user_id"]: r["is_test"]
           for r in modeling.stratified_split(df, 0.25, 42, bucket_rows=bucket_rows).collect()}
    sizes = {c: sum(1 for _, y in rows if y == c) for c in (0, 1)}
    quota = modeling._test_counts(sizes, 0.25)
    want = {}
    for c in (0, 1):
        ordered = sorted((hashlib.md5(f"42:{u}".encode()).hexdigest(), u) for u, y in rows if y == c)
        for i, (_, u) in enumerate(ordered):
            want[u] = i < quota[c]
    assert got == want


@pytest.fixture
def predictors(spark):
    rows = [(f"u{i}", i % 2, ["DE", "FR", None, "a b"][i % 4], "free", float(i)) for i in range(8)]
    return spark.createDataFrame(rows, "user_id string, churned int, country string, plan_type string, "
                                       "total_events double")


def test_vectors_hold_the_long_form_values(predictors):
    enc = modeling.fit_encoding(predictors.where("country != 'FR' or country is null"))
    assert enc.names == ["country_DE", "country_a b", "plan_type_free", "total_events"]
    matrix = modeling.design_matrix(predictors, enc)
    assert matrix.columns == [*predictors.columns, "features"]
    long = {(r["user_id"], r["position"]): r["value"] for r in modeling.encode_features_long(predictors, enc).collect()}
    got = {(r["user_id"], i): x for r in matrix.collect() for i, x in enumerate(r["features"].toArray())}
    assert got == long and len(got) == 32


def test_many_categories_encode(spark, predictors):
    """Each of 50,000 countries is a feature of its own."""
    first = predictors.limit(1).drop("user_id", "country")
    many = spark.range(50_000).select(F.format_string("u%05d", "id").alias("user_id"),
                                      F.format_string("c%05d", "id").alias("country")).join(F.broadcast(first))
    enc = modeling.fit_encoding(many)
    assert sum(len(values) for column, values in enc.categories if column == "country") == 50_000
    one = modeling.encode_features_long(many.where("user_id = 'u41234'"), enc)
    on = one.where("value = 1 and feature like 'country%'").collect()
    assert [(r["feature"], r["position"]) for r in on] == [("country_c41234", 41234)]
    assert one.count() == len(enc.names)

def test_predictors_can_be_left_out(spark):
    columns = {*modeling.CATEGORICAL, *modeling.NUMERIC} - {"age_missing"}
    text = {*modeling.CATEGORICAL}
    features = spark.createDataFrame([], "user_id string, churned int, " + ", ".join(
        f"{c} {'string' if c in text else 'double'}" for c in sorted(columns)))
    kept = modeling.model_inputs(features, drop=("days_since_last_event", "country")).columns
    assert set(modeling.model_inputs(features).columns) - set(kept) == {"days_since_last_event", "country"}
    with pytest.raises(ValueError, match="recency"):
        modeling.model_inputs(features, drop=("recency",))
