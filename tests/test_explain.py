"""Tree SHAP against brute-force subset enumeration, and its additivity law."""

import itertools
import math
import tempfile

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from retentionkit.operators import explain
from retentionkit.operators.explain import (forest_paths, forest_predict, forest_shap,
                                            read_forest_nodes, shap_values)


@pytest.fixture(scope="module")
def small_forest(spark):
    rng = np.random.default_rng(7)
    X = np.column_stack([rng.integers(0, 2, 300), rng.normal(size=300), rng.integers(0, 5, 300),
                         rng.normal(size=300)]).astype(float)
    y = ((X[:, 0] + (X[:, 1] > 0.3) + (X[:, 2] >= 3)) >= 2).astype(float)
    w = np.where(y == 1, 1.5, 0.75)
    df = spark.createDataFrame([(i, float(y[i]), float(w[i]), X[i].tolist()) for i in range(len(y))],
                               "id int, label double, w double, x array<double>") \
        .withColumn("features", array_to_vector("x"))
    model = RandomForestClassifier(numTrees=5, maxDepth=4, seed=3, weightCol="w",
                                   featureSubsetStrategy="all").fit(df)
    path = tempfile.mkdtemp(prefix="forest-", dir=spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    model.write().overwrite().save(path + "/m")
    nodes = read_forest_nodes(spark, path + "/m", 5, 4)
    return model, nodes, X, df, path + "/m"


def _expected(nodes, x, known):
    """Path-dependent expectation of one tree's class-1 share given the known features."""
    def walk(nid):
        n = nodes[nid]
        if n["leftChild"] < 0:
            s = n["impurityStats"]
            return s[1] / sum(s)
        f = n["split"]["featureIndex"]
        t = n["split"]["leftCategoriesOrThreshold"][0]
        if f in known:
            return walk(n["leftChild"] if x[f] <= t else n["rightChild"])
        lc, rc = sum(nodes[n["leftChild"]]["impurityStats"]), sum(nodes[n["rightChild"]]["impurityStats"])
        return (lc * walk(n["leftChild"]) + rc * walk(n["rightChild"])) / (lc + rc)
    return walk(0)


def _brute_force(tree_nodes, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for k in range(m):
            for S in itertools.combinations(others, k):
                wgt = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                phi[i] += wgt * (_expected(tree_nodes, x, set(S) | {i}) - _expected(tree_nodes, x, set(S)))
    return phi


def test_matches_brute_force(small_forest):
    model, nodes, X, _, _ = small_forest
    trees = {}
    for r in nodes.itertuples(index=False):
        trees.setdefault(int(r.treeID), {})[int(r.id)] = {
            "impurityStats": list(r.impurityStats), "leftChild": int(r.leftChild),
            "rightChild": int(r.rightChild),
            "split": {"featureIndex": int(r.featureIndex),
                      "leftCategoriesOrThreshold": list(r.leftCategoriesOrThreshold)}}
    paths = forest_paths(nodes)
    for row in X[:12]:
        phi, base = forest_shap(paths, row[None, :])
        brute = np.mean([_brute_force(trees[t], row, X.shape[1]) for t in sorted(trees)], axis=0)
        np.testing.assert_allclose(phi[0], brute, atol=1e-10)


def test_additivity_and_prediction(spark, small_forest):
    model, nodes, X, df, _ = small_forest
    paths = forest_paths(nodes)
    phi, base = forest_shap(paths, X)
    pred = forest_predict(paths, X)
    np.testing.assert_allclose(phi.sum(axis=1) + base, pred, atol=1e-9)
    spark_prob = [r["p"] for r in model.transform(df).orderBy("id").select(
        vector_to_array("probability")[1].alias("p")).collect()]
    np.testing.assert_allclose(pred, spark_prob, atol=1e-9)


def test_distributed_values_match_local(spark, small_forest):
    _, nodes, X, df, _ = small_forest
    paths = forest_paths(nodes)
    names = [f"f{i}" for i in range(X.shape[1])]
    out = shap_values(df.select(F.col("id").cast("string").alias("user_id"), "x").repartition(4),
                      paths, names, batch_rows=17)
    got = {(r["user_id"], r["feature"]): r["shap_value"] for r in out.collect()}
    phi, _ = forest_shap(paths, X)
    assert len(got) == X.size
    for i in range(len(X)):
        for j, n in enumerate(names):
            assert abs(got[(str(i), n)] - phi[i, j]) < 1e-12


def test_many_rows_are_looked_up_and_equal_each_row_alone(small_forest, monkeypatch):
    _, nodes, X, _, _ = small_forest
    paths = forest_paths(nodes)
    alone = np.vstack([forest_shap(paths, row[None, :])[0] for row in X])
    evaluated = []
    direct = explain._row_shap
    monkeypatch.setattr(explain, "_row_shap", lambda p, x: evaluated.append(len(x)) or direct(p, x))
    monkeypatch.setattr(explain, "TABLE_ROWS", 70)
    for splits in (0, 4, 11, 15):
        monkeypatch.setattr(explain, "TABLE_SPLITS", splits)
        phi, _ = forest_shap(paths, X)
        np.testing.assert_allclose(phi, alone, atol=1e-12)
    assert not evaluated  # the cost of a row no longer includes every leaf's integral


def test_trees_too_deep_for_tables_give_the_same_values(small_forest, monkeypatch):
    _, nodes, X, _, _ = small_forest
    paths = forest_paths(nodes)
    looked_up, _ = forest_shap(paths, X)
    monkeypatch.setattr(explain, "TABLE_DEPTH", 1)
    np.testing.assert_allclose(forest_shap(paths, X)[0], looked_up, atol=1e-12)


def test_node_table_above_its_bound_is_refused(spark, small_forest):
    *_, path = small_forest
    with pytest.raises(ValueError):
        read_forest_nodes(spark, path, num_trees=1, max_depth=1)
