"""Tree SHAP explanations of a random forest, computed on executors.

Path-dependent tree SHAP (Lundberg, Erion and Lee, 2018) attributes a tree's prediction
to features using the tree's own training cover for absent features. For one leaf, the
prediction restricted to a feature subset S is a product over the leaf path's distinct
features j of ``o_j`` (the row satisfies every split on j) if j is in S, else ``z_j``
(the share of cover that follows the path at j's splits). The Shapley value of such a
product game has a closed form:

    phi_i = v * (o_i - z_i) * integral_0^1 prod_{j != i} ((1 - s) z_j + s o_j) ds,

an integral of a polynomial of degree below the path length, which Gauss-Legendre
quadrature with half as many nodes evaluates exactly. A tree's SHAP values are the sum
of its leaves' values, so each tree is a few array operations over a batch of rows.

A leaf's values depend on a row only through the outcomes of the splits on its path. For
many rows they are therefore worked out once for every combination of outcomes, summed over
neighbouring leaves, and looked up for each row.

The forest's node table is bounded by trees x 2^(depth+1) nodes; it is read from the
saved model, checked against that bound, and shipped to the tasks, which explain their
own partition of users in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentionkit.session import ship_package

#: A table of SHAP values by split outcomes covers at most this many splits, unless a single
#: leaf has more above it.
TABLE_SPLITS = 11
#: Rows looked up at a time, so that their columns stay in the processor's cache.
TABLE_ROWS = 4096
#: Rows evaluated at a time without tables, as each takes memory for every leaf.
LEAF_ROWS = 256
#: Deeper trees are evaluated row by row, as a leaf's table doubles with each level.
TABLE_DEPTH = 12


@dataclass(frozen=True)
class Split:
    """An inner node: rows with the feature above ``lo`` and not above ``hi`` go left."""
    feature: int
    lo: float
    hi: float
    left: Split | int     # an int is the place of a leaf
    right: Split | int
    splits: int           # splits from here down, this one included
    depth: int            # levels from here down to the deepest leaf


@dataclass
class LeafPaths:
    """One tree as padded leaf paths over distinct features."""
    feature: np.ndarray   # [leaves, slots] feature index per path slot
    lo: np.ndarray        # [leaves, slots] the row must exceed this ...
    hi: np.ndarray        # [leaves, slots] ... and not exceed this
    zero: np.ndarray      # [leaves, slots] cover share along the path at this feature
    valid: np.ndarray     # [leaves, slots] whether the slot holds a feature
    value: np.ndarray     # [leaves] class-1 share at the leaf
    cover: np.ndarray     # [leaves] leaf cover / root cover
    root: Split | int     # the tree over these leaves

    @property
    def expected(self) -> float:
        return float(np.dot(self.value, self.cover))

    def sum_by_feature(self, slots: np.ndarray, n_features: int) -> np.ndarray:
        """Sums [features, rows] of the [leaves * slots, rows] values of each feature."""
        out = np.zeros((n_features, slots.shape[1]))
        used = np.flatnonzero(self.valid)
        if len(used):
            feature = self.feature.reshape(-1)[used]
            order = np.argsort(feature, kind="stable")
            found, first = np.unique(feature[order], return_index=True)
            out[found] = np.add.reduceat(slots[used[order]], first, axis=0)
        return out


def _leaf_paths(nodes: dict[int, dict]) -> LeafPaths:
    """Walk one tree from its root (node id 0) to every leaf."""
    leaves = []

    def cover(n):
        return float(sum(nodes[n]["impurityStats"]))

    root_cover = cover(0)
    places, intervals = {}, {}
    stack = [(0, {})]
    while stack:
        nid, path = stack.pop()
        node = nodes[nid]
        if node["leftChild"] < 0:
            stats = node["impurityStats"]
            total = float(sum(stats))
            share = float(stats[1]) / total if total > 0 and len(stats) > 1 else 0.0
            places[nid] = len(leaves)
            leaves.append((path, share, total / root_cover))
            continue
        split = node["split"]
        f = int(split["featureIndex"])
        cats = int(split["numCategories"])
        values = list(split["leftCategoriesOrThreshold"])
        if cats < 0:
            left_iv, right_iv = (-np.inf, values[0]), (values[0], np.inf)
        elif cats == 2 and len(values) == 1:
            # A two-category feature is 0/1: the left side holds one of the two values.
            left_iv, right_iv = ((-np.inf, 0.5), (0.5, np.inf)) if values[0] == 0.0 \
                else ((0.5, np.inf), (-np.inf, 0.5))
        else:
            raise NotImplementedError("splits on features with more than two categories")
        intervals[nid] = (f, *left_iv)
        parent = cover(nid)
        for child, (lo, hi) in ((node["leftChild"], left_iv), (node["rightChild"], right_iv)):
            z = cover(child) / parent
            p = dict(path)
            plo, phi, pz = p.get(f, (-np.inf, np.inf, 1.0))
            p[f] = (max(plo, lo), min(phi, hi), pz * z)
            stack.append((child, p))

    def subtree(nid):
        if nid in places:
            return places[nid]
        sides = subtree(nodes[nid]["leftChild"]), subtree(nodes[nid]["rightChild"])
        inner = [side for side in sides if isinstance(side, Split)]
        return Split(*intervals[nid], *sides, 1 + sum(side.splits for side in inner),
                     1 + max((side.depth for side in inner), default=0))

    slots = max(1, max(len(p) for p, _, _ in leaves))
    L = len(leaves)
    feature = np.zeros((L, slots), dtype=np.int64)
    lo = np.full((L, slots), -np.inf)
    hi = np.full((L, slots), np.inf)
    zero = np.ones((L, slots))
    valid = np.zeros((L, slots), dtype=bool)
    value = np.zeros(L)
    cov = np.zeros(L)
    for i, (path, share, c) in enumerate(leaves):
        for j, (f, (a, b, z)) in enumerate(sorted(path.items())):
            feature[i, j], lo[i, j], hi[i, j], zero[i, j], valid[i, j] = f, a, b, z, True
        value[i], cov[i] = share, c
    return LeafPaths(feature, lo, hi, zero, valid, value, cov, subtree(0))


def forest_paths(nodes: pd.DataFrame) -> list[LeafPaths]:
    """Leaf paths of every tree from a forest's flattened node table."""
    out = []
    for _, tree in nodes.groupby("treeID", sort=True):
        by_id = {}
        for r in tree.itertuples(index=False):
            by_id[int(r.id)] = {
                "impurityStats": list(r.impurityStats), "leftChild": int(r.leftChild),
                "rightChild": int(r.rightChild),
                "split": {"featureIndex": int(r.featureIndex), "numCategories": int(r.numCategories),
                          "leftCategoriesOrThreshold": list(r.leftCategoriesOrThreshold)}}
        out.append(_leaf_paths(by_id))
    return out


def read_forest_nodes(spark: SparkSession, model_path: str, num_trees: int,
                      max_depth: int) -> pd.DataFrame:
    """The flattened node table of a saved forest, after checking its proven bound.

    A forest of ``num_trees`` trees of depth at most ``max_depth`` has at most
    ``num_trees * (2^(max_depth+1) - 1)`` nodes, whatever the size of the data.
    """
    table = spark.read.parquet(f"{model_path}/data")
    bound = num_trees * (2 ** (max_depth + 1) - 1)
    count = table.count()
    if count > bound:
        raise ValueError(f"forest has {count} nodes, above its bound of {bound}")
    flat = table.select(
        "treeID", "nodeData.id", "nodeData.impurityStats", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex",
        "nodeData.split.leftCategoriesOrThreshold", "nodeData.split.numCategories")
    return flat.toPandas()


@lru_cache(maxsize=64)
def _gauss_nodes(slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Gauss-Legendre nodes and weights on [0, 1], exact for degree below ``slots``."""
    k = max(1, (slots + 1) // 2)
    x, w = np.polynomial.legendre.leggauss(k)
    return (x + 1) / 2, w / 2


def _leaf_tables(paths: LeafPaths) -> tuple[np.ndarray, ...]:
    """Per-tree constants of the quadrature, computed once per tree and task.

    With ``o`` 0 or 1 the factor ``(1 - s) z + s o`` is ``a = (1 - s) z`` or
    ``b = (1 - s) z + s``, so the log of the product over a path is a constant plus
    ``sum_j o_j (log b_j - log a_j)``, a batched matrix product. Dividing the product by
    slot i's own factor and multiplying by ``v (o_i - z_i)`` gives ``-v z_i / a_i`` when
    ``o_i`` is 0 and ``v (1 - z_i) / b_i`` when it is 1; both are folded in here.
    """
    cached = getattr(paths, "_tables", None)
    if cached is None:
        s, w = _gauss_nodes(paths.feature.shape[1])
        valid = paths.valid[..., None]
        z = np.where(paths.valid, paths.zero, 1.0)[..., None]                 # [L, M, 1]
        a = np.where(valid, (1.0 - s) * z, 1.0)                             # [L, M, G]
        b = np.where(valid, (1.0 - s) * z + s, 1.0)
        log_a, log_b = np.log(a), np.log(b)
        v = paths.value[:, None, None]
        off = np.where(valid, -v * z / a, 0.0)
        on = np.where(valid, v * (1.0 - z) / b, 0.0)
        cached = (
            (log_a.sum(axis=1) + np.log(w))[..., None],                       # [L, G, 1]
            np.ascontiguousarray(np.transpose(log_b - log_a, (0, 2, 1))),     # [L, G, M]
            off, on,                                                          # [L, M, G]
            paths.lo[..., None], paths.hi[..., None], valid,
        )
        paths._tables = cached
    return cached


def _row_shap(paths: LeafPaths, X: np.ndarray) -> np.ndarray:
    """SHAP values [features, rows] of one tree, evaluated for every row and leaf.

    Arrays keep rows on the last axis, so every step is a batched matrix product over
    the tree's leaves or an element-wise update, with no transposed copies.
    """
    log_base, diff_t, off, on, lo, hi, valid = _leaf_tables(paths)
    xv = X.T[paths.feature]                                              # [L, M, R]
    one = ((xv > lo) & (xv <= hi) & valid).astype(np.float64)
    weighted = np.exp(log_base + diff_t @ one)                           # [L, G, R]
    p_off = off @ weighted                                               # [L, M, R]
    phi = p_off + one * (on @ weighted - p_off)
    n_leaves, n_slots, n_rows = phi.shape
    return paths.sum_by_feature(phi.reshape(n_leaves * n_slots, n_rows), X.shape[1])


@lru_cache(maxsize=64)
def _outcomes(n: int) -> np.ndarray:
    """[n, 2^n]: 1 where outcome j holds in a combination of n outcomes (bit j), else 0."""
    return (np.arange(2 ** n) >> np.arange(n)[:, None] & 1).astype(np.float64)


@lru_cache(maxsize=1024)
def _features_met(slots: tuple[int, ...]) -> np.ndarray:
    """For each combination of splits followed, the combination of path features satisfied.

    ``slots`` has the feature's slot of every split on the path; a feature is satisfied
    when the row follows the path at all of its splits.
    """
    met = np.zeros(2 ** len(slots), dtype=np.intp)
    for slot in set(slots):
        splits = [i for i, s in enumerate(slots) if s == slot]
        met |= _outcomes(len(slots))[splits].all(axis=0).astype(np.intp) << slot
    return met


def _leaf_values(paths: LeafPaths, leaf: int, above: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The features on a leaf's path, and their SHAP values for each combination of followed
    splits. ``above`` has the feature of every split from the root down."""
    features = np.array(list(dict.fromkeys(above)), dtype=np.int64)       # in path order
    used = paths.valid[leaf]
    z = paths.zero[leaf, used][np.searchsorted(paths.feature[leaf, used], features)][:, None]
    v = paths.value[leaf]
    s, w = _gauss_nodes(len(features))
    a = (1.0 - s) * z                                                     # [M, G]
    b = a + s
    met = _outcomes(len(features))
    log_a = np.log(a)
    product = np.exp((np.log(b) - log_a).T @ met + (log_a.sum(axis=0) + np.log(w))[:, None])
    phi = np.where(met > 0, (v * (1.0 - z) / b) @ product, (-v * z / a) @ product)
    if len(features) < len(above):
        slot = {feature: i for i, feature in enumerate(features.tolist())}
        phi = np.take(phi, _features_met(tuple(slot[f] for f in above)), axis=1, mode="clip")
    return features, phi


def _subtree_values(paths: LeafPaths, node: Split | int,
                    above: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Features and their summed SHAP values [features, splits below, splits above] of the
    leaves under ``node``, for each combination of left turns below and followed splits above."""
    if not isinstance(node, Split):
        features, values = _leaf_values(paths, node, above)
        return features, values[:, None]
    (left_features, left), (right_features, right) = (
        _subtree_values(paths, side, (*above, node.feature)) for side in (node.left, node.right))
    features = np.union1d(left_features, right_features)
    n_left, n_right, n_above = left.shape[1], right.shape[1], 2 ** len(above)
    values = np.zeros((len(features), n_left, n_right, 2, n_above))
    values[np.searchsorted(features, left_features)] += left.reshape(-1, n_left, 1, 2, n_above)
    # A row that turns left here does not follow the split to the right side.
    values[np.searchsorted(features, right_features)] += \
        right.reshape(-1, 1, n_right, 2, n_above)[:, :, :, ::-1]
    return features, values.reshape(len(features), -1, n_above)


def _fits_table(node: Split | int, above: int) -> bool:
    return not isinstance(node, Split) or above + node.splits <= TABLE_SPLITS


def _tables(paths: LeafPaths, node: Split | int,
            above: tuple[int, ...] = ()) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The features and tables of the subtrees that fit one, from left to right."""
    if _fits_table(node, len(above)):
        features, values = _subtree_values(paths, node, above)
        yield list(zip(features.tolist(), values.reshape(len(features), -1)))
    else:
        yield from _tables(paths, node.left, (*above, node.feature))
        yield from _tables(paths, node.right, (*above, node.feature))


def _turns_left(node: Split, columns: np.ndarray) -> np.ndarray:
    x = columns[node.feature]
    return ((x > node.lo) & (x <= node.hi)).astype(np.intp)


def _turns_below(node: Split | int, columns: np.ndarray) -> np.ndarray | int:
    """Each row's combination of left turns at the splits from ``node`` down."""
    if not isinstance(node, Split):
        return 0
    right = node.right.splits if isinstance(node.right, Split) else 0
    return _turns_left(node, columns) + (_turns_below(node.right, columns) << 1) \
        + (_turns_below(node.left, columns) << 1 + right)


def _places(node: Split | int, columns: np.ndarray, followed: np.ndarray,
            above: int = 0) -> Iterator[np.ndarray]:
    """Each row's place in the tables of ``_tables``, in the same order."""
    if _fits_table(node, above):
        yield followed + (_turns_below(node, columns) << above)
    else:
        left = _turns_left(node, columns)
        yield from _places(node.left, columns, followed + (left << above), above + 1)
        yield from _places(node.right, columns, followed + (1 - left << above), above + 1)


def _table_shap(paths: LeafPaths, X: np.ndarray) -> np.ndarray:
    """SHAP values [features, rows] of one tree, looked up by each row's split outcomes."""
    out = np.zeros((X.shape[1], len(X)))
    tables = list(_tables(paths, paths.root))
    for start in range(0, len(X), TABLE_ROWS):
        columns = np.ascontiguousarray(X[start:start + TABLE_ROWS].T)
        total, found = np.zeros(columns.shape), np.empty(columns.shape[1])
        places = _places(paths.root, columns, np.zeros(columns.shape[1], dtype=np.intp))
        for by_feature, place in zip(tables, places):
            for feature, table in by_feature:
                # Every place lies in the table; "clip" only spares numpy a buffered copy.
                np.take(table, place, out=found, mode="clip")
                total[feature] += found
        out[:, start:start + TABLE_ROWS] = total
    return out


def tree_shap(paths: LeafPaths, X: np.ndarray) -> np.ndarray:
    """SHAP values [rows, features] of one tree for the rows of ``X``.

    Tables of values by split outcomes pay off once there are about as many rows as
    combinations; the two ways differ only in rounding.
    """
    depth = paths.root.depth if isinstance(paths.root, Split) else 0
    if 0 < depth <= TABLE_DEPTH and len(X) >= 2 ** depth:
        return _table_shap(paths, X).T
    out = np.zeros(X.shape)
    for start in range(0, len(X), LEAF_ROWS):
        out[start:start + LEAF_ROWS] = _row_shap(paths, X[start:start + LEAF_ROWS]).T
    return out


def forest_shap(forest: Sequence[LeafPaths], X: np.ndarray) -> tuple[np.ndarray, float]:
    """Mean SHAP values over trees, and the forest's base value."""
    total = np.zeros_like(X, dtype=np.float64)
    for paths in forest:
        total += tree_shap(paths, X)
    base = float(np.mean([p.expected for p in forest]))
    return total / len(forest), base


def forest_predict(forest: Sequence[LeafPaths], X: np.ndarray) -> np.ndarray:
    """Mean over trees of the class-1 share of the leaf each row reaches."""
    out = np.zeros(X.shape[0])
    for p in forest:
        xv = X[:, p.feature]
        inside = (((xv > p.lo) & (xv <= p.hi)) | ~p.valid).all(axis=2)
        out += inside.astype(np.float64) @ p.value
    return out / len(forest)


def _gathered(batches: Iterator[pd.DataFrame], features_col: str, n_features: int,
              rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Users and their feature matrix, joined from batches until there are ``rows`` rows."""
    users, values, held = [], [], 0
    for pdf in batches:
        if len(pdf):
            users.append(pdf["user_id"].to_numpy())
            values.append(np.vstack(pdf[features_col].to_numpy()).astype(np.float64).reshape(-1, n_features))
            held += len(pdf)
        if held >= rows:
            yield np.concatenate(users), np.vstack(values)
            users, values, held = [], [], 0
    if held:
        yield np.concatenate(users), np.vstack(values)


def shap_values(data: DataFrame, forest: Sequence[LeafPaths], names: Sequence[str],
                features_col: str = "x", batch_rows: int = 2048,
                rows_per_task: int = 100_000) -> DataFrame:
    """Long table of (user_id, feature, feature_value, shap_value, base_value).

    ``data`` holds ``user_id`` and an array column of encoded feature values. Every task
    works out the trees' tables once for all of its rows, so there are few tasks: as many
    for each core as keep them at about ``rows_per_task`` rows or fewer. The cost per row is
    fixed by the forest, so the rows are spread evenly. Results leave a task in batches of
    ``batch_rows`` users.
    """
    names = list(names)
    spark = data.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(list(forest))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labels = np.array(names, dtype=object)
        for users, X in _gathered(batches, features_col, len(names), rows_per_task):
            phi, base = forest_shap(shared.value, X)
            for start in range(0, len(X), batch_rows):
                part = slice(start, start + batch_rows)
                n = len(users[part])
                yield pd.DataFrame({
                    "user_id": np.repeat(users[part], len(names)),
                    "feature": np.tile(labels, n),
                    "feature_value": X[part].reshape(-1),
                    "shap_value": phi[part].reshape(-1),
                    "base_value": np.full(n * len(names), base),
                })

    schema = ("user_id string, feature string, feature_value double, shap_value double, "
              "base_value double")
    rows = data.count()
    cores = max(1, spark.sparkContext.defaultParallelism)
    tasks = cores * max(1, -(-rows // (cores * rows_per_task)))
    spread = data.select("user_id", features_col).repartition(tasks)
    return spread.mapInPandas(explain, schema)


def shap_global_importance(shap: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` features by mean absolute SHAP value; ties by feature name."""
    per = shap.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    top = per.orderBy(F.desc("mean_abs_shap"), F.asc("feature")).limit(k)
    # At most k rows, so numbering them in one window is bounded.
    return top.select(F.row_number().over(Window.orderBy(F.desc("mean_abs_shap"), F.asc("feature")))
                      .alias("rank"), "feature", "mean_abs_shap")


def shap_summary(shap: DataFrame, k: int = 20) -> DataFrame:
    """Spread and direction of the ``k`` strongest features' effects."""
    per = shap.groupBy("feature").agg(
        F.avg(F.abs("shap_value")).alias("mean_abs_shap"),
        F.avg("shap_value").alias("mean_shap"),
        F.min("shap_value").alias("min_shap"),
        F.max("shap_value").alias("max_shap"),
        F.covar_samp("feature_value", "shap_value").alias("_cov"),
        F.var_samp("feature_value").alias("_vx"),
        F.var_samp("shap_value").alias("_vy"))
    top = per.orderBy(F.desc("mean_abs_shap"), F.asc("feature")).limit(k)
    corr = F.when((F.col("_vx") > 0) & (F.col("_vy") > 0),
                  F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy")))
    return top.select(F.row_number().over(Window.orderBy(F.desc("mean_abs_shap"), F.asc("feature")))
                      .alias("rank"), "feature", "mean_abs_shap", "mean_shap", "min_shap",
                      "max_shap", corr.alias("value_shap_correlation"))


def shap_dependence(shap: DataFrame, feature: str = "days_since_last_event",
                    by: str = "num_subscriptions") -> DataFrame:
    """Mean SHAP value of ``feature`` by its value and the same user's ``by`` value."""
    target = shap.where(F.col("feature") == feature).select(
        "user_id", F.col("feature_value").alias(feature), "shap_value")
    other = shap.where(F.col("feature") == by).select("user_id", F.col("feature_value").alias(by))
    return target.join(other, "user_id").groupBy(feature, by).agg(
        F.count(F.lit(1)).alias("users"), F.avg("shap_value").alias("mean_shap"))
