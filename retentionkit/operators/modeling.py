"""Churn modelling as distributed Spark jobs.

The feature table never leaves the cluster: inputs are imputed with column expressions,
the train-test split is a seeded hash ranked within buckets, the design matrix is built
from literal one-hot expressions, and MLlib fits the models. Only model parameters and
per-class counts (bounded by the number of classes) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CATEGORICAL = ("country", "age_bucket", "gender", "plan_type", "experiment_variant")
NUMERIC = (
    "age", "age_missing", "total_events", "active_days", "engagement_events",
    "events_last_30d", "events_last_7d", "num_subscriptions", "total_revenue",
    "has_active_sub", "num_surveys", "no_survey_flag", "avg_nps_score", "avg_csat_0_to_10",
    "pct_promoter", "pct_detractor", "pct_with_meaningful_comment", "is_treatment",
    "days_since_last_event",
)
# Nullable numerics filled with 0 besides age; a NULL category becomes 'unknown'.
FILL_ZERO = ("avg_nps_score", "avg_csat_0_to_10", "days_since_last_event")
FILL_UNKNOWN = ("country", "plan_type")
LABEL = "churned"


def model_inputs(features: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
    """The label, five categorical and nineteen numeric predictors per user.

    ``drop`` names predictors to leave out, such as those that give the label away
    (``days_since_last_event`` is half of its definition).

    Age gets a missing indicator and 0 in its place; other nullable numerics become 0
    and a NULL country or plan 'unknown'. No row is dropped.
    """
    unknown = set(drop) - {*CATEGORICAL, *NUMERIC}
    if unknown:
        raise ValueError(f"not among the predictors: {sorted(unknown)}")
    cols = [F.col("user_id"), F.col(LABEL).cast("int").alias(LABEL)]
    for c in (c for c in CATEGORICAL if c not in drop):
        v = F.coalesce(F.col(c), F.lit("unknown")) if c in FILL_UNKNOWN else F.col(c)
        cols.append(v.alias(c))
    for c in (c for c in NUMERIC if c not in drop):
        if c == "age":
            v = F.coalesce(F.col("age").cast("double"), F.lit(0.0))
        elif c == "age_missing":
            v = F.col("age").isNull().cast("int")
        elif c in FILL_ZERO:
            v = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        else:
            v = F.col(c).cast("double")
        cols.append(v.alias(c))
    return features.select(*cols)


def _test_counts(class_sizes: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Test users per class: floor of the class share, plus one for the classes with the
    largest remainders until the total is the ceiling of the overall share."""
    frac = Fraction(test_fraction).limit_denominator(10 ** 6)
    n = sum(class_sizes.values())
    target = -((-n * frac.numerator) // frac.denominator)
    base = {c: (k * frac.numerator) // frac.denominator for c, k in class_sizes.items()}
    rem = {c: Fraction(k) * frac - base[c] for c, k in class_sizes.items()}
    extra = target - sum(base.values())
    for c in sorted((c for c in rem if rem[c] > 0), key=lambda c: (-rem[c], c))[:extra]:
        base[c] += 1
    return base


def split_hash(key: str, seed: int):
    """A seeded, partitioning-independent hash of a key as lowercase hex text."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))


def mark_test_rows(inputs: DataFrame, test_fraction: float = 0.25, seed: int = 42,
                   label: str = LABEL, key: str = "user_id",
                   bucket_rows: int = 10000) -> DataFrame:
    """Adds ``is_test``: a split with exact counts per class, the same under any partitioning.

    Within its class a user's place is the order of ``(seeded hash of the key, key)``;
    the first ``quota`` users of each class are the test users. Rather than ranking
    every user, the job finds each class's threshold pair: counts per hash-prefix bucket
    (a partial aggregate, with prefixes long enough for about ``bucket_rows`` users per
    bucket) locate the bucket holding the class's last test user, only that bucket's
    users are ranked, and every user is then compared with a one-row-per-class threshold.
    No step shuffles the users themselves.
    """
    spark = inputs.sparkSession
    h = inputs.select(key, F.col(label).cast("int").alias(label), split_hash(key, seed).alias("_h"))
    # Class sizes: one row per class, so bounded by the number of classes.
    sizes = {r[label]: r["n"] for r in h.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quota = _test_counts(sizes, test_fraction)
    n = sum(sizes.values())
    digits = 1
    while digits < 8 and n / 16 ** digits > bucket_rows:
        digits += 1
    hb = h.withColumn("_bucket", F.substring("_h", 1, digits))
    quota_df = spark.createDataFrame([(c, q) for c, q in quota.items()], f"{label} int, _quota long")
    # Bucket sizes: at most classes x 16^digits rows, about n / bucket_rows.
    counts = hb.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    through = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = counts.withColumn("_through", F.sum("_size").over(through)) \
        .withColumn("_before", F.col("_through") - F.col("_size"))
    boundary = cumulative.join(F.broadcast(quota_df), label).where(
        (F.col("_before") < F.col("_quota")) & (F.col("_through") >= F.col("_quota"))
    ).select(label, "_bucket", (F.col("_quota") - F.col("_before")).alias("_need"))
    # One boundary bucket per class: its users are the only ones ranked.
    candidates = hb.join(F.broadcast(boundary), [label, "_bucket"])
    order = Window.partitionBy(label).orderBy("_h", key)
    threshold = candidates.withColumn("_r", F.row_number().over(order)) \
        .where(F.col("_r") == F.col("_need")) \
        .select(label, F.struct(F.col("_h"), F.col(key)).alias("_limit"))
    placed = F.struct(F.col("_h"), F.col(key))
    rows = inputs.withColumns({label: F.col(label).cast("int"), "_h": split_hash(key, seed)})
    return rows.join(F.broadcast(threshold), label, "left").select(
        *inputs.columns, F.coalesce(placed <= F.col("_limit"), F.lit(False)).alias("is_test"))


def stratified_split(inputs: DataFrame, test_fraction: float = 0.25, seed: int = 42,
                     label: str = LABEL, key: str = "user_id",
                     bucket_rows: int = 10000) -> DataFrame:
    """Key, label and ``is_test`` of every user."""
    return mark_test_rows(inputs.select(key, label), test_fraction, seed, label, key, bucket_rows)


@dataclass(frozen=True)
class Encoding:
    """Feature names in design-matrix order, from categories seen in training."""
    categories: tuple[tuple[str, tuple[str, ...]], ...]
    numerics: tuple[str, ...] = NUMERIC

    @property
    def names(self) -> list[str]:
        out = [f"{c}_{v}" for c, values in self.categories for v in values]
        return out + list(self.numerics)


def fit_encoding(train_inputs: DataFrame) -> Encoding:
    """Distinct categories per column among training users, in code-point order.

    Each category is a feature of both models, so the list is as long as their coefficients.
    """
    columns = [c for c in CATEGORICAL if c in train_inputs.columns]
    numerics = tuple(c for c in NUMERIC if c in train_inputs.columns)
    if not columns:
        return Encoding((), numerics)
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                        for c in columns])
    seen = train_inputs.select(F.inline(entries)).where(F.col("value").isNotNull()).groupBy("column").agg(F.collect_set("value").alias("values"))
    values = {r["column"]: tuple(sorted(r["values"], key=lambda s: s.encode("utf-8"))) for r in seen.collect()}
    return Encoding(tuple((c, values.get(c, ())) for c in columns), numerics)


def design_matrix(inputs: DataFrame, enc: Encoding, out: str = "features") -> DataFrame:
    """Inputs plus the encoded predictors as one vector column, sparse where that is smaller.

    A category that training did not see, or NULL, sets none of its column's features.
    """
    columns = [c for c, values in enc.categories if values]
    places, slots = [f"_{c}_place" for c in columns], [f"_{c}_slots" for c in columns]
    encoded = inputs
    for c, values in enc.categories:
        if values:
            # What training did not see gets one place more, which the encoder then drops.
            encoded = StringIndexerModel.from_labels(
                list(values), inputCol=c, outputCol=f"_{c}_place", handleInvalid="keep").transform(encoded)
    if columns:
        encoded = OneHotEncoder(inputCols=places, outputCols=slots).fit(encoded).transform(encoded)
    assembler = VectorAssembler(inputCols=[*slots, *enc.numerics], outputCol=out)
    return assembler.transform(encoded).drop(*places, *slots)


def encode_features_long(inputs: DataFrame, enc: Encoding) -> DataFrame:
    """The design matrix in long form: one row per user and feature."""
    names = inputs.sparkSession.createDataFrame(list(enumerate(enc.names)), "position int, feature string")
    values = design_matrix(inputs, enc, "_encoded").select(
        "user_id", F.posexplode(vector_to_array("_encoded")).alias("position", "value"))
    # One row per feature of the models.
    return values.join(F.broadcast(names), "position").select("user_id", "feature", "position", "value")


def balanced_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Weight n_train / (2 * n_class) per training row, so that each class sums to half."""
    per_class = train.groupBy(label).agg(F.count(F.lit(1)).alias("_n_class"))
    # One row per class: the window over it and the broadcast of it are both bounded.
    everything = Window.partitionBy()
    weights = per_class.select(
        label, (F.sum("_n_class").over(everything)
                / (2 * F.col("_n_class"))).alias("weight"))
    return train.join(F.broadcast(weights), label, "inner")


def fit_logistic(train: DataFrame, features_col: str = "features", label: str = LABEL,
                 weight_col: str = "weight", c: float = 1.0, max_iter: int = 1000,
                 tol: float = 1e-8) -> LogisticRegressionModel:
    """L2-penalised logistic regression minimising sum w * logloss + ||b||^2 / (2C).

    MLlib minimises the weight-normalised loss plus regParam * ||b||^2 / 2, so the same
    optimum needs regParam = 1 / (C * sum of weights). Features are not standardised
    in the penalty; the intercept is not penalised.
    """
    total_weight = train.agg(F.sum(weight_col)).first()[0]
    lr = LogisticRegression(featuresCol=features_col, labelCol="_label", weightCol=weight_col,
                            regParam=1.0 / (c * total_weight), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter,
                            tol=tol, family="binomial")
    model = lr.fit(train.withColumn("_label", F.col(label).cast("double")))
    if model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"logistic regression did not converge in {max_iter} iterations")
    return model


def fit_forest(train: DataFrame, features_col: str = "features", label: str = LABEL,
               weight_col: str = "weight", num_trees: int = 200, max_depth: int = 10,
               seed: int = 42, max_bins: int = 64) -> RandomForestClassificationModel:
    """Weighted random forest: bootstrap samples, Gini splits, square-root feature subsets."""
    rf = RandomForestClassifier(featuresCol=features_col, labelCol="_label", weightCol=weight_col,
                                numTrees=num_trees, maxDepth=max_depth, seed=seed,
                                featureSubsetStrategy="sqrt", impurity="gini", bootstrap=True,
                                subsamplingRate=1.0, maxBins=max_bins, cacheNodeIds=True,
                                checkpointInterval=10)
    return rf.fit(train.withColumn("_label", F.col(label).cast("double")))


def coefficients_table(spark: SparkSession, model: LogisticRegressionModel,
                       names: Sequence[str]) -> DataFrame:
    rows = [("intercept", float(model.intercept))]
    rows += [(n, float(b)) for n, b in zip(names, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def tree_shapes(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    """Node count, leaf count and depth of every tree of the forest."""
    rows = []
    for i, tree in enumerate(model.trees):
        nodes = int(tree.numNodes)
        rows.append((i, nodes, (nodes + 1) // 2, int(tree.depth)))
    return spark.createDataFrame(rows, "tree_id int, nodes bigint, leaves bigint, depth int")


def score(model, data: DataFrame, name: str, features_col: str = "features",
          label: str = LABEL) -> DataFrame:
    """Churn probability and predicted class (probability above one half) per row."""
    scored = model.transform(data.select("user_id", label, features_col))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("user_id", F.lit(name).alias("model"), F.col(label).cast("int").alias(label),
                         p.alias("churn_probability"),
                         F.when(p > 0.5, 1).otherwise(0).alias("predicted"))


def confusion_matrix(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """Users per (model, actual, predicted), all four cells present."""
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    wide = scored.groupBy("model").agg(*[
        F.count_if((F.col(label) == a) & (F.col("predicted") == p)).alias(f"c{a}{p}")
        for a, p in cells])
    entries = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                                 F.col(f"c{a}{p}").alias("users")) for a, p in cells])
    return wide.select("model", F.inline(entries))


def classification_report(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy, macro and weighted means."""
    y, p = F.col(label), F.col("predicted")
    counts = scored.groupBy("model").agg(
        *[F.count_if((y == a) & (p == b)).cast("double").alias(f"c{a}{b}")
          for a in (0, 1) for b in (0, 1)])

    def div(a, b):
        return F.when(b != 0, a / b).otherwise(F.lit(0.0))

    n = F.col("c00") + F.col("c01") + F.col("c10") + F.col("c11")
    per = {}
    for k, other in ((0, 1), (1, 0)):
        tp = F.col(f"c{k}{k}")
        predicted = tp + F.col(f"c{other}{k}")
        actual = tp + F.col(f"c{k}{other}")
        prec, rec = div(tp, predicted), div(tp, actual)
        per[k] = (prec, rec, div(2 * prec * rec, prec + rec), actual)
    rows = [F.struct(F.lit(str(k)).alias("label"), pr.alias("precision"), rc.alias("recall"),
                     f1.alias("f1"), sup.cast("bigint").alias("support"))
            for k, (pr, rc, f1, sup) in per.items()]
    rows.append(F.struct(F.lit("macro avg").alias("label"),
                         *[((per[0][i] + per[1][i]) / 2).alias(nm)
                           for i, nm in enumerate(["precision", "recall", "f1"])],
                         n.cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("label"),
                         *[div(per[0][i] * per[0][3] + per[1][i] * per[1][3], n).alias(nm)
                           for i, nm in enumerate(["precision", "recall", "f1"])],
                         n.cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("accuracy").alias("label"),
                         F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"),
                         div(F.col("c00") + F.col("c11"), n).alias("f1"),
                         n.cast("bigint").alias("support")))
    return counts.select("model", F.inline(F.array(*rows)))


def roc_auc(scored: DataFrame, label: str = LABEL, bins: int = 256) -> DataFrame:
    """Exact ROC AUC per model: the share of (positive, negative) pairs ranked correctly,
    ties counting half.

    Scores are grouped to distinct values with their class counts. The count of
    negatives below each score is a prefix sum, computed without gathering a model's
    scores in one task: approximate quantiles of the distinct scores (one row of at most
    ``bins`` edges per model) cut them into bins of similar size, bin totals (at most
    models x bins rows) give each bin's offset, and the rest is a running sum inside each
    bin. The quantiles only place the cuts; the result is exact.
    """
    per_score = scored.groupBy("model", "churn_probability").agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    quantiles = [i / bins for i in range(1, bins)]
    edges = per_score.groupBy("model").agg(
        F.percentile_approx("churn_probability", quantiles, 10 * bins).alias("_edges"))
    binned = per_score.join(F.broadcast(edges), "model").withColumn(
        "_bin", F.size(F.filter("_edges", lambda e: e < F.col("churn_probability"))))
    per_bin = binned.groupBy("model", "_bin").agg(F.sum("neg").alias("_bin_neg"))
    before = Window.partitionBy("model").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bin.withColumn("_neg_before_bin", F.coalesce(F.sum("_bin_neg").over(before), F.lit(0)))
    within = Window.partitionBy("model", "_bin").orderBy("churn_probability") \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = binned.join(F.broadcast(offsets.select("model", "_bin", "_neg_before_bin")),
                         ["model", "_bin"]) \
        .withColumn("_neg_below", F.col("_neg_before_bin")
                    + F.coalesce(F.sum("neg").over(within), F.lit(0)))
    totals = ranked.groupBy("model").agg(
        F.sum(F.col("pos") * (F.col("_neg_below") + F.col("neg") * 0.5)).alias("_correct"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return totals.select("model", F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                         F.col("_correct") / (F.col("_p") * F.col("_n"))).alias("auc"))


def feature_importance(spark: SparkSession, model: RandomForestClassificationModel,
                       names: Sequence[str], k: int = 20) -> DataFrame:
    """Top ``k`` features by impurity importance; ties ordered by feature name."""
    imp = model.featureImportances.toArray()
    pairs = sorted(((float(v), n) for n, v in zip(names, imp)), key=lambda t: (-t[0], t[1]))[:k]
    return spark.createDataFrame([(i + 1, n, v) for i, (v, n) in enumerate(pairs)],
                                 "rank int, feature string, importance double")
