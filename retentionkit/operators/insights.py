"""Exploration tables over the feature table: the data behind the churn dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.functions.stats import safe_divide

# Numeric feature columns examined against churn.
NUMERIC_FEATURES = (
    "total_events", "active_days", "engagement_events", "events_last_30d", "events_last_7d",
    "num_subscriptions", "total_revenue", "has_active_sub", "num_surveys", "no_survey_flag",
    "avg_nps_score", "avg_csat_0_to_10", "pct_promoter", "pct_detractor",
    "pct_with_meaningful_comment", "is_treatment", "age", "days_since_last_event",
)
# Recency bands of days since the last event (inclusive whole days).
RECENCY_BANDS = ((7, "0-7"), (30, "8-30"), (45, "31-45"), (90, "46-90"), (180, "91-180"))
RECENCY_TOP, RECENCY_NONE = "181+", "no events"
# Lifetime activity bands of total events (inclusive).
ACTIVITY_BANDS = ((0, "0"), (9, "1-9"), (49, "10-49"), (99, "50-99"))
ACTIVITY_TOP = "100+"
# Lifetime revenue bands: exactly 0, then each above its lower and up to its upper bound.
REVENUE_BANDS = ((10, "0-10"), (30, "10-30"), (60, "30-60"), (100, "60-100"))
REVENUE_TOP, REVENUE_ZERO = "100+", "0"
SEGMENT_DIMENSIONS = ("plan_type", "country", "age_bucket", "gender", "signup_month")


def _band_at_most(c, bands, top, null_label=None):
    expr = F.when(F.col(c).isNull(), F.lit(null_label))
    for upper, label in bands:
        expr = expr.when(F.col(c) <= upper, F.lit(label))
    return expr.otherwise(F.lit(top))


def _churn_measures():
    return [F.count(F.lit(1)).alias("users"),
            F.sum("churned").cast("bigint").alias("churned_users")]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("churn_rate", F.col("churned_users") / F.col("users"))


def _unpivot_one_row(wide: DataFrame, keys: Sequence[str], names: Sequence[str],
                     fields: Sequence[str], key_col: str = "feature") -> DataFrame:
    """Turn a one-row-per-group wide aggregate into one row per (group, name)."""
    entries = F.array(*[F.struct(F.lit(n).alias(key_col),
                                 *[F.col(f"{n}__{f}").alias(f) for f in fields]) for n in names])
    return wide.select(*keys, F.inline(entries))


def churn_correlations(features: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Pearson correlation of each numeric feature with churn, over its non-NULL users.

    One pass computes every column's pair count, covariance and variances; NULL when
    fewer than two pairs or either side is constant.
    """
    y = F.col("churned").cast("double")
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        yy = F.when(x.isNotNull(), y)
        aggs += [F.count(x).alias(f"{c}__pairs"),
                 F.covar_samp(x, yy).alias(f"{c}__cov"),
                 F.var_samp(x).alias(f"{c}__vx"),
                 F.var_samp(yy).alias(f"{c}__vy")]
    long = _unpivot_one_row(features.agg(*aggs), [], cols, ["pairs", "cov", "vx", "vy"])
    ok = (F.col("pairs") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return long.select("feature", "pairs",
                       F.when(ok, F.col("cov") / F.sqrt(F.col("vx") * F.col("vy")))
                       .alias("correlation"))


def activity_distribution(features: DataFrame) -> DataFrame:
    """Users and churn rate by recency band and by lifetime-activity band."""
    bands = F.array(
        F.struct(F.lit("recency").alias("dimension"),
                 _band_at_most("days_since_last_event", RECENCY_BANDS, RECENCY_TOP,
                               RECENCY_NONE).alias("band")),
        F.struct(F.lit("activity").alias("dimension"),
                 _band_at_most("total_events", ACTIVITY_BANDS, ACTIVITY_TOP).alias("band")))
    long = features.select("churned", F.inline(bands))
    return _with_rate(long.groupBy("dimension", "band").agg(*_churn_measures()))


def subscription_tenure(features: DataFrame, valid_subs: DataFrame) -> DataFrame:
    """Users, mean tenure and churn rate by subscription count and active flag.

    Tenure is the summed durations of a user's valid subscriptions, 0 for a
    user without any.
    """
    days = valid_subs.groupBy("user_id").agg(F.sum("duration_days").alias("tenure_days"))
    joined = features.select("user_id", "num_subscriptions", "has_active_sub", "churned") \
        .join(days, "user_id", "left")
    return _with_rate(joined.groupBy("num_subscriptions", "has_active_sub").agg(
        *_churn_measures(),
        F.avg(F.coalesce(F.col("tenure_days"), F.lit(0))).alias("mean_tenure_days"))).select(
        "num_subscriptions", "has_active_sub", "users", "mean_tenure_days", "churned_users", "churn_rate")


def churn_by_segment(features: DataFrame, dims: Sequence[str] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Users and churn rate by each dimension on its own, NULL being its own value."""
    def as_text(d):
        if d == "signup_month":
            return F.date_format(F.col(d), "yyyy-MM-dd")
        return F.col(d).cast("string")

    entries = F.array(*[F.struct(F.lit(d).alias("dimension"), as_text(d).alias("value"))
                        for d in dims])
    long = features.select("churned", F.inline(entries))
    return _with_rate(long.groupBy("dimension", "value").agg(*_churn_measures()))


def revenue_buckets(features: DataFrame) -> DataFrame:
    """Users, exact revenue and churn rate by lifetime-revenue band."""
    rev = F.col("total_revenue")
    band = F.when(rev == 0, F.lit(REVENUE_ZERO))
    for upper, label in REVENUE_BANDS:
        band = band.when(rev <= upper, F.lit(label))
    band = band.otherwise(F.lit(REVENUE_TOP))
    return _with_rate(features.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(rev).cast("decimal(32,2)").alias("revenue"),
        F.sum("churned").cast("bigint").alias("churned_users"),
    )).select("band", "users", "revenue", "churned_users", "churn_rate")


def churn_overview(features: DataFrame) -> DataFrame:
    """Headline figures in one row."""
    return features.agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("churned"), F.lit(0)).cast("bigint").alias("churned_users"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(32,2)").alias("revenue"),
        F.count_if(F.col("has_active_sub") == 1).alias("active_subscribers"),
        F.count_if(F.col("num_surveys") > 0).alias("respondents"),
    ).select("users", "churned_users",
             safe_divide(F.col("churned_users"), F.col("users")).alias("churn_rate"),
             "revenue", "active_subscribers", "respondents")


def satisfaction_by_churn(features: DataFrame) -> DataFrame:
    """Response rate and satisfaction of churned versus retained users."""
    responded = F.col("num_surveys") > 0
    return features.groupBy("churned").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(responded).alias("respondents"),
        F.avg("avg_nps_score").alias("mean_nps"),
        F.avg("avg_csat_0_to_10").alias("mean_csat_0_to_10"),
        F.avg(F.when(responded, F.col("pct_promoter"))).alias("promoter_share"),
        F.avg(F.when(responded, F.col("pct_detractor"))).alias("detractor_share"),
    ).select("churned", "users", "respondents",
             (F.col("respondents") / F.col("users")).alias("response_rate"),
             "mean_nps", "mean_csat_0_to_10", "promoter_share", "detractor_share")


def usage_by_weekday(fact_events: DataFrame) -> DataFrame:
    """Dated events of known users per weekday (Sunday 0): volume, users and user days."""
    dated = fact_events.where(F.col("is_known_user") & F.col("event_date").isNotNull())
    return dated.groupBy("event_day_of_week").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("is_engagement_event").cast("bigint").alias("engagement_events"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("user_id", "event_date").alias("user_days"))


def approx_feature_quantiles(features: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of each feature per churn class.

    Each quantile is a value from the data whose rank is within ``1 / accuracy`` of the
    requested one; one grouped pass covers every column.
    """
    probs = [0.25, 0.5, 0.75, 0.9]
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__users"),
                 F.percentile_approx(x, probs, accuracy).alias(f"{c}__q")]
    long = _unpivot_one_row(features.groupBy("churned").agg(*aggs), ["churned"], cols,
                            ["users", "q"])
    return long.select("feature", "churned", "users",
                       *[F.when(F.col("users") > 0, F.col("q")[i]).alias(n)
                         for i, n in enumerate(["p25", "p50", "p75", "p90"])])
