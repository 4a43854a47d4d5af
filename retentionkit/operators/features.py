"""The churn feature table: one 34-column row per user, input to models and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT_CONFIG, RetentionConfig
from retentionkit.operators.relational import fill_defaults, merged_by_user

FTR_CHURN_COLUMNS = (
    "user_id", "signup_date", "signup_month", "country", "age", "age_bucket", "gender",
    "plan_type", "total_events", "active_days", "engagement_events", "first_event_date",
    "last_event_date", "events_last_30d", "events_last_7d", "num_subscriptions",
    "total_revenue", "last_sub_start", "last_sub_end", "has_active_sub", "num_surveys",
    "no_survey_flag", "avg_nps_score", "avg_csat_0_to_10", "pct_promoter", "pct_detractor",
    "pct_with_meaningful_comment", "last_survey_date", "experiment_variant", "is_treatment",
    "label_last_event_date", "label_last_sub_end", "days_since_last_event", "churned",
)

# Counts, revenue, flags and shares default to 0 for users without source rows; dates,
# age, the two survey means and recency stay NULL.
ZERO_DEFAULTS = {
    "total_events": 0, "active_days": 0, "engagement_events": 0, "events_last_30d": 0,
    "events_last_7d": 0, "num_subscriptions": 0, "has_active_sub": 0, "num_surveys": 0,
    "pct_promoter": 0.0, "pct_detractor": 0.0, "pct_with_meaningful_comment": 0.0,
    "is_treatment": 0,
}
NO_EXPERIMENT = "no_experiment"


def ftr_churn(dim_users: DataFrame, events_agg: DataFrame, subs_agg: DataFrame,
              survey_agg: DataFrame, experiment_agg: DataFrame, label: DataFrame,
              cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Left-join every rollup and the label onto all users; no user is ever dropped.

    All inputs are keyed by ``user_id``, so after the first shuffle the joins reuse one
    hash partitioning instead of re-shuffling the growing left side.
    """
    arm = (experiment_agg.where(F.col("experiment_name") == cfg.experiment)
           .select("user_id", F.col("variant").alias("experiment_variant"), "is_treatment"))
    lab = label.select("user_id",
                       F.col("last_event_date").alias("label_last_event_date"),
                       F.col("last_sub_end").alias("label_last_sub_end"),
                       "days_since_last_event",
                       F.col("churned_as_of_ref_date").alias("churned"))
    events_agg, subs_agg, survey_agg, arm, lab = map(
        merged_by_user, (events_agg, subs_agg, survey_agg, arm, lab))
    joined = (dim_users.select("user_id", "signup_date", "signup_month", "country", "age",
                               "age_bucket", "gender", "plan_type")
              .join(events_agg, "user_id", "left")
              .join(subs_agg, "user_id", "left")
              .join(survey_agg, "user_id", "left")
              .join(arm, "user_id", "left")
              .join(lab, "user_id", "left"))
    filled = fill_defaults(joined, {**ZERO_DEFAULTS, "total_revenue": 0})
    filled = filled.withColumns({
        "total_revenue": F.col("total_revenue").cast("decimal(22,2)"),
        "no_survey_flag": F.when(F.col("num_surveys") == 0, 1).otherwise(0),
        "experiment_variant": F.coalesce(F.col("experiment_variant"), F.lit(NO_EXPERIMENT)),
    })
    return filled.select(*FTR_CHURN_COLUMNS)
