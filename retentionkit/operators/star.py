"""Star schema: the user dimension and four row-preserving fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT_CONFIG, RetentionConfig
from retentionkit.functions.bands import age_bucket
from retentionkit.functions.rules import ENGAGEMENT_EVENTS
from retentionkit.functions.text import is_meaningful


def dim_users(stg: DataFrame) -> DataFrame:
    """Staging users plus the first day of the signup month and an age band."""
    return stg.withColumns({
        "signup_month": F.trunc("signup_date", "month"),
        "age_bucket": age_bucket("age"),
    })


def weekday_sunday_zero(c: str) -> F.Column:
    """Weekday with Sunday 0 through Saturday 6."""
    return F.dayofweek(c) - 1


def fact_events(stg: DataFrame) -> DataFrame:
    """Staging events plus weekday and an engagement flag (every type but cancel)."""
    return stg.withColumns({
        "event_day_of_week": weekday_sunday_zero("event_date"),
        "is_engagement_event": F.when(F.col("event_type").isin(*ENGAGEMENT_EVENTS), 1).otherwise(0),
    })


def repair_intervals(df: DataFrame, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Swap reversed dates; a NULL endpoint stays NULL and is never filled from the other."""
    reversed_ = F.col(end) < F.col(start)
    return df.withColumns({
        start: F.when(reversed_, F.col(end)).otherwise(F.col(start)),
        end: F.when(reversed_, F.col(start)).otherwise(F.col(end)),
    })


def fact_subscriptions_clean(stg: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Subscriptions with reversed periods repaired and duration re-validated."""
    repaired = repair_intervals(stg).withColumn(
        "duration_days", F.datediff("end_date", "start_date"))
    valid = F.coalesce(F.col("duration_days").between(0, cfg.max_duration_days), F.lit(False))
    return repaired.select(
        "subscription_id", "user_id", "start_date", "end_date", "duration_days",
        "billing_period", "price_usd", "is_active", "is_price_valid", "is_known_user",
        valid.alias("is_duration_valid_clean"),
    )


def fact_survey_responses(stg: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Survey responses plus CSAT on a 0-10 scale and a meaningful-comment flag."""
    return stg.withColumns({
        "csat_score_0_to_10": (F.col("csat_score") - 1).cast("double") * 2.5,
        "has_meaningful_comment": is_meaningful("comment_text_clean", cfg.meaningful_chars),
    })


def fact_experiment_assignments(stg: DataFrame) -> DataFrame:
    """Deduplicated assignments plus a treatment flag (0 for control and NULL)."""
    return stg.withColumn("is_treatment",
                          F.when(F.col("variant") == "treatment", 1).otherwise(0))
