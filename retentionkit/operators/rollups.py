"""Per-user rollups and the churn label.

Every rollup is a ``groupBy(user_id)`` over rows of known users, which Spark runs as a
partial aggregate on each task followed by a final one after the shuffle; a busy user's
rows are combined where they are read instead of travelling to one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT_CONFIG, RetentionConfig
from retentionkit.operators.relational import merged_by_user

EVENT_ROLLUP_COLUMNS = ("user_id", "total_events", "active_days", "engagement_events",
                        "first_event_date", "last_event_date", "events_last_30d",
                        "events_last_7d")


def _date(d: _dt.date):
    return F.lit(d)


def active_months(fact_events: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Known users' events per user and month, with the month's active days as bits.

    Rows of two sets of events combine with ``merge_active_months``, so new events never need
    a second look at earlier ones. Undated events have a NULL month and no days.
    """
    long_start = _date(cfg.ref_date - _dt.timedelta(days=cfg.recent_days_long))
    short_start = _date(cfg.ref_date - _dt.timedelta(days=cfg.recent_days_short))
    return fact_events.where(F.col("is_known_user")).groupBy(
        "user_id", F.trunc("event_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.bit_or(F.expr("shiftleft(1, day(event_date) - 1)")).alias("days"),
        F.count_if(F.col("is_engagement_event") == 1).alias("engagement_events"),
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
        F.count_if(F.col("event_date") >= long_start).alias("events_last_30d"),
        F.count_if(F.col("event_date") >= short_start).alias("events_last_7d"),
    )


def merge_active_months(months: DataFrame) -> DataFrame:
    """One row per user and month from any number of them."""
    return months.groupBy("user_id", "month").agg(
        F.sum("total_events").alias("total_events"), F.bit_or("days").alias("days"),
        F.sum("engagement_events").alias("engagement_events"),
        F.min("first_event_date").alias("first_event_date"), F.max("last_event_date").alias("last_event_date"),
        F.sum("events_last_30d").alias("events_last_30d"), F.sum("events_last_7d").alias("events_last_7d"))


def events_agg_from_months(months: DataFrame) -> DataFrame:
    """The event rollup per user from one row per user and month."""
    return months.groupBy("user_id").agg(
        F.sum("total_events").alias("total_events"),
        F.coalesce(F.sum(F.bit_count("days")), F.lit(0)).alias("active_days"),
        F.sum("engagement_events").alias("engagement_events"),
        F.min("first_event_date").alias("first_event_date"), F.max("last_event_date").alias("last_event_date"),
        F.sum("events_last_30d").alias("events_last_30d"), F.sum("events_last_7d").alias("events_last_7d"))


def user_events_agg(fact_events: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG,
                    point_in_time: bool = False) -> DataFrame:
    """Per user: volume, active days, engagement, first and last date, recent counts.

    Undated events count in ``total_events`` only. The trailing windows include their
    first day and have no upper bound. With ``point_in_time`` events dated after the
    reference date are removed first, so the rollup never sees the future.
    """
    if point_in_time:
        fact_events = fact_events.where(F.col("event_date").isNull() | (F.col("event_date") <= _date(cfg.ref_date)))
    return events_agg_from_months(active_months(fact_events, cfg))


def valid_subscriptions(fact_subs: DataFrame) -> DataFrame:
    """Subscriptions of known users with a valid price and a credible duration."""
    return fact_subs.where(F.col("is_known_user") & F.col("is_price_valid")
                           & F.col("is_duration_valid_clean"))


def user_subscription_agg(fact_subs: DataFrame) -> DataFrame:
    """Per user, over valid subscriptions: count, revenue, latest start and end, any active.

    Revenue is one price per row whatever the billing period; the latest start and end
    may come from different rows; the active flag ignores the dates.
    """
    return valid_subscriptions(fact_subs).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_subscriptions"),
        F.sum("price_usd").alias("total_revenue"),
        F.max("start_date").alias("last_sub_start"),
        F.max("end_date").alias("last_sub_end"),
        F.max(F.when(F.col("is_active"), 1).otherwise(0)).alias("has_active_sub"),
    )


def user_survey_agg(fact_surveys: DataFrame) -> DataFrame:
    """Per user: responses, mean NPS and 0-10 CSAT, band shares and last response.

    Shares are fractions of all responses, invalid scores included; means skip NULL.
    """
    category = F.col("nps_category")
    return fact_surveys.where(F.col("is_known_user")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_surveys"),
        F.avg("nps_score").alias("avg_nps_score"),
        F.avg("csat_score_0_to_10").alias("avg_csat_0_to_10"),
        F.avg(F.when(category == "promoter", 1).otherwise(0)).alias("pct_promoter"),
        F.avg(F.when(category == "detractor", 1).otherwise(0)).alias("pct_detractor"),
        F.avg("has_meaningful_comment").alias("pct_with_meaningful_comment"),
        F.max("response_date").alias("last_survey_date"),
    )


def user_experiment_agg(fact_assignments: DataFrame) -> DataFrame:
    """Per user and experiment: last assignment date, variant and treatment flag."""
    # The row staging keeps: latest date, a NULL date first, then the smallest id.
    preferred = F.min(F.struct(
        F.col("assignment_date").isNotNull().alias("_has_date"),
        F.negative(F.unix_date("assignment_date")).alias("_neg_date"),
        F.col("exp_assignment_id"), F.col("variant")))
    return fact_assignments.where(F.col("is_known_user")).groupBy(
        "user_id", "experiment_name").agg(
        F.max("assignment_date").alias("last_assignment_date"),
        preferred["variant"].alias("variant"),
        F.max("is_treatment").alias("is_treatment"),
    )


def churn_label_from_rollups(users: DataFrame, last_events: DataFrame, last_subs: DataFrame,
                             cfg: RetentionConfig = DEFAULT_CONFIG,
                             with_ref_date: bool = False) -> DataFrame:
    """Churn label of every user from their last event and last valid subscription end.

    Churned when either date is strictly before the cutoff (reference date minus the
    churn window); a user with neither is retained. Recency is floored at 0, so future
    events read as active today, and stays NULL without events.
    """
    ref = _date(cfg.ref_date)
    cutoff = _date(cfg.cutoff_date)
    joined = (users.select("user_id")
              .join(merged_by_user(last_events.select("user_id", "last_event_date")), "user_id", "left")
              .join(merged_by_user(last_subs.select("user_id", "last_sub_end")), "user_id", "left"))
    days = F.datediff(ref, F.col("last_event_date"))
    churned = F.when((F.col("last_sub_end") < cutoff) | (F.col("last_event_date") < cutoff), 1) \
        .otherwise(0)
    cols = [F.col("user_id")]
    if with_ref_date:
        cols.append(ref.alias("ref_date"))
    cols += [F.col("last_event_date"), F.col("last_sub_end"),
             F.when(days.isNotNull(), F.greatest(days, F.lit(0))).alias("days_since_last_event"),
             churned.alias("churned_as_of_ref_date")]
    return joined.select(*cols)


def user_churn_label(users: DataFrame, fact_events: DataFrame, fact_subs: DataFrame,
                     cfg: RetentionConfig = DEFAULT_CONFIG,
                     with_ref_date: bool = False) -> DataFrame:
    """Churn label as of ``cfg.ref_date`` straight from the fact tables."""
    last_events = fact_events.where(F.col("is_known_user")).groupBy("user_id") \
        .agg(F.max("event_date").alias("last_event_date"))
    last_subs = valid_subscriptions(fact_subs).groupBy("user_id") \
        .agg(F.max("end_date").alias("last_sub_end"))
    return churn_label_from_rollups(users, last_events, last_subs, cfg, with_ref_date)
