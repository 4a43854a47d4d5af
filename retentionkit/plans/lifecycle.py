"""Jobs on the life of users: cohorts, growth, the trial funnel, renewals, segments and forecasts."""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from retentionkit.config import DEFAULT_CONFIG
from retentionkit.operators import (early_warning, growth, lifecycle, renewal_hazards as hazards, segments, staging,
                                    star, value_forecast)
from retentionkit.plans.reports import warehouse_for
from retentionkit.sources.feeds import read_feeds_parquet
from retentionkit.sources.store import TableStore


CENTS = replace(DEFAULT_CONFIG, price_scale=2)


def _subscriptions_with_cents(spark: SparkSession, folder: str) -> DataFrame:
    subs = staging.stg_subscriptions(read_feeds_parquet(spark, folder).subscriptions,
                                     warehouse_for(spark, folder).stg_users, CENTS)
    return star.fact_subscriptions_clean(subs, CENTS)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Who of each signup month is still active, and what they have paid, month by month."""
    wh = warehouse_for(spark, folder)
    return lifecycle.cohort_retention(wh.dim_users, wh.fact_events, _subscriptions_with_cents(spark, folder), CENTS)


def trial_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """From opening the app to a subscription, per acquisition channel."""
    wh = warehouse_for(spark, folder)
    return lifecycle.trial_funnel(wh.dim_users, wh.fact_events, wh.fact_subscriptions_clean)


def renewal_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a subscription is renewed, by days since it ended."""
    return lifecycle.renewal_curve(warehouse_for(spark, folder).fact_subscriptions_clean)


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """New, retained, returned and lapsed users of every month."""
    return growth.monthly_growth(warehouse_for(spark, folder).fact_events)


def renewal_hazards(spark: SparkSession, folder: str) -> DataFrame:
    """How traits of a subscription and its user speed up or slow down the renewal."""
    wh = warehouse_for(spark, folder)
    observed = TableStore.fresh(spark, "renewals").write(
        hazards.renewal_traits(lifecycle.renewal_waits(wh.fact_subscriptions_clean), wh.dim_users), "analytics", "renewals")
    return hazards.renewal_hazards(observed)


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Five behavioural segments of users; their profile is written beside them."""
    return segments.segment_users(warehouse_for(spark, folder).ftr_churn, TableStore.fresh(spark, "segments"))


def churn_early_warning(spark: SparkSession, folder: str) -> DataFrame:
    """Risk of each active user to lapse within the churn window before the reference date."""
    store = TableStore.fresh(spark, "early-warning")
    daily = store.write(early_warning.daily_activity(warehouse_for(spark, folder).fact_events), "analytics", "daily_activity")
    horizon = DEFAULT_CONFIG.churn_days + 1
    as_of = DEFAULT_CONFIG.ref_date - _dt.timedelta(days=horizon)
    scores = early_warning.lapse_risk(daily, as_of, horizon, store.path("models", "lapse_risk"))
    return store.write(scores, "analytics", "lapse_scores")


def customer_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """What each user is expected to pay in the second half of the reference year, beside what they paid."""
    wh, store = warehouse_for(spark, folder), TableStore.fresh(spark, "value-forecast")
    year = DEFAULT_CONFIG.ref_date.year
    earlier, now, until = _dt.date(year - 1, 12, 31), _dt.date(year, 6, 30), _dt.date(year, 12, 31)
    daily = store.write(early_warning.daily_activity(wh.fact_events), "analytics", "daily_activity")
    paid = store.write(value_forecast.payments(_subscriptions_with_cents(spark, folder)), "analytics", "payments")
    past, current = (
        store.write(value_forecast.standing(wh.dim_users, daily, paid, wh.fact_survey_responses, *days), "analytics", name)
        for name, days in (("past_users", (earlier, now)), ("current_users", (now, until))))
    forecasts = value_forecast.forecast_revenue(past, current, store.path("models", "paying"))
    return store.write(forecasts, "analytics", "forecasts")
