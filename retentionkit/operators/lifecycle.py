"""How users move through their life with the app: cohorts, the way to a trial, renewals."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT_CONFIG, RetentionConfig
from retentionkit.operators.rollups import valid_subscriptions

#: Steps to a trial in the order in which they have to happen.
FUNNEL_EVENTS = ("app_open", "view_paywall", "start_trial")


def _month_index(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def cohort_retention(users: DataFrame, fact_events: DataFrame, fact_subs: DataFrame,
                     cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per signup month and month since then: active users, revenue and revenue so far per user.

    Every month up to that of the reference date has a row. Revenue counts one price per
    subscription with a credible duration, in the month it starts; build ``fact_subs`` with a
    ``price_scale`` of 2 to keep cents. Users without a signup date are left out.
    """
    last = cfg.ref_date.year * 12 + cfg.ref_date.month
    members = users.where(F.col("signup_month").isNotNull()).select("user_id", "signup_month")
    cohorts = members.groupBy("signup_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    age = F.lit(last) - _month_index(F.col("signup_month"))
    months = cohorts.where(age >= 0).withColumn("month_number", F.explode(F.sequence(F.lit(0), age)))

    def by_month(dated: DataFrame, measure: Column) -> DataFrame:
        since = (F.col("month") - _month_index(F.col("signup_month"))).alias("month_number")
        return dated.join(members, "user_id").groupBy("signup_month", since).agg(measure)

    # One row per user and month before the join, so a busy user is no heavier than others.
    active = by_month(
        fact_events.where(F.col("event_date").isNotNull())
        .select("user_id", _month_index(F.col("event_date")).alias("month")).distinct(),
        F.count(F.lit(1)).alias("active_users"))
    paid = by_month(
        fact_subs.where(F.col("is_duration_valid_clean") & F.col("price_usd").isNotNull())
        .groupBy("user_id", _month_index(F.col("start_date")).alias("month"))
        .agg(F.sum("price_usd").alias("paid")),
        F.sum("paid").alias("revenue"))
    keys = ["signup_month", "month_number"]
    so_far = Window.partitionBy("signup_month").orderBy("month_number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(22,2)")
    return months.join(active, keys, "left").join(paid, keys, "left").withColumns({
        "active_users": F.coalesce("active_users", F.lit(0)).cast("long"), "revenue": revenue,
    }).select(*keys, "cohort_users", "active_users",
              (F.col("active_users") / F.col("cohort_users")).alias("retention_rate"), "revenue",
              (F.sum("revenue").over(so_far).cast("double") / F.col("cohort_users")).alias("revenue_per_user"))


def trial_starts(fact_events: DataFrame) -> DataFrame:
    """Per user: how many steps of ``FUNNEL_EVENTS`` they did in order, and the date of the last.

    ``steps`` is 0 to 3 and ``trial_date`` the earliest day on which all three were done.
    Each day is first reduced to what it does to a user who starts it after 0, 1 or 2 steps,
    so a user's days, not their events, come together in one place.
    """
    step = F.array_position(F.array(*map(F.lit, FUNNEL_EVENTS)), F.col("event_type")).cast("int") - 1
    steps = fact_events.where(F.col("event_timestamp").isNotNull() & F.col("event_type").isin(*FUNNEL_EVENTS)) \
        .select("user_id", "event_date", F.struct("event_timestamp", step.alias("step")).alias("event"))
    # Events at the same time are in the order of their steps, so they can follow each other.
    days = steps.groupBy("user_id", "event_date").agg(F.sort_array(F.collect_set("event")).alias("events"))
    after = F.array(*(F.aggregate("events", F.lit(done), lambda at, e: F.when(e["step"] == at, at + 1).otherwise(at))
                      for done in range(len(FUNNEL_EVENTS))), F.lit(len(FUNNEL_EVENTS)))
    days = days.select("user_id", F.struct("event_date", after.alias("after")).alias("day"))

    def live(state: Column, day: Column) -> Column:
        at = day["after"][state["steps"]]
        reached = (at == len(FUNNEL_EVENTS)) & state["trial_date"].isNull()
        return F.struct(at.alias("steps"),
                        F.when(reached, day["event_date"]).otherwise(state["trial_date"]).alias("trial_date"))

    start = F.struct(F.lit(0).alias("steps"), F.lit(None).cast("date").alias("trial_date"))
    lived = F.aggregate(F.sort_array(F.collect_list("day")), start, live)
    return days.groupBy("user_id").agg(lived.alias("lived")).select("user_id", "lived.*")


def trial_funnel(users: DataFrame, fact_events: DataFrame, fact_subs: DataFrame) -> DataFrame:
    """Per acquisition channel: users who opened the app, saw the paywall, tried and subscribed.

    Each step has to follow the one before, at the same time at the earliest; a subscription
    has to start on the day of the trial or later. Undated events do not count.
    """
    paid = valid_subscriptions(fact_subs).groupBy("user_id").agg(F.max("start_date").alias("last_start"))
    joined = users.select("user_id", "acquisition_channel") \
        .join(trial_starts(fact_events), "user_id", "left").join(paid, "user_id", "left")
    return joined.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("users"),
        *(F.count_if(F.col("steps") >= n).alias(name)
          for n, name in enumerate(("opened", "viewed_paywall", "started_trial"), 1)),
        F.count_if(F.col("last_start") >= F.col("trial_date")).alias("subscribed"),
    ).withColumn("conversion_rate", F.col("subscribed") / F.col("users"))


def renewal_waits(fact_subs: DataFrame, ref_date: _dt.date = DEFAULT_CONFIG.ref_date) -> DataFrame:
    """Ended subscriptions with ``renewed``, ``wait_days`` and ``earlier``.

    A subscription is renewed by its user's next one that starts on its last day or later. For
    those not renewed, the wait runs up to ``ref_date``. ``earlier`` counts the user's other
    subscriptions that started before it.
    """
    valid = valid_subscriptions(fact_subs)
    # At most one entry per day and user; the two ids tell whether a start is another's.
    starts = valid.where(F.col("start_date") <= F.lit(ref_date)).groupBy("user_id", "start_date").agg(
        F.min("subscription_id").alias("low"), F.max("subscription_id").alias("high"),
        F.count(F.lit(1)).alias("subscriptions")).groupBy("user_id").agg(
        F.collect_list(F.struct("start_date", "low", "high", "subscriptions")).alias("starts"))
    ended = valid.where(F.col("end_date") <= F.lit(ref_date)).join(starts, "user_id", "left")
    own = F.col("subscription_id")
    later = F.filter("starts", lambda s: (s["start_date"] >= F.col("end_date")) & ((s["low"] != own) | (s["high"] != own)))
    renewed_on = F.array_min(F.transform(later, lambda s: s["start_date"]))
    before = F.aggregate("starts", F.lit(0).cast("long"), lambda n, s: n + F.when(
        s["start_date"] < F.col("start_date"), s["subscriptions"]).otherwise(0))
    return ended.select(*fact_subs.columns, renewed_on.isNotNull().alias("renewed"),
                        F.datediff(F.coalesce(renewed_on, F.lit(ref_date)), "end_date").alias("wait_days"),
                        before.alias("earlier"))


def renewal_curve(fact_subs: DataFrame, ref_date: _dt.date = DEFAULT_CONFIG.ref_date) -> DataFrame:
    """Per billing period: probability of renewal by days since the subscription ended.

    Subscriptions not renewed by ``ref_date`` count as at risk up to then (the Kaplan-Meier
    estimate), so recent endings do not pull the curve down.
    """
    waits = renewal_waits(fact_subs, ref_date)
    # From here on there is one row per billing period and number of days.
    days = waits.groupBy("billing_period", "wait_days").agg(
        F.count(F.lit(1)).alias("ended"), F.count_if("renewed").alias("renewed"))
    by_wait = Window.partitionBy("billing_period").orderBy("wait_days")
    at_risk = F.sum("ended").over(by_wait.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    days = days.withColumn("at_risk", at_risk).where("renewed > 0")
    lasting = F.product(1 - F.col("renewed") / F.col("at_risk")).over(
        by_wait.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select("billing_period", "wait_days", "at_risk", "renewed", (1 - lasting).alias("renewal_probability"))
