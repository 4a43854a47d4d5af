"""What each user will pay over the coming months, from what was known before.

A model learns from users as they stood at an earlier date, with outcomes complete by the day
of the forecast, how likely a user is to start a paid subscription. The forecast is that
probability times what the users who did so paid on average.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentionkit.operators.early_warning import WINDOWS

MONEY = "decimal(22,2)"


def _days_before(as_of: _dt.date, day: str) -> Column:
    return F.datediff(F.lit(as_of), day)


def payments(fact_subs: DataFrame) -> DataFrame:
    """Subscriptions that count as revenue, in whole or in part on the day they start."""
    return fact_subs.where(F.col("is_duration_valid_clean") & F.col("price_usd").isNotNull()) \
        .select("user_id", "start_date", "end_date", "price_usd", "billing_period")


def standing(users: DataFrame, daily: DataFrame, paid: DataFrame, surveys: DataFrame,
             as_of: _dt.date, until: _dt.date) -> DataFrame:
    """Users who had signed up by ``as_of``, as they stood on that day.

    ``past`` has the predictors, drawn only from events, responses and subscription starts up
    to ``as_of``; an end after that day counts as still running. ``revenue`` is what the user
    then paid up to ``until``.
    """
    idle = _days_before(as_of, "event_date")
    activity = daily.where(idle >= 0).groupBy("user_id").agg(F.array(
        F.min(idle), F.max(idle), F.count(F.lit(1)), F.sum(F.col("events") - F.col("engagements")),
        *(F.sum(F.when(idle < days, F.col("events")).otherwise(0)) for days in WINDOWS)).alias("activity"))
    since, ended = _days_before(as_of, "start_date"), F.greatest(_days_before(as_of, "end_date"), F.lit(0))
    bought = paid.where(since >= 0).groupBy("user_id").agg(F.array(
        F.count(F.lit(1)), F.sum("price_usd"), F.max("price_usd"), F.min(since), F.max(since), F.min(ended),
        F.count_if(ended == 0), F.count_if(F.col("billing_period") == "annual")).cast("array<double>").alias("bought"))
    answered = surveys.where(F.col("response_date") <= F.lit(as_of)).groupBy("user_id").agg(F.array(
        F.count(F.lit(1)), F.avg("nps_score"), F.avg("csat_score")).alias("answered"))
    revenue = paid.where((since < 0) & (F.col("start_date") <= F.lit(until))) \
        .groupBy("user_id").agg(F.sum("price_usd").alias("revenue"))
    joined = users.where(F.col("signup_date") <= F.lit(as_of)).select(
        "user_id", _days_before(as_of, "signup_date").cast("double").alias("tenure"))
    for part in (activity, bought, answered, revenue):
        joined = joined.join(part, "user_id", "left")

    def filled(name: str, size: int) -> list[Column]:
        # On a logarithmic scale, with 0 for what never happened.
        return [F.coalesce(F.log1p(F.get(name, F.lit(i)) + 1), F.lit(0.0)) for i in range(size)]

    past = F.array(F.log1p("tenure"), *filled("activity", 4 + len(WINDOWS)), *filled("bought", 8),
                   *filled("answered", 3))
    return joined.select("user_id", past.alias("past"),
                         F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))


def forecast_revenue(past: DataFrame, current: DataFrame, model_path: str) -> DataFrame:
    """``expected_revenue`` of every user of ``current``, learned from ``past``, beside what they paid.

    Both come from ``standing``. The fitted model is saved at ``model_path``. If all users to learn
    from paid, or none did, there is no model and everyone is expected to pay their average.
    """
    paying = (F.col("revenue") > 0).cast("int")
    users, payers, total = past.agg(F.count(F.lit(1)), F.coalesce(F.sum(paying), F.lit(0)), F.sum("revenue")).first()
    average = float(total) / payers if payers else 0.0
    if payers in (0, users):
        return current.select("user_id", F.lit(average).alias("expected_revenue"),
                              F.col("revenue").alias("actual_revenue"))
    model = LogisticRegression(featuresCol="vector", labelCol="paying", regParam=0.01).fit(
        past.select(array_to_vector("past").alias("vector"), paying.alias("paying")))
    model.write().save(model_path)
    scored = model.transform(current.withColumn("vector", array_to_vector("past")))
    return scored.select("user_id", (vector_to_array("probability")[1] * average).alias("expected_revenue"),
                         F.col("revenue").alias("actual_revenue"))
