"""Risk of lapsing in the coming weeks, judged from past activity only.

A model learns from users as they stood one horizon earlier, whose outcome is known by the
day of scoring. Its predictors are counts of past events; nothing dated after the day of
scoring, and no attribute that may have been updated since, has any influence.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days back over which activity is counted.
WINDOWS = (7, 14, 30, 60, 120)


def daily_activity(fact_events: DataFrame) -> DataFrame:
    """Events of known users per user and day."""
    return fact_events.where(F.col("is_known_user") & F.col("event_date").isNotNull()) \
        .groupBy("user_id", "event_date").agg(
            F.count(F.lit(1)).alias("events"), F.sum("is_engagement_event").alias("engagements"))


def snapshot(daily: DataFrame, as_of: _dt.date, horizon: int) -> DataFrame:
    """Users active in the ``horizon`` days up to ``as_of``, as they stood on that day.

    ``past`` has the predictors; ``churned`` is 1 without activity in the next ``horizon`` days.
    """
    age = F.datediff(F.lit(as_of), "event_date")
    past = age >= 0
    counts = [F.min(F.when(past, age)), F.max(F.when(past, age))]
    for days in WINDOWS:
        recent = past & (age < days)
        counts += [F.count_if(recent), F.sum(F.when(recent, F.col("events")).otherwise(0))]
    counts += [F.count_if(past), F.sum(F.when(past, F.col("events") - F.col("engagements")).otherwise(0))]
    users = daily.groupBy("user_id").agg(
        counts[0].alias("idle_days"), F.array(*(F.log1p(c.cast("double")) for c in counts)).alias("past"),
        (1 - F.max(F.when(age.between(-horizon, -1), 1).otherwise(0))).alias("churned"))
    return users.where(F.col("idle_days") < horizon).drop("idle_days")


def lapse_risk(daily: DataFrame, as_of: _dt.date, horizon: int, model_path: str) -> DataFrame:
    """``churn_probability`` of every user active before ``as_of``, beside what happened.

    The fitted model is saved at ``model_path``. If all users to learn from had the same
    outcome there is no model and that outcome is every probability (0 if there are none).
    """
    known = snapshot(daily, as_of - _dt.timedelta(days=horizon), horizon)
    current = snapshot(daily, as_of, horizon)
    outcomes = [r[0] for r in known.select("churned").distinct().collect()]
    if len(outcomes) < 2:
        return current.select("user_id", F.lit(float(sum(outcomes))).alias("churn_probability"), "churned")
    model = LogisticRegression(featuresCol="vector", labelCol="churned", regParam=0.01).fit(
        known.withColumn("vector", array_to_vector("past")))
    model.write().save(model_path)
    scored = model.transform(current.withColumn("vector", array_to_vector("past")))
    return scored.select("user_id", vector_to_array("probability")[1].alias("churn_probability"), "churned")
