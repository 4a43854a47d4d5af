"""Engagement lift of experiments, corrected for how active users were before assignment."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT_CONFIG

DAYS = 30
#: Two-sided 5% point of the normal distribution.
CRITICAL = 1.959964
#: Smaller standard errors are rounding, not spread.
SMALLEST_ERROR = 1e-9


def adjusted_lift(assignments: DataFrame, fact_events: DataFrame,
                  ref_date: _dt.date = DEFAULT_CONFIG.ref_date) -> DataFrame:
    """Per experiment: users of both arms, lift, adjusted lift, its standard error and significance.

    Compares engagement events of the ``DAYS`` days from assignment. The adjusted lift takes off
    what activity in the ``DAYS`` days before predicts (regression on it, both arms together),
    which removes chance differences between the arms and narrows the error. Assignments whose
    days are not complete by ``ref_date`` are left out.
    """
    assigned = assignments.where(
        F.col("is_known_user") & F.col("variant").isin("control", "treatment") & F.col("experiment_name").isNotNull()
        & (F.col("assignment_date") <= F.lit(ref_date - _dt.timedelta(days=DAYS - 1)))).select(
        "exp_assignment_id", "user_id", "experiment_name", "variant", "assignment_date")
    # One row per user and day, however many events.
    daily = fact_events.where((F.col("is_engagement_event") == 1) & F.col("event_date").isNotNull()) \
        .groupBy("user_id", "event_date").agg(F.count(F.lit(1)).alias("events"))
    since = F.datediff("event_date", "assignment_date")

    def events_when(condition):
        return F.sum(F.when(condition, F.col("events")).otherwise(0)).cast("double")

    users = assigned.join(daily, "user_id", "left").groupBy(
        "experiment_name", "variant", "user_id", "exp_assignment_id").agg(
        events_when(since.between(0, DAYS - 1)).alias("y"), events_when(since.between(-DAYS, -1)).alias("x"))

    def arm(name: str):
        def inside(column: str):
            return F.when(F.col("variant") == name, F.col(column))
        return [F.count_if(F.col("variant") == name).alias(f"{name}_users"),
                F.avg(inside("y")).alias(f"{name}_y"), F.avg(inside("x")).alias(f"{name}_x"),
                F.var_samp(inside("y")).alias(f"{name}_yy"), F.var_samp(inside("x")).alias(f"{name}_xx"),
                F.covar_samp(inside("x"), inside("y")).alias(f"{name}_xy")]

    arms = users.groupBy("experiment_name").agg(
        *arm("control"), *arm("treatment"), F.covar_pop("x", "y").alias("xy"), F.var_pop("x").alias("xx"))
    slope = F.when(F.col("xx") > 0, F.col("xy") / F.col("xx")).otherwise(0.0)
    arms = arms.withColumn("slope", slope)

    def spread(name: str):
        variance = F.col(f"{name}_yy") + F.col("slope") ** 2 * F.col(f"{name}_xx") - 2 * F.col("slope") * F.col(f"{name}_xy")
        return F.greatest(variance, F.lit(0.0)) / F.col(f"{name}_users")

    enough = (F.col("control_users") > 1) & (F.col("treatment_users") > 1)
    lift = F.col("treatment_y") - F.col("control_y")
    result = arms.select(
        "experiment_name", "control_users", "treatment_users", lift.alias("lift"),
        (lift - F.col("slope") * (F.col("treatment_x") - F.col("control_x"))).alias("adjusted_lift"),
        F.when(enough, F.sqrt(spread("treatment") + spread("control"))).alias("standard_error"))
    error = F.col("standard_error")
    return result.withColumn("significant", F.coalesce(
        (error >= SMALLEST_ERROR) & (F.abs("adjusted_lift") > CRITICAL * error), F.lit(False)))
