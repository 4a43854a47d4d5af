"""What moves the number of active users from month to month."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIRST_MONTH, LAST_MONTH = _dt.date(2023, 1, 1), _dt.date(2024, 12, 1)


def monthly_growth(fact_events: DataFrame, first: _dt.date = FIRST_MONTH, last: _dt.date = LAST_MONTH) -> DataFrame:
    """Per month from ``first`` to ``last``: active users, and who is new, stayed, came back or lapsed.

    Only events of known users count. A user is new without activity in any earlier month,
    retained with activity in the month before, and returned with none there but some before
    it. Lapsed users were active the month before and are not in this one.
    """
    month = F.trunc("event_date", "month")
    active = fact_events.where(F.col("is_known_user") & (month <= F.lit(last))) \
        .select("user_id", month.alias("month")).distinct()
    # From here on a user has one row per month, however busy.
    by_user = Window.partitionBy("user_id").orderBy("month")
    after = F.add_months("month", 1)
    steps = active.select("month", after.alias("after"), F.lag("month").over(by_user).alias("before"),
                          (~F.lead("month").over(by_user).eqNullSafe(after)).alias("lapses"))
    stayed = F.col("before") == F.add_months("month", -1)
    counts = steps.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_users"), F.count_if(F.col("before").isNull()).alias("new_users"),
        F.count_if(stayed).alias("retained_users"), F.count_if(~stayed).alias("returned_users"))
    lapsed = steps.where("lapses").groupBy(F.col("after").alias("month")).agg(F.count(F.lit(1)).alias("lapsed_users"))
    months = fact_events.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month"))
    names = ("active_users", "new_users", "retained_users", "returned_users", "lapsed_users")
    return months.join(counts, "month", "left").join(lapsed, "month", "left").select(
        "month", *(F.coalesce(name, F.lit(0)).alias(name) for name in names))
