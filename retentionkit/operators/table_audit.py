"""Audit figures of the built tables: row counts, date coverage, value ranges, broken rules.

All figures of a table come from one aggregate, so each table is read once for them. Each
figure is named ``check/item/metric``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: First and last dates, per table: name in the audit and column.
FIRST_DATES = {"dim_users": ("min_signup", "signup_date"), "fact_events": ("min_event", "event_date"),
               "fact_subscriptions_clean": ("min_sub_start", "start_date")}
LAST_DATES = {"dim_users": ("max_signup", "signup_date"), "fact_events": ("max_event", "event_date"),
              "fact_subscriptions_clean": ("max_sub_end", "end_date")}
RANGES = {"fact_subscriptions_clean": ("duration_days", "price_usd"), "ftr_churn": ("days_since_last_event",)}


def table_measures(table: str) -> dict[str, Column]:
    """What to measure of ``table``, by name."""
    measures = {f"row_counts/{table}/rows": F.count(F.lit(1))}
    for reduce, dates in ((F.min, FIRST_DATES), (F.max, LAST_DATES)):
        if table in dates:
            name, column = dates[table]
            measures[f"date_coverage/all/{name}"] = reduce(column)
    for column in RANGES.get(table, ()):
        value = F.col(column).cast("double")
        measures |= {f"numeric_ranges/{column}/min_value": F.min(value), f"numeric_ranges/{column}/max_value": F.max(value)}
    if table == "fact_subscriptions_clean":
        broken = F.coalesce(F.col("duration_days") < 0, F.lit(False))
        measures["rule_violations/all/negative_duration"] = F.count_if(broken)
    return measures


def table_figures(name: str, table: DataFrame) -> DataFrame:
    """All figures of ``table`` as rows of (check, item, metric, value)."""
    measures = table_measures(name)
    figures = []
    for key in measures:
        check, item, metric = key.split("/")
        figures.append(F.struct(F.lit(check).alias("check"), F.lit(item).alias("item"), F.lit(metric).alias("metric"),
                                F.col(f"`{key}`").cast("string").alias("value")))
    return table.agg(*(column.alias(key) for key, column in measures.items())).select(F.inline(F.array(*figures)))
