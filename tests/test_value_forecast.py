"""Revenue forecasts: no look ahead, whole results, and how well they rank payers."""

import datetime as dt

from pyspark.sql import functions as F

from retentionkit.operators.value_forecast import forecast_revenue, standing
from retentionkit.plans.lifecycle import customer_value_forecast
from tests.conftest import data_folder

NOW, UNTIL = dt.date(2024, 6, 30), dt.date(2024, 12, 31)


def _tables(spark, later: bool):
    """Made-up users, activity, payments and responses, with or without those after NOW."""
    users = spark.createDataFrame([("a", dt.date(2024, 1, 1)), ("b", NOW), ("late", dt.date(2024, 7, 1)), ("x", None)],
                                  "user_id string, signup_date date")
    daily = spark.createDataFrame([("a", NOW, 3, 2), ("a", dt.date(2024, 7, 1), 9, 9)],
                                  "user_id string, event_date date, events long, engagements long")
    paid = spark.createDataFrame(
        [("a", dt.date(2024, 6, 1), dt.date(2024, 8, 1), "9.99", "monthly"),
         ("a", dt.date(2024, 7, 1), dt.date(2024, 8, 1), "14.99", "monthly"),
         ("a", dt.date(2024, 12, 31), None, "0.50", "monthly"),
         ("a", dt.date(2025, 1, 1), None, "49.99", "annual")],
        "user_id string, start_date date, end_date date, price string, billing_period string") \
        .withColumn("price_usd", F.col("price").cast("decimal(12,2)"))
    surveys = spark.createDataFrame([("a", dt.date(2024, 7, 2), 9, 5)],
                                    "user_id string, response_date date, nps_score int, csat_score int")
    if not later:
        daily, surveys = daily.where(F.col("event_date") <= NOW), surveys.limit(0)
        paid = paid.where(F.col("start_date") <= NOW)
    return users, daily, paid, surveys


def test_predictors_never_see_later_rows(spark):
    whole = {r["user_id"]: r for r in standing(*_tables(spark, True), NOW, UNTIL).collect()}
    past = {r["user_id"]: r for r in standing(*_tables(spark, False), NOW, UNTIL).collect()}
    assert set(whole) == {"a", "b"}
    assert {u: r["past"] for u, r in whole.items()} == {u: r["past"] for u, r in past.items()}
    assert str(whole["a"]["revenue"]) == "15.49" and whole["b"]["revenue"] == 0


def test_nobody_paid_before_means_no_revenue_expected(spark):
    current = standing(*_tables(spark, True), NOW, UNTIL)
    none = current.withColumn("revenue", F.lit(0).cast("decimal(22,2)"))
    for past in (none, none.limit(0)):
        assert {r["expected_revenue"] for r in forecast_revenue(past, current, "unused").collect()} == {0.0}


def test_payers_rank_above_others_and_totals_agree(spark):
    rows = customer_value_forecast(spark, data_folder("sf0.1")).collect()
    payers = [r["expected_revenue"] for r in rows if r["actual_revenue"] > 0]
    others = [r["expected_revenue"] for r in rows if r["actual_revenue"] == 0]
    right = sum((p > o) + (p == o) / 2 for p in payers for o in others)
    assert right / len(payers) / len(others) > 0.9
    actual = float(sum(r["actual_revenue"] for r in rows))
    assert abs(sum(r["expected_revenue"] for r in rows) - actual) < 0.3 * actual, (sum(payers) + sum(others), actual)
    assert min(r["expected_revenue"] for r in rows) >= 0
