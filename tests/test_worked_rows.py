"""Tables and reports against results worked out by hand.

All rows are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from retentionkit.functions.stats import normal_two_sided_p, erfc
from retentionkit.operators import insights, quality, rollups
from retentionkit.operators.staging import stg_events, stg_experiment_assignments, stg_subscriptions, stg_users
from retentionkit.plans import landing
from retentionkit.session import run_folder
from retentionkit.sources.feeds import FEED_COLUMNS
from retentionkit.sources.store import TableStore
from retentionkit.streaming import events as streaming

D = dt.date


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def raw_feed(spark, feed, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FEED_COLUMNS[feed]))


def raw_users(spark, rows):
    return raw_feed(spark, "users_raw", rows)


@pytest.fixture
def known(spark):
    return spark.createDataFrame([("u1",), ("u2",)], "user_id string")


def test_staged_events(spark, known):
    raw = raw_feed(spark, "events_raw", [
        ("e1", "u1", "2024-01-02T03:04:05", " appOpen ", "s1", "Windows Phone", "Web"),
        ("e1", "u1", "2024-01-02T03:04:05", " appOpen ", "s1", "Windows Phone", "Web"),
        ("e2", "U1", "2024-01-02 00:00:00", "login", " ", "smart_tv", "linux"),
        ("e3", None, "2024-01-02\n", None, None, None, None),
        ("e4", "u2", "1704153600", "Cancel", "s2", " iOS", "PlayStation"),
        ("e5", "u2", "2024/01/02 10:00", "view_pay", "", "ANDROID", ""),
        ("e6", "u2", "2024-02-30T00:00:00", "start_trial", "s", "web", "ios")])
    at, day = dt.datetime(2024, 1, 2, 3, 4, 5), D(2024, 1, 2)
    first = ("e1", "u1", at, day, "app_open", "s1", "other", "web", True)
    staged = stg_events(raw, known)
    assert staged.columns == ["event_id", "user_id", "event_timestamp", "event_date", "event_type", "session_id",
                              "device_type", "platform", "is_known_user"]
    assert rows_of(staged) == [
        first, first, ("e2", "U1", dt.datetime(2024, 1, 2), day, None, None, None, None, False),
        ("e3", None, None, None, None, None, None, None, False),
        ("e4", "u2", None, None, "cancel", "s2", "ios", "other", True),
        ("e5", "u2", None, None, "view_paywall", None, "android", None, True),
        ("e6", "u2", None, None, "start_trial", "s", "web", "ios", True)]


def test_staged_subscriptions(spark, known):
    raw = raw_feed(spark, "subscriptions_raw", [
        ("s1", "u1", "2024-1-1", "2024-01-31", " Monthly", "9.99", "True"),
        ("s2", "u1", "2024-01-01", "2024-12-31", "yr", "50.4", "0"),
        ("s3", "u2", "2024-03-01", "2024-02-01", "weekly", "$9.99", "yes"),
        ("s4", "gone", "soon", "ongoing", None, "-5.0", "F"), ("s5", None, None, "2024-01-01", "", "9999.99", None)])
    staged = stg_subscriptions(raw, known)
    got = {r["subscription_id"]: r for r in staged.collect()}
    assert [(r["start_date"], r["end_date"], r["duration_days"]) for _, r in sorted(got.items())] == [
        (D(2024, 1, 1), D(2024, 1, 31), 30), (D(2024, 1, 1), D(2024, 12, 31), 365), (D(2024, 3, 1), D(2024, 2, 1), -29),
        (None, None, None), (None, D(2024, 1, 1), None)]
    assert [r["billing_period"] for _, r in sorted(got.items())] == ["monthly", "annual", None, None, None]
    assert [r["is_active"] for _, r in sorted(got.items())] == [True, False, None, False, None]
    assert [r["is_known_user"] for _, r in sorted(got.items())] == [True, True, True, False, False]
    assert [r["is_duration_valid"] for _, r in sorted(got.items())] == [True, True, False, False, False]
    assert [r["is_price_valid"] for _, r in sorted(got.items())] == [
        got[s]["price_usd"] is not None for s in sorted(got)] and got["s3"]["price_usd"] is None


ASSIGNED = [("a1", "u1", "Onboarding_V2", "cntrl", "1/5/2024"), ("a1", "u1", "Onboarding_V2", "cntrl", "1/5/2024"),
            ("a2", "u1", " onboarding_v2 ", "TreatmentT", "2024-02-01"), ("a4", "u2", "x", "control", "3/1/2024"),
            ("a3", "u2", "x", "holdout", "03/01/2024"), ("a5", "gone", "x", "control", "junk"),
            ("a6", "gone", "x", "treatment", "1/1/2024")]


def test_staged_assignments_and_conflicts(spark, known):
    raw = raw_feed(spark, "experiment_assignments_raw", ASSIGNED)
    staged = stg_experiment_assignments(raw, known).select(
        "exp_assignment_id", "user_id", "experiment_name", "assignment_date", "variant", "is_known_user")
    assert rows_of(staged) == [
        ("a2", "u1", "onboarding_v2", D(2024, 2, 1), "treatment", True), ("a3", "u2", "x", D(2024, 3, 1), None, True),
        ("a5", "gone", "x", None, "control", False)]
    conflicts = quality.assignment_conflicts(raw, known)
    assert conflicts.columns == ["user_id", "experiment_name", "assignment_rows", "distinct_variants", "kept_variant",
                                 "is_known_user"]
    assert rows_of(conflicts) == [("gone", "x", 2, 2, "control", False), ("u1", "onboarding_v2", 3, 2, "treatment", True)]


EVENTS = [  # user_id, known, date, weekday, engagement
    ("u1", True, D(2024, 12, 29), 0, 1), ("u1", True, D(2024, 12, 29), 0, 0), ("u1", True, D(2024, 12, 22), 0, 1),
    ("u2", True, D(2024, 11, 3), 0, 0), ("u2", True, None, None, 1), ("x", False, D(2024, 12, 29), 0, 1),
    ("y", False, D(2024, 12, 29), 0, 0), (None, False, D(2024, 12, 29), 0, 0), ("x", False, None, None, 0)]


@pytest.fixture
def events(spark):
    return spark.createDataFrame(EVENTS, "user_id string, is_known_user boolean, event_date date, "
                                         "event_day_of_week int, is_engagement_event int")


def test_user_events(events):
    assert rows_of(rollups.user_events_agg(events)) == [
        ("u1", 3, 2, 2, D(2024, 12, 22), D(2024, 12, 29), 3, 2), ("u2", 2, 1, 1, D(2024, 11, 3), D(2024, 11, 3), 0, 0)]


def test_weekday_usage(events):
    usage = insights.usage_by_weekday(events)
    assert usage.columns == ["event_day_of_week", "events", "engagement_events", "active_users", "user_days"]
    assert rows_of(usage) == [(0, 4, 2, 2, 3)]


def test_orphan_monitor(events):
    users = events.where("is_known_user").select("user_id").distinct()
    arriving = events.drop("is_known_user")
    monitor = streaming.orphan_monitor_table(streaming.user_day_counts(arriving), users)
    assert monitor.columns == ["event_date", "orphan_events", "distinct_ids", "null_ids"]
    assert rows_of(monitor) == [(None, 1, 1, 0), (D(2024, 12, 29), 3, 2, 1)] or \
        rows_of(monitor) == [(D(2024, 12, 29), 3, 2, 1), (None, 1, 1, 0)]


def test_subscriptions(spark):
    subs = spark.createDataFrame([
        ("a", "u1", True, True, True, 10, D(2024, 1, 1), D(2024, 1, 31), 30, False),
        ("b", "u1", True, True, True, 20, D(2023, 1, 1), D(2024, 3, 1), 425, True),
        ("c", "u1", True, False, True, 9999, D(2024, 5, 1), D(2024, 6, 1), 31, True),
        ("d", "u2", True, True, False, 5, None, None, None, True)],
        "subscription_id string, user_id string, is_known_user boolean, is_price_valid boolean, "
        "is_duration_valid_clean boolean, price_usd int, start_date date, end_date date, duration_days int, "
        "is_active boolean")
    assert rows_of(rollups.user_subscription_agg(subs)) == [("u1", 2, 30, D(2024, 1, 1), D(2024, 3, 1), 1)]
    features = spark.createDataFrame([("u1", 2, 1, 0), ("u2", 0, 0, 1), ("u3", 0, 0, 0)],
                                     "user_id string, num_subscriptions long, has_active_sub int, churned int")
    tenure = insights.subscription_tenure(features, rollups.valid_subscriptions(subs))
    assert tenure.columns == ["num_subscriptions", "has_active_sub", "users", "mean_tenure_days",
                              "churned_users", "churn_rate"]
    assert rows_of(tenure) == [(0, 0, 2, 0.0, 1, 0.5), (2, 1, 1, 455.0, 0, 0.0)]


def test_surveys(spark):
    surveys = spark.createDataFrame([
        ("u1", True, 10, "promoter", 8.0, 1, D(2024, 1, 2)), ("u1", True, 3, "detractor", None, 0, D(2024, 1, 5)),
        ("u1", True, None, None, 6.0, 0, None), ("x", False, 9, "promoter", 2.0, 1, D(2024, 1, 1))],
        "user_id string, is_known_user boolean, nps_score int, nps_category string, csat_score_0_to_10 double, "
        "has_meaningful_comment int, response_date date")
    (row,) = rows_of(rollups.user_survey_agg(surveys))
    assert row[:2] == ("u1", 3) and row[-1] == D(2024, 1, 5)
    assert row[2:-1] == pytest.approx((6.5, 7.0, 1 / 3, 1 / 3, 1 / 3))


def test_assignments(spark):
    rows = [("a2", "u1", "e", True, D(2024, 1, 1), "control", 0), ("a1", "u1", "e", True, D(2024, 2, 1), "treatment", 1),
            ("a3", "x", "e", False, D(2024, 1, 1), "control", 0)]
    assignments = spark.createDataFrame(rows, "exp_assignment_id string, user_id string, experiment_name string, "
                                              "is_known_user boolean, assignment_date date, variant string, is_treatment int")
    assert rows_of(rollups.user_experiment_agg(assignments)) == [("u1", "e", D(2024, 2, 1), "treatment", 1)]


def test_value_counts(spark):
    counts = quality.value_counts([(spark.createDataFrame([("a",), ("a",), (None,)], "plan_type string"), "plan_type")])
    assert counts.columns == ["dimension", "value", "n"]
    assert [tuple(r) for r in counts.collect()] == [("plan_type", "a", 2), ("plan_type", None, 1)]


def test_normal_tail(spark):
    values = [x / 8 for x in range(-40, 80)]
    got = spark.createDataFrame([(x,) for x in values], "x double").select("x", erfc(F.col("x")), normal_two_sided_p(F.col("x")))
    for x, tail, p in got.collect():
        assert tail == pytest.approx(math.erfc(x), abs=1e-12) and 0 <= p <= 1


def test_users_merge_into_a_lasting_table(spark):
    batches = [[("u1", "2024-01-01", "usa", "30", "f", "free", "fb", "ios"), ("u2", "2024-01-01", "uk", "40", "m", "basic", "fb", "web")],
               [("u1", "2024-03-01", "usa", "31", "f", "premium", "fb", "ios")]]
    whole = rows_of(stg_users(raw_users(spark, sum(batches, []))))
    for order in ([0, 1, 1], [1, 0, 1]):
        output = run_folder(spark, "test-merge")
        for i in order:
            landing.merge_users(spark, raw_users(spark, batches[i]), output)
        # A merge that stops before it is published leaves the last version current.
        TableStore.next_version(spark, output).write(spark.range(1), "transform", "stg_users")
        assert rows_of(TableStore.current(spark, output).read("transform", "stg_users")) == whole
