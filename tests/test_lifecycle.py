"""Cohorts, trial funnel, renewals, segments and early warning against plain statements.

All rows are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from retentionkit.operators import early_warning, lifecycle, segments
from retentionkit.plans.landing import build_from_csv
from retentionkit.plans.warehouse import TABLE_LAYERS, Warehouse
from retentionkit.session import run_folder
from retentionkit.sources.feeds import FEED_COLUMNS, RawFeeds, read_feed_parquet, write_feed_csv
from retentionkit.sources.store import TableStore
from tests.conftest import data_folder

D = dt.date
SUBSCRIPTIONS = ("subscription_id string, user_id string, start_date date, end_date date, billing_period string, "
                 "price_usd decimal(12,2), is_known_user boolean, is_price_valid boolean, is_duration_valid_clean boolean")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def subscription(name, user, start, end, period="monthly", price="9.99", valid=True):
    return name, user, start, end, period, Decimal(price), True, True, valid


def test_cohorts_have_every_month_and_keep_cents(spark):
    users = spark.createDataFrame([("a", D(2024, 10, 1)), ("b", D(2024, 10, 1)), ("c", None), ("d", D(2024, 12, 1))],
                                  "user_id string, signup_month date")
    events = spark.createDataFrame(
        [("a", D(2024, 10, 5)), ("a", D(2024, 10, 6)), ("b", D(2024, 12, 6)), ("a", D(2024, 9, 1)), ("a", D(2025, 1, 1)),
         ("c", D(2024, 10, 5)), ("x", D(2024, 10, 5)), ("b", None)], "user_id string, event_date date")
    subs = spark.createDataFrame(
        [subscription("1", "a", D(2024, 11, 1), D(2024, 12, 1)), subscription("2", "b", D(2024, 11, 9), D(2024, 12, 1), price="0.02"),
         subscription("3", "b", D(2024, 11, 9), D(2024, 12, 1), valid=False)], SUBSCRIPTIONS)
    assert rows_of(lifecycle.cohort_retention(users, events, subs)) == [
        (D(2024, 10, 1), 0, 2, 1, 0.5, Decimal("0.00"), 0.0),
        (D(2024, 10, 1), 1, 2, 0, 0.0, Decimal("10.01"), 5.005),
        (D(2024, 10, 1), 2, 2, 1, 0.5, Decimal("0.00"), 5.005),
        (D(2024, 12, 1), 0, 1, 0, 0.0, Decimal("0.00"), 0.0)]


def test_funnel_equals_trying_every_chain(spark):
    draw = random.Random(5)
    names = [*lifecycle.FUNNEL_EVENTS, "cancel"]
    events, starts = [], []
    for user in range(60):
        for _ in range(draw.randint(0, 15)):
            time = dt.datetime(2024, 1, draw.randint(1, 3), draw.randint(0, 3))
            events += [(str(user), time, draw.choice(names))] * draw.randint(1, 2)
        starts += [(str(user), D(2024, 1, draw.randint(1, 3))) for _ in range(draw.randint(0, 1))]
    events.append(("0", None, "app_open"))
    expected = [60, 0, 0, 0, 0]
    for user in map(str, range(60)):
        times = [[t for u, t, n in events if u == user and n == name and t] for name in lifecycle.FUNNEL_EVENTS]
        expected[1] += bool(times[0])
        expected[2] += any(a <= b for a, b in product(*times[:2]))
        trials = [c for a, b, c in product(*times) if a <= b <= c]
        expected[3] += bool(trials)
        expected[4] += any(s >= c.date() for c in trials for u, s in starts if u == user)
    users = spark.range(60).select(F.col("id").cast("string").alias("user_id"), F.lit("email").alias("acquisition_channel"))
    facts = spark.createDataFrame(events, "user_id string, event_timestamp timestamp_ntz, event_type string") \
        .withColumn("event_date", F.to_date("event_timestamp"))
    subs = spark.createDataFrame([subscription(str(i), u, s, D(2024, 2, 1)) for i, (u, s) in enumerate(starts)], SUBSCRIPTIONS)
    (row,) = lifecycle.trial_funnel(users, facts, subs).collect()
    assert list(row)[:-1] == ["email", *expected]
    assert expected[4] > 3 and row["conversion_rate"] == expected[4] / 60


def test_renewals_equal_looking_at_every_pair(spark):
    draw = random.Random(8)
    last = D(2024, 12, 31)
    subs = []
    for i in range(150):
        start = D(2024, 10, 1) + dt.timedelta(draw.randint(0, 100))
        subs.append(subscription(f"s{i}", f"u{draw.randint(0, 40)}", start, start + dt.timedelta(draw.choice([0, 5, 30])),
                                 draw.choice(["monthly", None])))
    waits = []
    for s in subs:
        if s[3] <= last:
            later = [o[2] for o in subs if o[1] == s[1] and o[0] != s[0] and s[3] <= o[2] <= last]
            waits.append((s[4], (min(later, default=last) - s[3]).days, bool(later)))
    expected = []
    for period in ("monthly", None):
        lasting = 1.0
        for days in sorted({w for p, w, renewed in waits if p == period and renewed}):
            at_risk = sum(p == period and w >= days for p, w, _ in waits)
            renewed = sum(p == period and w == days and r for p, w, r in waits)
            lasting *= 1 - renewed / at_risk
            expected.append((period, days, at_risk, renewed, pytest.approx(1 - lasting)))
    found = {r[:2]: tuple(r) for r in lifecycle.renewal_curve(spark.createDataFrame(subs, SUBSCRIPTIONS)).collect()}
    assert len(found) == len(expected) > 10
    assert all(found[row[:2]] == row for row in expected)


def user_features(spark, rows):
    return spark.createDataFrame([(str(i), *r, i % 2) for i, r in enumerate(rows)], "user_id string, " + ", ".join(
        f"{c} long" for c in segments.SEGMENT_FEATURES) + ", churned int")


def test_segments_are_numbered_by_activity(spark):
    rows = [(10 ** level + i % 3, level, 0, level, 7) for level in range(5) for i in range(20)]
    found = segments.segment_users(user_features(spark, rows), TableStore.fresh(spark, "test-segments"))
    assert {int(u): s for u, s in found.collect()} == {i: i // 20 for i in range(100)}


def test_few_kinds_of_users_are_segments_of_their_own(spark):
    store = TableStore.fresh(spark, "test-segments")
    found = segments.segment_users(user_features(spark, [(9, 1, 1, 1, 1), (2, 1, 1, 1, 1), (9, 1, 1, 1, 1)]), store)
    assert rows_of(found) == [("0", 1), ("1", 0), ("2", 1)]
    assert rows_of(store.read("analytics", "segment_profile")) == [(0, 1, 1.0), (1, 2, 0.0)]
    assert segments.segment_users(user_features(spark, [(1, 1, 1, 1, 1)]).limit(0), store).count() == 0


def test_risk_ignores_the_future(spark):
    as_of, draw = D(2024, 11, 15), random.Random(3)
    rows = [(f"u{user}", D(2024, 6, 1) + dt.timedelta(day), 1, 1) for user in range(80)
            for day in range(0, draw.randint(60, 213), draw.randint(1, 20))]
    daily = spark.createDataFrame(rows, "user_id string, event_date date, events long, engagements long")
    folder = run_folder(spark, "test-risk")
    whole = {r[0]: r[1:] for r in early_warning.lapse_risk(daily, as_of, 46, f"{folder}/a").collect()}
    past = {r[0]: r[1:] for r in early_warning.lapse_risk(
        daily.where(F.col("event_date") <= F.lit(as_of)), as_of, 46, f"{folder}/b").collect()}
    assert whole.keys() == past.keys() == {r[0] for r in rows if D(2024, 10, 1) <= r[1] <= as_of}
    assert all(whole[u][0] == pytest.approx(past[u][0], abs=1e-6) for u in whole)
    assert {u for u, (_, churned) in whole.items() if not churned} == {r[0] for r in rows if r[1] > as_of} & whole.keys()


def test_risk_with_a_single_outcome_is_that_outcome(spark):
    days = [("a", D(2024, 9, 1), 1, 1), ("b", D(2024, 11, 1), 1, 1)]
    daily = spark.createDataFrame(days, "user_id string, event_date date, events long, engagements long")
    assert rows_of(early_warning.lapse_risk(daily, D(2024, 11, 15), 46, "unused")) == [("b", 1.0, 1)]


def test_build_from_csv_equals_build_from_tables(spark):
    feeds = {f: read_feed_parquet(spark, data_folder("sf0.001"), f) for f in FEED_COLUMNS}
    folder = run_folder(spark, "test-delivery")
    for feed, rows in feeds.items():
        write_feed_csv(rows, f"{folder}/{feed}")
    found = build_from_csv(spark, {f: f"{folder}/{f}" for f in FEED_COLUMNS}, f"{folder}/out")
    assert {r["feed"]: r["landed_rows"] for r in found.collect()} == {f: rows.count() for f, rows in feeds.items()}
    blank_is_null = {f: rows.select(*(F.nullif(c, F.lit("")).alias(c) for c in rows.columns)) for f, rows in feeds.items()}
    expected, built = Warehouse.build(RawFeeds.from_tables(blank_is_null)), TableStore.current(spark, f"{folder}/out")
    for name in ("stg_surveys", "fact_events", "ftr_churn"):
        assert rows_of(built.read(TABLE_LAYERS[name], name)) == rows_of(expected.table(name))
