"""Laws that hold between the built tables, on the regular and the odd-rows data."""

import pytest
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT_CONFIG
from retentionkit.operators import rollups
from retentionkit.plans import reports, tables
from tests.conftest import data_folder

SIZES = ["sf0.01", "odd"]


@pytest.mark.parametrize("size", SIZES)
def test_one_feature_row_per_user(spark, size):
    wh = reports.warehouse_for(spark, data_folder(size))
    f = wh.ftr_churn
    assert f.count() == wh.dim_users.count() == f.select("user_id").distinct().count()
    assert f.where(F.col("churned").isNull() | F.col("total_events").isNull()).count() == 0


@pytest.mark.parametrize("size", SIZES)
def test_pairs_and_violations(spark, size):
    folder = data_folder(size)
    counts = reports.row_count_reconciliation(spark, folder).groupBy("pair").agg(
        F.countDistinct("rows").alias("k")).collect()
    assert all(r["k"] == 1 for r in counts)
    assert reports.known_flag_violations(spark, folder).first()["violations"] == 0
    assert reports.rule_violations(spark, folder).first()["negative_duration"] == 0


@pytest.mark.parametrize("size", SIZES)
def test_recent_counts_are_nested(spark, size):
    wh = reports.warehouse_for(spark, data_folder(size))
    bad = wh.user_events_agg.where((F.col("events_last_7d") > F.col("events_last_30d"))
                                   | (F.col("events_last_30d") > F.col("total_events"))
                                   | (F.col("active_days") > F.col("total_events")))
    assert bad.count() == 0


@pytest.mark.parametrize("size", SIZES)
def test_point_in_time_never_exceeds_full_rollup(spark, size):
    folder = data_folder(size)
    full = tables.user_events_agg(spark, folder).alias("a")
    pit = tables.point_in_time_event_rollup(spark, folder).alias("b")
    joined = pit.join(full, "user_id", "left")
    counts = ["total_events", "active_days", "engagement_events", "events_last_30d", "events_last_7d"]
    assert joined.where(F.col("a.total_events").isNull()).count() == 0
    assert joined.where(" OR ".join(f"b.{c} > a.{c}" for c in counts)).count() == 0
    assert pit.where(F.col("last_event_date") > F.lit(DEFAULT_CONFIG.ref_date)).count() == 0


@pytest.mark.parametrize("size", SIZES)
def test_label_as_of_default_date_equals_label(spark, size):
    folder = data_folder(size)
    wh = reports.warehouse_for(spark, folder)
    again = rollups.user_churn_label(wh.dim_users, wh.fact_events, wh.fact_subscriptions_clean,
                                     DEFAULT_CONFIG, with_ref_date=True).drop("ref_date")
    label = tables.user_churn_label(spark, folder)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, label.select(*again.columns).collect()))


@pytest.mark.parametrize("size", SIZES)
def test_orphans_equal_unflagged_rows(spark, size):
    folder = data_folder(size)
    wh = reports.warehouse_for(spark, folder)
    orphans = {r["table_name"]: r["orphan_rows"] for r in reports.orphan_counts(spark, folder).collect()}
    for name in orphans:
        assert orphans[name] == wh.table(name).where(~F.col("is_known_user")).count()


@pytest.mark.parametrize("size", SIZES)
def test_segments_cover_every_user(spark, size):
    folder = data_folder(size)
    users = reports.features_for(spark, folder).count()
    per_dim = reports.churn_by_segment(spark, folder).groupBy("dimension").agg(F.sum("users").alias("n"))
    assert {r["n"] for r in per_dim.collect()} == {users}
    bands = reports.activity_distribution(spark, folder).groupBy("dimension").agg(F.sum("users").alias("n"))
    assert {r["n"] for r in bands.collect()} == {users}
