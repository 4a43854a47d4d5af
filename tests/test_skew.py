"""A user holding a third of all events: joins split, aggregates combine, results hold.

The events and users are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from retentionkit.operators import relational, rollups, star
from retentionkit.operators.staging import stg_events, stg_users
from retentionkit.session import session_settings
from retentionkit.sources.feeds import FEED_COLUMNS
from retentionkit.sources.store import TableStore


@pytest.fixture
def skew_conf(spark):
    keys = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _feeds(spark):
    users = spark.createDataFrame(
        [(f"u{i}", "2023-01-01", "usa", "30", "f", "free", "fb", "ios") for i in range(200)],
        ", ".join(f"{c} string" for c in FEED_COLUMNS["users_raw"]))
    rows = []
    for i in range(6000):
        user = "u0" if i % 3 == 0 else f"u{i % 200}"
        rows.append((f"e{i}", user, f"2024-{1 + i % 12:02d}-{1 + i % 28:02d}T10:00:00", "app_open",
                     "s", "ios", "ios"))
    events = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FEED_COLUMNS["events_raw"])) \
        .repartition(8)
    return users, events


def test_hot_user_join_is_split_and_exact(spark, skew_conf):
    users, events = _feeds(spark)
    # As in the build, events are checked against the written staging user table.
    written = TableStore.fresh(spark, "test-skew").write(stg_users(users), "transform", "stg_users")
    staged = stg_events(events, written)
    agg = rollups.user_events_agg(star.fact_events(staged))
    got = {r["user_id"]: (r["total_events"], r["active_days"]) for r in agg.collect()}
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert len(staged.collect()) == 6000
    final = staged._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "skew=true" in final
    assert got["u0"][0] == events.where(F.col("user_id") == "u0").count() >= 2000
    assert sum(v[0] for v in got.values()) == 6000
    hot_days = events.where(F.col("user_id") == "u0").select(F.substring("event_time", 1, 10)).distinct().count()
    assert got["u0"][1] == hot_days


def test_busiest_users_are_found_and_their_join_is_spread(spark):
    """One user with half of all events, one with a fiftieth, and many with a few."""
    events = spark.range(20_000).select(
        F.col("id").cast("string").alias("event_id"),
        F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 50 == 1, "warm").when(F.col("id") % 97 != 3, F.concat(
            F.lit("u"), (F.col("id") % 5000).cast("string"))).alias("user_id"))
    busiest = relational.busiest_keys(events)
    assert sorted(busiest) == ["hot", "warm"]
    users = events.where("user_id <> 'warm' and user_id not like '%7'").select("user_id").distinct()
    plain = relational.flag_known_users(events, users)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        spread = relational.flag_known_users_spread(events, users, busiest, "event_id")
        tasks = spread.withColumn("task", F.spark_partition_id()).where("user_id = 'hot'").select("task").distinct()
        assert tasks.count() > 4
        assert spread.exceptAll(plain).isEmpty() and plain.exceptAll(spread).isEmpty()
