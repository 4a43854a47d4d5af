"""Tables kept up to date by deliveries equal one build from all rows."""

import pytest
from pyspark.sql import functions as F

from retentionkit.operators.rollups import active_months
from retentionkit.plans import increments
from retentionkit.plans.increments import KeptWarehouse, apply_delivery
from retentionkit.plans.warehouse import TABLE_LAYERS, Warehouse
from retentionkit.session import run_folder
from retentionkit.sources.feeds import RawFeeds, read_feeds_parquet
from retentionkit.sources.store import TableStore
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_folder


def _deal(raw: RawFeeds, keep) -> RawFeeds:
    return RawFeeds.from_tables({name: feed.where(keep(F.crc32(feed.columns[0]) % 3))
                                 for name, feed in raw.by_name().items()})


def _assert_equals_build(spark, kept: KeptWarehouse, raw: RawFeeds) -> Warehouse:
    built = Warehouse.materialize(raw, TableStore.fresh(spark, "test-built"))
    for name in TABLE_LAYERS:
        expected = built.table(name)
        assert dict(kept.table(name).dtypes) == dict(expected.dtypes), name
        assert_same_rows(rows_of_spark(kept.table(name).select(*expected.columns)), rows_of_spark(expected))
    return built


def test_deliveries_equal_one_build_and_replays_and_stops_change_nothing(spark, monkeypatch):
    raw = read_feeds_parquet(spark, data_folder("odd"))
    output = run_folder(spark, "test-increments")
    nights = [_deal(raw, lambda part, night=night: part == night) for night in range(3)]
    apply_delivery(spark, nights[2], "first", output, parts=4)
    first = _assert_equals_build(spark, KeptWarehouse.current(spark, output), nights[2])

    # A delivery that stops just before its version is published.
    with monkeypatch.context() as stopped:
        stopped.setattr(TableStore, "publish", lambda self, output: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            apply_delivery(spark, nights[0], "second", output)
    assert KeptWarehouse.current(spark, output).deliveries == ("first",)

    apply_delivery(spark, nights[0], "second", output)
    apply_delivery(spark, nights[0], "second", output)
    kept = apply_delivery(spark, nights[1], "third", output)
    built = _assert_equals_build(spark, kept, raw)

    changes = {row["delivery"]: row for row in kept.table(increments.CHANGES).collect()}
    assert set(changes) == {"first", "second", "third"}
    assert sum(row["landed_rows"] for row in changes.values()) == sum(f.count() for f in raw.by_name().values())
    assert changes["first"]["new_users"] == first.ftr_churn.count() and changes["first"]["changed_users"] == 0
    assert sum(row["new_users"] for row in changes.values()) == built.ftr_churn.count()
    assert changes["third"]["churned_users"] == built.ftr_churn.where("churned = 1").count()


def test_a_small_delivery_rewrites_only_its_users_parts(spark):
    raw = read_feeds_parquet(spark, data_folder("sf0.001"))
    output = run_folder(spark, "test-increments")
    before = apply_delivery(spark, raw, "all", output, parts=16)
    nothing = {name: feed.limit(0) for name, feed in raw.by_name().items()}
    newcomer = raw.users.limit(1).withColumn("user_id", F.lit("made-up-user"))
    after = apply_delivery(spark, RawFeeds.from_tables(nothing | {"users_raw": newcomer}), "one user", output)
    rewritten = [part for part, paths in after.folders["ftr_churn"].items()
                 if paths != before.folders["ftr_churn"].get(part)]
    assert len(rewritten) == 1
    assert after.folders["fact_events"]["known"][:1] == before.folders["fact_events"]["known"]
    row = after.table(increments.CHANGES).where("delivery = 'one user'").first()
    assert (row["landed_rows"], row["new_users"], row["changed_users"]) == (1, 1, 0)


def test_active_days_are_bits_of_a_month(spark):
    events = spark.createDataFrame(
        [("u", "2024-01-01"), ("u", "2024-01-01"), ("u", "2024-01-31"), ("u", None)], "user_id string, day string") \
        .select("user_id", F.to_date("day").alias("event_date"), F.lit(True).alias("is_known_user"),
                F.lit(1).alias("is_engagement_event"))
    found = {str(row["month"]): (row["days"], row["total_events"]) for row in active_months(events).collect()}
    assert found == {"2024-01-01": (1 | 1 << 30, 3), "None": (None, 1)}
