"""Landing, export, the nightly build and incremental user merges."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT_CONFIG, RetentionConfig
from retentionkit.operators.relational import latest_per_key
from retentionkit.operators.staging import STG_USERS_COLUMNS, clean_users
from retentionkit.plans.warehouse import Warehouse, build_summary
from retentionkit.plans.reports import features_for, register_warehouse
from retentionkit.sources.export import export_csv, read_exported_csv
from retentionkit.sources.feeds import FEED_COLUMNS, RawFeeds, read_feed_csv, read_feeds_parquet
from retentionkit.sources.store import TableStore
from retentionkit.session import run_folder


def land_raw_feeds(spark: SparkSession, csv_paths: Mapping[str, str],
                   store: TableStore) -> DataFrame:
    """Read each headed CSV feed with its fixed all-text schema and write it as a raw table.

    Landing again into the same store replaces the tables. Returns one row per feed with
    the landed rows and the number of NULL fields.
    """
    parts = []
    for feed, path in csv_paths.items():
        landed = store.write(read_feed_csv(spark, path, feed), "raw", feed)
        nulls = sum((F.col(c).isNull().cast("long") for c in FEED_COLUMNS[feed]), F.lit(0).cast("long"))
        parts.append(landed.agg(F.count(F.lit(1)).alias("rows"),
                                F.coalesce(F.sum(nulls), F.lit(0)).cast("bigint").alias("null_fields"))
                     .select(F.lit(feed).alias("feed"), "rows", "null_fields"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landed_feeds(store: TableStore) -> RawFeeds:
    return RawFeeds.from_tables({f: store.read("raw", f) for f in FEED_COLUMNS})


def export_features_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature table as a headed CSV folder and return it read back as text."""
    features = features_for(spark, folder)
    path = f"{run_folder(spark, 'export')}/ftr_churn_csv"
    export_csv(features, path)
    return read_exported_csv(spark, path, features.columns)


def warehouse_build(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The whole nightly build, every table written; returns rows per written table.

    With ``output`` the tables are published there: a build writes a version of its own and
    becomes current only when complete, so a stopped build leaves the last one readable
    through ``TableStore.current``.
    """
    store = TableStore.next_version(spark, output) if output else TableStore.fresh(spark)
    wh = Warehouse.materialize(read_feeds_parquet(spark, folder), store, DEFAULT_CONFIG)
    register_warehouse(spark, folder, wh, store)
    if output:
        store.publish(output)
    return build_summary(store)


def build_from_csv(spark: SparkSession, csv_paths: Mapping[str, str], output: str) -> DataFrame:
    """Land the five CSV feeds and build every table from them; returns rows per feed.

    Raw and built tables form one version, published at ``output`` when complete. A new
    delivery so replaces the earlier one in all tables, and a build that fails leaves the
    last version readable through ``TableStore.current``.
    """
    store = TableStore.next_version(spark, output)
    land_raw_feeds(spark, csv_paths, store)
    raw = landed_feeds(store)
    wh = Warehouse.materialize(raw, store, DEFAULT_CONFIG)
    store.publish(output)
    staged = {"users_raw": wh.stg_users.withColumn("is_known_user", F.lit(True)),
              "subscriptions_raw": wh.stg_subscriptions, "events_raw": wh.stg_events,
              "survey_responses_raw": wh.stg_surveys, "experiment_assignments_raw": wh.stg_experiment_assignments}
    counts = [landed.agg(F.count(F.lit(1)).alias("landed_rows")).crossJoin(staged[feed].agg(
        F.count(F.lit(1)).alias("staged_rows"), F.count_if("is_known_user").alias("known_user_rows")))
        .select(F.lit(feed).alias("feed"), "*") for feed, landed in raw.by_name().items()]
    return reduce(DataFrame.unionByName, counts)


def upsert_users(current: DataFrame | None, batch_raw: DataFrame,
                 cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge a batch of raw user rows into the staging user table.

    The merge is the staging rule itself (latest signup, NULL first, then the smallest
    row), which is associative, so merging batches one at a time gives the same table
    as staging all rows at once.
    """
    cleaned = clean_users(batch_raw, cfg)
    merged = cleaned if current is None else current.select(*STG_USERS_COLUMNS).unionByName(cleaned)
    return latest_per_key(merged, ["user_id"], "signup_date", list(STG_USERS_COLUMNS[2:]))


def merge_users(spark: SparkSession, batch: DataFrame, output: str,
                cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge one batch of raw users into the table kept at ``output`` and publish the result.

    A batch that failed before its version was published is simply merged again, and a
    replayed batch changes nothing.
    """
    before = TableStore.current(spark, output)
    current = before.read("transform", "stg_users") if before else None
    store = TableStore.next_version(spark, output)
    merged = store.write(upsert_users(current, batch, cfg), "transform", "stg_users")
    store.publish(output)
    return merged


def merge_user_batches(spark: SparkSession, batches: list[DataFrame],
                       cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Apply batches in order, writing each new version of the table before the next."""
    output = run_folder(spark, "users-upsert")
    merged = None
    for batch in batches:
        merged = merge_users(spark, batch, output, cfg)
    return merged
