"""Jobs that build the staging, star-schema, rollup, label and feature tables.

Each job takes a Spark session and the folder holding the five raw feeds as Parquet
(``<folder>/<feed>.parquet``) and returns the DataFrame it built. Jobs whose output is
a warehouse table write it, and every table it depends on, to a fresh store under the
cluster's shared folder, so a lost executor recomputes at most one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT_CONFIG, RetentionConfig
from retentionkit.operators import rollups
from retentionkit.plans.reports import features_for, warehouse_for
from retentionkit.plans.warehouse import Warehouse
from retentionkit.sources.feeds import read_feeds_parquet
from retentionkit.sources.store import TableStore


def built_warehouse(spark: SparkSession, folder: str, upto: str | None = None,
                    cfg: RetentionConfig = DEFAULT_CONFIG) -> Warehouse:
    """Write the warehouse tables (up to ``upto``) from the raw feeds under ``folder``."""
    return Warehouse.materialize(read_feeds_parquet(spark, folder), TableStore.fresh(spark),
                                 cfg, upto=upto)


def _staged(spark: SparkSession, folder: str, name: str) -> DataFrame:
    # Staging users is written first: every other feed is checked against it.
    users_only = built_warehouse(spark, folder, upto="stg_users")
    raw = read_feeds_parquet(spark, folder)
    done = {"stg_users": users_only.stg_users}
    return Warehouse.derive(raw, DEFAULT_CONFIG, done, name)


def stage_users(spark: SparkSession, folder: str) -> DataFrame:
    return built_warehouse(spark, folder, upto="stg_users").stg_users


def stage_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "stg_subscriptions")


def stage_events(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "stg_events")


def stage_surveys(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "stg_surveys")


def stage_experiment_assignments(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "stg_experiment_assignments")


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    return built_warehouse(spark, folder, upto="dim_users").dim_users


def fact_events(spark: SparkSession, folder: str) -> DataFrame:
    return built_warehouse(spark, folder, upto="fact_events").fact_events


def fact_subscriptions_clean(spark: SparkSession, folder: str) -> DataFrame:
    return built_warehouse(spark, folder, upto="fact_subscriptions_clean").fact_subscriptions_clean


def fact_survey_responses(spark: SparkSession, folder: str) -> DataFrame:
    return built_warehouse(spark, folder, upto="fact_survey_responses").fact_survey_responses


def fact_experiment_assignments(spark: SparkSession, folder: str) -> DataFrame:
    return built_warehouse(spark, folder,
                           upto="fact_experiment_assignments").fact_experiment_assignments


def user_events_agg(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_for(spark, folder).user_events_agg


def user_subscription_agg(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_for(spark, folder).user_subscription_agg


def user_survey_agg(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_for(spark, folder).user_survey_agg


def user_experiment_agg(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_for(spark, folder).user_experiment_agg


def point_in_time_event_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Event rollup over the written fact table, dropping events dated after the reference date."""
    wh = warehouse_for(spark, folder)
    return rollups.user_events_agg(wh.fact_events, wh.cfg, point_in_time=True)


def user_churn_label(spark: SparkSession, folder: str) -> DataFrame:
    return built_warehouse(spark, folder, upto="user_churn_label").user_churn_label


def churn_label_as_of(spark: SparkSession, folder: str, ref_date: str = "2024-06-30") -> DataFrame:
    """The churn label recomputed for another reference date; history is not truncated."""
    cfg = DEFAULT_CONFIG.with_ref_date(ref_date)
    # Staging and facts do not depend on the reference date, so the written ones serve.
    wh = warehouse_for(spark, folder)
    return rollups.user_churn_label(wh.dim_users, wh.fact_events, wh.fact_subscriptions_clean,
                                    cfg, with_ref_date=True)


def ftr_churn(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship build: every table written, ending in the 34-column feature table."""
    return built_warehouse(spark, folder).ftr_churn


def churn_rate_by_plan_from(features: DataFrame) -> DataFrame:
    """Users, churned users and churn rate per plan; NULL plan is its own group."""
    return features.groupBy("plan_type").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("churned").cast("bigint").alias("churned_users"),
    ).withColumn("churn_rate", F.col("churned_users") / F.col("users"))


def churn_rate_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate per plan over the feature table of the folder's built warehouse."""
    return churn_rate_by_plan_from(features_for(spark, folder))
