"""Audit, validation, insight and experiment reports over the built warehouse.

Reports read the tables of a warehouse build rather than re-running the cleaning for
every report: the first report for a folder writes the warehouse under the shared folder
and later ones in the same application scan those tables. A change to the raw files
(any part file's path, size or time) triggers a fresh build.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT_CONFIG
from retentionkit.operators import adjusted_lift, comments, experiments, insights, quality, table_audit
from retentionkit.operators.relational import stack_tables, top_rows
from retentionkit.operators.rollups import valid_subscriptions
from retentionkit.plans.warehouse import Warehouse
from retentionkit.sources.feeds import FEED_COLUMNS, read_feeds_parquet
from retentionkit.sources.store import TableStore

PREVIEW_ROWS = 10

_BUILDS: dict[tuple, tuple[Warehouse, TableStore]] = {}
_LOCK = threading.Lock()


def _fingerprint(spark: SparkSession, folder: str) -> tuple:
    """Path, size and time of every file of the raw feeds, on whatever store they lie.

    A feed that cannot be listed raises, so that reports never serve tables of unknown age.
    """
    jvm, marks = spark.sparkContext._jvm, []
    for feed in FEED_COLUMNS:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{feed}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            found = files.next()
            marks.append((found.getPath().toString(), found.getLen(), found.getModificationTime()))
    return tuple(sorted(marks))


def _key(spark: SparkSession, folder: str) -> tuple:
    return spark.sparkContext.applicationId, folder.rstrip("/"), _fingerprint(spark, folder)


def _built(spark: SparkSession, folder: str) -> tuple[Warehouse, TableStore]:
    key = _key(spark, folder)
    with _LOCK:
        if key not in _BUILDS:
            store = TableStore.fresh(spark)
            _BUILDS[key] = (Warehouse.materialize(read_feeds_parquet(spark, folder), store,
                                                  DEFAULT_CONFIG), store)
        return _BUILDS[key]


def warehouse_for(spark: SparkSession, folder: str) -> Warehouse:
    """The written warehouse for the raw feeds under ``folder``, built once per application."""
    return _built(spark, folder)[0]


def warehouse_store(spark: SparkSession, folder: str) -> TableStore:
    """Where the tables of ``warehouse_for`` lie."""
    return _built(spark, folder)[1]


def register_warehouse(spark: SparkSession, folder: str, wh: Warehouse, store: TableStore) -> None:
    """Let reports read a build that was just written for ``folder``."""
    with _LOCK:
        _BUILDS[_key(spark, folder)] = (wh, store)


def features_for(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_for(spark, folder).ftr_churn


# Staging and star tables of each feed, as audited side by side.
PAIR_NAMES = {
    "users": ("stg_users", "dim_users"),
    "events": ("stg_events", "fact_events"),
    "subscriptions": ("stg_subscriptions", "fact_subscriptions_clean"),
    "surveys": ("stg_surveys", "fact_survey_responses"),
    "experiment_assignments": ("stg_experiment_assignments", "fact_experiment_assignments"),
}
FACT_IDS = {
    "fact_events": "event_id",
    "fact_subscriptions_clean": "subscription_id",
    "fact_survey_responses": "response_id",
    "fact_experiment_assignments": "exp_assignment_id",
}


def _facts(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.table(name) for name in FACT_IDS}


def row_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    return quality.reconcile_row_counts(
        {p: (wh.table(s), wh.table(t)) for p, (s, t) in PAIR_NAMES.items()}, PAIR_NAMES)


def _user_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {"dim_users": wh.dim_users, **_facts(wh)}


def distinct_users_by_table(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_users_by_table(_user_tables(warehouse_for(spark, folder)))


def approx_distinct_users_by_table(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_users_by_table(_user_tables(warehouse_for(spark, folder)),
                                           approximate=True)


def orphan_counts(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    return quality.orphan_counts(_facts(wh), wh.dim_users)


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    return quality.orphan_rows({n: (wh.table(n), i) for n, i in FACT_IDS.items()}, wh.dim_users)


def known_flag_violations(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    return quality.known_flag_violations(wh.fact_events, wh.dim_users)


def date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    return quality.date_coverage(wh.dim_users, wh.fact_events, wh.fact_subscriptions_clean)


def rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    return quality.rule_violations(wh.fact_subscriptions_clean,
                                   {"negative_duration": F.col("duration_days") < 0})


def numeric_ranges(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    subs = wh.fact_subscriptions_clean
    return quality.numeric_ranges([("duration_days", subs, "duration_days"),
                                   ("price_usd", subs, "price_usd"),
                                   ("days_since_last_event", wh.ftr_churn, "days_since_last_event")])


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of plans, channels, devices, event types and NPS and CSAT bands."""
    wh = warehouse_for(spark, folder)
    return quality.value_counts([
        (wh.dim_users, "plan_type"),
        (wh.dim_users, "acquisition_channel"),
        (wh.dim_users, "primary_device"),
        (wh.fact_events, "event_type"),
        (wh.fact_survey_responses, "nps_category"),
        (wh.fact_survey_responses, "csat_category"),
    ])


def assignment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.assignment_counts(warehouse_for(spark, folder).fact_experiment_assignments)


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_balance(features_for(spark, folder))


def user_activity_sample(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    return quality.user_activity_sample(wh.dim_users, wh.fact_events, wh.fact_subscriptions_clean,
                                        wh.fact_survey_responses, wh.fact_experiment_assignments)


def subscription_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions left out of revenue and churn, with every reason that applies."""
    subs = warehouse_for(spark, folder).fact_subscriptions_clean
    rejects = subs.select("subscription_id", "user_id", (~F.col("is_known_user")).alias("unknown_user"),
                          (~F.col("is_price_valid")).alias("bad_price"),
                          (~F.col("is_duration_valid_clean")).alias("bad_duration")) \
        .where("unknown_user or bad_price or bad_duration")
    # The quarantine table lies beside the fact table it was split from.
    return warehouse_store(spark, folder).write(rejects, "analytics", "subscription_rejects")


def parse_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.parse_failure_counts(read_feeds_parquet(spark, folder).by_name())


def duplicate_keys_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys_by_feed(read_feeds_parquet(spark, folder).by_name())


def assignment_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    raw = read_feeds_parquet(spark, folder)
    return quality.assignment_conflicts(raw.assignments, wh.stg_users)


def sanity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The whole audit run as one long table of (check, item, metric, value)."""
    def long(df: DataFrame, check: str, item_cols: list[str]) -> DataFrame:
        metrics = [c for c in df.columns if c not in item_cols]
        item = F.concat_ws(".", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL"))
                                  for c in item_cols]) if item_cols else F.lit("all")
        entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
                            for m in metrics])
        return df.select(F.lit(check).alias("check"), item.alias("item"), F.inline(entries))

    wh = warehouse_for(spark, folder)
    audited = [*(name for pair in PAIR_NAMES.values() for name in pair), "ftr_churn"]
    sample = user_activity_sample(spark, folder).agg(F.count(F.lit(1)).alias("rows"))
    parts = [
        # Row counts, dates, ranges and broken rules, with one scan of each table.
        *(table_audit.table_figures(name, wh.table(name)) for name in audited),
        long(distinct_users_by_table(spark, folder), "distinct_users", ["table_name"]),
        long(orphan_counts(spark, folder), "orphans", ["table_name"]),
        long(known_flag_violations(spark, folder), "known_flag_violations", []),
        long(value_counts(spark, folder), "value_counts", ["dimension", "value"]),
        long(assignment_counts(spark, folder), "assignment_counts", ["experiment_name", "variant"]),
        long(label_balance(spark, folder), "label_balance", ["churned"]),
        long(sample, "sample_join", []),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Insights over the feature table.

def churn_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return insights.churn_correlations(features_for(spark, folder))


def activity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return insights.activity_distribution(features_for(spark, folder))


def subscription_tenure(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    return insights.subscription_tenure(wh.ftr_churn, valid_subscriptions(wh.fact_subscriptions_clean))


def churn_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return insights.churn_by_segment(features_for(spark, folder))


def revenue_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return insights.revenue_buckets(features_for(spark, folder))


def churn_overview(spark: SparkSession, folder: str) -> DataFrame:
    return insights.churn_overview(features_for(spark, folder))


def satisfaction_by_churn(spark: SparkSession, folder: str) -> DataFrame:
    return insights.satisfaction_by_churn(features_for(spark, folder))


def usage_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return insights.usage_by_weekday(warehouse_for(spark, folder).fact_events)


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return insights.approx_feature_quantiles(features_for(spark, folder))


# Experiment evaluation.

def experiment_balance(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.experiment_balance(features_for(spark, folder))


def experiment_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.experiment_outcomes(features_for(spark, folder))


def experiment_effects(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.experiment_effects(experiment_outcomes(spark, folder))


def experiment_significance(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.experiment_significance(experiment_outcomes(spark, folder))


def experiment_readout(spark: SparkSession, folder: str) -> DataFrame:
    """The whole evaluation, written as the dashboard's readout table."""
    features = features_for(spark, folder)
    outcomes = experiments.experiment_outcomes(features)
    readout = experiments.experiment_readout(
        experiments.experiment_balance(features), experiments.experiment_effects(outcomes),
        experiments.experiment_significance(outcomes))
    return TableStore.fresh(spark, "reports").write(readout, "analytics", "experiment_readout")


def experiment_adjusted_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement lift of every experiment, corrected for activity before assignment."""
    wh = warehouse_for(spark, folder)
    return adjusted_lift.adjusted_lift(wh.stg_experiment_assignments, wh.fact_events)


def comment_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Words by how much more detractors use them than promoters."""
    return comments.comment_terms(warehouse_for(spark, folder).stg_surveys)


def raw_previews(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rows of each raw feed, as they landed."""
    feeds = read_feeds_parquet(spark, folder).by_name()
    return stack_tables({name: top_rows(feed, PREVIEW_ROWS).select(F.array(*feed.columns).alias("fields"))
                         for name, feed in feeds.items()}, "feed")
