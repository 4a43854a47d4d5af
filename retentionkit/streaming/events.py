"""Continuous event processing with Structured Streaming.

Arriving raw events are staged with the same column expressions as the batch build. Row
streams flag them against a staging user table built once (a stream-static join); counting
streams count every id and look up the users on the counts, so that a user with very many
events is joined as a few rows. No watermark is set: late rows, however late, still count.

Two sink styles keep restarts exact:

* Row streams (the fact stream and the de-duplicated stream) append to a Parquet file
  sink, whose commit log makes each micro-batch visible exactly once.
* Counting streams run a stateful aggregation in update mode. Each micro-batch appends
  the changed groups, tagged with the batch id, to a change log; the current table is the
  latest logged row per group. A replayed batch appends identical rows, so compaction
  neither loses nor doubles anything, and no file is ever rewritten.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retentionkit.config import DEFAULT_CONFIG, RetentionConfig
from retentionkit.operators.relational import flag_known_users, flag_known_users_spread, latest_per_key, restrict_to_users
from retentionkit.operators.staging import clean_events
from retentionkit.operators.star import fact_events
from retentionkit.sources.feeds import feed_schema
from retentionkit.session import run_folder


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_event_stream(spark: SparkSession, folder: str, file_name: str = "events_raw.parquet",
                      max_files_per_trigger: int | None = None, arrived: bool = False) -> DataFrame:
    """Raw events arriving as Parquet files named ``file_name`` under ``folder``.

    When ``<folder>/<file_name>`` is itself a directory (a Parquet dataset of part
    files), every file that arrives in it is an arriving batch. With ``arrived``, the files
    that are there already as a table.
    """
    reader = (spark.read if arrived else spark.readStream).schema(feed_schema("events_raw"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    dataset = f"{folder.rstrip('/')}/{file_name}"
    if "*" not in file_name and _is_directory(spark, dataset):
        return reader.parquet(dataset)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def staged_event_stream(raw_events: DataFrame, users: DataFrame, busiest: Sequence[str] = ()) -> DataFrame:
    """The event fact rows of arriving events, re-deliveries kept.

    The rows of the ``busiest`` users are spread over many tasks.
    """
    return fact_events(flag_known_users_spread(clean_events(raw_events), users, busiest, "event_id"))


def typed_event_stream(raw_events: DataFrame) -> DataFrame:
    """Arriving events with typed columns, not yet looked up among the users."""
    return fact_events(clean_events(raw_events))


@dataclass
class StreamOutput:
    """Where a streaming job keeps its output and progress."""
    root: str

    @property
    def sink(self) -> str:
        return f"{self.root}/sink"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "StreamOutput":
        return cls(run_folder(spark, purpose))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_append(stream: DataFrame, out: StreamOutput, available_now: bool = True) -> StreamingQuery:
    """Append a row stream to a Parquet file sink with exactly-once commits."""
    writer = stream.writeStream.format("parquet").outputMode("append") \
        .option("path", out.sink).option("checkpointLocation", out.checkpoint)
    return _trigger(writer, available_now).start()


def start_changelog(aggregated: DataFrame, out: StreamOutput,
                    available_now: bool = True) -> StreamingQuery:
    """Run a stateful aggregation and append each batch's changed groups to a change log."""
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch_id", F.lit(batch_id).cast("long")) \
            .write.mode("append").parquet(out.sink)

    writer = aggregated.writeStream.outputMode("update").foreachBatch(append_batch) \
        .option("checkpointLocation", out.checkpoint)
    return _trigger(writer, available_now).start()


def read_changelog(spark: SparkSession, out: StreamOutput, keys: list[str],
                   schema: str) -> DataFrame:
    """The current value of every group: its row from the latest batch that changed it."""
    log = spark.read.schema(f"{schema}, _batch_id long").parquet(out.sink)
    value_cols = [c for c in log.columns if c not in keys and c != "_batch_id"]
    latest = latest_per_key(log, keys, "_batch_id", value_cols)
    return latest.select(*keys, *value_cols)


def run(query: StreamingQuery) -> None:
    query.awaitTermination()


# Aggregations kept as streaming state.

def daily_event_user_counts(facts: DataFrame) -> DataFrame:
    """Rows per (event_date, event_type, user_id) among dated events."""
    return facts.where(F.col("event_date").isNotNull()).groupBy(
        "event_date", "event_type", "user_id").agg(F.count(F.lit(1)).alias("events"))


def user_day_counts(facts: DataFrame) -> DataFrame:
    """Rows and engagement events per user id and event date (NULLs are groups of their own)."""
    return facts.groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("is_engagement_event").cast("bigint").alias("engagement"))


def last_seen(facts: DataFrame) -> DataFrame:
    """Latest event date per user id."""
    return facts.groupBy("user_id").agg(F.max("event_date").alias("last_event_date"))


# Current tables derived from the change logs.

def daily_counts_table(triples: DataFrame, users: DataFrame) -> DataFrame:
    """Events, known users and events of unknown ids per date and event type."""
    return flag_known_users(triples, users).groupBy("event_date", "event_type").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count_if("is_known_user").alias("known_users"),
        F.coalesce(F.sum(F.when(~F.col("is_known_user"), F.col("events"))), F.lit(0)).cast("bigint")
        .alias("orphan_events"))


def user_activity_table(user_days: DataFrame, users: DataFrame,
                        cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """The event rollup of known users rebuilt from per-day counts."""
    long_start = F.lit(cfg.ref_date - _dt.timedelta(days=cfg.recent_days_long))
    short_start = F.lit(cfg.ref_date - _dt.timedelta(days=cfg.recent_days_short))
    d = F.col("event_date")
    return restrict_to_users(user_days, users).groupBy("user_id").agg(
        F.sum("events").cast("bigint").alias("total_events"),
        F.count(d).alias("active_days"),
        F.sum("engagement").cast("bigint").alias("engagement_events"),
        F.min(d).alias("first_event_date"),
        F.max(d).alias("last_event_date"),
        F.coalesce(F.sum(F.when(d >= long_start, F.col("events"))), F.lit(0)).cast("bigint")
        .alias("events_last_30d"),
        F.coalesce(F.sum(F.when(d >= short_start, F.col("events"))), F.lit(0)).cast("bigint")
        .alias("events_last_7d"))


def last_seen_table(users: DataFrame, seen: DataFrame,
                    cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every user's last activity, recency and whether it is past the churn cutoff."""
    ref, cutoff = F.lit(cfg.ref_date), F.lit(cfg.cutoff_date)
    days = F.datediff(ref, F.col("last_event_date"))
    return users.select("user_id").join(seen, "user_id", "left").select(
        "user_id", "last_event_date",
        F.when(days.isNotNull(), F.greatest(days, F.lit(0))).alias("days_since_last_event"),
        F.when(F.col("last_event_date") < cutoff, 1).otherwise(0).alias("inactive"))


def orphan_monitor_table(user_days: DataFrame, users: DataFrame) -> DataFrame:
    """Per date: events of unknown users, how many different ids, and events without one."""
    orphans = flag_known_users(user_days, users).where(~F.col("is_known_user"))
    return orphans.groupBy("event_date").agg(
        F.sum("events").alias("orphan_events"), F.count("user_id").alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col("user_id").isNull(), F.col("events"))), F.lit(0)).cast("long")
        .alias("null_ids"))


CHANGELOG_SCHEMAS = {
    "daily": ("event_date date, event_type string, user_id string, events long",
              ["event_date", "event_type", "user_id"]),
    "user_days": ("user_id string, event_date date, events long, engagement long",
                  ["user_id", "event_date"]),
    "last_seen": ("user_id string, last_event_date date", ["user_id"]),
}


def changelog_state(spark: SparkSession, out: StreamOutput, kind: str) -> DataFrame:
    schema, keys = CHANGELOG_SCHEMAS[kind]
    return read_changelog(spark, out, keys, schema)
