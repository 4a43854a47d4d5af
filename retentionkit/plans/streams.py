"""Streaming jobs over arriving raw events, run until the available input is processed.

Each job stages users once from ``users_raw``, streams ``events_raw`` from the folder,
and returns the resulting table. Its sink and checkpoint lie in the folder ``output``; a job
started again with the same folder resumes from there with no lost or doubled rows. Without
one, a fresh folder under the cluster's shared folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentionkit.operators.relational import busiest_keys
from retentionkit.operators.staging import stg_users
from retentionkit.sources.feeds import read_feed_parquet
from retentionkit.sources.store import TableStore
from retentionkit.streaming import events as S

#: New files that one batch takes at most, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000


def staged_users(spark: SparkSession, folder: str) -> DataFrame:
    """Staging users built once and written, for the stream-static join."""
    return TableStore.fresh(spark, "stream-users").write(
        stg_users(read_feed_parquet(spark, folder, "users_raw")), "transform", "stg_users")


def _output(spark: SparkSession, output: str | None, purpose: str) -> S.StreamOutput:
    return S.StreamOutput(output.rstrip("/")) if output else S.StreamOutput.fresh(spark, purpose)


def fact_stream(spark: SparkSession, folder: str, users: DataFrame,
                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Arriving events with their known-user flag; users busy so far have their rows spread."""
    busiest = busiest_keys(S.read_event_stream(spark, folder, arrived=True))
    arriving = S.read_event_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    return S.staged_event_stream(arriving, users, busiest)


def typed_stream(spark: SparkSession, folder: str,
                 max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    return S.typed_event_stream(S.read_event_stream(spark, folder,
                                                    max_files_per_trigger=max_files_per_trigger))


def stream_fact_events(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Arriving events staged and appended to the event fact table."""
    out = _output(spark, output, "stream-fact-events")
    S.run(S.start_append(fact_stream(spark, folder, staged_users(spark, folder)), out))
    return spark.read.parquet(out.sink)


def stream_event_dedup(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One row per event id; a re-delivery in a later batch adds nothing."""
    out = _output(spark, output, "stream-event-dedup")
    facts = fact_stream(spark, folder, staged_users(spark, folder))
    S.run(S.start_append(facts.dropDuplicates(["event_id"]), out))
    return spark.read.parquet(out.sink)


def stream_daily_event_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Events, distinct known users and orphan events per day and event type."""
    out = _output(spark, output, "stream-daily-counts")
    users = staged_users(spark, folder)
    S.run(S.start_changelog(S.daily_event_user_counts(typed_stream(spark, folder)), out))
    return S.daily_counts_table(S.changelog_state(spark, out, "daily"), users)


def stream_user_activity(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The per-user event rollup, kept current as events arrive."""
    out = _output(spark, output, "stream-user-activity")
    users = staged_users(spark, folder)
    S.run(S.start_changelog(S.user_day_counts(typed_stream(spark, folder)), out))
    return S.user_activity_table(S.changelog_state(spark, out, "user_days"), users)


def stream_last_seen(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every user's last activity and whether it lies before the churn cutoff."""
    out = _output(spark, output, "stream-last-seen")
    users = staged_users(spark, folder)
    S.run(S.start_changelog(S.last_seen(typed_stream(spark, folder)), out))
    return S.last_seen_table(users, S.changelog_state(spark, out, "last_seen"))


def stream_orphan_events(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Events of unknown users per day, the streaming form of the orphan audit."""
    out = _output(spark, output, "stream-orphans")
    users = staged_users(spark, folder)
    S.run(S.start_changelog(S.user_day_counts(typed_stream(spark, folder)), out))
    return S.orphan_monitor_table(S.changelog_state(spark, out, "user_days"), users)
