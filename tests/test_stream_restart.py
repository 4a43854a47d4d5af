"""Streams resume from their checkpoint with no lost or doubled rows.

The arriving events, including the junk and the re-delivery, are made up for the test.
"""

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from retentionkit.operators.staging import stg_users
from retentionkit.sources.feeds import FEED_COLUMNS
from retentionkit.streaming import events as S

USERS = [("u1", "2023-01-01", "usa", "30", "f", "free", "fb", "ios"),
         ("u2", "2023-01-01", "usa", "30", "f", "free", "fb", "ios")]
# Three arrival files; e2 is re-delivered in a later file and e5 arrives late.
FILES = [
    [("e1", "u1", "2024-12-30T10:00:00", "app_open", "s", "ios", "ios"),
     ("e2", "u2", "2024-11-01T10:00:00", "cancel", "s", "web", "web")],
    [("e3", "ghost", "2024-12-30 08:00:00", "open", "s", "ios", "ios"),
     ("e2", "u2", "2024-11-01T10:00:00", "cancel", "s", "web", "web")],
    [("e4", "u1", "N/A", "login", None, None, None),
     ("e5", "u2", "2024-12-29T00:00:00", "complete", "s", "ios", "ios")],
]


def _write(folder, i, rows):
    df = pd.DataFrame(rows, columns=list(FEED_COLUMNS["events_raw"]))
    pq.write_table(pa.Table.from_pandas(df, preserve_index=False),
                   os.path.join(folder, f"events_raw-{i:04d}.parquet"))


def test_fact_and_dedup_streams_resume(spark):
    scratch = tempfile.mkdtemp(prefix="stream-in-", dir=spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    users = stg_users(spark.createDataFrame(USERS, ", ".join(f"{c} string" for c in FEED_COLUMNS["users_raw"])))
    facts_out = S.StreamOutput.fresh(spark, "test-facts")
    dedup_out = S.StreamOutput.fresh(spark, "test-dedup")
    seen_out = S.StreamOutput.fresh(spark, "test-seen")

    def run_all():
        stream = S.staged_event_stream(
            S.read_event_stream(spark, scratch, "events_raw-*.parquet", max_files_per_trigger=1), users)
        S.run(S.start_append(stream, facts_out))
        S.run(S.start_append(stream.dropDuplicates(["event_id"]), dedup_out))
        S.run(S.start_changelog(S.last_seen(stream), seen_out))

    _write(scratch, 0, FILES[0])
    run_all()
    _write(scratch, 1, FILES[1])
    _write(scratch, 2, FILES[2])
    run_all()
    run_all()  # a restart with nothing new adds nothing

    facts = spark.read.parquet(facts_out.sink)
    assert facts.count() == 6
    assert facts.where("event_id = 'e2'").count() == 2
    dedup = spark.read.parquet(dedup_out.sink)
    assert sorted(r["event_id"] for r in dedup.collect()) == ["e1", "e2", "e3", "e4", "e5"]
    last_seen = S.last_seen_table(users, S.changelog_state(spark, seen_out, "last_seen"))
    seen = {r["user_id"]: str(r["last_event_date"]) for r in last_seen.collect()}
    assert seen == {"u1": "2024-12-30", "u2": "2024-12-29"}
    assert facts.where(F.col("user_id") == "ghost").first()["is_known_user"] is False


def test_stream_reads_a_dataset_folder(spark):
    scratch = tempfile.mkdtemp(prefix="stream-ds-", dir=spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    dataset = os.path.join(scratch, "events_raw.parquet")
    os.makedirs(dataset)
    for i, rows in enumerate(FILES):
        _write(dataset, i, rows)
    users = stg_users(spark.createDataFrame(USERS, ", ".join(f"{c} string" for c in FEED_COLUMNS["users_raw"])))
    out = S.StreamOutput.fresh(spark, "test-ds")
    S.run(S.start_append(S.staged_event_stream(S.read_event_stream(spark, scratch), users), out))
    assert spark.read.parquet(out.sink).count() == 6


def test_changelog_compaction_ignores_replayed_batches(spark):
    out = S.StreamOutput.fresh(spark, "test-changelog")
    schema = "user_id string, last_event_date date"
    batches = [(0, [("u1", "2024-01-01"), ("u2", "2024-01-05")]),
               (1, [("u1", "2024-02-01")]),
               (1, [("u1", "2024-02-01")]),          # batch 1 appended again by a replay
               (2, [("u3", None), ("u2", "2024-03-01")])]
    for batch_id, rows in batches:
        df = spark.createDataFrame(rows, "user_id string, d string").select(
            "user_id", F.to_date("d").alias("last_event_date"))
        df.withColumn("_batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out.sink)
    state = {r["user_id"]: r["last_event_date"] and str(r["last_event_date"])
             for r in S.read_changelog(spark, out, ["user_id"], schema).collect()}
    assert state == {"u1": "2024-02-01", "u2": "2024-03-01", "u3": None}
