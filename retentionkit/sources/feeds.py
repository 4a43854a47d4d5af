"""The five raw feeds of the subscription app and how to read them.

Each feed has a fixed schema in which every column is nullable text, exactly as the
nightly CSV export delivers it; typing happens later, in staging, so that a bad value
becomes NULL instead of failing the load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentionkit.sources.records import csv_records

# Column order of each raw feed, as exported.
FEED_COLUMNS: dict[str, tuple[str, ...]] = {
    "users_raw": ("user_id", "signup_date", "country", "age", "gender", "plan_type",
                  "acquisition_channel", "primary_device"),
    "subscriptions_raw": ("subscription_id", "user_id", "start_date", "end_date",
                          "billing_period", "price_usd", "is_active"),
    "events_raw": ("event_id", "user_id", "event_time", "event_type", "session_id",
                   "device_type", "platform"),
    "survey_responses_raw": ("response_id", "user_id", "response_date", "nps_score",
                             "csat_score", "ease_of_use", "comment_text"),
    "experiment_assignments_raw": ("exp_assignment_id", "user_id", "experiment_name",
                                   "variant", "assignment_date"),
}

# Id column of each raw feed.
FEED_IDS: dict[str, str] = {
    "users_raw": "user_id",
    "subscriptions_raw": "subscription_id",
    "events_raw": "event_id",
    "survey_responses_raw": "response_id",
    "experiment_assignments_raw": "exp_assignment_id",
}


def feed_schema(feed: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS[feed]])


@dataclass(frozen=True)
class RawFeeds:
    users: DataFrame
    subscriptions: DataFrame
    events: DataFrame
    surveys: DataFrame
    assignments: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "users_raw": self.users,
            "subscriptions_raw": self.subscriptions,
            "events_raw": self.events,
            "survey_responses_raw": self.surveys,
            "experiment_assignments_raw": self.assignments,
        }

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "RawFeeds":
        return cls(
            users=conform(tables["users_raw"], "users_raw"),
            subscriptions=conform(tables["subscriptions_raw"], "subscriptions_raw"),
            events=conform(tables["events_raw"], "events_raw"),
            surveys=conform(tables["survey_responses_raw"], "survey_responses_raw"),
            assignments=conform(tables["experiment_assignments_raw"],
                                "experiment_assignments_raw"),
        )


def conform(df: DataFrame, feed: str) -> DataFrame:
    """Select a feed's columns in export order, as text."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in FEED_COLUMNS[feed]])


def read_feed_parquet(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """One raw feed stored as ``<folder>/<feed>.parquet``, read with its fixed schema."""
    return spark.read.schema(feed_schema(feed)).parquet(f"{folder.rstrip('/')}/{feed}.parquet")


def read_feeds_parquet(spark: SparkSession, folder: str) -> RawFeeds:
    """All five raw feeds stored as Parquet under one folder."""
    return RawFeeds.from_tables({f: read_feed_parquet(spark, folder, f) for f in FEED_COLUMNS})


#: How feeds are written as CSV; every column is read as text, so nothing can fail to parse.
CSV_OPTIONS = {"header": "true", "inferSchema": "false", "multiLine": "true", "quote": '"', "escape": '"',
               "encoding": "UTF-8", "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def read_feed_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """A headed CSV feed as its fixed all-text schema, columns matched by header name.

    No row is rejected. Quoted fields may hold commas, doubled quotes and line breaks; large
    files are still read by many tasks (see ``csv_records``). An empty field, quoted or not,
    lands as NULL, and a column missing from the file lands as NULL throughout. All files of
    ``path`` have the same header.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    if not header:
        return spark.createDataFrame([], feed_schema(feed))
    names = [f"`{name.replace('`', '``')}` string" for name in header]
    parsed = csv_records(spark, path).select(
        F.from_csv("record", ", ".join(names), CSV_OPTIONS | {"header": "false"}).alias("row"))
    present = set(header)
    return parsed.select(*[
        (F.nullif(F.col("row").getField(c), F.lit("")) if c in present else F.lit(None).cast("string")).alias(c)
        for c in FEED_COLUMNS[feed]])


def write_feed_csv(df: DataFrame, path: str) -> None:
    """Write a feed as headed CSV with double-quote quoting and doubled inner quotes.

    Values are written byte for byte: surrounding spaces are kept and line breaks stay
    inside quoted fields.
    """
    (df.write.mode("errorifexists")
       .option("header", True)
       .option("quote", '"')
       .option("escape", '"')
       .option("encoding", "UTF-8")
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))
