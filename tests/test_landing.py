"""CSV landing and export round trips, and the user merge law, on rows built here."""

from pyspark.sql import functions as F

from retentionkit.operators.staging import stg_users
from retentionkit.plans.landing import land_raw_feeds, merge_user_batches
from retentionkit.plans.warehouse import Warehouse
from retentionkit.session import run_folder
from retentionkit.sources.export import export_csv, read_exported_csv
from retentionkit.sources.feeds import FEED_COLUMNS, read_feeds_parquet, write_feed_csv
from retentionkit.sources.store import TableStore
from tests.conftest import data_folder

# Made-up survey rows with awkward text: quotes, commas, line breaks, padding, emoji.
TRICKY = [
    ("r1", "u1", "01-02-2024", "9", "5", "easy", 'said "great", then left'),
    ("r2", "u2", "01-02-2024", "", None, " Easy ", "line one\nline two"),
    ("r3", "u3", "01-02-2024", "7", "3", "hard", "  padded\ttab  "),
    ("r4", "u4", "01-02-2024", "7", "3", "hard", "emoji 😀 and accents é"),
]


def test_landing_round_trip_and_replace(spark):
    df = spark.createDataFrame(TRICKY, ", ".join(f"{c} string" for c in FEED_COLUMNS["survey_responses_raw"]))
    path = f"{run_folder(spark, 'test-csv')}/surveys"
    write_feed_csv(df, path)
    store = TableStore.fresh(spark, "test-landing")
    land_raw_feeds(spark, {"survey_responses_raw": path}, store)
    summary = land_raw_feeds(spark, {"survey_responses_raw": path}, store).first()
    assert (summary["rows"], summary["null_fields"]) == (4, 2)
    landed = {r["response_id"]: r for r in store.read("raw", "survey_responses_raw").collect()}
    assert landed["r1"]["comment_text"] == 'said "great", then left'
    assert landed["r2"]["comment_text"] == "line one\nline two"
    assert landed["r2"]["nps_score"] is None and landed["r2"]["ease_of_use"] == " Easy "
    assert landed["r3"]["comment_text"] == "  padded\ttab  "
    assert landed["r4"]["comment_text"] == "emoji 😀 and accents é"


def test_feature_export_round_trip(spark):
    features = Warehouse.build(read_feeds_parquet(spark, data_folder("sf0.001"))).ftr_churn
    path = f"{run_folder(spark, 'test-export')}/ftr"
    export_csv(features, path)
    back = read_exported_csv(spark, path, features.columns)
    typed = back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in features.schema.fields])
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, features.collect()))
    assert all(len(r["signup_date"] or "2023-01-01") == 10 for r in back.collect())


def test_upsert_in_batches_equals_one_staging(spark):
    raw = read_feeds_parquet(spark, data_folder("odd")).users
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=3)
    merged = merge_user_batches(spark, parts)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, stg_users(raw).collect()))


def test_landing_matches_columns_by_header_name(spark):
    df = spark.createDataFrame(TRICKY, ", ".join(f"{c} string" for c in FEED_COLUMNS["survey_responses_raw"]))
    reordered = df.select("comment_text", "response_id", "nps_score", "user_id", "response_date",
                          "csat_score", "ease_of_use")
    path = f"{run_folder(spark, 'test-csv')}/surveys"
    write_feed_csv(reordered, path)
    store = TableStore.fresh(spark, "test-landing")
    land_raw_feeds(spark, {"survey_responses_raw": path}, store)
    landed = store.read("raw", "survey_responses_raw")
    assert landed.columns == list(FEED_COLUMNS["survey_responses_raw"])
    assert sorted(map(tuple, landed.collect())) == sorted(
        tuple(None if v == "" else v for v in row) for row in TRICKY)
