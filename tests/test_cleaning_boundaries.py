"""Boundary cases of the cleaning rules, on small rows built here.

Every raw value below is made up for the test and dirty on purpose.
"""

import datetime as dt

from pyspark.sql import functions as F

from retentionkit.functions import rules
from retentionkit.functions.bands import age_bucket
from retentionkit.functions.parsing import (parse_boolean, parse_date, parse_iso_timestamp,
                                            parse_whole_number)
from retentionkit.functions.text import canonicalize, has_html, has_url, strip_markup
from retentionkit.operators.relational import latest_per_key
from retentionkit.operators.staging import stg_experiment_assignments, stg_users
from retentionkit.operators.star import fact_subscriptions_clean, fact_survey_responses, weekday_sunday_zero
from retentionkit.operators.rollups import user_survey_agg


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_signup_date_formats(spark):
    got = col_values(spark, ["2023-03-05", "05-03-2023", "03/05/2023", "Mar 05 2023", "2023-3-5",
                             "2023-02-30", "soon", "", None, " 2023-03-05"],
                     lambda c: parse_date(c, rules.SIGNUP_DATE_FORMATS))
    d = dt.date(2023, 3, 5)
    assert got == [d, d, d, d, d, None, None, None, None, d]


def test_whole_numbers_round_then_range_check(spark):
    ages = col_values(spark, ["15", "16", "32.0", "100", "101", "abc", " 8", None],
                      lambda c: parse_whole_number(c, 16, 100))
    assert ages == [None, 16, 32, 100, None, None, None, None]
    prices = col_values(spark, ["0", "9.99", "50.4", "50.5", "-5.0", "$9.99", "9,99"],
                        lambda c: parse_whole_number(c, 0, 50))
    assert prices == [0, 10, 50, None, None, None, None]


def test_canonical_spellings(spark):
    assert col_values(spark, ["freemium", "Premium+", "enterprise", None],
                      lambda c: canonicalize(c, rules.PLAN_TYPE)) == ["free", "premium", None, None]
    assert col_values(spark, ["e-mail", "AdWords", "fb", "tiktok", None],
                      lambda c: canonicalize(c, rules.ACQUISITION_CHANNEL)) == \
        ["email", "google_ads", "facebook_ads", "unknown", "unknown"]
    assert col_values(spark, ["none", "F", "Non Binary", " mle "],
                      lambda c: canonicalize(c, rules.GENDER)) == ["nonbinary", "female", "nonbinary", "male"]
    assert col_values(spark, ["Windows Phone", "linux", "PlayStation"],
                      lambda c: canonicalize(c, rules.PLATFORM)) == [None, None, "other"]
    assert col_values(spark, ["Windows Phone", "smart_tv", " iOS"],
                      lambda c: canonicalize(c, rules.DEVICE_TYPE)) == ["other", None, "ios"]


def test_booleans(spark):
    assert col_values(spark, ["True", "t", "0", "yes", "", None], parse_boolean) == \
        [True, True, False, None, None, None]


def test_markup_and_text_flags(spark):
    df = spark.createDataFrame([("ok <br> HTTP://x",), ("3 > 2 and 1 < 2",), (None,)], "t string")
    rows = df.select(strip_markup("t"), has_url("t"), has_html("t")).collect()
    assert tuple(rows[0]) == ("ok  HTTP://x", True, True)
    assert tuple(rows[1]) == ("3 > 2 and 1 < 2", False, True)
    assert tuple(rows[2]) == (None, False, False)


def test_iso_timestamps_only(spark):
    got = col_values(spark, ["2024-01-05T10:11:12", "2024-01-05 10:11", "2024-01-05",
                             "1704450000", "2024/01/05 10:11", "2024", "2024-02-30T00:00:00",
                             "2024-01-05T10:11:12Z"], parse_iso_timestamp)
    assert got[:3] == [dt.datetime(2024, 1, 5, 10, 11, 12), dt.datetime(2024, 1, 5, 10, 11),
                       dt.datetime(2024, 1, 5)]
    assert got[3:] == [None] * 5


def test_age_bands(spark):
    assert col_values(spark, [16, 24, 25, 59, 60, None], age_bucket, "int") == \
        ["18-24", "18-24", "25-34", "45-59", "60+", "unknown"]


def test_sunday_is_zero(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 29),)], "d date")
    assert df.select(weekday_sunday_zero("d"), F.trunc("d", "month")).first() == (0, dt.date(2024, 12, 1))


def test_interval_repair_and_validity(spark):
    rows = [("a", "2024-01-11", "2024-01-01"), ("b", "2024-01-01", "2024-01-01"),
            ("c", "2020-01-01", "2024-12-30"), ("d", "2020-01-01", "2024-12-31"), ("e", "2024-01-01", None)]
    df = spark.createDataFrame(rows, "subscription_id string, s string, e string").select(
        "subscription_id", F.lit("u").alias("user_id"), F.to_date("s").alias("start_date"),
        F.to_date("e").alias("end_date"), F.lit(None).cast("int").alias("duration_days"),
        F.lit(None).cast("string").alias("billing_period"), F.lit(None).cast("decimal(12,2)").alias("price_usd"),
        F.lit(None).cast("boolean").alias("is_active"), F.lit(False).alias("is_duration_valid"),
        F.lit(True).alias("is_price_valid"), F.lit(True).alias("is_known_user"))
    out = {r["subscription_id"]: r for r in fact_subscriptions_clean(df).collect()}
    assert (out["a"]["start_date"], out["a"]["duration_days"], out["a"]["is_duration_valid_clean"]) == \
        (dt.date(2024, 1, 1), 10, True)
    assert out["b"]["is_duration_valid_clean"] is True
    assert (out["c"]["duration_days"], out["c"]["is_duration_valid_clean"]) == (1825, True)
    assert (out["d"]["duration_days"], out["d"]["is_duration_valid_clean"]) == (1826, False)
    assert out["e"]["end_date"] is None and out["e"]["is_duration_valid_clean"] is False


def test_latest_user_row_wins_null_date_first(spark):
    raw = spark.createDataFrame(
        [("u1", "2023-01-01", "usa", "30", "f", "free", "fb", "ios"),
         ("u1", "junk", "usa", "30", "f", "free", "fb", "ios"),
         ("u2", "2023-01-01", "usa", "30", "f", "free", "fb", "ios"),
         ("u2", "2023-02-01", "uk", None, "m", "basic", "fb", "web"),
         ("u3", "2023-01-01", "uk", "30", "f", "freemium", "fb", "ios"),
         ("u3", "2023-01-01", "uk", "30", "f", "free", "fb", "ios"),
         ("u3", "2023-01-01", None, "30", "f", "free", "fb", "ios")],
        "user_id string, signup_date string, country string, age string, gender string, "
        "plan_type string, acquisition_channel string, primary_device string")
    out = {r["user_id"]: r for r in stg_users(raw).collect()}
    assert len(out) == 3
    assert out["u1"]["signup_date"] is None
    assert out["u2"]["country"] == "UK"
    assert out["u3"]["country"] is None


def test_assignment_ties_compare_ids_as_text(spark):
    raw = spark.createDataFrame(
        [("10", "u", "onboarding_v2", "control", "3/1/2024"),
         ("9", "u", "Onboarding_V2", "treatment", "2024-03-01")],
        "exp_assignment_id string, user_id string, experiment_name string, variant string, "
        "assignment_date string")
    users = spark.createDataFrame([("u",)], "user_id string")
    rows = stg_experiment_assignments(raw, users).collect()
    assert len(rows) == 1 and rows[0]["exp_assignment_id"] == "10" and rows[0]["is_known_user"]


def test_survey_shares_count_invalid_scores(spark):
    df = spark.createDataFrame([("r1", "u", 10, 5), ("r2", "u", 3, 1), ("r3", "u", None, None)],
                               "response_id string, user_id string, nps_score int, csat_score int")
    df = df.select("*", F.when(F.col("nps_score") >= 9, "promoter").when(F.col("nps_score") <= 6, "detractor")
                   .when(F.col("nps_score").isNull(), "no response").otherwise("passive").alias("nps_category"),
                   F.lit("x" * 51).alias("comment_text_clean"), F.lit(True).alias("is_known_user"),
                   F.lit(None).cast("date").alias("response_date"))
    agg = user_survey_agg(fact_survey_responses(df)).first()
    assert agg["num_surveys"] == 3
    assert agg["avg_nps_score"] == 6.5
    assert abs(agg["pct_promoter"] - 1 / 3) < 1e-12 and abs(agg["pct_detractor"] - 1 / 3) < 1e-12
    assert agg["avg_csat_0_to_10"] == 5.0 and agg["pct_with_meaningful_comment"] == 1.0


def test_latest_per_key_is_independent_of_partitioning(spark):
    rows = [(f"k{i % 7}", dt.date(2024, 1, 1 + i % 5), f"v{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "k string, d date, v string")
    a = sorted(latest_per_key(df, ["k"], "d", ["v"]).collect())
    b = sorted(latest_per_key(df.repartition(13), ["k"], "d", ["v"]).collect())
    assert a == b and len(a) == 7


def test_meaningful_comment_length_and_csat_scale(spark):
    rows = [("r1", "x" * 50, 1), ("r2", "😀" * 51, 3), ("r3", None, 5), ("r4", "é" * 51, None)]
    df = spark.createDataFrame(rows, "response_id string, comment_text_clean string, csat_score int")
    out = {r["response_id"]: (r["has_meaningful_comment"], r["csat_score_0_to_10"])
           for r in fact_survey_responses(df).collect()}
    assert out == {"r1": (0, 0.0), "r2": (1, 5.0), "r3": (0, 10.0), "r4": (1, None)}
