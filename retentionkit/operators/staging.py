"""Staging: type and clean each raw feed.

Users are staged first and deduplicated, since every other feed is checked against them.
Bad values become NULL and rows are flagged, never dropped, apart from collapsing the
user and assignment repeats that staging exists to resolve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT_CONFIG, RetentionConfig
from retentionkit.functions import rules
from retentionkit.functions.bands import csat_category, nps_category
from retentionkit.functions.parsing import (blank_to_null, parse_boolean, parse_date, parse_decimal,
                                            parse_iso_timestamp, parse_whole_number)
from retentionkit.functions.text import canonicalize, has_html, has_url, normalized, strip_markup
from retentionkit.operators.relational import flag_known_users, latest_per_key, merged_by_user

STG_USERS_COLUMNS = ("user_id", "signup_date", "country", "age", "gender", "plan_type",
                     "acquisition_channel", "primary_device")


def clean_users(raw: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed and canonicalised user rows, repeats still present."""
    return raw.select(
        F.col("user_id"),
        parse_date("signup_date", rules.SIGNUP_DATE_FORMATS).alias("signup_date"),
        F.upper(F.trim("country")).alias("country"),
        parse_whole_number("age", *cfg.age_range).alias("age"),
        canonicalize("gender", rules.GENDER).alias("gender"),
        canonicalize("plan_type", rules.PLAN_TYPE).alias("plan_type"),
        canonicalize("acquisition_channel", rules.ACQUISITION_CHANNEL).alias("acquisition_channel"),
        canonicalize("primary_device", rules.PRIMARY_DEVICE).alias("primary_device"),
    )


def stg_users(raw: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One cleaned row per user: the latest signup wins, an unparseable date first.

    Cleaning happens before deduplication, so two spellings of one value are one row.
    Remaining ties take the smallest cleaned row, columns in order, NULL first.
    """
    cleaned = clean_users(raw, cfg)
    return latest_per_key(cleaned, ["user_id"], "signup_date", list(STG_USERS_COLUMNS[2:]))


def clean_subscriptions(raw: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    start = parse_date("start_date", rules.SUBSCRIPTION_DATE_FORMATS)
    end = parse_date("end_date", rules.SUBSCRIPTION_DATE_FORMATS)
    typed = raw.select(
        "subscription_id", "user_id",
        start.alias("start_date"), end.alias("end_date"),
        canonicalize("billing_period", rules.BILLING_PERIOD).alias("billing_period"),
        parse_decimal("price_usd", *cfg.price_range, cfg.price_scale).cast("decimal(12,2)").alias("price_usd"),
        parse_boolean("is_active").alias("is_active"),
    )
    duration = F.datediff("end_date", "start_date")
    return typed.select(
        "subscription_id", "user_id", "start_date", "end_date",
        duration.alias("duration_days"),
        "billing_period", "price_usd", "is_active",
        F.coalesce(duration.isin(*cfg.standard_terms), F.lit(False)).alias("is_duration_valid"),
        F.col("price_usd").isNotNull().alias("is_price_valid"),
    )


def stg_subscriptions(raw: DataFrame, users: DataFrame,
                      cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed subscriptions with validity flags and whether the owner is a known user."""
    return flag_known_users(clean_subscriptions(raw, cfg), merged_by_user(users))


def clean_events(raw: DataFrame) -> DataFrame:
    ts = parse_iso_timestamp("event_time")
    return raw.select(
        "event_id", "user_id",
        ts.alias("event_timestamp"),
        F.to_date(ts).alias("event_date"),
        canonicalize("event_type", rules.EVENT_TYPE).alias("event_type"),
        blank_to_null("session_id").alias("session_id"),
        canonicalize("device_type", rules.DEVICE_TYPE).alias("device_type"),
        canonicalize("platform", rules.PLATFORM).alias("platform"),
    )


def stg_events(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Typed events flagged by known user; re-delivered rows stay."""
    return flag_known_users(clean_events(raw), users)


def clean_surveys(raw: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    nps = parse_whole_number("nps_score", *cfg.nps_range)
    csat = parse_whole_number("csat_score", *cfg.csat_range)
    return raw.select(
        "response_id", "user_id",
        parse_date("response_date", rules.RESPONSE_DATE_FORMATS).alias("response_date"),
        nps.alias("nps_score"), nps_category(nps).alias("nps_category"),
        csat.alias("csat_score"), csat_category(csat).alias("csat_category"),
        canonicalize("ease_of_use", rules.EASE_OF_USE).alias("ease_of_use"),
        F.col("comment_text"),
        strip_markup("comment_text").alias("comment_text_clean"),
        has_url("comment_text").alias("has_url"),
        has_html("comment_text").alias("has_html"),
    )


def stg_surveys(raw: DataFrame, users: DataFrame,
                cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed survey responses with score bands, cleaned comments and text flags."""
    return flag_known_users(clean_surveys(raw, cfg), merged_by_user(users))


def clean_assignments(raw: DataFrame) -> DataFrame:
    return raw.select(
        "exp_assignment_id", "user_id",
        normalized("experiment_name").alias("experiment_name"),
        parse_date("assignment_date", rules.ASSIGNMENT_DATE_FORMATS).alias("assignment_date"),
        canonicalize("variant", rules.VARIANT).alias("variant"),
    )


def stg_experiment_assignments(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Each user's latest assignment per experiment, flagged by known user.

    A NULL date ranks above every date and ties go to the smallest id as text, so exact
    re-deliveries collapse to one row.
    """
    latest = latest_per_key(clean_assignments(raw), ["user_id", "experiment_name"],
                            "assignment_date", ["exp_assignment_id"])
    return flag_known_users(latest, merged_by_user(users))
