"""Data-quality audits and validation reports over the raw feeds and built tables.

Every audit is a single aggregation pass (or an anti-join plus a count) that returns a
small result; nothing is collected to the driver until a caller asks for it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.functions import rules
from retentionkit.functions.parsing import (parse_boolean, parse_date, parse_iso_timestamp,
                                            parse_whole_number)
from retentionkit.functions.text import canonicalize
from retentionkit.config import DEFAULT_CONFIG, RetentionConfig
from retentionkit.operators.relational import find_orphans, latest_per_key, stack_tables
from retentionkit.operators.staging import clean_assignments
from retentionkit.sources.feeds import FEED_IDS


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """Rows of each table, one row per table."""
    return stack_tables({n: df.agg(F.count(F.lit(1)).alias("rows")) for n, df in tables.items()},
                        name_col)


def reconcile_row_counts(pairs: Mapping[str, tuple[DataFrame, DataFrame]],
                         names: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Row counts of each staging table beside its star-schema table, tagged by feed."""
    parts = []
    for pair, (stg, star) in pairs.items():
        stg_name, star_name = names[pair]
        for name, df in ((stg_name, stg), (star_name, star)):
            parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(pair).alias("pair"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_users_by_table(tables: Mapping[str, DataFrame], approximate: bool = False,
                            rsd: float = 0.01) -> DataFrame:
    """Distinct non-NULL users per table, exact or as a HyperLogLog++ estimate."""
    agg = (lambda c: F.approx_count_distinct(c, rsd)) if approximate else F.count_distinct
    return stack_tables({n: df.agg(agg("user_id").cast("bigint").alias("distinct_users"))
                         for n, df in tables.items()})


def orphan_counts(facts: Mapping[str, DataFrame], users: DataFrame) -> DataFrame:
    """Rows per fact table whose user is not a user of ``users`` (NULL included)."""
    return stack_tables({n: find_orphans(df.select("user_id"), users)
                        .agg(F.count(F.lit(1)).alias("orphan_rows")) for n, df in facts.items()})


def orphan_rows(facts: Mapping[str, tuple[DataFrame, str]], users: DataFrame) -> DataFrame:
    """Every fact row whose user is not in ``users``, tagged by fact and id."""
    parts = [find_orphans(df.select("user_id", F.col(id_col).alias("row_id")), users)
             .select(F.lit(name).alias("fact"), "row_id", "user_id")
             for name, (df, id_col) in facts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def known_flag_violations(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Rows flagged as from a known user whose user is absent; correct builds give 0."""
    return find_orphans(fact.where(F.col("is_known_user")).select("user_id"), users) \
        .agg(F.count(F.lit(1)).alias("violations"))


def date_coverage(dim_users: DataFrame, fact_events: DataFrame, fact_subs: DataFrame) -> DataFrame:
    """Earliest and latest signup, event, subscription start and end, in one row.

    The three tables are stacked into one narrow projection and reduced in one pass.
    """
    def part(df, tag, lo, hi):
        return df.select(F.lit(tag).alias("_t"), F.col(lo).alias("_lo"), F.col(hi).alias("_hi"))

    stacked = (part(dim_users, "u", "signup_date", "signup_date")
               .unionByName(part(fact_events, "e", "event_date", "event_date"))
               .unionByName(part(fact_subs, "s", "start_date", "end_date")))

    def pick(tag, fn, c):
        return fn(F.when(F.col("_t") == tag, F.col(c)))

    return stacked.agg(
        pick("u", F.min, "_lo").alias("min_signup"), pick("u", F.max, "_hi").alias("max_signup"),
        pick("e", F.min, "_lo").alias("min_event"), pick("e", F.max, "_hi").alias("max_event"),
        pick("s", F.min, "_lo").alias("min_sub_start"), pick("s", F.max, "_hi").alias("max_sub_end"))


def rule_violations(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Rows breaking each rule, counted in a single pass; a NULL test is not a violation."""
    return df.agg(*[F.count_if(F.coalesce(test, F.lit(False))).alias(name)
                    for name, test in checks.items()])


def numeric_ranges(columns: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Minimum and maximum of each named column, NULLs ignored."""
    parts = [df.agg(F.min(F.col(c).cast("double")).alias("min_value"),
                    F.max(F.col(c).cast("double")).alias("max_value"))
             .select(F.lit(metric).alias("metric"), "min_value", "max_value")
             for metric, df, c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(columns: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Rows per value of each column, NULL being a value of its own."""
    parts = [df.groupBy(F.col(c).cast("string").alias("value"))
             .agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit(c).alias("dimension"), "value", "n") for df, c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # A few rows per column: ordering them for reading costs nothing.
    return out.orderBy("dimension", F.desc("n"), F.asc_nulls_last("value"))


def assignment_counts(assignments: DataFrame) -> DataFrame:
    """Assignments per experiment and variant, unknown users included, in that order."""
    return assignments.groupBy("experiment_name", "variant").agg(
        F.count(F.lit(1)).alias("assignments")).orderBy(
        F.asc_nulls_last("experiment_name"), F.asc_nulls_last("variant"))


def label_balance(features: DataFrame) -> DataFrame:
    return features.groupBy("churned").agg(F.count(F.lit(1)).alias("users"))


# Raw columns checked for parse failures, with the rule that cleans each.
def _parse_checks(cfg: RetentionConfig) -> dict[str, dict[str, Column]]:
    return {
        "users_raw": {
            "signup_date": parse_date("signup_date", rules.SIGNUP_DATE_FORMATS),
            "age": parse_whole_number("age", *cfg.age_range),
            "plan_type": canonicalize("plan_type", rules.PLAN_TYPE),
        },
        "subscriptions_raw": {
            "start_date": parse_date("start_date", rules.SUBSCRIPTION_DATE_FORMATS),
            "end_date": parse_date("end_date", rules.SUBSCRIPTION_DATE_FORMATS),
            "billing_period": canonicalize("billing_period", rules.BILLING_PERIOD),
            "price_usd": parse_whole_number("price_usd", *cfg.price_range),
            "is_active": parse_boolean("is_active"),
        },
        "events_raw": {
            "event_time": parse_iso_timestamp("event_time"),
            "event_type": canonicalize("event_type", rules.EVENT_TYPE),
            "device_type": canonicalize("device_type", rules.DEVICE_TYPE),
            "platform": canonicalize("platform", rules.PLATFORM),
        },
        "survey_responses_raw": {
            "response_date": parse_date("response_date", rules.RESPONSE_DATE_FORMATS),
            "nps_score": parse_whole_number("nps_score", *cfg.nps_range),
            "csat_score": parse_whole_number("csat_score", *cfg.csat_range),
            "ease_of_use": canonicalize("ease_of_use", rules.EASE_OF_USE),
        },
        "experiment_assignments_raw": {
            "assignment_date": parse_date("assignment_date", rules.ASSIGNMENT_DATE_FORMATS),
            "variant": canonicalize("variant", rules.VARIANT),
        },
    }


def parse_failure_counts(feeds: Mapping[str, DataFrame],
                         cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per feed and column: non-blank raw values, and how many cleaning turned into NULL.

    One aggregation pass per feed counts every checked column; the one-row result is
    then unpivoted.
    """
    parts = []
    for feed, checks in _parse_checks(cfg).items():
        aggs = []
        for column, cleaned in checks.items():
            present = F.col(column).isNotNull() & (F.trim(F.col(column)) != "")
            aggs += [F.count_if(present).alias(f"{column}__present"),
                     F.count_if(present & cleaned.isNull()).alias(f"{column}__rejected")]
        entries = F.array(*[F.struct(F.lit(feed).alias("feed"), F.lit(c).alias("column"),
                                     F.col(f"{c}__present").alias("present"),
                                     F.col(f"{c}__rejected").alias("rejected")) for c in checks])
        parts.append(feeds[feed].agg(*aggs).select(F.inline(entries)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("rejected_share",
                          F.when(F.col("present") > 0, F.col("rejected") / F.col("present")))


def duplicate_keys(df: DataFrame, id_col: str) -> DataFrame:
    """Rows, distinct ids, repeated ids, duplicate rows and ids whose copies disagree.

    Whole rows are compared by a struct of every column, under which NULL equals NULL.
    Both aggregations combine partially, so a hot id is summed where it is read.
    """
    whole = F.struct(*[F.col(c) for c in df.columns])
    per_row = df.groupBy(whole.alias("_row")).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = per_row.groupBy(F.col(f"_row.{id_col}").alias("_id")).agg(
        F.sum("_copies").alias("_n"), F.count(F.lit(1)).alias("_variants"))
    has_id = F.col("_id").isNotNull()
    return per_id.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(has_id).alias("distinct_ids"),
        F.count_if(has_id & (F.col("_n") > 1)).alias("repeated_ids"),
        F.coalesce(F.sum(F.col("_n") - F.col("_variants")), F.lit(0)).cast("bigint")
        .alias("duplicate_rows"),
        F.count_if(has_id & (F.col("_variants") > 1)).alias("conflicting_ids"))


def duplicate_keys_by_feed(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return stack_tables({f: duplicate_keys(df, FEED_IDS[f]) for f, df in feeds.items()}, "feed")


def assignment_conflicts(raw_assignments: DataFrame, users: DataFrame) -> DataFrame:
    """User-experiment pairs whose raw rows disagree on the cleaned variant.

    Reports how many rows the pair has, how many distinct variants, and which variant
    staging keeps for it.
    """
    cleaned = clean_assignments(raw_assignments)
    groups = cleaned.groupBy("user_id", "experiment_name").agg(
        F.count(F.lit(1)).alias("assignment_rows"),
        F.count_distinct("variant").alias("distinct_variants"))
    conflicts = groups.where(F.col("distinct_variants") >= 2)
    kept = latest_per_key(cleaned, ["user_id", "experiment_name"], "assignment_date",
                          ["exp_assignment_id"]).select(
        "user_id", "experiment_name", F.col("variant").alias("kept_variant"))
    known = users.select("user_id", F.lit(True).alias("_known"))
    key = ["user_id", "experiment_name"]
    joined = conflicts.join(kept, [conflicts[k].eqNullSafe(kept[k]) for k in key], "left") \
        .select(*[conflicts[k] for k in key], "assignment_rows", "distinct_variants", "kept_variant")
    return joined.join(known, "user_id", "left").select(
        *key, "assignment_rows", "distinct_variants", "kept_variant",
        F.coalesce(F.col("_known"), F.lit(False)).alias("is_known_user"))


def user_activity_sample(users: DataFrame, events: DataFrame, subs: DataFrame,
                         surveys: DataFrame, assignments: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` rows, in column order, of users left-joined to four facts.

    Joining the facts one at a time and keeping the first ``n`` rows after each join
    gives the same rows as ordering the full product, because every prefix row yields at
    least one output row; so a busy user never multiplies into its full cross product.
    A fact is first cut down to the users still in the sample, at most ``n``, and to the
    first ``n`` rows of each, so only those rows are shuffled.
    """
    def nulls_first(cols):
        return [F.col(c).asc_nulls_first() for c in cols]

    cols = ["user_id", "plan_type", "acquisition_channel"]
    out = users.select(*cols).orderBy(*nulls_first(cols)).limit(n)
    steps = [
        (events, ["event_date", "event_type"]),
        (subs, ["start_date", "end_date"]),
        (surveys, ["response_date"]),
        (assignments, ["experiment_name", "variant"]),
    ]
    for fact, fact_cols in steps:
        sampled = F.broadcast(out.select("user_id").distinct())
        first = F.row_number().over(Window.partitionBy("user_id").orderBy(*nulls_first(fact_cols)))
        rows = fact.select("user_id", *fact_cols).join(sampled, "user_id", "left_semi") \
            .withColumn("_place", first).where(F.col("_place") <= n).drop("_place")
        out = out.join(rows, "user_id", "left")
        cols = cols + fact_cols
        out = out.select(*cols).orderBy(*nulls_first(cols)).limit(n)
    return out
