"""The nightly build: raw feeds to staging, star schema, rollups, label and features.

``Warehouse.build`` composes the table builds lazily; ``Warehouse.materialize`` writes
each table to a ``TableStore`` in dependency order and swaps the lazy plan for a scan of
the written table, so each table is computed once and later steps, audits and models read
it instead of re-running the lineage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.config import DEFAULT_CONFIG, RetentionConfig
from retentionkit.operators import features, rollups, staging, star
from retentionkit.sources.feeds import RawFeeds
from retentionkit.sources.store import TableStore

# Layer of each table, in build order.
TABLE_LAYERS = {
    "stg_users": "transform",
    "stg_subscriptions": "transform",
    "stg_events": "transform",
    "stg_surveys": "transform",
    "stg_experiment_assignments": "transform",
    "dim_users": "analytics",
    "fact_events": "analytics",
    "fact_subscriptions_clean": "analytics",
    "fact_survey_responses": "analytics",
    "fact_experiment_assignments": "analytics",
    "user_events_agg": "analytics",
    "user_subscription_agg": "analytics",
    "user_survey_agg": "analytics",
    "user_experiment_agg": "analytics",
    "user_churn_label": "analytics",
    "ftr_churn": "analytics",
}


# Tables each build reads; tables in the same wave are independent of each other.
TABLE_DEPS = {
    "stg_users": (),
    "stg_subscriptions": ("stg_users",),
    "stg_events": ("stg_users",),
    "stg_surveys": ("stg_users",),
    "stg_experiment_assignments": ("stg_users",),
    "dim_users": ("stg_users",),
    "fact_events": ("stg_events",),
    "fact_subscriptions_clean": ("stg_subscriptions",),
    "fact_survey_responses": ("stg_surveys",),
    "fact_experiment_assignments": ("stg_experiment_assignments",),
    "user_events_agg": ("fact_events",),
    "user_subscription_agg": ("fact_subscriptions_clean",),
    "user_survey_agg": ("fact_survey_responses",),
    "user_experiment_agg": ("fact_experiment_assignments",),
    "user_churn_label": ("dim_users", "user_events_agg", "user_subscription_agg"),
    "ftr_churn": ("dim_users", "user_events_agg", "user_subscription_agg", "user_survey_agg",
                  "user_experiment_agg", "user_churn_label"),
}


def _needed(upto: str | None) -> list[str]:
    if upto is None:
        return list(TABLE_LAYERS)
    need: set[str] = set()

    def visit(n: str) -> None:
        if n not in need:
            need.add(n)
            for d in TABLE_DEPS[n]:
                visit(d)

    visit(upto)
    return [n for n in TABLE_LAYERS if n in need]


def build_waves(names: list[str]) -> list[list[str]]:
    """Group tables into waves whose members depend only on earlier waves."""
    done: set[str] = set()
    waves = []
    pending = list(names)
    while pending:
        wave = [n for n in pending if all(d in done or d not in names for d in TABLE_DEPS[n])]
        waves.append(wave)
        done.update(wave)
        pending = [n for n in pending if n not in done]
    return waves


@dataclass(frozen=True)
class Warehouse:
    stg_users: DataFrame
    stg_subscriptions: DataFrame
    stg_events: DataFrame
    stg_surveys: DataFrame
    stg_experiment_assignments: DataFrame
    dim_users: DataFrame
    fact_events: DataFrame
    fact_subscriptions_clean: DataFrame
    fact_survey_responses: DataFrame
    fact_experiment_assignments: DataFrame
    user_events_agg: DataFrame
    user_subscription_agg: DataFrame
    user_survey_agg: DataFrame
    user_experiment_agg: DataFrame
    user_churn_label: DataFrame
    ftr_churn: DataFrame
    cfg: RetentionConfig = DEFAULT_CONFIG

    @staticmethod
    def derive(raw: RawFeeds, cfg: RetentionConfig, done: dict[str, DataFrame],
               name: str) -> DataFrame:
        """The plan of table ``name`` from the raw feeds and the tables in ``done``."""
        g = done.get
        if name == "stg_users":
            return staging.stg_users(raw.users, cfg)
        if name == "stg_subscriptions":
            return staging.stg_subscriptions(raw.subscriptions, g("stg_users"), cfg)
        if name == "stg_events":
            return staging.stg_events(raw.events, g("stg_users"))
        if name == "stg_surveys":
            return staging.stg_surveys(raw.surveys, g("stg_users"), cfg)
        if name == "stg_experiment_assignments":
            return staging.stg_experiment_assignments(raw.assignments, g("stg_users"))
        if name == "dim_users":
            return star.dim_users(g("stg_users"))
        if name == "fact_events":
            return star.fact_events(g("stg_events"))
        if name == "fact_subscriptions_clean":
            return star.fact_subscriptions_clean(g("stg_subscriptions"), cfg)
        if name == "fact_survey_responses":
            return star.fact_survey_responses(g("stg_surveys"), cfg)
        if name == "fact_experiment_assignments":
            return star.fact_experiment_assignments(g("stg_experiment_assignments"))
        if name == "user_events_agg":
            return rollups.user_events_agg(g("fact_events"), cfg)
        if name == "user_subscription_agg":
            return rollups.user_subscription_agg(g("fact_subscriptions_clean"))
        if name == "user_survey_agg":
            return rollups.user_survey_agg(g("fact_survey_responses"))
        if name == "user_experiment_agg":
            return rollups.user_experiment_agg(g("fact_experiment_assignments"))
        if name == "user_churn_label":
            # The label reuses the two rollups' last dates instead of re-aggregating facts.
            return rollups.churn_label_from_rollups(
                g("dim_users"), g("user_events_agg"), g("user_subscription_agg"), cfg)
        if name == "ftr_churn":
            return features.ftr_churn(g("dim_users"), g("user_events_agg"),
                                      g("user_subscription_agg"), g("user_survey_agg"),
                                      g("user_experiment_agg"), g("user_churn_label"), cfg)
        raise KeyError(name)

    @classmethod
    def build(cls, raw: RawFeeds, cfg: RetentionConfig = DEFAULT_CONFIG,
              upto: str | None = None) -> "Warehouse":
        """Lazy plans for every table (or for the tables up to ``upto``)."""
        done: dict[str, DataFrame] = {}
        for name in TABLE_LAYERS:
            done[name] = cls.derive(raw, cfg, done, name)
            if name == upto:
                break
        empty = {f.name: None for f in fields(cls) if f.name != "cfg"}
        return cls(**{**empty, **done}, cfg=cfg)

    @classmethod
    def materialize(cls, raw: RawFeeds, store: TableStore,
                    cfg: RetentionConfig = DEFAULT_CONFIG,
                    upto: str | None = None, parallelism: int = 8) -> "Warehouse":
        """Write every table (or those ``upto`` needs), each computed from written ones.

        Tables of one wave are independent, so their jobs are submitted concurrently and
        share the cluster instead of queueing behind each other.
        """
        done: dict[str, DataFrame] = {}
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            for wave in build_waves(_needed(upto)):
                plans = {n: cls.derive(raw, cfg, done, n) for n in wave}
                futures = {n: pool.submit(store.write, df, TABLE_LAYERS[n], n)
                           for n, df in plans.items()}
                for n, fut in futures.items():
                    done[n] = fut.result()
        empty = {f.name: None for f in fields(cls) if f.name != "cfg"}
        return cls(**{**empty, **done}, cfg=cfg)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_config(self, cfg: RetentionConfig) -> "Warehouse":
        return replace(self, cfg=cfg)


def build_summary(store: TableStore) -> DataFrame:
    """Row count of every table the build wrote, with its layer."""
    parts = []
    for key in store.tables():
        layer, name = key.split(".", 1)
        parts.append(store.read(layer, name).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
