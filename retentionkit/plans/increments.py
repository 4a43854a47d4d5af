"""Keep the written warehouse up to date as deliveries of new raw rows arrive.

Every table depends on the rows of one user at a time, so tables with a row per user are
kept in parts by a hash of the user, and a delivery rewrites only the parts whose users it
names. Subscriptions, events and survey responses grow by appending: rows of known users are
written once and never again, while rows that still wait for their user are carried from
delivery to delivery. Event rollups merge the delivery's months into those kept, so earlier
events are not read again.

Each delivery writes a version of its own, with a list of the folders that now make up each
table, and publishes it last. A delivery that stopped part-way therefore left nothing behind
that a reader sees and is simply applied again; one that was applied before is skipped.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retentionkit.config import DEFAULT_CONFIG, RetentionConfig
from retentionkit.operators import rollups, staging
from retentionkit.operators.relational import flag_known_users, latest_per_key, merged_by_user
from retentionkit.plans.landing import upsert_users
from retentionkit.plans.warehouse import TABLE_LAYERS, Warehouse
from retentionkit.session import folder_names, write_bytes
from retentionkit.sources.feeds import RawFeeds
from retentionkit.sources.store import TableStore

#: Parts of the tables by user; choose about one per gigabyte of the largest of them.
PARTS = 64

#: Tables that only grow, as they keep every delivered row.
ROW_TABLES = ("stg_subscriptions", "stg_events", "stg_surveys",
              "fact_subscriptions_clean", "fact_events", "fact_survey_responses")
ACTIVE_MONTHS = "user_active_months"
CHANGES = "delivery_changes"
LIST_FILE = "tables.json"


@dataclass(frozen=True)
class KeptWarehouse:
    """The tables after the last published delivery.

    ``folders`` lists, for each table and each part of it, the folders that hold its rows.
    """

    spark: SparkSession
    parts: int
    deliveries: tuple[str, ...]
    schemas: dict[str, dict]
    folders: dict[str, dict[str, list[str]]]

    @classmethod
    def current(cls, spark: SparkSession, output: str) -> "KeptWarehouse | None":
        store = TableStore.current(spark, output)
        if store is None:
            return None
        kept = json.loads(spark.read.text(f"{store.root}/{LIST_FILE}", wholetext=True).first()[0])
        return cls(spark, kept["parts"], tuple(kept["deliveries"]), kept["schemas"], kept["folders"])

    def table(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """All rows of a table, or those in some of its parts."""
        held = self.folders[name]
        paths = [path for part in (held if parts is None else parts) for path in held.get(part, ())]
        schema = StructType.fromJson(self.schemas[name])
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)


class _Delivery:
    """Writes the version of one delivery, starting from the tables kept so far."""

    def __init__(self, spark: SparkSession, output: str, before: KeptWarehouse | None, parts: int):
        self.spark, self.output, self.before = spark, output, before
        self.parts = before.parts if before else parts
        self.store = TableStore.next_version(spark, output)
        self.schemas = dict(before.schemas) if before else {}
        self.folders = {name: dict(held) for name, held in before.folders.items()} if before else {}
        self.touched: list[str] = []

    def part(self) -> Column:
        return F.pmod(F.xxhash64("user_id"), F.lit(self.parts)).cast("string")

    def in_touched_parts(self, rows: DataFrame) -> DataFrame:
        return rows.where(self.part().isin(self.touched))

    def earlier(self, name: str, parts: list[str], new: DataFrame) -> DataFrame:
        """Rows kept before in ``parts`` of a table, together with ``new`` ones."""
        return new if self.before is None else self.before.table(name, parts).select(*new.columns).unionByName(new)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write what the delivery changes in a table; returns the rows written."""
        path = self.store.path(TABLE_LAYERS.get(name, "changes"), name)
        if name == CHANGES or name in ROW_TABLES:
            key = F.lit("all") if name == CHANGES else F.when(F.col("is_known_user"), "known").otherwise("waiting")
            keyed = rows.withColumn("_part", key)
        else:
            # Rebalancing gives each part few files and divides those too large for one task.
            keyed = rows.withColumn("_part", self.part()).hint("rebalance", "_part")
        keyed.write.partitionBy("_part").parquet(path)
        written = {folder.split("=", 1)[1]: f"{path}/{folder}"
                   for folder in folder_names(self.spark, path) if folder.startswith("_part=")}
        held = self.folders.get(name, {})
        if name == CHANGES or name in ROW_TABLES:
            kept = {part: held.get(part, []) for part in ("all", "known")}
        else:
            kept = {part: paths for part, paths in held.items() if part not in self.touched}
        self.folders[name] = kept | {part: kept.get(part, []) + [folder] for part, folder in written.items()}
        self.schemas[name] = json.loads(rows.schema.json())
        schema = rows.schema
        return self.spark.read.schema(schema).parquet(*written.values()) if written \
            else self.spark.createDataFrame([], schema)

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables at the same time."""
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            return dict(zip(tables, pool.map(self.write, tables, tables.values())))

    def now(self, deliveries: tuple[str, ...]) -> KeptWarehouse:
        return KeptWarehouse(self.spark, self.parts, deliveries, self.schemas, self.folders)

    def publish(self, deliveries: tuple[str, ...]) -> KeptWarehouse:
        listed = {"parts": self.parts, "deliveries": deliveries, "schemas": self.schemas, "folders": self.folders}
        write_bytes(self.spark, f"{self.store.root}/{LIST_FILE}", json.dumps(listed).encode())
        self.store.publish(self.output)
        return self.now(deliveries)


def _changes(delivery: str, raw: RawFeeds, before: DataFrame | None, after: DataFrame,
             everyone: DataFrame) -> DataFrame:
    """One row: what the delivery brought and what it did to the feature table."""
    landed = [feed.agg(F.count(F.lit(1)).alias("landed_rows")) for feed in raw.by_name().values()]
    churned = everyone.agg(F.sum("churned").alias("churned_users"))
    now = after.select("user_id", F.struct(*after.columns).alias("now"))
    if before is None:
        compared = now.withColumn("was", F.lit(None).cast(now.schema["now"].dataType))
    else:
        was = before.select("user_id", F.struct(*after.columns).alias("was"))
        compared = now.join(merged_by_user(was), "user_id", "left")
    users = compared.agg(
        F.count_if(F.col("was").isNull()).alias("new_users"),
        F.count_if(F.col("was").isNotNull() & ~F.col("was").eqNullSafe(F.col("now"))).alias("changed_users"))
    figures = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*landed, churned, users])
    return figures.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in
                         ("landed_rows", "new_users", "changed_users", "churned_users")]) \
        .select(F.lit(delivery).alias("delivery"), "*")


def apply_delivery(spark: SparkSession, raw: RawFeeds, delivery: str, output: str,
                   parts: int = PARTS, cfg: RetentionConfig = DEFAULT_CONFIG) -> KeptWarehouse:
    """Bring every table kept at ``output`` up to date with the rows of one delivery.

    Afterwards each table equals a build from all rows delivered so far, whatever their order,
    and ``delivery_changes`` has a row for the delivery. ``delivery`` names it: a name applied
    before changes nothing. ``parts`` and ``cfg`` must stay those of the first delivery; the
    number of parts is remembered, while another reference date needs a new ``output``.
    Deliveries are applied one after the other, not at the same time.
    """
    before = KeptWarehouse.current(spark, output)
    if before and delivery in before.deliveries:
        return before
    step = _Delivery(spark, output, before, parts)
    named = reduce(DataFrame.unionByName, [feed.select(step.part().alias("part")).distinct()
                                           for feed in raw.by_name().values()])
    step.touched = sorted(row["part"] for row in named.distinct().collect())

    held_users = before.table("stg_users", step.touched) if before else None
    done = {"stg_users": step.write("stg_users", upsert_users(held_users, raw.users, cfg))}

    def derived(*names: str) -> dict[str, DataFrame]:
        return {name: Warehouse.derive(raw, cfg, done, name) for name in names}

    # A waiting row's user can only have arrived in a part that this delivery touches.
    rows = {"stg_subscriptions": staging.clean_subscriptions(raw.subscriptions, cfg),
            "stg_events": staging.clean_events(raw.events),
            "stg_surveys": staging.clean_surveys(raw.surveys, cfg)}
    users = merged_by_user(done["stg_users"])
    rows = {name: flag_known_users(step.earlier(name, ["waiting"], new),
                                   done["stg_users"] if name == "stg_events" else users)
            for name, new in rows.items()}
    assigned = step.earlier("stg_experiment_assignments", step.touched, staging.clean_assignments(raw.assignments))
    latest = latest_per_key(assigned, ["user_id", "experiment_name"], "assignment_date", ["exp_assignment_id"])
    rows["stg_experiment_assignments"] = flag_known_users(latest, users)
    done |= step.write_all(rows | derived("dim_users"))
    done |= step.write_all(derived("fact_subscriptions_clean", "fact_events", "fact_survey_responses",
                                   "fact_experiment_assignments"))

    months = rollups.merge_active_months(
        step.earlier(ACTIVE_MONTHS, step.touched, rollups.active_months(done["fact_events"], cfg)))
    so_far = step.now(())
    done |= {name: step.in_touched_parts(so_far.table(name))
             for name in ("fact_subscriptions_clean", "fact_survey_responses")}
    done |= step.write_all({ACTIVE_MONTHS: months} | derived(
        "user_subscription_agg", "user_survey_agg", "user_experiment_agg"))
    done["user_events_agg"] = step.write("user_events_agg", rollups.events_agg_from_months(done[ACTIVE_MONTHS]))
    done |= step.write_all(derived("user_churn_label"))
    done |= step.write_all(derived("ftr_churn"))
    step.write(CHANGES, _changes(delivery, raw, before.table("ftr_churn", step.touched) if before else None,
                                 done["ftr_churn"], step.now(()).table("ftr_churn")))
    return step.publish((*(before.deliveries if before else ()), delivery))
