"""Relational jobs stay inside the JVM and never window over all users at once."""

import re

import pytest

from retentionkit.operators import rollups
from retentionkit.plans import reports, tables
from retentionkit.plans.warehouse import TABLE_LAYERS, Warehouse
from retentionkit.sources.feeds import FEED_COLUMNS, RawFeeds
from retentionkit.sources.store import TableStore
from tests.conftest import data_folder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "PythonUDF")
JOBS = [tables.stage_events, tables.ftr_churn, tables.churn_label_as_of,
        tables.point_in_time_event_rollup, reports.sanity_audit, reports.parse_failure_counts,
        reports.duplicate_keys_by_feed, reports.assignment_conflicts, reports.experiment_readout,
        reports.churn_correlations, reports.subscription_tenure, reports.orphan_rows]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_partitioned_windows(spark, job):
    plan = _plan(job(spark, data_folder("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert "], [], [" not in line, line


def test_ftr_churn_scans_prune_columns(spark):
    wh = reports.warehouse_for(spark, data_folder("sf0.01"))
    plan = _plan(rollups.user_events_agg(wh.fact_events))
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l][0]
    assert "ReadSchema: struct<user_id:string,event_date:date,is_known_user:boolean,is_engagement_event:int>" in scan
    assert "PushedFilters: [IsNotNull(is_known_user), EqualTo(is_known_user,true)]" in scan


@pytest.mark.parametrize("name", ["stg_subscriptions", "stg_surveys", "stg_experiment_assignments",
                                  "user_churn_label", "ftr_churn"])
def test_tables_of_users_are_joined_without_passing_through_the_driver(spark, name):
    # One made-up user with an otherwise empty row in every feed.
    raw = RawFeeds.from_tables({
        feed: spark.createDataFrame([tuple("u1" if c == columns[0] or c == "user_id" else None for c in columns)],
                                    ", ".join(f"{c} string" for c in columns))
        for feed, columns in FEED_COLUMNS.items()})
    wh = Warehouse.materialize(raw, TableStore.fresh(spark, "plans"))
    plan = Warehouse.derive(raw, wh.cfg, {table: wh.table(table) for table in TABLE_LAYERS}, name)
    assert "SortMergeJoin" in _plan(plan)
    assert "BroadcastHashJoin" not in _plan(plan)
    assert plan.count() == 1
