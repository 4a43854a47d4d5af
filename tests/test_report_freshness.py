"""Reports read one build until a raw file changes, and a published build replaces the last."""

import os
import shutil
import tempfile

import pytest

from retentionkit.plans import landing
from retentionkit.plans.reports import warehouse_for
from retentionkit.session import run_folder
from retentionkit.sources.feeds import FEED_COLUMNS
from retentionkit.sources.store import TableStore
from tests.conftest import data_folder


def test_a_changed_part_file_triggers_a_build(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    for feed in FEED_COLUMNS:
        os.mkdir(f"{folder}/{feed}.parquet")
        shutil.copyfile(f"{data_folder('sf0.001')}/{feed}.parquet", f"{folder}/{feed}.parquet/part-0.parquet")
    first = warehouse_for(spark, folder)
    assert warehouse_for(spark, f"file:{folder}") is not None and warehouse_for(spark, folder) is first
    part = f"{folder}/users_raw.parquet/part-0.parquet"
    os.utime(part, (1_000_000_000, 1_000_000_000))
    assert warehouse_for(spark, folder) is not first
    with pytest.raises(Exception, match="FileNotFound|does not exist"):
        warehouse_for(spark, f"{folder}/missing")


def test_a_published_build_replaces_the_last(spark):
    output = run_folder(spark, "test-published")
    rows = {r["table_name"]: r["rows"] for r in landing.warehouse_build(spark, data_folder("sf0.001"), output).collect()}
    before = TableStore.current(spark, output)
    landing.warehouse_build(spark, data_folder("sf0.001"), output)
    after = TableStore.current(spark, output)
    assert after.root != before.root and after.read("analytics", "ftr_churn").count() == rows["ftr_churn"]
