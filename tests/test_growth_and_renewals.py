"""Monthly growth against SQL, renewal hazards against the formula, previews against the feeds."""

from collections import Counter

import numpy as np
import pytest

from retentionkit.operators import renewal_hazards as hazards
from retentionkit.plans import lifecycle, reports
from retentionkit.plans.sql import statement
from retentionkit.sources.feeds import FEED_COLUMNS
from tests.compare import assert_same_rows, duckdb_over, rows_of_spark, rows_of_sql
from tests.conftest import data_folder


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_monthly_growth_matches_sql_and_adds_up(spark, size):
    folder = data_folder(size)
    found = lifecycle.monthly_growth(spark, folder)
    assert_same_rows(rows_of_spark(found),
                     rows_of_sql(duckdb_over(folder, spark), statement("monthly_growth"), found.columns))
    rows = sorted(found.collect())
    assert len(rows) == 24
    for last, r in zip(rows, rows[1:]):
        assert r["active_users"] == last["active_users"] + r["new_users"] + r["returned_users"] - r["lapsed_users"]


def test_renewal_hazards_maximise_the_likelihood(spark):
    """Made-up subscriptions, some waiting equally long; the slope at the result is zero."""
    rng = np.random.default_rng(4)
    rows = [(int(rng.integers(0, 15)), bool(rng.random() < 0.4), rng.normal(size=6).round(2).tolist()) for _ in range(120)]
    observed = spark.createDataFrame(rows, "wait_days int, renewed boolean, x array<double>")
    found = {r["trait"]: r for r in hazards.renewal_hazards(observed).collect()}
    assert list(found) == list(hazards.TRAITS)
    x, wait, renewed = np.array([r[2] for r in rows]), np.array([r[0] for r in rows]), np.array([r[1] for r in rows])

    def value(b):
        risk = np.exp(x @ b)
        return sum(x[i] @ b - np.log(risk[wait >= wait[i]].sum()) for i in np.flatnonzero(renewed)) - b @ b / 2

    b = np.log([found[t]["hazard_ratio"] for t in hazards.TRAITS])
    steps = np.eye(6) * 1e-4
    slope = [(value(b + s) - value(b - s)) / 2e-4 for s in steps]
    assert np.abs(slope).max() < 1e-5
    curvature = np.array([[(value(b + s + t) - value(b + s - t) - value(b - s + t) + value(b - s - t)) / 4e-8
                           for t in steps] for s in steps])
    errors = np.sqrt(np.diag(np.linalg.inv(-curvature)))
    assert [found[t]["standard_error"] for t in hazards.TRAITS] == pytest.approx(errors, rel=1e-3)
    nothing = hazards.renewal_hazards(observed.where("not renewed"))
    assert {tuple(r)[1:] for r in nothing.collect()} == {(1.0, 1.0)}


def test_renewal_hazards_of_the_feeds(spark):
    rows = lifecycle.renewal_hazards(spark, data_folder("sf0.01")).collect()
    assert len(rows) == 6 and all(r["hazard_ratio"] > 0 and r["standard_error"] > 0 for r in rows)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_previews_show_rows_of_the_feeds(spark, size):
    shown = reports.raw_previews(spark, data_folder(size)).collect()
    for feed in FEED_COLUMNS:
        held = Counter(map(tuple, spark.read.parquet(f"{data_folder(size)}/{feed}.parquet").collect()))
        rows = Counter(tuple(r["fields"]) for r in shown if r["feed"] == feed)
        assert rows.total() == min(10, held.total()) and rows <= held
