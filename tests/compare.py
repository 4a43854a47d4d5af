"""Compare a Spark result with a DuckDB statement over the same raw feeds."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from retentionkit.plans.reports import warehouse_for
from retentionkit.sources.feeds import FEED_COLUMNS


#: Tables without a statement of their own; those that read them take what Spark wrote.
WRITTEN = ("stg_users", "stg_events", "stg_subscriptions", "stg_experiment_assignments", "fact_subscriptions_clean",
           "user_events_agg", "user_subscription_agg", "user_survey_agg", "user_experiment_agg")


def duckdb_over(folder: str, spark=None) -> duckdb.DuckDBPyConnection:
    """The raw feeds as views and, with a session, the written tables of ``WRITTEN``."""
    con = duckdb.connect()
    con.create_function("erfc", math.erfc, ["DOUBLE"], "DOUBLE")
    for name in WRITTEN if spark else ():
        files = [f.removeprefix("file://") for f in warehouse_for(spark, folder).table(name).inputFiles()]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet({files})")
    for feed in FEED_COLUMNS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{folder}/{feed}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int):
        return float(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.fetchall()
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in got]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel_tol: float = 1e-7):
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)} expected"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)
