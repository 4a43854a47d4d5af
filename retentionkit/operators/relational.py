"""Keyed joins, per-key selection and stacking used across the pipeline.

All joins are equi-joins on ``user_id``; a NULL key never matches. No join is forced to
broadcast: user tables grow with the data, so adaptive execution picks broadcast only
when the runtime size of a side is under Spark's threshold, and splits skewed partitions
of a busy user otherwise. Where both sides have about a row per user, ``merged_by_user``
keeps them on the executors at any size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER_KEY = "user_id"


def merged_by_user(df: DataFrame) -> DataFrame:
    """``df``, to be joined without passing through the driver.

    Spark's threshold is for compressed files, from which a table of users becomes many times
    as large in memory. Shuffling it costs little beside another table of about its size; only
    a much larger one, such as the events, is worth sparing the shuffle.
    """
    return df.hint("merge")


def flag_known_users(df: DataFrame, users: DataFrame, out: str = "is_known_user",
                     key: str = USER_KEY) -> DataFrame:
    """Keep every row and add ``out``: whether its key names a row of ``users``.

    ``users`` must be unique by key, so the left join neither drops nor repeats rows.
    """
    marker = users.select(F.col(key), F.lit(True).alias(out))
    joined = df.join(marker, on=key, how="left")
    return joined.select(*df.columns, F.coalesce(F.col(out), F.lit(False)).alias(out))


def busiest_keys(df: DataFrame, share: float = 0.01, key: str = USER_KEY) -> list[str]:
    """Keys that hold about ``share`` of all rows or more, by a frequency sketch.

    At most ``1 / share`` keys can; the sketch keeps ten times as many, so it misses none of them.
    """
    most = int(1 / share)
    found = df.agg(F.count(key).alias("rows"), F.expr(f"approx_top_k({key}, {most}, {10 * most})").alias("top")).first()
    return [item["item"] for item in found["top"] or [] if item["item"] is not None
            and item["count"] >= share * found["rows"]]


def flag_known_users_spread(df: DataFrame, users: DataFrame, busiest: Sequence[str], spread_by: str,
                            parts: int = 32, out: str = "is_known_user", key: str = USER_KEY) -> DataFrame:
    """``flag_known_users`` where the rows of the ``busiest`` keys are dealt over ``parts`` tasks.

    Joins of streams are not split while they run, so a key with very many rows would keep one
    task busy. Its rows are dealt by a hash of the column ``spread_by``, and its user is joined
    to every part.
    """
    if not busiest:
        return flag_known_users(df, users, out, key)
    busy = F.coalesce(F.col(key).isin(*busiest), F.lit(False))
    dealt = F.when(busy, F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int")).otherwise(0)
    places = F.when(busy, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    marker = users.select(F.col(key), F.explode(places).alias("_part"), F.lit(True).alias(out))
    joined = df.withColumn("_part", dealt).join(marker, on=[key, "_part"], how="left")
    return joined.select(*df.columns, F.coalesce(F.col(out), F.lit(False)).alias(out))


def restrict_to_users(df: DataFrame, users: DataFrame, key: str = USER_KEY) -> DataFrame:
    """Rows whose key names a user; takes no column of ``users``."""
    return df.join(users.select(key), on=key, how="left_semi")


def find_orphans(df: DataFrame, users: DataFrame, key: str = USER_KEY) -> DataFrame:
    """Rows whose key names no user; a NULL key is an orphan."""
    return df.join(users.select(key), on=key, how="left_anti")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str,
                   tiebreak: Sequence[str]) -> DataFrame:
    """One row per key: the latest ``order`` value, a NULL ranking above every value.

    Remaining ties go to the smallest ``tiebreak`` values, compared in order with NULL
    first. Written as a ``min`` over a struct, so Spark aggregates partially before the
    shuffle and a key holding a large share of the rows never gathers in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    sort_key = F.struct(
        F.col(order).isNotNull().alias("_has_order"),
        F.negative(F.unix_date(F.col(order))).alias("_neg_order")
        if dict(df.dtypes)[order] == "date" else F.negative(F.col(order)).alias("_neg_order"),
        *[F.col(c).alias(f"_tb_{i}") for i, c in enumerate(tiebreak)],
        F.struct(*[F.col(c) for c in rest]).alias("_row"),
    )
    best = df.groupBy(*keys).agg(F.min(sort_key).alias("_best"))
    return best.select(*[F.col(k) for k in keys],
                       *[F.col(f"_best._row.{c}").alias(c) for c in rest]).select(*df.columns)


def stack_tables(tables: Mapping[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """``UNION ALL`` of per-table results, each tagged with its name."""
    parts = [df.select(F.lit(name).alias(name_col), *df.columns) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def top_rows(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` (a top-k), or any ``n`` rows when unordered."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL in the named columns after outer joins; other columns stay NULL."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
