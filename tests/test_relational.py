"""Keyed joins and helpers on small rows built here (ids are made up for the test)."""

from pyspark.sql import functions as F

from retentionkit.operators.relational import (fill_defaults, find_orphans, flag_known_users,
                                               restrict_to_users, stack_tables, top_rows)


def _frames(spark):
    users = spark.createDataFrame([("a",), ("b",)], "user_id string")
    facts = spark.createDataFrame([("a", 1), ("A", 2), (None, 3), ("c", 4), ("a", 5)],
                                  "user_id string, v int")
    return users, facts


def test_semi_anti_and_flag_partition_the_rows(spark):
    users, facts = _frames(spark)
    kept = sorted(r["v"] for r in restrict_to_users(facts, users).collect())
    orphans = sorted(r["v"] for r in find_orphans(facts, users).collect())
    assert kept == [1, 5] and orphans == [2, 3, 4]
    flagged = {r["v"]: r["is_known_user"] for r in flag_known_users(facts, users).collect()}
    assert flagged == {1: True, 2: False, 3: False, 4: False, 5: True}
    assert restrict_to_users(facts, users).columns == facts.columns


def test_stack_top_and_defaults(spark):
    users, facts = _frames(spark)
    stacked = stack_tables({"x": facts.agg(F.count(F.lit(1)).alias("rows")),
                            "y": users.agg(F.count(F.lit(1)).alias("rows"))})
    assert sorted(map(tuple, stacked.collect())) == [("x", 5), ("y", 2)]
    top = top_rows(facts, 2, [F.desc("v")]).collect()
    assert [r["v"] for r in top] == [5, 4]
    filled = fill_defaults(facts.withColumn("w", F.lit(None).cast("int")), {"w": 0, "user_id": "none"})
    assert filled.where("w = 0").count() == 5 and filled.where("user_id = 'none'").count() == 1
