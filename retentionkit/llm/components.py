"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.session import shared_dir


def _to_smallest(links: DataFrame) -> DataFrame:
    """Hang every node's neighbours, and the node itself, on the smallest node among them."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("root"))
    moved = both.join(smallest, "a")
    return (moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
            .unionByName(smallest.select("a", F.col("root").alias("b")))
            .filter("a <> b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``links``.

    ``links`` has columns ``a`` and ``b``, in either order. Each round hangs neighbourhoods on
    their smallest node, so long chains shrink fast; it ends when every tree is a star. Each
    round is checkpointed in the shared folder.
    """
    shared_dir(links.sparkSession)
    links = links.filter("a <> b").distinct().checkpoint()
    while True:
        links = _to_smallest(links).checkpoint()
        # Finished when no node hangs on two roots and no root hangs on another node.
        roots = links.groupBy("a").agg(F.count("*").alias("n"))
        unsettled = links.join(roots.withColumnRenamed("a", "b"), "b", "left_semi").limit(1)
        if unsettled.isEmpty() and roots.filter("n > 1").limit(1).isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
