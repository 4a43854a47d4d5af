"""Mixing sources to target weights by entropy balancing.

Every document starts with a prior rate (1 unless given). Among all rates whose tokens meet
each source's target, entropy balancing takes those nearest to the prior, which are the
prior times ``exp(tilt of the source)``, cut off at ``max_copies``. The tilts are the
minimum of a convex dual function, found by Newton steps over token totals that Spark
aggregates. Rates are then rounded to whole copies so that each source still meets its
target to within a few words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.llm.columns import unused_name
from retentionkit.session import shared_dir
from retentionkit.sources.store import TableStore

#: Documents of one source and size are ranked in cells of about this many.
CELL_DOCUMENTS = 1000
NEWTON_STEPS = 60
NEWTON_TOLERANCE = 1e-9


def word_count(text):
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^ \t-\r]+")).cast("long")


def share_targets(totals: DataFrame, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """Adds ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code point order, null last, take the weights in turn and share the whole
    size by them. A target stops at ``max_copies`` times its source's size; what is over is
    shared again by weight among the others.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limit = (F.col("source_size") * max_copies).cast("double")
    # Sources reach their limit in the order of limit / weight while the common level rises.
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    ranked = totals.withColumn("weight", weight.cast("double")).withColumn("limit", limit)
    ranked = ranked.withColumn("full_at", F.col("limit") / F.col("weight"))
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everywhere) - \
        F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    ranked = ranked.withColumn("level", left / open_weight)
    # The first source that the level leaves below its limit settles the level for the rest.
    settled = F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))
    common = F.min(settled).over(everywhere)["level"]
    # Without a common level every source is at its limit.
    target = F.least("limit", F.coalesce(common * F.col("weight"), F.col("limit")))
    return ranked.select("source", "source_size", target.alias("target"))


def balance(tokens: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Adds ``tilt`` to ``targets``: the minimum of the entropy dual, by Newton's method.

    ``tokens`` has one row per ``source`` and ``prior`` with the ``tokens`` of its documents.
    """
    shared_dir(targets.sparkSession)
    classes = tokens.withColumnRenamed("source", "_source")
    start = F.when(F.col("target") > 0, F.lit(0.0))
    tilts = targets.withColumn("tilt", start)
    for _ in range(NEWTON_STEPS):
        rate = F.col("prior") * F.exp("tilt")
        inside = rate < max_copies
        joined = tilts.join(classes, tilts["source"].eqNullSafe(classes["_source"]))
        state = joined.groupBy(*tilts.columns).agg(
            F.sum(F.col("tokens") * F.least(rate, F.lit(float(max_copies)))).alias("taken"),
            F.sum(F.when(inside, F.col("tokens") * rate).otherwise(0.0)).alias("slope"))
        gap = F.col("taken") - F.col("target")
        # A step of at most 2 keeps exp() in range; at the limit the slope is 0 and only a
        # source with too many tokens still has to come down.
        step = F.when(F.col("slope") > 0, gap / F.col("slope")).when(gap > 0, 0.5).otherwise(0.0)
        step = F.greatest(F.lit(-2.0), F.least(F.lit(2.0), step))
        state = state.withColumn("error", F.abs(gap) / F.col("target")).withColumn("step", step)
        state = state.checkpoint()
        worst = state.agg(F.max(F.when(F.col("step") != 0, F.col("error")))).first()[0]
        if worst is None or worst < NEWTON_TOLERANCE:
            return state.select(*tilts.columns)
        tilts = state.withColumn("tilt", F.col("tilt") - F.col("step")).select(*tilts.columns)
    raise RuntimeError("entropy balancing did not converge; are the targets within max_copies?")


def _even_out(cells: DataFrame, max_copies: int) -> DataFrame:
    """Adds ``extra``: how many documents of each cell get one copy above the whole part.

    Going through a source's cells from long to short documents, the running sum of fractions
    decides. The words this still leaves over or short are made up with single documents, the
    longest that fit first.
    """
    order = Window.partitionBy("source").orderBy(F.desc("size"), "prior", "bucket")
    running = F.sum(F.col("fraction") * F.col("documents")).over(
        order.rowsBetween(Window.unboundedPreceding, 0))
    previous = running - F.col("fraction") * F.col("documents")
    extra = F.least(F.floor(running + 0.5) - F.floor(previous + 0.5), F.col("documents"))
    cells = cells.withColumn("extra", F.greatest(extra, F.lit(0)).cast("long"))
    # Per source and power of two of the size: the cell with most room in either direction.
    taken = F.col("size") * (F.col("whole") * F.col("documents") + F.col("extra"))
    more = F.when(F.col("whole") < max_copies, F.col("documents") - F.col("extra")).otherwise(0)
    less = F.when(F.col("whole") > 0, F.col("documents")).otherwise(F.col("extra"))
    cell = [F.col("size"), F.col("prior"), F.col("bucket")]
    octaves = cells.filter("size > 0").groupBy("source", F.floor(F.log2("size")).alias("octave")).agg(
        F.sum(taken).alias("taken"), F.max("target").alias("target"),
        F.max(F.struct(more.alias("room"), *cell)).alias("more"),
        F.max(F.struct(less.alias("room"), *cell)).alias("less"))
    sources = octaves.groupBy("source").agg(
        (F.max("target") - F.sum("taken")).alias("short"),
        F.sort_array(F.collect_list(F.struct(F.col("more.size").alias("size"), "more")), False)
        .alias("more"),
        F.sort_array(F.collect_list(F.struct(F.col("less.size").alias("size"), "less")), False)
        .alias("less"))
    changes = sources.selectExpr("source", """
        aggregate(if(short >= 0, transform(more, c -> c.more), transform(less, c -> c.less)),
                  named_struct('left', abs(short), 'changes', cast(array() as
                      array<struct<size: bigint, prior: double, bucket: bigint, change: bigint>>)),
                  (a, c) -> named_struct(
                      'left', a.left - c.size * least(c.room, floor((a.left + c.size / 2) / c.size)),
                      'changes', concat(a.changes, array(named_struct(
                          'size', c.size, 'prior', c.prior, 'bucket', c.bucket, 'change', cast(
                              if(short >= 0, 1, -1)
                              * least(c.room, floor((a.left + c.size / 2) / c.size)) as bigint))))),
                  a -> a.changes) as changes""")
    changes = changes.select(F.col("source").alias("_source"), F.inline("changes"))
    changes = changes.select("_source", *(F.col(c).alias(f"_{c}") for c in ("size", "prior", "bucket")),
                             "change")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & \
        (F.col("prior") == F.col("_prior")) & (F.col("bucket") == F.col("_bucket"))
    return cells.join(changes, same, "left").withColumn(
        "extra", F.col("extra") + F.coalesce("change", F.lit(0))).drop(*changes.columns)


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_copies: int = 3,
        id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
        prior_column: str | None = None, seed: int = 42) -> DataFrame:
    """Per document: id, ``source``, ``size`` in words, ``source_size``, ``target``, ``copies``.

    A null text has size 0; null sources form a source of their own. A null or negative prior
    counts as 0, which leaves the document out. Choices among documents of equal size follow a
    seeded hash of the id, so reruns agree and rows that repeat an id get the same copies.
    """
    spark = docs.sparkSession
    prior = F.lit(1.0) if prior_column is None else \
        F.greatest(F.coalesce(F.col(prior_column).cast("double"), F.lit(0.0)), F.lit(0.0))
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                       word_count(F.col(text_column)).alias("size"), prior.alias("prior"),
                       F.xxhash64(F.lit(seed), F.col(id_column)).alias("draw"))
    # Texts are read once; all that follows works on these short rows.
    rows = TableStore.fresh(spark, "mixing").write(rows, "llm", "sizes")
    strata = rows.groupBy("source", "prior", "size").agg(F.count("*").alias("n"))
    tokens = strata.groupBy("source", "prior").agg(F.sum(F.col("size") * F.col("n")).alias("tokens"))
    totals = tokens.groupBy("source").agg(F.sum("tokens").alias("source_size"))
    tilts = balance(tokens, share_targets(totals, weights, max_copies), max_copies)
    rate = F.least(F.lit(float(max_copies)), F.coalesce(F.col("prior") * F.exp("tilt"), F.lit(0.0)))
    # Rates within rounding error of a whole number are that number.
    rate = F.when(F.abs(rate - F.round(rate)) < 1e-9, F.round(rate)).otherwise(rate)
    plan = strata.join(tilts.withColumnRenamed("source", "_source"),
                       F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    plan = plan.withColumn("whole", F.floor(rate)).withColumn("fraction", rate - F.floor(rate))
    plan = plan.withColumn("buckets", F.ceil(F.col("n") / CELL_DOCUMENTS))
    keys = ["source", "prior", "size"]
    sized = plan.select(*(F.col(k).alias(f"_{k}") for k in keys), "buckets", "whole", "fraction",
                        "source_size", "target")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("prior") == F.col("_prior")) & \
        (F.col("size") == F.col("_size"))
    placed = rows.join(sized, same).drop("_source", "_prior", "_size").withColumn(
        "bucket", F.pmod(F.col("draw"), F.col("buckets")))
    cell = [*keys, "bucket"]
    cells = placed.groupBy(*cell).agg(
        F.count("*").alias("documents"), F.first("whole").alias("whole"),
        F.first("fraction").alias("fraction"), F.first("target").alias("target"))
    cells = _even_out(cells, max_copies).select(*(F.col(k).alias(f"_{k}") for k in cell),
                                                "documents", "extra")
    place = F.rank().over(Window.partitionBy(*cell).orderBy("draw", "id"))
    ranked = placed.withColumn("place", place)
    same = same & (F.col("bucket") == F.col("_bucket"))
    # A cell that loses more than its extra copies takes whole ones back: extra is then negative.
    copies = F.col("whole") + F.when(F.col("extra") >= 0, (F.col("place") <= F.col("extra")).cast("int")) \
        .otherwise(-(F.col("place") <= -F.col("extra")).cast("int"))
    return ranked.join(cells, same).select(
        F.col("id").alias(id_column), "source", "size", "source_size", "target",
        copies.cast("long").alias("copies"))


def repeat_documents(docs: DataFrame, mixed: DataFrame, id_column: str = "doc_id",
                     source_column: str = "source") -> DataFrame:
    """``docs`` with every document as often as ``mixed`` says; its columns stay as they are."""
    copies = mixed.filter("copies > 0").groupBy(
        F.col(id_column).alias("_id"), F.col("source").alias("_source")).agg(
        F.max("copies").alias("_copies"))
    same = docs[id_column].eqNullSafe(copies["_id"]) & docs[source_column].eqNullSafe(copies["_source"])
    times = F.explode(F.sequence(F.lit(1).cast("long"), copies["_copies"]))
    copy = unused_name(docs, "copy")
    return docs.join(copies, same).select(*(docs[c] for c in docs.columns), times.alias(copy)).drop(copy)
