"""Drawing the documents that most resemble a target collection.

Every run of one to three words falls in one of ``BUCKETS`` buckets. A bucket's gain is the
log of how much more common it is in the target than in the documents, and a document's weight
is the sum of its runs' gains, looked up in an array. With noise that depends on the id alone
added to the weights, the highest scores are a draw without replacement in proportion to the
exponential of the weights. The lowest score that is drawn is found by quickselect: random keys
split the rows that are left, exact counts on both sides of each show which part holds it, and
only the rows above it are sorted and ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retentionkit.llm.word_runs import run_checksums
from retentionkit.llm.words import text_slices
from retentionkit.session import ship_package
from retentionkit.sources.store import TableStore

BUCKETS = 10_000
#: Unit of the whole-number gains, weights and scores: a thousandth of a natural log.
SCALE = 1000
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
#: Keys that split the remaining rows in one pass of the selection.
PIVOTS = 16


def bucket_counts(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """How many word runs of all texts fall in each bucket."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                found += np.bincount(run_checksums(part.column("text"))[0] % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    rows = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "bucket long, n long")
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket: the log of its share in the target over that in the documents, one run added to each."""
    all_documents, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(SCALE * math.log((t + 1.0) * all_documents / ((s + 1.0) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def _noise(row_id: Column, seed: int) -> Column:
    """Gumbel noise that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(row_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-float(SCALE) * F.log(-F.log(share)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = 42, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Id, ``n_words``, ``n_features`` (word runs), ``weight`` and ``score`` of every document."""
    spark = docs.sparkSession
    ship_package(spark)
    shipped = spark.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shipped.value.astype(np.float64)
        for batch in batches:
            for part in text_slices(batch):
                sums, document, n_words = run_checksums(part.column("text"))
                # Sums of whole numbers below 2**53 are exact in doubles.
                weight = np.bincount(document, gain[sums % BUCKETS], part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n_words), pa.array(np.bincount(document, minlength=part.num_rows)),
                     pa.array(weight.astype(np.int64))], ["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    weighed = rows.mapInArrow(weigh, f"id {id_type}, n_words long, n_features long, weight long")
    return weighed.select(F.col("id").alias(id_column), "n_words", "n_features", "weight",
                          (F.col("weight") + _noise(F.col("id"), seed)).alias("score"))


def _rank_key(id_column: str) -> Column:
    """Orders rows as they are drawn: highest score first, then smallest id."""
    return F.struct((-F.col("score")).alias("order"), F.col(id_column).alias("id"))


def _literal(key: Row, key_type: StructType) -> Column:
    return F.struct(*[F.lit(value).cast(field.dataType).alias(field.name)
                      for value, field in zip(key, key_type.fields, strict=True)])


def select_key(rows: DataFrame, k: int, seed: int = 0) -> Row:
    """The ``k``-th smallest value (from 1) of the struct column ``key``, with repeats counted.

    ``rows`` should be a written table: every pass reads it again.
    """
    key, key_type = F.col("key"), rows.schema["key"].dataType
    while True:
        # Few enough rows to all become keys end the search at the latest.
        drawn = rows.select("key").orderBy(F.rand(seed)).limit(PIVOTS).distinct().orderBy("key").collect()
        pivots = [row["key"] for row in drawn]
        counts = rows.agg(*[F.count_if(compared).alias(f"{side}_{i}")
                            for i, pivot in enumerate(pivots)
                            for side, compared in (("below", key < _literal(pivot, key_type)),
                                                   ("equal", key.eqNullSafe(_literal(pivot, key_type))))]).first()
        above = below = None
        for i, pivot in enumerate(pivots):
            first, last = counts[f"below_{i}"] + 1, counts[f"below_{i}"] + counts[f"equal_{i}"]
            if first <= k <= last:
                return pivot
            if last < k:
                below, passed = pivot, last
            elif above is None:
                above = pivot
        if below is not None:
            rows, k = rows.filter(key > _literal(below, key_type)), k - passed
        if above is not None:
            rows = rows.filter(key < _literal(above, key_type))
        seed += 1


def rank_highest(scored: DataFrame, percent: int, store: TableStore, id_column: str = "doc_id") -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3... for the highest scores, NULL for documents not drawn.

    ``percent`` of the documents with at least ``MIN_WORDS`` words are drawn, rounded down. Ties
    go to the smaller id, a missing id first; which of several rows with the same id and score
    comes first is open. ``scored`` should be a written table.
    """
    eligible = scored.filter(F.col("n_words") >= MIN_WORDS).select(_rank_key(id_column).alias("key"))
    wanted = percent * eligible.count() // 100
    not_drawn = F.lit(None).cast("long")
    if not wanted:
        return scored.withColumn("rank", not_drawn)
    last = _literal(select_key(eligible, wanted), eligible.schema["key"].dataType)
    drawn = (F.col("n_words") >= MIN_WORDS) & (_rank_key(id_column) <= last)

    # Written once, so that a repeated task cannot deal the rows to other parts.
    order = [F.desc("score"), F.asc(id_column)]
    winners = store.write(scored.filter(drawn).repartitionByRange(*order).withColumn("part", F.spark_partition_id()),
                          "resampling", "winners")
    parts = winners.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(
        F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    ranked = winners.join(parts, "part").select(
        *scored.columns, F.when(place <= wanted, place).cast("long").alias("rank"))
    return scored.filter(~drawn).withColumn("rank", not_drawn).unionByName(ranked)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's score against the ``target`` texts, and the ``rank`` of those drawn.

    Columns: id, ``n_words``, ``n_features``, ``weight``, ``score``, ``rank``. A null or empty text
    has no runs and weight 0. Each row counts by itself, also when it repeats another; the same
    id gets the same noise. Without documents there are no rows; without target texts all runs
    have about the same gain. Other columns are dropped; ``docs.join(drawn, id)`` gets them back.
    """
    gains = bucket_gains(bucket_counts(docs, text_column), bucket_counts(target, text_column))
    store = TableStore.fresh(docs.sparkSession, "resampling")
    scored = store.write(score_documents(docs, gains, seed, id_column, text_column), "resampling", "scores")
    return rank_highest(scored, percent, store, id_column)
