"""Exact deduplication with keyed state that lasts.

Each document's normalised text is reduced to a digest, and the digests are landed as
files that a Structured Streaming query reads. Its state holds one row per digest (the
largest id seen, where that text is stored, how many copies arrived) in RocksDB, never
expires, and is checkpointed in the shared folder. A run that names the folder of an
earlier run therefore recognises texts that arrived before. A digest that occurs twice is
only a hit: the full texts of its documents are compared before any is dropped.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.llm.columns import unused_name
from retentionkit.session import run_folder, session_settings

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "96",
    # Executors let go of the state this long after a run, before later jobs need the memory.
    "spark.sql.streaming.stateStore.maintenanceInterval": "5s",
    # Reserved log space adds up over many small state partitions.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """A-Z folded to a-z; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def update_state(spark: SparkSession, landed: str, state: str) -> DataFrame:
    """Feed newly landed digests to the state and return all of it, one row per digest."""
    runs = f"{landed}/*"
    arriving = spark.readStream.schema(spark.read.parquet(runs).schema).parquet(runs)
    groups = arriving.groupBy("digest").agg(
        F.max(F.struct("id", "stored_in")).alias("keep"), F.count("*").alias("group_size"))
    with session_settings(spark, STATE_SETTINGS):
        query = (groups.writeStream.outputMode("update").format("noop")
                 .option("checkpointLocation", state).trigger(availableNow=True).start())
        query.awaitTermination()
        stored = spark.read.format("statestore").load(state)
        buffers = stored.schema["value"].dataType.names
        kept, counted = (F.col("value").getField(name) for name in buffers)
        table = stored.select(F.col("key.digest").alias("digest"), kept["id"].alias("keep_id"),
                              kept["stored_in"].alias("stored_in"), counted.alias("group_size"))
        folder = f"{run_folder(spark, 'exact-dedup')}/groups"
        table.write.parquet(folder)
    return spark.read.parquet(folder)


class ExactDedup:
    """Groups of equal texts among ``docs``.

    To continue an earlier run, name its ``folder`` and pass its documents as ``earlier``;
    they are read only where a new text hits an old one.

    Texts are equal when they are the same after folding A-Z; null counts as empty. Of equal
    texts the row with the largest id stays, a null id being the smallest. Rows that repeat
    both id and text are one document. Other columns take no part.
    """

    def __init__(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 folder: str | None = None, earlier: DataFrame | None = None,
                 digest: Callable[[Column], Column] = sha256):
        spark = docs.sparkSession
        self.docs, self.id_column = docs, id_column
        columns = [id_column, text_column]
        self.seen = docs.select(columns) if earlier is None else \
            docs.select(columns).unionByName(earlier.select(columns))
        self.body, self.digest = normalised(F.col(text_column)), digest
        folder = folder or run_folder(spark, "digests")
        landed = f"{folder}/landed/{uuid.uuid4().hex}"
        run = docs.select(F.col(id_column).alias("id"), digest(self.body).alias("digest"),
                          F.input_file_name().alias("stored_in"))
        run.write.parquet(landed)
        self.landed = spark.read.parquet(landed)
        self.groups = update_state(spark, f"{folder}/landed", f"{folder}/state")
        self.clashes = self._clashes()

    def _clashes(self) -> DataFrame | None:
        """Groups by full text of the digests that different texts share; None without any."""
        hits = self.groups.filter("group_size > 1").select("digest")
        texts = (self.seen.select(F.col(self.id_column).alias("id"), self.body.alias("body"))
                 .withColumn("digest", self.digest(F.col("body")))
                 .join(hits, "digest", "left_semi")
                 .groupBy("digest", "body").agg(F.max("id").alias("keep_id"),
                                                F.count("*").alias("group_size")))
        shared = texts.groupBy("digest").count().filter("count > 1").select("digest")
        if shared.isEmpty():
            return None
        return texts.join(shared, "digest", "left_semi")

    def report(self) -> DataFrame:
        """Per document: id, ``keep_id``, ``group_size``, ``kept`` and ``digest``."""
        groups = self.groups.select("digest", "keep_id", "group_size")
        rows = self.landed.select("id", "digest")
        if self.clashes is None:
            found = rows.join(groups, "digest")
        else:
            alone = groups.join(self.clashes, "digest", "left_anti")
            again = self.docs.select(F.col(self.id_column).alias("id"), self.body.alias("body"))
            found = rows.join(alone, "digest").unionByName(
                again.withColumn("digest", self.digest(F.col("body")))
                .join(self.clashes, ["digest", "body"]).drop("body"))
        return found.select(F.col("id").alias(self.id_column), "keep_id", "group_size",
                            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")

    def unique(self) -> DataFrame:
        """The documents that stay, with all their columns."""
        # Joining on digest and id spreads the copies of one text over all tasks.
        digest, body = unused_name(self.docs, "digest"), unused_name(self.docs, "body")
        groups = self.groups.select(F.col("digest").alias(digest), F.col("keep_id").alias("_keep"))
        rows = self.docs.withColumn(digest, self.digest(self.body))
        once = [digest, self.id_column]
        if self.clashes is None:
            return rows.join(groups, same_keys(rows, groups, self.id_column, [digest]), "left_semi") \
                .dropDuplicates(once).drop(digest)
        clashes = self.clashes.select(F.col("digest").alias(digest), F.col("body").alias(body),
                                      F.col("keep_id").alias("_keep"))
        alone = groups.join(clashes, digest, "left_anti")
        bodies = rows.withColumn(body, self.body)
        stay = rows.join(alone, same_keys(rows, alone, self.id_column, [digest]), "left_semi")
        clashing = bodies.join(clashes, same_keys(bodies, clashes, self.id_column, [digest, body]), "left_semi")
        return stay.dropDuplicates(once).drop(digest).unionByName(
            clashing.dropDuplicates([*once, body]).drop(digest, body))


def same_keys(rows: DataFrame, groups: DataFrame, id_column: str, keys: list[str]) -> Column:
    condition = rows[id_column].eqNullSafe(groups["_keep"])
    for key in keys:
        condition = condition & (rows[key] == groups[key])
    return condition
