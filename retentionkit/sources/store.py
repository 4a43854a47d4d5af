"""Where built tables live.

A ``TableStore`` is a folder of Parquet tables, one sub-folder per layer (raw, transform,
analytics). Writing a table replaces any version this store wrote earlier and returns a
fresh scan of it, which cuts the lineage so later steps read the table instead of
recomputing it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from retentionkit.session import run_folder, write_bytes


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "warehouse") -> "TableStore":
        """A new, empty store under the cluster's shared folder."""
        return cls(spark, run_folder(spark, purpose))

    @classmethod
    def next_version(cls, spark: SparkSession, output: str) -> "TableStore":
        """An empty store for a new version of the tables published at ``output``."""
        return cls(spark, f"{output.rstrip('/')}/versions/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")

    @classmethod
    def current(cls, spark: SparkSession, output: str) -> "TableStore | None":
        """The version last published at ``output``, if any."""
        pointers = f"{output.rstrip('/')}/published"
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pointers)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
        return cls(spark, f"{output.rstrip('/')}/versions/{max(names)}") if names else None

    def publish(self, output: str) -> None:
        """Make this version the current one at ``output``, by adding an empty file named for it.

        Older versions stay for readers that still use them; removing them is up to the owner
        of the folder.
        """
        write_bytes(self.spark, f"{output.rstrip('/')}/published/{self.root.rsplit('/', 1)[1]}", b"")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace table ``layer.name`` with ``df`` and return a scan of it."""
        path = self.path(layer, name)
        df.write.mode("overwrite").parquet(path)
        self._written.add(f"{layer}.{name}")
        # The schema is known, so the scan need not read it back from the file footers.
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def tables(self) -> list[str]:
        return sorted(self._written)
