"""Records of CSV files, cut out of large files by many tasks.

A quoted field may span lines, so whether a line break ends a record depends on the number of
quotes before it in the whole file. One pass counts the quotes in every split of a file; running
totals then say which splits begin inside a quoted field, and each split is cut into records by
itself. Only records that cross from one split into the next are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentionkit.session import ship_package
from retentionkit.sources.store import TableStore

#: What a text is to its split: the end of a record that began earlier, a record, or the start
#: of one that goes on. A split without any end of a record is an end too.
END, WHOLE, START = range(3)


class _SplitCutter:
    """Cuts the lines of one split into records, batch by batch."""

    def __init__(self, inside: bool):
        self._inside = inside           # the next line continues a quoted field
        self.waiting: list[str] = []    # lines of the record that has not ended yet

    def cut(self, lines: pa.Array) -> pa.Array:
        """The records that end in ``lines``."""
        odd = pc.count_substring(lines, '"').to_numpy() % 2
        inside_after = (np.cumsum(odd) + self._inside) % 2 == 1
        self._inside = bool(inside_after[-1])
        edges = np.concatenate([[0], np.flatnonzero(~inside_after) + 1]).astype(np.int32)
        records = pc.binary_join(pa.ListArray.from_arrays(edges, lines), "\n")
        if len(records) and self.waiting:
            first = "\n".join([*self.waiting, records[0].as_py()])
            records, self.waiting = pa.concat_arrays([pa.array([first]), records[1:]]), []
        self.waiting += lines[int(edges[-1]):].to_pylist()
        return records


def _cut_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``file``, ``start``, ``part`` and ``record`` of all splits of a task, one after another."""
    split, cutter, at_start = None, None, True

    def found(part: int, texts: pa.Array) -> pa.RecordBatch:
        file, start, _ = split
        return pa.RecordBatch.from_arrays(
            [pa.array([file] * len(texts), pa.string()), pa.array([start] * len(texts), pa.int64()),
             pa.array([part] * len(texts), pa.int32()), texts], ["file", "start", "part", "record"])

    def left_open() -> Iterator[pa.RecordBatch]:
        if cutter and cutter.waiting:
            yield found(END if at_start and split[2] else START, pa.array(["\n".join(cutter.waiting)]))

    for batch in batches:
        keys = [batch.column(c) for c in ("file", "start", "inside")]
        # A new split starts where the offset or the file changes.
        moved = np.diff(keys[1].to_numpy()) != 0
        moved |= np.diff(keys[0].dictionary_encode().indices.to_numpy()) != 0
        edges = [0, *(np.flatnonzero(moved) + 1).tolist(), batch.num_rows]
        for first, last in zip(edges, edges[1:]):
            if first == last:
                continue
            current = tuple(key[first].as_py() for key in keys)
            if current != split:
                yield from left_open()
                split, cutter, at_start = current, _SplitCutter(current[2]), True
            records = cutter.cut(batch.column("value")[first:last])
            if at_start and len(records):
                at_start = False
                if split[2]:
                    yield found(END, records[:1])
                # A file's first record is its header.
                records = records[1:] if split[2] or split[1] == 0 else records
            yield found(WHOLE, records)
    yield from left_open()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record but each file's header, as column ``record``, in no order.

    Files are UTF-8; records end in a line feed, with or without a carriage return before it.
    Quotes stand only around whole fields and, doubled, inside them. Blank lines are no records.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    in_order = Window.partitionBy("file").orderBy("start")
    after = F.sum("quotes").over(in_order)
    splits = TableStore.fresh(spark, "csv-splits").write(
        lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes")).select(
            "file", "start", ((after - F.col("quotes")) % 2 == 1).alias("inside"), (after % 2 == 1).alias("inside_after")),
        "raw", "splits")

    # One small row per split of the files.
    known = lines.join(F.broadcast(splits), ["file", "start"])
    schema = "file string, start long, part int, record string"
    columns = ["file", "start", "inside", "value"]
    records = known.select(columns).mapInArrow(_cut_splits, schema).filter(F.col("part") == WHOLE).select("record")
    crossed = F.col("inside") | F.col("inside_after")
    if not splits.filter(crossed).isEmpty():
        pieces = known.filter(crossed).select(columns).mapInArrow(_cut_splits, schema).filter(F.col("part") != WHOLE)
        begun = F.count_if(F.col("part") == START).over(Window.partitionBy("file").orderBy("start", "part"))
        joined = pieces.withColumn("number", begun).groupBy("file", "number").agg(
            F.array_sort(F.collect_list(F.struct("start", "part", "record"))).alias("pieces"))
        records = records.unionByName(joined.select(F.array_join("pieces.record", "\n").alias("record")))
    ended = F.regexp_replace("record", "\\r\\z", "")
    return records.select(ended.alias("record")).filter("record <> ''")
