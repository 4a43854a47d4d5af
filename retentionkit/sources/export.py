"""Headed CSV export for analysts and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of headed, double-quoted UTF-8 CSV files.

    Every task writes its own part file, so the export scales with the cluster. Dates are
    written as ``yyyy-MM-dd``, doubles in their shortest round-trip form, and NULL as an
    empty field.
    """
    out = df.select(*[_as_text(f) for f in df.schema.fields])
    (out.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("encoding", "UTF-8")
        .csv(path))


def _as_text(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, T.DateType):
        c = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(field.dataType, T.TimestampNTZType):
        c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    else:
        c = c.cast("string")
    return c.alias(field.name)


def read_exported_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back with its header, every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (spark.read.schema(schema).option("header", True).option("quote", '"')
            .option("escape", '"').option("multiLine", True).csv(path))
