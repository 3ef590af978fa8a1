"""Writing and reading the warehouse layers and marts.

Tables are Parquet folders under a root chosen by the caller. ``write_table`` replaces earlier output of the same
table (Spark's overwrite mode), so a rerun after a stop rebuilds the same tables. ``read_table`` fails when a table
is absent instead of returning an empty result. ``export_csv`` writes a headed CSV copy for spreadsheet users.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.raw import MissingInput


def table_path(root: str, name: str) -> str:
    return os.path.join(root, name)


def write_table(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()) -> str:
    path = table_path(root, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = table_path(root, name)
    if not exists(spark, path):
        raise MissingInput(f"table {name!r} is missing under {root}")
    return spark.read.parquet(path)


# Text comes back as it was: outer white space, quotes and line breaks survive; NULL and the empty text are both empty.
CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "", "emptyValue": "", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Headed CSV copy; ``single_file`` only for small marts, since it funnels the rows through one task."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def describe_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Per column of an exported CSV: place from 1, the file's rows, filled values and distinct filled values."""
    fields = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(columns))])
    rows = spark.read.schema(fields).options(**CSV_OPTIONS, multiLine=True).csv(path)
    values = rows.select(F.posexplode(F.array(*fields.names)).alias("place", "value")).groupBy("place", "value").agg(
        F.count(F.lit(1)).alias("n"))
    filled = F.col("value") != ""
    stats = values.groupBy("place").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("filled"),
        F.count_if(filled).alias("distinct_filled"))
    names = spark.createDataFrame(list(enumerate(columns)), "place int, column_name string")
    return names.join(stats, "place", "left").select(
        "column_name", (F.col("place") + 1).alias("position"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("row_count", "filled", "distinct_filled")])
