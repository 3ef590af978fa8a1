"""Reading the raw marketplace exports with declared schemas.

Each table lives under ``<raw_dir>/<name>.parquet`` or ``<raw_dir>/<name>.csv`` (a file or a folder of parts).
Columns are matched by name, never by position; optional columns are read when present and others are ignored; a missing table or a missing declared
column raises ``MissingInput``. Values are cast to the declared types and nothing is cleaned here.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schemas import OPTIONAL_COLUMNS, RAW_SCHEMAS, RAW_TABLES

# Tables whose free text may hold line breaks inside quoted CSV fields.
MULTILINE_TABLES = frozenset({"raw_reviews"})


class MissingInput(FileNotFoundError):
    pass


def locate(spark: SparkSession, raw_dir: str, name: str) -> tuple[str, str]:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    conf = spark._jsc.hadoopConfiguration()
    for fmt in ("parquet", "csv"):
        path = os.path.join(raw_dir, f"{name}.{fmt}")
        p = jvm_path(path)
        if p.getFileSystem(conf).exists(p):
            return path, fmt
    raise MissingInput(f"raw table {name!r} not found under {raw_dir} (looked for .parquet and .csv)")


def is_folder(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()


def _conform(df: DataFrame, name: str) -> DataFrame:
    declared = RAW_SCHEMAS[name].fields
    missing = [f.name for f in declared if f.name not in df.columns]
    if missing:
        raise MissingInput(f"raw table {name!r} lacks declared columns {missing}")
    extra = [f for f in OPTIONAL_COLUMNS.get(name, T.StructType()).fields if f.name in df.columns]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in [*declared, *extra]])


def _options(name: str, fmt: str) -> dict:
    # Without inference every CSV column is read as text, named by the files' own header.
    return {} if fmt == "parquet" else {
        "header": True, "escape": '"', "mode": "PERMISSIVE", "inferSchema": False, "multiLine": name in MULTILINE_TABLES}


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw table with its declared column names and types."""
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown raw table {name!r}")
    path, fmt = locate(spark, raw_dir, name)
    return _conform(spark.read.options(**_options(name, fmt)).load(path, format=fmt), name)


def stream_raw(spark: SparkSession, raw_dir: str, name: str, files_per_batch: int) -> DataFrame:
    """One raw table as a stream of its files, with the columns that ``read_raw`` gives. Files must not change."""
    path, fmt = locate(spark, raw_dir, name)
    options = _options(name, fmt) | {"maxFilesPerTrigger": files_per_batch}
    schema = spark.read.options(**_options(name, fmt)).load(path, format=fmt).schema
    if not is_folder(spark, path):  # a stream reads folders: here the one around a single file
        path, options["pathGlobFilter"] = os.path.split(path)
    return _conform(spark.readStream.schema(schema).options(**options).load(path, format=fmt), name)


def read_all(spark: SparkSession, raw_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """All requested raw tables; fails on the first missing one."""
    return {name: read_raw(spark, raw_dir, name) for name in names}


def ingest_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: stored rows (repeats and malformed rows included) and declared column count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("long").alias("row_count"),
            F.lit(len(RAW_SCHEMAS[name].fields)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
