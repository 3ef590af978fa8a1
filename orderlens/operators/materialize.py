"""Lineage cutting and reuse of intermediate layers.

Layers that several reports read (the clean fact, enriched customers, the CLV mart) and every table whose values
must be fixed once (range buckets, positions) are written as Parquet tables in a fresh folder inside the session's
``spark.checkpoint.dir`` and read back. That storage is shared by all executors, so the loss of an executor costs a
re-read, not a rebuild, and the long lineage is cut. Reading Parquet back, rather than a checkpointed RDD, lets
later reports prune columns and push filters into the scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


class CheckpointDirMissing(RuntimeError):
    pass


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error if the session names none."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise CheckpointDirMissing(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder that every executor can reach"
        )
    return found


_WRITTEN: dict[str, list[str]] = {}  # by application: the folders that materialize() made


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in a new folder of the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "orderlens-layers", uuid.uuid4().hex)
    _WRITTEN.setdefault(spark.sparkContext.applicationId, []).append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def delete_materialized(spark: SparkSession) -> int:
    """Delete the folders that ``materialize`` made for this application; returns their number."""
    paths = _WRITTEN.pop(spark.sparkContext.applicationId, [])
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return len(paths)
