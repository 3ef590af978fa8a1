"""Binary files in storage that all executors share, written and read by tasks."""

from __future__ import annotations

import os
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.materialize import checkpoint_dir


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of a URI or an absolute local path."""
    return fs.FileSystem.from_uri(uri)


def new_folder(spark: SparkSession, kind: str) -> str:
    """URI of a folder not used before, inside the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"orderlens-{kind}", uuid.uuid4().hex)


def each_in_a_task(index: DataFrame, order: str) -> DataFrame:
    """Deal out a table with one row per file so that every file gets its own task."""
    return index.repartitionByRange(max(1, index.count()), order)
