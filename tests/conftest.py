import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("orderlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(configured or tempfile.mkdtemp(prefix="orderlens-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="orderlens-run-")


@pytest.fixture(scope="session")
def table(spark):
    """Build a small table: ``table("name string, price decimal(18,2)", ("a", 1.5), ...)``."""

    def build(columns, *rows):
        fields = T.StructType.fromDDL(columns).fields
        texts = [tuple(None if v is None else str(v) for v in row) for row in rows]
        raw = spark.createDataFrame(texts, T.StructType([T.StructField(f.name, T.StringType()) for f in fields]))
        return raw.select(*[F.col(f.name).cast(f.dataType) for f in fields])

    return build
