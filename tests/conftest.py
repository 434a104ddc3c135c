import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from helpers import capture_df, capture_rows, catalog_df


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="capturelake-tests-")
    s = (SparkSession.builder.master("local[4]").appName("capturelake-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
         .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture
def tables(spark):
    """Writes capture records and a catalog as a folder of tables."""
    def write(bodies, feeds):
        folder = tempfile.mkdtemp()
        hours = [capture_rows([b], f"2024/01/01/{10 + i % 3}", start=i + 1) for i, b in enumerate(bodies)]
        capture_df(spark, [r for rows in hours for r in rows]).write.parquet(f"{folder}/cdc_capture.parquet")
        catalog_df(spark, feeds).write.parquet(f"{folder}/feed_catalog.parquet")
        return folder
    return write
