import os
import shutil

import pytest
from pyspark.sql import SparkSession
from reelwise.session import build_session
from reelwise.sources.inputs import INPUT_SCHEMAS
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import write_input


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "reelwise tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so test with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in EDGE_CASE_TABLES.items():
        write_input(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        write_input(data_dir, name, [])
    return str(data_dir)
