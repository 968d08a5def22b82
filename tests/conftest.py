import os

import pytest
from pyspark.sql import SparkSession

from cohortml.runtime import SESSION_SETTINGS, session_settings
from tests.support.builders import make_dirty_rows, write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def sample_tables(sample_root) -> str:
    return os.path.join(sample_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_dirty_rows())


@pytest.fixture
def large_table_plans(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
