import os

import pytest

from demoyard.session import build_session
from tests.rough_data import write_fuzzed_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.checkpoint.dir": str(spark_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory):
    """Write sample tables fuzzed with nulls at every depth, duplicates, skew and edge-case text."""
    return write_fuzzed_tables(data_dir, tmp_path_factory.mktemp("rough"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes input tables (empty if omitted) and returns their directory."""
    return lambda **rows: write_tables(tmp_path / "input", **rows)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins to exercise the query plans used for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
