"""Shared pytest fixtures for the Spark session and test data."""

import os

import pytest

from patronage.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import connect_duckdb, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The test suite trains dozens of models, so use smaller models than the defaults.
        "spark.patronage.boosting.trees": "12",
        "spark.patronage.boosting.rate": "0.3",
        "spark.patronage.factors.iterations": "6",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small test data spans multiple partitions, as large data would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    """Create one output directory per test module so its jobs reuse persisted stages and models."""
    return str(tmp_path_factory.mktemp("output"))
