"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import datasets, limits


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Tests run the same plans on several datasets; caching generated code halves the runtime.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a sample dataset of about 50,000 plays by 1,000 users."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Path to a small edge-case dataset: nulls, duplicates, ties, unusual keys and 64-bit IDs."""
    return datasets.write(
        tmp_path_factory.mktemp("odd"), datasets.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a dataset whose tables are all empty."""
    return datasets.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def large_scale(spark):
    """Lower the size thresholds so that small datasets exercise the large-scale code paths."""
    with limits.shrunk(spark):
        yield
