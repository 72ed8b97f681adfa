"""Shared fixtures for the Spark session, a per-test lake and test data exports."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pricetrail.session import build_session
from pricetrail.sources.lake import Lake
from tests.awkward_tables import EdgeCaseDataGenerator, write_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Disable the C2 JIT compiler, whose overhead outweighs the speedup on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


def sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor. The data is not in the repository."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(root, scale_factor)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseDataGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
