"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from chargemart import Warehouse, build_session
from tests.builders import generate_edge_case_tables, write_export

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Checksum files would double the number of tiny files to write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST transitions, which must not affect wall-clock timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test, restoring them afterwards."""
    original_settings = {}

    def set_conf(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def get_test_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))
