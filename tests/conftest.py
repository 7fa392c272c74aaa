"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from kitchenscope.session import start_session
from tests.helpers import LARGE_SCALE_CONF, spark_settings
from tests.odd_tables import write_edge_case_tables

# The tests compile thousands of classes. Exit on an out-of-memory error instead of hanging.
JVM_OPTIONS = "-XX:ReservedCodeCacheSize=1g -XX:+ExitOnOutOfMemoryError"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with daylight saving time exposes time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(small_data, output_dir)
    return str(output_dir)


@pytest.fixture(params=["given", "odd"])
def any_data(request):
    """Run a test on the small dataset, then on its edge-case copy with the large-scale config."""
    if request.param == "given":
        return request.getfixturevalue("small_data")
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue("odd_data")


@pytest.fixture
def as_if_huge(spark):
    with spark_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    """Run a test on both the default and the large-scale code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
