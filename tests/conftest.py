"""Shared fixtures for the Spark session and sample datasets."""

import os

import pytest

from feedwatch.session import build_session
from tests.building import write_tables
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "3",
        # AQE would coalesce small tables into one partition, so no group would span partitions.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -Xmn400m",
        "spark.sql.artifact.isolation.enabled": "false",
        # Avoid allocating a multi-megabyte memory page for every small sort or aggregation.
        "spark.buffer.pageSize": "1m",
        # Use a time zone with DST to expose logic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return session


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request):
    """Resolve an indirect parameter such as ``"odd"`` to the matching ``*_dir`` fixture."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def assert_job(spark, tmp_path):
    """Return a helper that runs a job on tables passed by keyword and checks its output rows."""

    def run_and_compare(job, expected, **tables):
        assert_rows_equal(job(spark, write_tables(tmp_path, **tables)), expected)

    return run_and_compare
