"""Shared fixtures for the Spark session and input datasets."""

import os

import pytest

from jobmart.session import get_session
from tests.awkward_tables import make_edge_case_tables
from tests.support import NO_BROADCAST_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "8g",
        # The queries are too short for the JVM's optimizing compiler to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset with daylight saving to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    overridden_keys = []

    def apply_overrides(overrides):
        for key, value in overrides.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield apply_overrides
    for key in reversed(overridden_keys):
        spark.conf.unset(key)


@pytest.fixture
def no_broadcasts(settings):
    settings(NO_BROADCAST_SETTINGS)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    params=[
        "sample_dir",
        pytest.param("awkward_dir", marks=pytest.mark.exhaustive),
        pytest.param("empty_dir", marks=pytest.mark.exhaustive),
    ]
)
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes input tables to a new directory. Unspecified tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )
