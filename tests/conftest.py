"""Shared fixtures: a session-scoped SparkSession and the test data directories."""

import os

import pytest

from tests import learnable_tables, odd_tables
from tracksieve.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # The same queries run on several datasets, so keep their generated code cached.
            "spark.sql.codegen.cache.maxEntries": "5000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate large tables."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample():
    """Directory of the provided sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Directory of small edge-case tables, each with multiple files and one hot key."""
    return odd_tables.write_all(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def single(tmp_path_factory):
    """Directory of single-row tables."""
    return odd_tables.write_all(tmp_path_factory.mktemp("single"), rows=1)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Directory of empty tables."""
    return odd_tables.write_all(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(scope="session")
def learnable(tmp_path_factory):
    """Directory of small tables with edge-case text, where audio features predict ``liked``."""
    return learnable_tables.write_all_tables(tmp_path_factory.mktemp("learnable"))
