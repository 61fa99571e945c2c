"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from farehouse.session import get_session
from tests import made_up

settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    database=None,
    max_examples=8,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with DST, which must not affect any result."""
    session = get_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    context = session.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    context.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory with one year of trips at the smallest scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the directory with enough trips from the same year to test sketches and forecasts."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of synthetic tables with edge-case values."""
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of empty tables."""
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)
