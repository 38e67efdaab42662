"""Shared fixtures for the Spark session and input table directories."""

import pytest

from storylake.session import build_local_session
from storylake.sources.tables import ALL_TABLES
from tests import awkward_tables
from tests.helpers import get_required_path, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a time zone far from UTC, to catch time-zone-dependent results."""
    session = build_local_session(
        4,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Sample tables with a few thousand rows each."""
    return get_required_path("TEST_DATA_DIR", "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Sample tables large enough to evaluate estimates and models."""
    return get_required_path("TEST_DATA_DIR", "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case tables with ties, nulls, duplicates and malformed text."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty versions of all input tables."""
    output_dir = tmp_path_factory.mktemp("empty")
    for table in ALL_TABLES:
        write_table(output_dir, table, [])
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
