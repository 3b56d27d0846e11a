"""Shared fixtures for the Spark session and source directories."""

import os
from pathlib import Path

import pytest

from staylake.session import get_local_session
from staylake.sources.folders import Scratch
from staylake.sources.warehouse import Warehouse
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    cores = min(8, os.cpu_count())
    session = get_local_session(
        cores,
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": f"local[{cores},2]",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """A source directory with about 20,000 realistic bookings."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """A small source directory of edge cases: ties, duplicates, nulls and malformed values."""
    return datasets.write_source(
        tmp_path_factory.mktemp("awkward"), datasets.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """A source directory with empty tables."""
    return datasets.write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space
