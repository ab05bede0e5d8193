"""Shared fixtures: one local Spark session, the test-data folder and the hand-made tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from fixture_tables import fixture_tables


@pytest.fixture(scope="session")
def spark():
    from clickcredit.session import local_session

    # Each test run keeps its tables, exports and streaming progress in a fresh folder.
    shared = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session("clickcredit-tests", cores=4, shuffle_partitions=8, conf={"spark.checkpoint.dir": shared})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def test_data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(test_data_dir) -> str:
    return f"{test_data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(test_data_dir) -> str:
    return f"{test_data_dir}/odd"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture()
def tables(spark):
    return fixture_tables(spark)
