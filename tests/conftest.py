"""Shared fixtures: one local Spark session with its own scratch folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from tradeledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tradeledger-tests-", dir="/tmp")
    session = build_session(
        "tradeledger-tests", master="local[4]", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": f"{scratch}/work",
               "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/work")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; it must be given."""
    return os.environ["TEST_DATA_DIR"]
