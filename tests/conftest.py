"""Shared fixtures: one local Spark session, the test tables folder and a DuckDB connection."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from staygate.session import build_session  # the package under test


def tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="staygate-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    scale = os.environ.get("TEST_SCALE", "sf0.001")
    return os.path.join(tables_root(), scale)


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(tables_root(), "odd")
