"""Shared fixtures: a local Spark session, the test data folder and scratch folders."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

# Spark returns timestamps as naive local times; pin the local zone to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from tidemark.session import build_session

    scratch = tempfile.mkdtemp(prefix="tidemark-tests-")
    session = build_session(
        "local[4]", 8,
        **{"spark.checkpoint.dir": f"{scratch}/checkpoints", "spark.sql.warehouse.dir": f"{scratch}/warehouse"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tidemark-case-")
