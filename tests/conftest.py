"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import tempfile

import pytest

from comparing import tables_dir
from quire.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quire-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return tables_dir("odd")
