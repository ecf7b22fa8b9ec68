"""Shared fixtures: one local Spark session and the test tables."""

from __future__ import annotations

import tempfile

import pytest

from compare import ODD, SF
from marketlens.session import build_session
from marketlens.sources.tables import read_marketplace


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "marketlens-tests", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ml-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def market(spark):
    return read_marketplace(spark, SF)


@pytest.fixture(scope="session")
def odd_market(spark):
    return read_marketplace(spark, ODD)


