"""Shared pytest fixtures."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from chunkyard.operators import joins, ordering
from chunkyard.plans import retries
from chunkyard.session import build_session
from tests import lakes


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a shared local session in a time zone with DST, which must never affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_lake():
    """Return the directory containing the small sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_lake(tmp_path_factory):
    """Write edge-case tables with nulls, duplicates, hot keys and unusual text."""
    return lakes.write_edge_case_lake(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory):
    """Write all tables with no rows."""
    return lakes.write_lake(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_lake", "awkward_lake"])
def lake(request):
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(autouse=True)
def short_ranges(monkeypatch):
    """Sort the sample tables across multiple range partitions, like production-size tables."""
    monkeypatch.setattr(ordering, "MIN_RANGE_ROWS", 1_000)


@pytest.fixture
def many_ranges(monkeypatch):
    """Distribute even tiny inputs across many tasks when sorting."""
    monkeypatch.setattr(ordering, "MIN_RANGE_ROWS", 1)


@pytest.fixture
def nothing_is_small(configure, monkeypatch, many_ranges):
    """Simulate production scale by disabling broadcast joins and lowering the hot-key threshold."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 2)


@pytest.fixture
def pauses(monkeypatch):
    """Record retry delays in seconds instead of sleeping."""
    delays = []
    monkeypatch.setattr(retries, "time", SimpleNamespace(sleep=delays.append))
    return delays
