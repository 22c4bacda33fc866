"""Helpers for creating Spark sessions and reading or overriding their configuration."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Let Spark clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of a column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unattended jobs do not need the Spark UI.
    "spark.ui.enabled": "false",
}

_BYTE_UNITS = "bkmgtp"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resources and storage credentials are left to ``spark-submit``."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("chunkyard").config(map=merged_settings)
    return (builder.master(master) if master else builder).getOrCreate()


def get_core_count(spark: SparkSession) -> int:
    """Return the cluster's current default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as ``10m``, ``64MB`` or ``-1`` in bytes."""
    amount, unit = re.match(
        r"(-?\d+)([a-z]?)", spark.conf.get(key).strip().lower()
    ).groups()
    return int(amount) * 1024 ** _BYTE_UNITS.index(unit or "b")


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply the tuning ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone ``spark`` with ``settings`` applied, without affecting jobs on the original session."""
    new_session = spark.newSession()
    runtime_overrides = spark.conf.getAll.items() - new_session.conf.getAll.items()
    for key, value in runtime_overrides:
        if new_session.conf.isModifiable(key) or not key.startswith("spark."):
            new_session.conf.set(key, value)
    for key, value in settings.items():
        new_session.conf.set(key, str(value))
    return new_session
