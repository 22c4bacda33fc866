"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chunkyard.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chunkyard-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return files.join(shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch directory in shared storage and delete it on exit."""
    scratch_dir = new_scratch_path(spark, "scratch")
    file_system, path = files.resolve_filesystem(spark, scratch_dir)
    file_system.mkdirs(path)
    try:
        yield scratch_dir
    finally:
        file_system.delete(path, True)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate ``rows`` and truncate its lineage with a reliable checkpoint."""
    spark = rows.sparkSession
    checkpoint_dir = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def materialize(rows: DataFrame, scratch_dir: str) -> DataFrame:
    """Write ``rows`` as Parquet under ``scratch_dir`` and read the result back.

    For wide rows this is more efficient than a checkpoint: the data is compressed, and later
    reads benefit from column pruning.
    """
    path = files.join(scratch_dir, uuid.uuid4().hex)
    # Dictionary encoding costs more time than it saves for data that is read only once or twice.
    rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
