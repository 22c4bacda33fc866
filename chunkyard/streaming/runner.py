"""Run streaming queries over the currently available data.

Every job takes a ``progress`` directory in shared storage for its checkpoint. Restarting with the
same directory resumes from that checkpoint and replays any interrupted batch.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from chunkyard.functions.rows import require_no_column_conflicts
from chunkyard.sources import files, parquet

BATCH = "batch"


def run_available_now(writer: DataStreamWriter, progress: str) -> None:
    """Process all input that is available now, then stop."""
    checkpoint = files.join(progress, "checkpoint")
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_stream_to_parquet(stream: DataFrame, target: str, progress: str) -> None:
    """Append a stream to a Parquet table using Spark's exactly-once file sink."""
    run_available_now(
        stream.writeStream.format("parquet").option("path", target), progress
    )


def drain_batches(
    stream: DataFrame, progress: str, process_batch: Callable[[DataFrame, str], None]
) -> None:
    """Call ``process_batch`` with each batch and a unique label that is stable across replays.

    Batch IDs alone are not unique, because they restart from 0 with a new progress directory.
    """
    stream_id = _get_stream_id(stream.sparkSession, progress)
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"{stream_id}-{batch_id}")
    )
    run_available_now(writer, progress)


def append_batch(
    df: DataFrame, target: str, label: str, partition_by: Sequence[str] = ()
) -> None:
    """Append a batch idempotently by writing it to its own partitions, which a replay overwrites."""
    require_no_column_conflicts(df.columns, BATCH)
    labelled_df = df.withColumn(BATCH, lit(label))
    parquet.overwrite_partitions(labelled_df, target, [*partition_by, BATCH])


def read_batches(
    spark: SparkSession, target: str, schema: StructType | str
) -> DataFrame:
    """Read all rows written by :func:`append_batch`, dropping the batch label column."""
    return parquet.read_if_present(spark, target, schema).drop(BATCH)


def _get_stream_id(spark: SparkSession, progress: str) -> str:
    """Return the stream ID for this progress directory, generating it on the first run."""
    record_path = files.join(progress, "stream_id.json")
    if not files.exists(spark, record_path):
        files.write_json_record(
            spark, progress, "stream_id.json", {"stream_id": uuid.uuid4().hex}
        )
    return files.read_json_record(spark, record_path)["stream_id"]
