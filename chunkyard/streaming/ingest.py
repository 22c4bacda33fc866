"""Incremental, exactly-once ingestion of uploaded files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from chunkyard.operators.joins import lookup_join
from chunkyard.operators.ordering import OrderBy
from chunkyard.operators.splitting import CHUNK_COLUMN, split_within_groups
from chunkyard.scratch import materialize, scratch_folder
from chunkyard.sources import files
from chunkyard.sources.csv import build_csv_options
from chunkyard.streaming.deduplication import (
    deduplicate_stream,
    use_rocksdb_state_store,
)
from chunkyard.streaming.runner import (
    append_batch,
    drain_batches,
    write_stream_to_parquet,
)

# Maximum number of file IDs to push down as an IN filter, which lets the scan skip other uploads.
MAX_NAMED_FILES = 1_000


def ingest_new_files(
    spark: SparkSession,
    source: str,
    target: str,
    schema: StructType | str,
    progress: str,
    batch_bytes: int = 1 << 40,
    remembered_days: int = 36_500,
) -> None:
    """Append the unprocessed CSV files under ``source`` to a Parquet table.

    Progress is checkpointed after every ``batch_bytes`` of input. Values may contain line breaks,
    so each file is read by a single task. Spark tracks in memory the names of files modified within
    ``remembered_days`` of the latest file, and skips older files even if they are unprocessed.
    """
    files.require_disjoint_paths(spark, source, target, progress)
    reader = spark.readStream.schema(schema).options(
        **build_csv_options(),
        multiLine=True,
        recursiveFileLookup=True,
        maxBytesPerTrigger=batch_bytes,
        maxFileAge=f"{remembered_days}d",
    )
    write_stream_to_parquet(reader.csv(source), target, progress)


def filter_upload_events(events: DataFrame) -> DataFrame:
    """Return the ``created`` events that have a non-null ``file_id``."""
    return events.filter((col("event_type") == "created") & col("file_id").isNotNull())


def load_announced_files(
    events: DataFrame, content: DataFrame, target: str, progress: str
) -> None:
    """Append an upload's rows from ``content`` to ``target`` on its first notification.

    The state store tracks which uploads have been loaded. A replayed batch receives the same
    uploads and overwrites its own output. Partition or sort ``content`` by ``file_id`` so that each
    batch reads only the uploads it references.
    """

    def load_batch(batch_df: DataFrame, label: str) -> None:
        with scratch_folder(content.sparkSession) as scratch_dir:
            new_files_df = materialize(batch_df, scratch_dir)
            file_ids = [
                file_id for (file_id,) in new_files_df.take(MAX_NAMED_FILES + 1)
            ]
            candidates_df = (
                content
                if len(file_ids) > MAX_NAMED_FILES
                else content[col("file_id").isin(file_ids)]
            )
            matched_df = lookup_join(
                candidates_df, new_files_df, "file_id", "left_semi"
            )
            append_batch(matched_df.to(content.schema), target, label)

    with use_rocksdb_state_store(events.sparkSession):
        drain_batches(
            deduplicate_stream(filter_upload_events(events).select("file_id")),
            progress,
            load_batch,
        )


def split_each_upload(
    stream: DataFrame,
    target: str,
    progress: str,
    order_by: OrderBy,
    weights: Sequence[int],
) -> None:
    """Split each upload into chunks and append them to ``target``, partitioned by ``chunk_id``.

    All rows of a ``file_id`` must arrive in one batch, as they do when an upload is a single file.
    """

    def split_batch(batch_df: DataFrame, label: str) -> None:
        chunked_df = split_within_groups(batch_df, ["file_id"], order_by, weights)
        append_batch(chunked_df, target, label, [CHUNK_COLUMN])

    drain_batches(stream, progress, split_batch)
