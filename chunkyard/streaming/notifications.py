"""Detect uploads with missing or late notifications.

A stream-stream join would require a watermark and therefore drop late rows. Instead, each batch
appends previously unseen uploads and notifications to a table of pending items. Periodic compaction
removes resolved uploads and their notifications from that table.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chunkyard.operators.joins import lookup_join
from chunkyard.scratch import materialize, scratch_folder
from chunkyard.sources import files, parquet
from chunkyard.sources.versioned import VersionedTable
from chunkyard.streaming.deduplication import (
    deduplicate_stream,
    use_rocksdb_state_store,
)
from chunkyard.streaming.ingest import filter_upload_events
from chunkyard.streaming.tables import append_delta, apply_batches

ALERT_SCHEMA = "file_id bigint, file_path string, arrived_at timestamp_ntz"


def watch_notifications(
    uploads: DataFrame,
    events: DataFrame,
    alerts: str,
    progress: str,
    as_of: datetime | None = None,
    grace: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Process both streams and write alerts for uploads with no notification within ``grace``.

    Uploads still in their grace period at ``as_of`` raise no alert yet. Without ``as_of``, the
    streams are treated as complete. An alert is cleared if a late-arriving notification has an
    event time within the grace period.
    """
    spark = uploads.sparkSession
    pending_table = VersionedTable(spark, files.join(progress, "open_items"))
    combined_stream = uploads.select("file_id", "file_path", "arrived_at").unionByName(
        filter_upload_events(events).select("file_id", "event_time"),
        allowMissingColumns=True,
    )

    def append_pending_items(batch_df: DataFrame, label: str) -> None:
        # Evaluate the batch only once, since evaluation updates the stream's state.
        with scratch_folder(spark) as scratch_dir:
            new_items_df = materialize(batch_df, scratch_dir)
            append_delta(
                pending_table,
                new_items_df,
                label,
                lambda df: _get_pending_items(df, grace),
            )

    with use_rocksdb_state_store(spark):
        apply_batches(
            deduplicate_stream(combined_stream),
            pending_table,
            progress,
            append_pending_items,
        )
    if not pending_table.version_numbers():
        return parquet.read_if_present(spark, alerts, ALERT_SCHEMA)

    alerts_df = _filter_uploads(_get_pending_items(pending_table.read(), grace))
    if as_of is not None:
        as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
        alerts_df = alerts_df.filter(col("arrived_at") + grace < as_of_ts)
    return parquet.overwrite(alerts_df, alerts)


def _filter_uploads(items_df: DataFrame) -> DataFrame:
    return items_df.filter(col("arrived_at").isNotNull()).drop("event_time")


def _get_pending_items(items_df: DataFrame, grace: timedelta) -> DataFrame:
    uploads_df = _filter_uploads(items_df)
    events_df = items_df.filter(col("event_time").isNotNull()).select(
        "file_id", "event_time"
    )
    joined_df = lookup_join(events_df, uploads_df.drop("file_path"), "file_id")

    arrived_at = col("arrived_at")
    on_time_df = joined_df.filter(
        col("event_time").between(arrived_at, arrived_at + grace)
    )
    pending_uploads_df = uploads_df.join(
        on_time_df.select("file_id").distinct(), "file_id", "left_anti"
    )
    unmatched_events_df = joined_df.filter(arrived_at.isNull()).distinct()
    return pending_uploads_df.unionByName(unmatched_events_df, allowMissingColumns=True)
