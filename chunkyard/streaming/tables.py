"""Incrementally update a versioned table from a stream.

Each batch commits one version with its batch label. The data and label are committed atomically, so
replayed batches are detected and skipped. The stream must be the table's only writer.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from chunkyard.operators.monitoring import (
    quality_metrics_per_file,
    quality_metrics_per_hour,
)
from chunkyard.operators.revisions import RevisionSpec
from chunkyard.sources.versioned import VersionedTable
from chunkyard.streaming.runner import append_batch, drain_batches

MAX_DELTAS = 32


def apply_batches(
    stream: DataFrame,
    table: VersionedTable,
    progress: str,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call ``process_batch`` with each batch and its commit label, skipping committed batches."""

    def process_if_uncommitted(batch_df: DataFrame, label: str) -> None:
        if not table.version_numbers() or table.version().label != label:
            process_batch(batch_df, label)
        else:
            # A stateful query commits its state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    drain_batches(stream, progress, process_if_uncommitted)


def append_delta(
    table: VersionedTable,
    delta_df: DataFrame,
    label: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Append a batch's changes as a delta, to be merged on read with ``merge_fn``.

    Each batch writes only its own changes. After ``MAX_DELTAS`` batches, the deltas are compacted
    into their merged result to keep reads cheap.
    """
    if not table.version_numbers():
        table.overwrite(delta_df, label=label)
    elif len(table.version().paths) < MAX_DELTAS:
        table.append(delta_df, label)
    else:
        table.overwrite(merge_fn(table.read().unionByName(delta_df)), label=label)


def resolve_latest(
    deltas_df: DataFrame, revisions: RevisionSpec, row_id: str
) -> DataFrame:
    """Return the latest row per key from the deltas written by :func:`upsert_latest`."""
    return revisions.latest(
        deltas_df, row_id, F.sum("delivery_count").alias("delivery_count")
    )


def upsert_latest(
    stream: DataFrame,
    table: VersionedTable,
    revisions: RevisionSpec,
    row_id: str,
    quarantine: str,
    progress: str,
) -> None:
    """Upsert each key's latest revision and ``delivery_count``, regardless of arrival order.

    Each batch appends its own latest revisions; read the table through :func:`resolve_latest`.
    Rows without a key are appended to ``quarantine``.
    """

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        append_batch(revisions.keyless(batch_df), quarantine, label)
        latest_df = revisions.latest(
            batch_df, row_id, count("*").alias("delivery_count")
        )
        append_delta(
            table, latest_df, label, lambda df: resolve_latest(df, revisions, row_id)
        )

    apply_batches(stream, table, progress, upsert_batch)


def count_faults(
    stream: DataFrame,
    listing: DataFrame,
    table: VersionedTable,
    key: str,
    event_time: str,
    progress: str,
) -> None:
    """Count rows, null keys and unparseable timestamps per arrival hour, with an alarm flag.

    The table is the only state and has one row per hour, so late rows are never dropped.
    """

    def update_metrics(batch_df: DataFrame, label: str) -> None:
        metrics_df = quality_metrics_per_file(batch_df, listing, key, event_time)
        if table.version_numbers():
            metrics_df = metrics_df.unionByName(table.read().drop("alarm"))
        table.overwrite(quality_metrics_per_hour(metrics_df), label=label)

    apply_batches(stream, table, progress, update_metrics)
