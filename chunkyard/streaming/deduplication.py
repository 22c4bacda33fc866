"""Deduplicate a stream regardless of how late duplicates arrive."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from chunkyard.functions.rows import columns, row_digest
from chunkyard.session import preferring
from chunkyard.streaming.runner import write_stream_to_parquet

# State never expires, so it must be stored on disk and each batch must checkpoint only its changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream. Start the query within :func:`use_rocksdb_state_store`.

    The state store holds a 32-byte digest per distinct row, so the cost of a batch is proportional
    to its size and earlier output is never read.
    """
    hashed_df = stream.withColumn("_digest", row_digest(stream, stream.columns))
    return (
        _deduplicate_before_shuffle(hashed_df)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the RocksDB state store for streaming queries started within this context."""
    return preferring(spark, _ROCKSDB_STATE_SETTINGS)


def write_distinct_rows(
    stream: DataFrame, dedup_cols: Sequence[str], target: str, progress: str
) -> None:
    """Select ``dedup_cols`` and append each distinct row to ``target`` the first time it is seen."""
    with use_rocksdb_state_store(stream.sparkSession):
        write_stream_to_parquet(
            deduplicate_stream(stream.select(*columns(dedup_cols))), target, progress
        )


def _deduplicate_before_shuffle(hashed_df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch map-side, which ``dropDuplicates`` does not do on a stream."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch.column("_digest")
            yield batch.take(pc.index_in(pc.unique(digests), value_set=digests))

    return hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
