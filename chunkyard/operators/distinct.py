"""Row-level deduplication and set differences between tables.

Rows are duplicates if the compared columns match exactly, using null-safe equality. Duplicates are
collapsed before each shuffle and join, so very frequent rows do not cause skew.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count_distinct,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from chunkyard.functions.rows import column, columns, row_digest
from chunkyard.operators.joins import lookup_join, estimate_broadcast_bytes
from chunkyard.operators.ordering import OrderBy, RowOrder, sort_key
from chunkyard.scratch import checkpointed
from chunkyard.session import get_core_count

# Approximate bytes of row data a task buffers, both when serializing and when deduplicating.
SHARD_BYTES = 64 * 2**20

# Above this shard count, each serialized block has too few rows to be worth compressing.
MAX_SHARDS = 10_000

# Types with the same equality and ordering semantics in Arrow and Spark.
_PACKED_TYPES = {"string", "bigint", "int", "boolean", "date"}

_PACK_FORMAT = {
    "compression": "zstd",
    "use_dictionary": False,
    "write_statistics": False,
    "store_schema": False,
}


def deduplicate(
    df: DataFrame, compared: Sequence[str], order_by: OrderBy, packed: bool = False
) -> DataFrame:
    """Keep the first row of each group of duplicates, with all its columns.

    ``packed`` takes an extra pass to estimate the data size, then shuffles rows in a compressed
    columnar format if their types allow it. This helps with many short fields. In that mode,
    ``order_by`` must contain only names of columns without nulls.
    """
    if packed and {dtype for _, dtype in df.dtypes} <= _PACKED_TYPES:
        shards = max(
            estimate_broadcast_bytes(df) // SHARD_BYTES,
            4 * get_core_count(df.sparkSession),
        )
        if shards <= MAX_SHARDS:
            return _deduplicate_packed(df, compared, order_by, shards)
    order_key = column(order_by[0]) if len(order_by) == 1 else sort_key(order_by)
    non_key_cols = [name for name in df.columns if name not in compared]
    if not non_key_cols:
        return df.distinct()
    first_values = [
        min_by(column(name), order_key).alias(name) for name in non_key_cols
    ]
    return (
        df.groupBy(*columns(compared)).agg(*first_values).select(*columns(df.columns))
    )


def _deduplicate_packed(
    df: DataFrame, compared: Sequence[str], order_by: Sequence[str], shards: int
) -> DataFrame:
    """Hash-partition rows into shards as compressed Parquet blocks, then deduplicate each by value.

    Rows are also deduplicated before serialization, so a hot key does not skew its shard.
    """
    aliases = {name: f"c{index}" for index, name in enumerate(df.columns)}
    aliases_by_lower = {name.lower(): alias for name, alias in aliases.items()}
    key_cols, sort_cols = (
        [
            aliases.get(name) or aliases_by_lower[name.lower()]
            for name in df.select(*columns(names)).columns
        ]
        for names in (compared, order_by)
    )
    renamed = df.toDF(*aliases.values())
    max_buffer_bytes = SHARD_BYTES
    delta_encodings = {
        "string": "DELTA_LENGTH_BYTE_ARRAY",
        "bigint": "DELTA_BINARY_PACKED",
    }
    encodings = {
        name: delta_encodings.get(dtype, "PLAIN") for name, dtype in renamed.dtypes
    }
    options = {**_PACK_FORMAT, "column_encoding": encodings}

    def drop_duplicates(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by(
            [(name, "ascending") for name in sort_cols]
        )
        indexed = table.append_column("place", pa.array(np.arange(len(table))))
        first_indices = indexed.group_by(key_cols, use_threads=False).aggregate(
            [("place", "min")]
        )
        return table.take(np.sort(first_indices["place_min"]))

    def serialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer = [first_batch]
            buffer_bytes = first_batch.nbytes
            while (
                buffer_bytes < max_buffer_bytes
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
                buffer_bytes += batch.nbytes
            table = drop_duplicates(pa.Table.from_batches(buffer)).sort_by("shard")
            shard_ranges = np.unique(
                table["shard"], return_index=True, return_counts=True
            )
            table = table.drop_columns("shard")
            for shard, start, count in zip(*shard_ranges):
                sink = pa.BufferOutputStream()
                pq.write_table(table.slice(start, count), sink, **options)
                yield pa.record_batch(
                    {"shard": [shard], "pack": [sink.getvalue().to_pybytes()]}
                )

    def merge_shard(blocks: pa.Table) -> pa.Table:
        parts = (
            pq.ParquetFile(pa.BufferReader(block.as_buffer()))
            for block in blocks["pack"]
        )
        return drop_duplicates(
            pa.concat_tables(part.read(use_threads=False) for part in parts)
        )

    sharded = renamed.withColumn("shard", pmod(xxhash64(*key_cols), lit(shards)))
    blocks = sharded.mapInArrow(serialize_shards, "shard long, pack binary")
    return (
        blocks.groupBy("shard")
        .applyInArrow(merge_shard, renamed.schema)
        .toDF(*df.columns)
    )


def count_duplicates(df: DataFrame, compared: Sequence[str]) -> DataFrame:
    """Return each distinct row with its ``first_record_id``, ``copies`` and ``file_count``.

    Duplicates are counted by digest, then joined back on the unique ``record_id`` to get the first
    occurrence's values, so the text is shuffled at most once.
    """
    counts = df.groupBy(row_digest(df, compared).alias("_digest")).agg(
        F.min("record_id").alias("first_record_id"),
        F.count("*").alias("copies"),
        count_distinct("file_id").alias("file_count"),
    )
    values = df.select(col("record_id").alias("first_record_id"), *columns(compared))
    counts = checkpointed(counts.drop("_digest"))
    first_rows = lookup_join(values, counts, "first_record_id", "inner", skewed=False)
    return first_rows.select(
        "first_record_id", "copies", "file_count", *columns(compared)
    )


def difference(
    df: DataFrame, existing_df: DataFrame, compared: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing_df``.

    ``aggregates`` are computed over each group of duplicates and come first in the output. Unlike
    ``DataFrame.subtract``, this shuffles only the digests of ``existing_df`` and deduplicates
    before the join instead of after it.
    """
    digest = row_digest(df, compared).alias("_digest")
    values = any_value(struct(*columns(compared))).alias("_values")
    distinct_rows = df.groupBy(digest).agg(*aggregates, values)
    new_rows = distinct_rows.join(
        existing_df.select(digest).distinct(), "_digest", "left_anti"
    )
    return new_rows.select("*", "_values.*").drop("_digest", "_values")


def find_new_row_ids(
    df: DataFrame, existing_df: DataFrame, compared: Sequence[str], row_id: str
) -> DataFrame:
    """Return the lowest ``row_id`` of each distinct row not in ``existing_df``, by digest only."""
    digest = row_digest(df, compared).alias("_digest")
    combined = df.select(digest, column(row_id)).unionByName(
        existing_df.select(digest, lit(True).alias("_known")), allowMissingColumns=True
    )
    first_ids = combined.groupBy("_digest").agg(
        F.min(column(row_id)).alias(row_id), F.count("_known").alias("_known")
    )
    return first_ids.filter("_known = 0").select(column(row_id))


def first_occurrences_in_range(
    order: RowOrder, compared: Sequence[str], start: int, stop: int | None = None
) -> DataFrame:
    """Return the distinct rows whose ``first_pos`` is from ``start`` up to ``stop`` (or the end).

    This is the set difference of two prefixes. Rows before ``start`` are never numbered.
    """
    preceding_df, _ = order.split_at(start)
    first_pos = F.min("_position").alias("first_pos")
    return difference(
        order.numbered(start, stop, "_position"), preceding_df, compared, first_pos
    )
