"""Recover the original row order of text files that Spark reads in parallel blocks.

The first scan only counts the rows in each block. The second adds each block's offset to the row's
index within that block. Rows are neither shuffled nor copied, regardless of file size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    raise_error,
    xxhash64,
)

from chunkyard.functions.rows import require_no_column_conflicts
from chunkyard.operators.joins import get_broadcast_threshold
from chunkyard.operators.ordering import with_running_total
from chunkyard.scratch import checkpointed
from chunkyard.session import get_core_count, clone_session

FILE, BLOCK, SERIAL = LOCATION = ("_file", "_block", "_serial")
INDEX = "_index"

_BLOCK_BYTES = 48
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def add_file_metadata(df: DataFrame) -> DataFrame:
    """Add the file path, block offset and an ID that increases within each block to a file scan."""
    return df.selectExpr(
        "*",
        f"_metadata.file_path AS {FILE}",
        f"_metadata.file_block_start AS {BLOCK}",
        f"monotonically_increasing_id() AS {SERIAL}",
    )


def make_scan_deterministic(
    spark: SparkSession, scan_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Build a scan with ``scan_fn`` so that rows get the same file metadata on every evaluation.

    By default, Spark's split size depends on the executors that are active when an action starts.
    """
    min_partitions = spark.conf.get(_MIN_PARTITIONS_KEY, None) or get_core_count(spark)
    scan_df = scan_fn(clone_session(spark, {_MIN_PARTITIONS_KEY: min_partitions}))
    # The scan keeps the cloned session's config, while the union uses its left side's session.
    return (
        spark.range(0).select().limit(0).unionByName(scan_df, allowMissingColumns=True)
    )


def number_across_files(df: DataFrame) -> tuple[DataFrame, int]:
    """Add a 0-based ``row_pos`` to a deterministic scan, across all files in path order.

    Return the numbered DataFrame and its row count.
    """
    require_no_column_conflicts(df.columns, "row_pos")
    positioned_df, total_rows = _add_row_position(
        df, group_by=[], order_by=[FILE, BLOCK]
    )
    return (
        positioned_df.withColumnRenamed("_place", "row_pos").drop(*LOCATION),
        total_rows,
    )


def number_within_files(df: DataFrame, output_col: str) -> DataFrame:
    """Add ``file_path`` and a 1-based per-file row number ``output_col`` to a deterministic scan."""
    require_no_column_conflicts(df.columns, "file_path", output_col)
    positioned_df, _ = _add_row_position(df, group_by=[FILE], order_by=[BLOCK])
    numbered_df = positioned_df.withColumns(
        {"file_path": col(FILE), output_col: col("_place") + 1}
    )
    return numbered_df.drop("_place", *LOCATION)


def _join_block_metadata(
    df: DataFrame, blocks_df: DataFrame, block_count: int
) -> DataFrame:
    """Join the first scan's block metadata to each row and add its ``INDEX`` within the block.

    ``df`` must be a deterministic scan. The rows of a block stay in one task and in order.
    """
    join_key = xxhash64(FILE, BLOCK)
    keyed_df = df.withColumn("_key", join_key)
    metadata_df = blocks_df.withColumn("_of", join_key).drop(FILE, BLOCK)
    index = col(SERIAL) - col("_first")
    join_condition = (col("_key") == col("_of")) & index.between(0, col("_size") - 1)
    if block_count * _BLOCK_BYTES <= get_broadcast_threshold(df.sparkSession):
        joined_df = keyed_df.join(broadcast(metadata_df), join_condition, "left")
    else:
        joined_df = keyed_df.repartition("_key").join(
            checkpointed(metadata_df), join_condition, "left"
        )
        joined_df = joined_df.sortWithinPartitions("_key", SERIAL)

    file_changed_error = raise_error(
        concat(FILE, lit(" changed while it was being read"))
    )
    indexed_df = joined_df.withColumn(INDEX, coalesce(index, file_changed_error))
    return indexed_df.drop("_key", "_of", "_first", "_size")


def _add_row_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    block_aggs = F.min(SERIAL).alias("_first"), count("*").alias("_size")
    blocks_df = checkpointed(df.groupBy(FILE, BLOCK).agg(*block_aggs))
    block_count, total_rows = blocks_df.selectExpr(
        "count(*)", "zeroifnull(sum(_size))"
    ).first()
    offsets_df = with_running_total(
        blocks_df,
        order_by,
        col("_size"),
        group_by,
        before="_place",
        row_count=block_count,
    )
    joined_df = _join_block_metadata(df, offsets_df.drop("total"), block_count)
    # Keep the index as the left operand: Spark short-circuits on null and would skip its check.
    return (
        joined_df.withColumn("_place", col(INDEX) + col("_place")).drop(INDEX),
        total_rows,
    )
