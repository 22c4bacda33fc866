"""Read, write and compute file metrics for plain Parquet datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from chunkyard.functions.rows import column, quote_identifier
from chunkyard.session import get_conf_bytes, get_core_count, preferring
from chunkyard.sources import files

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_FILES_PER_TASK = 8

# A task writing at most MAX_FILES_PER_TASK partitions keeps a writer open for each. By default,
# Spark would first sort the task's rows by partition, which takes about 50% longer and can spill.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": MAX_FILES_PER_TASK + 1}


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet dataset. If ``schema`` is given, a dataset with no data files reads as empty."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def read_parallel(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset with enough parallelism for expensive per-row processing.

    Spark assigns each task at least several megabytes, so a small dataset would leave most cores
    idle. Small datasets are repartitioned across all cores; larger ones are not shuffled.
    """
    df = spark.read.parquet(path)
    cores = get_core_count(spark)
    threshold_bytes = (
        cores // 2 * get_conf_bytes(spark, "spark.sql.files.openCostInBytes")
    )
    return (
        df.repartition(cores)
        if files.get_total_bytes(spark, path) < threshold_bytes
        else df
    )


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a dataset, or return an empty DataFrame if ``path`` does not exist."""
    return spark.read.schema(schema).parquet(
        *([path] if files.exists(spark, path) else [])
    )


def overwrite(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Overwrite all of ``target``, regardless of the session's overwrite mode, and read it back."""
    writer = df.write.option("partitionOverwriteMode", "static")
    with preferring(df.sparkSession, UNSORTED_WRITES):
        writer.parquet(target, "overwrite", list(partition_by), compression)
    return read_parquet(df.sparkSession, target, df.schema)


def overwrite_partitions(
    df: DataFrame, target: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``df``, once all new files have been written."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    with preferring(df.sparkSession, UNSORTED_WRITES):
        writer.parquet(target, "overwrite", list(partition_by))


def append(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Append ``df`` to ``target`` without modifying existing files."""
    with preferring(df.sparkSession, UNSORTED_WRITES):
        df.write.parquet(target, "append", list(partition_by), compression)


def rebalance_for_write(
    df: DataFrame, by: str, folders: int | None = None
) -> DataFrame:
    """Rebalance on the partition column ``by`` to avoid writing many small files.

    This is skipped if ``folders``, the number of partition directories per task, is already small.
    Unlike ``repartition``, rebalancing lets Spark split a skewed partition across many tasks.
    """
    if folders is not None and folders <= MAX_FILES_PER_TASK:
        return df
    return df.hint("rebalance", quote_identifier(by))


def estimate_partition_dirs_per_task(df: DataFrame, by: str) -> int:
    """Estimate the average number of partition directories a task writes without a shuffle."""
    pairs_df = df.select(
        spark_partition_id().alias("_task"), quote_identifier(by)
    ).distinct()
    return pairs_df.groupBy("_task").count().agg(ceil(avg("count"))).first()[0] or 0


def partition_name(name: str, value: object) -> str:
    """Return Spark's directory name for an integer, date or null partition value."""
    return f"{name}={NULL_PARTITION if value is None else value}"


def partition_path(names: Sequence[str]) -> Column:
    """Return each row's relative partition path, for types that :func:`partition_name` supports."""
    values = [
        coalesce(column(name).cast("string"), lit(NULL_PARTITION)) for name in names
    ]
    return concat_ws(
        "/", *[concat(lit(f"{n}="), value) for n, value in zip(names, values)]
    )


def compute_file_metrics(
    df: DataFrame, group_by: Sequence[str] = (), **extra_metrics
) -> DataFrame:
    """Compute ``row_count``, ``file_count`` and ``stored_bytes`` per group of a Parquet scan.

    Each file is attributed to the group of its first row. Each keyword argument defines an
    additional per-row expression to sum in the same pass.
    """
    is_first_row = col("_metadata.row_index") == 0
    metrics = {
        "row_count": lit(1),
        "file_count": is_first_row.cast("int"),
        "stored_bytes": when(is_first_row, col("_metadata.file_size")),
        **extra_metrics,
    }
    aggs = [zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items()]
    return df.groupBy(*group_by).agg(*aggs)
