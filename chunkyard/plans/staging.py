"""Copy datasets between the raw, working and published zones."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from chunkyard.functions.rows import cast_to_schema
from chunkyard.operators.splitting import CHUNK_COLUMN
from chunkyard.sources import files, parquet, task_files
from chunkyard.sources.csv import CsvSource

FORMATS = ("csv", "json", "parquet")

_BLOCK_BYTES = 8 << 20


class Volume(NamedTuple):
    """The row count (line count for text) and size in bytes of a step's output."""

    row_count: int
    stored_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Volume":
        """Compute the volume of a Parquet dataset without reading any data columns."""
        return cls(*parquet.compute_file_metrics(df).select(*cls._fields).first())


def stage_dataset(
    spark: SparkSession, source: str, target: str, data_format: str = "csv"
) -> int:
    """Overwrite ``target`` with a copy of ``source`` in the same format and return its row count.

    Text formats are copied without parsing, so values are preserved exactly.
    """
    _validate_format(data_format)
    files.require_disjoint_paths(spark, source, target)
    if data_format == "csv":
        copy_files(spark, source, target)
        return CsvSource(target, ["first"], multiline=True).read(spark).count()
    if data_format == "json":
        return _write_and_count(
            spark.read.text(source), lambda lines: _write_lines(lines, target)
        )
    return _write_and_count(
        spark.read.parquet(source), lambda df: parquet.overwrite(df, target)
    )


def copy_files(spark: SparkSession, source: str, target: str) -> Volume:
    """Overwrite ``target`` with a byte-for-byte copy of a dataset's files, keeping their names.

    This preserves headers, malformed lines and file order, regardless of file size.
    Spark lists the files and packs them into tasks by size, as it does for a scan.
    """
    source_dir = _resolve_base_dir(spark, source)
    target_dir = files.qualify_path(spark, target)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = {"lines": 0, "bytes": 0}

        def read_blocks(path: str) -> Iterator[bytes]:
            with task_files.open_file(path) as stream:
                while block := stream.read(_BLOCK_BYTES):
                    missing_final_newline = (
                        stream.tell() == stream.size() and not block.endswith(b"\n")
                    )
                    counters["lines"] += block.count(b"\n") + missing_final_newline
                    counters["bytes"] += len(block)
                    yield block

        for batch in batches:
            for path in batch["path"].to_pylist():
                task_files.write_file(
                    target_dir + path.removeprefix(source_dir), read_blocks(path)
                )
        yield pa.RecordBatch.from_pylist([counters])

    paths_df = spark.read.format("binaryFile").load(source).select("path")
    observation = Observation()
    counts_df = paths_df.mapInArrow(copy_partition, "lines long, bytes long")
    counts_df = counts_df.observe(
        observation, *[F.sum(name).alias(name) for name in counts_df.columns]
    )
    # The tasks write the files directly, so Spark's writer receives no rows. It only clears the
    # previous copy before they start and marks the new one as complete once they all finish.
    _write_lines(counts_df.filter("bytes < 0").select(lit("").alias("value")), target)
    return Volume(*(observation.get.get(name) or 0 for name in counts_df.columns))


def publish_chunks(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Overwrite ``target`` with the chunk partitions of ``source`` and read the result back.

    Existing data stays in place until all new files are complete. Stale files and partitions are
    retired only after that, so a failed write leaves the previous rows readable.
    """
    files.require_disjoint_paths(spark, source, target)
    df = spark.read.parquet(source)
    chunk_dirs = {
        name
        for name in files.list_names(spark, source)
        if name.startswith(f"{CHUNK_COLUMN}=")
    }
    stale_names = files.list_visible_names(spark, target) - chunk_dirs
    if chunk_dirs:
        parquet.overwrite_partitions(df, target, [CHUNK_COLUMN])
    else:
        parquet.append(df, target)
    files.retire(spark, target, stale_names)
    return parquet.read_parquet(spark, target, df.schema)


def read_dataset(
    spark: SparkSession, path: str, data_format: str, schema: StructType
) -> DataFrame:
    """Read a dataset in any supported staging format with a known schema."""
    _validate_format(data_format)
    if data_format != "csv":
        return spark.read.schema(schema).format(data_format).load(path)
    return (
        CsvSource(path, schema.names, multiline=True)
        .read(spark)
        .select(*cast_to_schema(schema))
    )


def _validate_format(data_format: str) -> None:
    if data_format not in FORMATS:
        raise ValueError(
            f"the format must be one of {', '.join(FORMATS)}, not {data_format!r}"
        )


def _resolve_base_dir(spark: SparkSession, source: str) -> str:
    """Return ``source`` if it is a directory, or the nearest parent directory of a file or glob."""
    file_system, hadoop_path = files.resolve_filesystem(spark, source)
    while not file_system.isDirectory(hadoop_path):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.toString().rstrip("/")


def _write_lines(lines: DataFrame, target: str) -> None:
    """Write the ``value`` column as text, partitioned by all other columns."""
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*lines.drop("value").columns).text(target)


def _write_and_count(df: DataFrame, write_fn: Callable[[DataFrame], object]) -> int:
    """Write ``df`` and count its rows in the same pass."""
    observation = Observation()
    write_fn(df.observe(observation, count("*").alias("rows")))
    return observation.get.get("rows", 0)
