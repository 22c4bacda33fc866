"""Storage usage reports for datasets."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, regexp_replace, substr

from chunkyard.functions.rows import text_bytes
from chunkyard.operators.splitting import CHUNK_COLUMN
from chunkyard.sources import files, parquet

CODECS = ("none", "snappy", "gzip", "zstd")


def chunk_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Return the row count, row share, file count and size in bytes of each chunk at ``path``.

    No data columns are read.
    """
    df = parquet.read_parquet(spark, path, f"{CHUNK_COLUMN} int")
    row_share = (
        col("row_count") / F.sum("row_count").over(Window.partitionBy())
    ).alias("row_share")
    metrics_df = parquet.compute_file_metrics(df, [CHUNK_COLUMN])
    return metrics_df.select(
        CHUNK_COLUMN, "row_count", row_share, "file_count", "stored_bytes"
    )


def compare_codecs(
    df: DataFrame, target_path: str, codecs: Sequence[str] = CODECS
) -> DataFrame:
    """Write one copy of ``df`` per codec under ``target_path`` and report the size of each.

    ``text_bytes`` is the total size of all string values, for comparison with ``stored_bytes``.
    """
    text_size = text_bytes(
        name for name, data_type in df.dtypes if data_type == "string"
    )

    def measure_codec(codec: str) -> DataFrame:
        written_df = parquet.overwrite(
            df, files.join(target_path, codec), compression=codec
        )
        metrics_df = parquet.compute_file_metrics(written_df, text_bytes=text_size)
        return metrics_df.select(
            lit(codec).alias("codec"), "row_count", "text_bytes", "stored_bytes"
        )

    return reduce(DataFrame.unionByName, map(measure_codec, codecs))


def fragmentation(
    spark: SparkSession, path: str, file_bytes: int = 128 << 20
) -> DataFrame:
    """Compare the file count of each ``folder`` under ``path`` with ``ideal_files`` of ``file_bytes`` each.

    A folder is ``fragmented`` if it has more than twice the ideal count. No files are opened.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    root = files.join(files.qualify_path(spark, path), "")
    relative_dir = regexp_replace(substr("path", lit(len(root) + 1)), "/?[^/]*$", "")
    metrics_df = files_df.groupBy(relative_dir.alias("folder")).agg(
        count("*").alias("file_count"), F.sum("length").alias("stored_bytes")
    )
    ideal_file_count = ceil(col("stored_bytes") / file_bytes)
    is_fragmented = col("file_count") > 2 * ideal_file_count
    return metrics_df.withColumns(
        {"ideal_files": ideal_file_count, "fragmented": is_fragmented}
    )
