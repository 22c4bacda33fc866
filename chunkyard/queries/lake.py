"""Data lake table readers and column metadata shared by the queries."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from chunkyard.operators.revisions import RevisionSpec
from chunkyard.sources import files, parquet

# The CSV columns of the two raw datasets, in table order.
REQUEST_COLUMNS = (
    "request_key",
    "created_at",
    "updated_at",
    "closed_at",
    "reporter_id",
    "agency",
    "complaint_type",
    "status",
    "district",
    "postal_code",
    "address",
    "latitude",
    "longitude",
    "description",
)
RATING_COLUMNS = ("viewer_id", "film_id", "title", "rating", "rated_at", "remark")

# The low-cardinality categorical request columns.
REQUEST_LABELS = ("agency", "complaint_type", "status", "district")

RAW_DATASETS = {"service_requests": REQUEST_COLUMNS, "film_ratings": RATING_COLUMNS}
REQUEST_REVISIONS = RevisionSpec("request_key", "updated_at", REQUEST_COLUMNS)
LOAD_ORDER = ("record_id",)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return files.join(data_dir, f"{name}.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a DataFrame."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_table_parallel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions to use all cores, even if the table is small."""
    return parquet.read_parallel(spark, get_table_path(data_dir, name))


def union_raw_dataset_reports(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[str, DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Union ``report_fn(name, df, data_columns)`` for both raw datasets, adding a ``dataset`` column."""
    reports = [
        report_fn(name, table(spark, data_dir, name), data_columns).select(
            lit(name).alias("dataset"), "*"
        )
        for name, data_columns in RAW_DATASETS.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def record_range_aggregates() -> list[Column]:
    """Return the ``row_count``, ``first_record_id`` and ``last_record_id`` aggregate expressions."""
    return [
        count("*").alias("row_count"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
    ]
