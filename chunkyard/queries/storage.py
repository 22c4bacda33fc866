"""Queries that write and publish datasets and report storage and runtime metrics."""

from pyspark.sql import DataFrame, SparkSession

from chunkyard.operators.fingerprints import verify_copy
from chunkyard.operators.splitting import CHUNK_COLUMN
from chunkyard.plans import run_history, storage_reports
from chunkyard.plans.chunking import split_dataset
from chunkyard.plans.daily import DailyPipeline
from chunkyard.plans.staging import publish_chunks
from chunkyard.queries import sql
from chunkyard.queries.lake import (
    LOAD_ORDER,
    record_range_aggregates,
    table,
    get_table_path,
)
from chunkyard.scratch import new_scratch_path
from chunkyard.sources import parquet


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a dataset partitioned by ``run_date`` with the raw requests and read it back."""
    target_path = new_scratch_path(spark, "published")
    parquet.overwrite(
        table(spark, data_dir, "published_requests"), target_path, ["run_date"]
    )
    return parquet.overwrite(table(spark, data_dir, "service_requests"), target_path)


PARQUET_OVERWRITE_SQL = "SELECT * FROM service_requests"


def publish_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings in a staging directory, then publish and summarize the chunks."""
    staging_path = new_scratch_path(spark, "chunks")
    published_path = new_scratch_path(spark, "published")
    split_dataset(
        spark, get_table_path(data_dir, "film_ratings"), staging_path, LOAD_ORDER
    )
    return (
        publish_chunks(spark, staging_path, published_path)
        .groupBy(CHUNK_COLUMN)
        .agg(*record_range_aggregates())
    )


PUBLISH_DATASET_SQL = f"""
SELECT {sql.chunk_id()} AS chunk_id, count(*) AS row_count,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM {sql.numbered("film_ratings")} GROUP BY ALL
"""


def verify_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and publish the ratings, then verify each published chunk against its staged copy."""
    staging_path = new_scratch_path(spark, "chunks")
    published_path = new_scratch_path(spark, "published")
    split_result = split_dataset(
        spark, get_table_path(data_dir, "film_ratings"), staging_path, LOAD_ORDER
    )
    return verify_copy(
        split_result.rows,
        publish_chunks(spark, staging_path, published_path),
        CHUNK_COLUMN,
    )


VERIFY_PUBLICATION_SQL = f"""
SELECT chunk_id, row_count AS original_rows, row_count AS copied_rows, 'ok' AS verdict
FROM ({PUBLISH_DATASET_SQL})
"""


def output_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the requests as five chunks and report each chunk's rows, share, files and bytes."""
    target_path = new_scratch_path(spark, "chunks")
    split_dataset(
        spark, get_table_path(data_dir, "service_requests"), target_path, LOAD_ORDER
    )
    return storage_reports.chunk_metrics(spark, target_path)


def parquet_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the storage size of the ratings across Parquet compression codecs."""
    ratings_df = table(spark, data_dir, "film_ratings")
    return storage_reports.compare_codecs(ratings_df, new_scratch_path(spark, "codecs"))


def run_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily requests pipeline twice and report duration, volume and throughput per step."""
    pipeline = DailyPipeline(
        spark,
        raw=get_table_path(data_dir, "service_requests"),
        working=new_scratch_path(spark, "working"),
        published=new_scratch_path(spark, "published"),
        order_by=LOAD_ORDER,
        data_format="parquet",
    )
    pipeline.run("day-1")
    pipeline.run("day-2")
    return run_history.build_performance_report(
        run_history.read_history(spark, pipeline.history)
    )
