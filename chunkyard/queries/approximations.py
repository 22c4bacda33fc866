"""Approximate statistics for planning how to split a dataset."""

from pyspark.sql import DataFrame, SparkSession

from chunkyard.operators import estimates
from chunkyard.operators.splitting import generate_weights
from chunkyard.queries.lake import RATING_COLUMNS, REQUEST_COLUMNS, table


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct ratings by arrival date."""
    ratings_df = table(spark, data_dir, "film_ratings")
    files_df = table(spark, data_dir, "landed_files")
    return estimates.approx_distinct_rows_by_day(ratings_df, files_df, RATING_COLUMNS)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that make up at least 2% of a request column and would cause partition skew."""
    return estimates.frequent_values(
        table(spark, data_dir, "service_requests"), REQUEST_COLUMNS
    )


def approx_split_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the address boundaries that split the requests into five weighted ranges."""
    requests_df = table(spark, data_dir, "service_requests")
    return estimates.split_boundaries(
        requests_df, "address", "record_id", generate_weights()
    )


def approx_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of age and salary in the user profiles."""
    return estimates.approx_percentiles(
        table(spark, data_dir, "user_profiles"), ["age", "salary"]
    )
