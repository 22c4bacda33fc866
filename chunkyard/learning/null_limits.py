"""Per-column null rate thresholds, fitted to detect uploads that are missing a column's data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    stddev_pop,
)

from chunkyard.functions.rows import column
from chunkyard.operators.ordering import RowOrder
from chunkyard.scratch import checkpointed
from chunkyard.sources import parquet

_FLOAT_TOLERANCE = 1e-9


def compute_null_rates(
    df: DataFrame, cols: Sequence[str], min_rows: int = 20
) -> DataFrame:
    """Return a column-to-null-rate map (``shares``) per upload with at least ``min_rows`` rows."""
    null_rates = [count_if(column(name).isNull()) / count("*") for name in cols]
    uploads_df = df.groupBy("file_id").agg(
        count("*").alias("row_count"),
        map_from_arrays(lit(list(cols)), array(*null_rates)).alias("shares"),
    )
    return uploads_df.filter(col("row_count") >= min_rows).drop("row_count")


def split_by_arrival(
    uploads_df: DataFrame, listing_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the listed uploads in half by arrival time; the later half gets any remainder."""
    arrivals_df = checkpointed(
        uploads_df.join(listing_df.select("file_id", "arrived_at"), "file_id")
    )
    order = RowOrder(arrivals_df, ["arrived_at", "file_id"])
    return order.split_at(order.total // 2)


def fit_null_thresholds(
    uploads_df: DataFrame, model_path: str, num_stddevs: float = 3, margin: float = 0.05
) -> None:
    """Save each column's null rate ``upper_limit``: ``mean + num_stddevs * stddev + margin``."""
    threshold = avg("null_share") + num_stddevs * stddev_pop("null_share") + margin
    thresholds_df = (
        _explode_null_rates(uploads_df)
        .groupBy("column_name")
        .agg(threshold.alias("upper_limit"))
    )
    parquet.overwrite(thresholds_df, model_path)


def apply_null_thresholds(uploads_df: DataFrame, model_path: str) -> DataFrame:
    """Return the null rate per upload and column, ``flagged`` if it exceeds the saved threshold."""
    thresholds_df = broadcast(
        uploads_df.sparkSession.read.parquet(model_path)
    )  # One row per column.
    excess = col("null_share") - col("upper_limit")
    joined_df = _explode_null_rates(uploads_df).join(thresholds_df, "column_name")
    flagged = (excess > _FLOAT_TOLERANCE).alias("flagged")
    return joined_df.select(
        "file_id", "column_name", "null_share", "upper_limit", flagged
    )


def _explode_null_rates(uploads_df: DataFrame) -> DataFrame:
    return uploads_df.select(
        "file_id", explode("shares").alias("column_name", "null_share")
    )
