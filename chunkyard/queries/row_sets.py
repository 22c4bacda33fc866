"""Row counts, projections, limits, deduplication and set differences on the raw datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from chunkyard.functions.rows import nulls_last, text_bytes
from chunkyard.functions.text_types import parse_timestamp
from chunkyard.functions.times import seconds_between
from chunkyard.operators.distinct import (
    count_duplicates,
    difference,
    first_occurrences_in_range,
)
from chunkyard.operators.ordering import RowOrder
from chunkyard.queries import sql
from chunkyard.queries.lake import (
    LOAD_ORDER,
    RATING_COLUMNS,
    REQUEST_COLUMNS,
    union_raw_dataset_reports,
    table,
)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw dataset, including duplicates."""
    return union_raw_dataset_reports(
        spark,
        data_dir,
        lambda _dataset, df, _columns: df.agg(count("*").alias("row_count")),
    )


ROW_COUNT_SQL = """
SELECT 'service_requests' AS dataset, count(*) AS row_count FROM service_requests
UNION ALL SELECT 'film_ratings', count(*) FROM film_ratings
"""


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename ``viewer_id`` to ``user_id`` in the ratings to match the user table."""
    return table(spark, data_dir, "film_ratings").withColumnRenamed(
        "viewer_id", "user_id"
    )


RENAME_COLUMN_SQL = "SELECT * RENAME (viewer_id AS user_id) FROM film_ratings"


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add columns for each request's size in bytes and seconds from creation to closure."""
    created_at = parse_timestamp(col("created_at"))
    closed_at = parse_timestamp(col("closed_at"))
    return table(spark, data_dir, "service_requests").withColumns(
        {
            "text_bytes": text_bytes(REQUEST_COLUMNS),
            "open_seconds": seconds_between(created_at, closed_at),
        }
    )


DERIVE_COLUMNS_SQL = f"""
SELECT *, {sql.text_bytes(REQUEST_COLUMNS)} AS text_bytes,
       date_diff('second', {sql.as_timestamp("created_at")}, {sql.as_timestamp("closed_at")}) AS open_seconds
FROM service_requests
"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct request rows with their occurrence and source file counts."""
    return count_duplicates(table(spark, data_dir, "service_requests"), REQUEST_COLUMNS)


DISTINCT_ROWS_SQL = f"""
SELECT min(record_id) AS first_record_id, count(*) AS copies,
       count(DISTINCT file_id) AS file_count, {sql.REQUEST_SELECT_LIST}
FROM service_requests GROUP BY ALL
"""


def prefix_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first third of the ratings with their row positions.

    Rows are ordered by the unparsed ``rated_at`` string, nulls last.
    """
    order = RowOrder(
        table(spark, data_dir, "film_ratings"), [*nulls_last("rated_at"), "record_id"]
    )
    return order.numbered(stop=order.total // 3).select(
        "record_id", "row_pos", *RATING_COLUMNS
    )


PREFIX_LIMIT_SQL = f"""
SELECT record_id, pos AS row_pos, {sql.RATING_SELECT_LIST}
FROM {sql.numbered("film_ratings", "rated_at NULLS LAST, record_id")} WHERE pos < n // 3
"""


def except_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct published rows that have no match in the raw data."""
    published_df = table(spark, data_dir, "published_requests")
    return difference(
        published_df, table(spark, data_dir, "service_requests"), REQUEST_COLUMNS
    )


EXCEPT_DISTINCT_SQL = f"""
SELECT {sql.REQUEST_SELECT_LIST} FROM published_requests
EXCEPT SELECT {sql.REQUEST_SELECT_LIST} FROM service_requests
"""


def slice_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ratings that first occur in the middle half of the load order."""
    order = RowOrder(table(spark, data_dir, "film_ratings"), LOAD_ORDER)
    start = order.total // 4
    return first_occurrences_in_range(
        order, RATING_COLUMNS, start, start + order.total // 2
    )


SLICE_DISTINCT_SQL = f"""
SELECT min(pos) AS first_pos, {sql.RATING_SELECT_LIST} FROM {sql.numbered("film_ratings")}
GROUP BY n, {sql.RATING_SELECT_LIST} HAVING first_pos >= n // 4 AND first_pos < n // 4 + n // 2
"""


def tail_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct request rows that first occur in the last quarter of the load order."""
    order = RowOrder(table(spark, data_dir, "service_requests"), LOAD_ORDER)
    return first_occurrences_in_range(order, REQUEST_COLUMNS, 3 * order.total // 4)


TAIL_DISTINCT_SQL = f"""
SELECT min(pos) AS first_pos, {sql.REQUEST_SELECT_LIST} FROM {sql.numbered("service_requests")}
GROUP BY n, {sql.REQUEST_SELECT_LIST} HAVING first_pos >= 3 * n // 4
"""
