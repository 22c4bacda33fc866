"""Queries that plan and execute splits of the raw datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chunkyard.functions.rows import text_bytes
from chunkyard.operators import profiling, splitting
from chunkyard.operators.splitting import CHUNK_COLUMN, generate_weights
from chunkyard.plans.chunking import split_dataset
from chunkyard.queries import sql
from chunkyard.queries.lake import (
    LOAD_ORDER,
    RATING_COLUMNS,
    REQUEST_COLUMNS,
    REQUEST_LABELS,
    record_range_aggregates,
    table,
    get_table_path,
)
from chunkyard.scratch import new_scratch_path
from chunkyard.sources import parquet


def _plans_sql(dataset: str) -> str:
    return f"""(
    WITH wanted AS (
        SELECT *, round_even(weight::DOUBLE / sum(weight) OVER whole * n, 0)::BIGINT AS size,
               chunk_no = max(chunk_no) OVER whole AS is_last
        FROM (SELECT *, (SELECT count(*) FROM {dataset}) AS n FROM split_weights)
        WHERE weight BETWEEN 1 AND 100
        WINDOW whole AS (PARTITION BY plan_name)),
    started AS (
        SELECT *, least(n, sum(size) OVER (PARTITION BY plan_name ORDER BY chunk_no) - size)::BIGINT
                  AS start_pos
        FROM wanted)
    SELECT plan_name, chunk_no, weight,
           CASE WHEN is_last THEN n - start_pos ELSE least(size, n - start_pos) END AS planned_size,
           start_pos, start_pos + planned_size AS end_pos
    FROM started)"""


def split_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chunk sizes and row ranges for the requests under each stored split plan."""
    total_rows = table(spark, data_dir, "service_requests").count()
    return splitting.build_plan_table(
        table(spark, data_dir, "split_weights"), total_rows
    )


SPLIT_PLAN_SQL = f"SELECT * FROM {_plans_sql('service_requests')}"


def chunk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the number of deduplicated ratings per chunk under each stored split plan."""
    ratings_df = table(spark, data_dir, "film_ratings")
    plans_df = table(spark, data_dir, "split_weights")
    preview_df = splitting.preview_distinct_split(
        ratings_df, "record_id", RATING_COLUMNS, plans_df
    )
    is_skipped = (col("row_count") == 0).alias("skipped")
    return preview_df.select(
        "plan_name", "chunk_no", "planned_size", "row_count", is_skipped
    )


CHUNK_COUNTS_SQL = f"""
SELECT plan_name, chunk_no, planned_size, count(first_pos) AS row_count, row_count = 0 AS skipped
FROM {_plans_sql("film_ratings")}
LEFT JOIN (SELECT min(pos) AS first_pos FROM {sql.numbered("film_ratings")}
           GROUP BY {sql.RATING_SELECT_LIST}) ON first_pos >= start_pos AND first_pos < end_pos
GROUP BY plan_name, chunk_no, planned_size
"""


def skip_empty_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty chunks from :func:`chunk_counts`, keeping their planned numbers."""
    return chunk_counts(spark, data_dir).filter(~col("skipped")).drop("skipped")


SKIP_EMPTY_CHUNKS_SQL = (
    f"SELECT * EXCLUDE (skipped) FROM ({CHUNK_COUNTS_SQL}) WHERE NOT skipped"
)


def split_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every request row to one of five weighted chunks."""
    requests_df = table(spark, data_dir, "service_requests")
    return splitting.split(requests_df, LOAD_ORDER, generate_weights())[0]


SPLIT_LOSSLESS_SQL = f"""
SELECT * EXCLUDE (pos, n), {sql.chunk_id()} AS chunk_id FROM {sql.numbered("service_requests")}
"""


def chunk_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift per label column between each of five chunks and all requests."""
    requests_df = table(spark, data_dir, "service_requests")
    chunked_df, plan = splitting.split(requests_df, LOAD_ORDER, generate_weights())
    return profiling.chunk_drift(chunked_df, plan, REQUEST_LABELS)


CHUNK_DRIFT_SQL = f"""
WITH cells AS (
    SELECT chunk_id, unnest({list(REQUEST_LABELS)}) AS column_name,
           unnest([{", ".join(REQUEST_LABELS)}]) AS cell
    FROM ({SPLIT_LOSSLESS_SQL})),
shares AS (
    SELECT DISTINCT *, count(*) OVER (PARTITION BY column_name, chunk_id) AS size,
           count(*) OVER (PARTITION BY column_name) AS n,
           count(*) OVER (PARTITION BY column_name, chunk_id, cell) * n
               - count(*) OVER (PARTITION BY column_name, cell) * size AS surplus
    FROM cells)
SELECT chunk_id, column_name, sum(greatest(surplus, 0)) / size / n AS drift,
       first(cell ORDER BY surplus DESC, cell NULLS FIRST) FILTER (surplus > 0) AS surplus_value
FROM shares GROUP BY chunk_id, column_name, size, n
"""


def split_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings into five weighted chunks, keeping only each rating's first occurrence."""
    ratings_df = table(spark, data_dir, "film_ratings")
    return splitting.split(ratings_df, LOAD_ORDER, generate_weights(), RATING_COLUMNS)[
        0
    ]


SPLIT_DISTINCT_SQL = f"""
SELECT * EXCLUDE (pos, n), {sql.chunk_id()} AS chunk_id FROM {sql.numbered("film_ratings")}
QUALIFY pos = min(pos) OVER (PARTITION BY {sql.RATING_SELECT_LIST})
"""


def split_by_sort_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the requests into five exactly sized chunks, sorted by the skewed ``reporter_id``."""
    requests_df = table(spark, data_dir, "service_requests")
    order_by = ["reporter_id", "created_at", "record_id"]
    chunked_df = splitting.split_with_positions(
        requests_df, order_by, generate_weights()
    )
    return chunked_df.select("record_id", "reporter_id", "row_pos", CHUNK_COLUMN)


_REPORTER_ORDER_SQL = "reporter_id NULLS FIRST, created_at NULLS FIRST, record_id"
SPLIT_BY_SORT_KEY_SQL = f"""
SELECT record_id, reporter_id, pos AS row_pos, {sql.chunk_id()} AS chunk_id
FROM {sql.numbered("service_requests", _REPORTER_ORDER_SQL)}
"""


def split_whole_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings into five weighted chunks, keeping each source file's rows together."""
    ratings_df = table(spark, data_dir, "film_ratings")
    return splitting.split_between_groups(ratings_df, "file_id", generate_weights())


SPLIT_WHOLE_UPLOADS_SQL = f"""
SELECT * EXCLUDE (pos, n), {sql.chunk_id()} AS chunk_id
FROM (SELECT *, rank() OVER (ORDER BY file_id) - 1 AS pos, count(*) OVER () AS n FROM film_ratings)
"""


def split_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the requests as 16 chunks of roughly equal byte size.

    A row's size is its text bytes plus 14 separators.
    """
    row_bytes = text_bytes(REQUEST_COLUMNS) + len(REQUEST_COLUMNS)
    requests_df = table(spark, data_dir, "service_requests")
    chunked_df = splitting.split_by_volume(
        requests_df, LOAD_ORDER, row_bytes, chunks=16
    )
    written_df = parquet.overwrite(
        chunked_df, new_scratch_path(spark, "by-volume"), [CHUNK_COLUMN]
    )
    return written_df.select("record_id", "row_bytes", "bytes_before", CHUNK_COLUMN)


SPLIT_BY_BYTES_SQL = f"""
WITH sized AS (SELECT record_id, 14 + {sql.text_bytes(REQUEST_COLUMNS)} AS row_bytes
               FROM service_requests)
SELECT *, (sum(row_bytes) OVER (ORDER BY record_id) - row_bytes)::BIGINT AS bytes_before,
       (1 + 16 * bytes_before // sum(row_bytes) OVER ())::INT AS chunk_id
FROM sized
"""


def approx_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the requests as five weighted chunks in a single pass, assigning rows by hash."""
    requests_df = table(spark, data_dir, "service_requests")
    chunked_df = splitting.split_by_hash(requests_df, "record_id", generate_weights())
    written_df = parquet.overwrite(
        chunked_df, new_scratch_path(spark, "at-random"), [CHUNK_COLUMN]
    )
    return written_df.select("record_id", CHUNK_COLUMN)


def chunked_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated ratings as five chunks and report planned and actual row counts."""
    source_path = get_table_path(data_dir, "film_ratings")
    target_path = new_scratch_path(spark, "chunks")
    return split_dataset(
        spark, source_path, target_path, LOAD_ORDER, distinct=RATING_COLUMNS
    ).manifest()


CHUNKED_PARQUET_SINK_SQL = f"""
WITH chunked AS (
    SELECT {sql.chunk_id()} AS chunk_id,
           pos = min(pos) OVER (PARTITION BY {sql.RATING_SELECT_LIST}) AS kept
    FROM {sql.numbered("film_ratings")})
SELECT chunk_id::INT AS chunk_id, {list(sql.DEFAULT_WEIGHTS)}[chunk_id] AS weight,
       count(kept) AS planned_size, count(*) FILTER (kept) AS row_count
FROM range(1, 6) ids(chunk_id) LEFT JOIN chunked USING (chunk_id) GROUP BY ALL
"""


def random_weight_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the requests as 200 randomly weighted chunks and summarize each chunk."""
    source_path = get_table_path(data_dir, "service_requests")
    target_path = new_scratch_path(spark, "chunks")
    split_result = split_dataset(
        spark, source_path, target_path, LOAD_ORDER, chunks=200
    )
    record_ranges_df = (
        split_result.rows.groupBy(CHUNK_COLUMN)
        .agg(*record_range_aggregates())
        .drop("row_count")
    )
    return (
        split_result.manifest()
        .drop("planned_size")
        .join(record_ranges_df, CHUNK_COLUMN, "left")
    )


def resplit_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratings as eight chunks, overwrite them with three, and read back the result."""
    source_path = get_table_path(data_dir, "film_ratings")
    target_path = new_scratch_path(spark, "chunks")
    split_dataset(spark, source_path, target_path, LOAD_ORDER, chunks=[1] * 8)
    split_result = split_dataset(
        spark, source_path, target_path, LOAD_ORDER, chunks=[50, 45, 45]
    )
    return split_result.rows.select("record_id", CHUNK_COLUMN, *RATING_COLUMNS)


RESPLIT_OVERWRITE_SQL = f"""
SELECT record_id, {sql.chunk_id([50, 45, 45])} AS chunk_id, {sql.RATING_SELECT_LIST}
FROM {sql.numbered("film_ratings")}
"""
