"""Data profiling, schema validation and integrity checks for the data lake tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chunkyard.operators import integrity, profiling, validation
from chunkyard.queries import sql
from chunkyard.queries.lake import (
    REQUEST_COLUMNS,
    REQUEST_REVISIONS,
    union_raw_dataset_reports,
    table,
)

REVISION_KEY = ("request_key", "updated_at")
USER_COLUMN = {"service_requests": "reporter_id", "film_ratings": "viewer_id"}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each request column: null, distinct and padded counts, lengths and top value."""
    return profiling.column_profile(
        table(spark, data_dir, "service_requests"), REQUEST_COLUMNS
    )


COLUMN_PROFILE_SQL = f"""
WITH cells AS (
    SELECT *, count(cell) OVER (PARTITION BY column_name, cell) AS copies
    FROM ({sql.RAW_CELLS}) WHERE dataset = 'service_requests')
SELECT column_name, count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_count,
       min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length,
       first(cell ORDER BY copies DESC, cell) AS top_value, max(copies) AS top_count
FROM cells GROUP BY column_name
"""


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type that matches at least 95% of each raw column's non-null values."""
    return union_raw_dataset_reports(
        spark,
        data_dir,
        lambda _dataset, df, columns: profiling.infer_types(df, columns),
    )


INFER_COLUMN_TYPES_SQL = f"""
SELECT dataset, column_name, count(cell) AS filled_count,
       count({sql.as_bigint("cell")}) AS bigint_count,
       count({sql.as_double("cell")}) AS double_count,
       count({sql.as_timestamp("cell")}) AS timestamp_count,
       CASE WHEN filled_count = 0 THEN 'string'
            WHEN bigint_count >= 0.95 * filled_count THEN 'bigint'
            WHEN double_count >= 0.95 * filled_count THEN 'double'
            WHEN timestamp_count >= 0.95 * filled_count THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM ({sql.RAW_CELLS}) GROUP BY dataset, column_name
"""


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw column against its rules in ``expected_columns``."""
    expected_columns_df = table(spark, data_dir, "expected_columns")

    def validate_dataset(
        dataset: str, df: DataFrame, _columns: Sequence[str]
    ) -> DataFrame:
        rules = validation.load_rules(expected_columns_df, dataset)
        return validation.validate_schema(df.drop("record_id", "file_id"), rules)

    return union_raw_dataset_reports(spark, data_dir, validate_dataset)


VALIDATE_SCHEMA_SQL = f"""
WITH checked AS (
    SELECT *, CASE data_type WHEN 'bigint' THEN ({sql.as_bigint("cell")})::DOUBLE
                             WHEN 'double' THEN {sql.as_double("cell")} END AS number,
           CASE WHEN data_type IN ('bigint', 'double') THEN number IS NULL
                WHEN data_type = 'timestamp' THEN {sql.as_timestamp("cell")} IS NULL END AS unreadable
    FROM ({sql.RAW_CELLS}) LEFT JOIN expected_columns USING (dataset, column_name)),
counted AS (
    SELECT dataset, column_name, count(cell) FILTER (unreadable) AS casts,
           count(*) FILTER (is_required AND cell IS NULL) AS gaps,
           count(*) FILTER ((number < min_value AND NOT isnan(min_value)) OR number > max_value)
               AS outliers
    FROM checked GROUP BY ALL)
SELECT dataset, column_name,
       CASE WHEN casts IS NULL THEN 'missing' WHEN data_type IS NULL THEN 'unexpected'
            WHEN casts + gaps + outliers = 0 THEN 'ok' ELSE 'failed' END AS status,
       CASE WHEN data_type IS NOT NULL THEN casts END AS bad_casts,
       CASE WHEN data_type IS NOT NULL THEN gaps END AS bad_nulls,
       CASE WHEN data_type IS NOT NULL THEN outliers END AS out_of_range
FROM counted FULL JOIN expected_columns USING (dataset, column_name)
WHERE dataset IN ('service_requests', 'film_ratings')
"""


def integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the published requests for missing or extra rows and null or duplicate keys."""
    raw_df = table(spark, data_dir, "service_requests")
    published_df = table(spark, data_dir, "published_requests")
    return integrity.compare_tables(raw_df, published_df, REQUEST_COLUMNS, REVISION_KEY)


INTEGRITY_CHECK_SQL = f"""
WITH raw AS (SELECT {sql.REQUEST_SELECT_LIST} FROM service_requests),
published AS (SELECT {sql.REQUEST_SELECT_LIST} FROM published_requests)
SELECT 'row_count' AS check_name,
       abs((SELECT count(*) FROM raw) - (SELECT count(*) FROM published)) AS violations
UNION ALL SELECT 'lost_rows', count(*) FROM (FROM raw EXCEPT ALL FROM published)
UNION ALL SELECT 'extra_rows', count(*) FROM (FROM published EXCEPT ALL FROM raw)
UNION ALL SELECT 'null_keys', count(*) FROM published
          WHERE request_key IS NULL OR updated_at IS NULL
UNION ALL SELECT 'duplicate_keys', count(*) - count(DISTINCT (request_key, updated_at))
          FROM published WHERE request_key IS NOT NULL AND updated_at IS NOT NULL
"""


def published_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each past run's republished rows and its rows with no match in the raw data."""
    raw_df = table(spark, data_dir, "service_requests")
    published_df = table(spark, data_dir, "published_requests")
    return integrity.audit_runs(raw_df, published_df, REQUEST_COLUMNS, "run_date")


PUBLISHED_RUN_AUDIT_SQL = f"""
WITH judged AS (
    SELECT run_date, run_date > min(run_date) OVER equal AS is_repeated,
           count(record_id) OVER equal = 0 AS is_foreign
    FROM (FROM published_requests UNION ALL BY NAME FROM service_requests)
    WINDOW equal AS (PARTITION BY {sql.REQUEST_SELECT_LIST}))
SELECT run_date, count(*) AS row_count, count(*) FILTER (is_repeated) AS repeated_rows,
       count(*) FILTER (is_foreign) AS foreign_rows
FROM judged WHERE run_date IS NOT NULL GROUP BY run_date
"""


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request revisions whose rows share a key but have conflicting values."""
    requests_df = table(spark, data_dir, "service_requests")
    return integrity.key_conflicts(requests_df, REVISION_KEY, REQUEST_COLUMNS)


KEY_CONFLICTS_SQL = f"""
SELECT request_key, updated_at, count(*) AS row_count,
       count(DISTINCT [{sql.REQUEST_SELECT_LIST}]) AS variant_count,
       {sql.differing_columns("count(DISTINCT [{0}]) > 1")} AS differing_columns
FROM service_requests WHERE request_key IS NOT NULL AND updated_at IS NOT NULL
GROUP BY request_key, updated_at HAVING variant_count > 1
"""


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the raw datasets that reference missing users or files."""
    users_df = table(spark, data_dir, "user_profiles")
    files_df = table(spark, data_dir, "landed_files")

    def find_orphans(dataset: str, df: DataFrame, _columns: Sequence[str]) -> DataFrame:
        unknown_users_df = integrity.find_orphan_keys(
            df, USER_COLUMN[dataset], users_df, "user_id"
        )
        return unknown_users_df.unionByName(
            integrity.find_orphan_keys(df, "file_id", files_df, "file_id")
        )

    return union_raw_dataset_reports(spark, data_dir, find_orphans)


ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{column}' AS column_name, {column}::VARCHAR AS orphan_value,
               count(*) AS row_count, min(record_id) AS first_record_id
        FROM {dataset}
        WHERE {column} IS NOT NULL AND {column}::VARCHAR NOT IN (SELECT {parent_key}::VARCHAR FROM {parent_table})
        GROUP BY ALL"""
    for dataset, user_column in USER_COLUMN.items()
    for column, parent_table, parent_key in [
        (user_column, "user_profiles", "user_id"),
        ("file_id", "landed_files", "file_id"),
    ]
)


def published_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that publishing the raw data would add, remove or change."""
    published_df = REQUEST_REVISIONS.latest(
        table(spark, data_dir, "published_requests"), "stored_id"
    )
    raw_df = REQUEST_REVISIONS.latest(
        table(spark, data_dir, "service_requests"), "record_id"
    )
    return REQUEST_REVISIONS.diff(published_df, raw_df)


PUBLISHED_DIFF_SQL = f"""
SELECT request_key,
       CASE WHEN stored_id IS NULL THEN 'added' WHEN record_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed'
            THEN {sql.differing_columns("r.{0} IS DISTINCT FROM p.{0}")} END AS changed_columns
FROM {sql.latest_requests("service_requests", "record_id")} r
FULL JOIN {sql.latest_requests("published_requests", "stored_id")} p USING (request_key)
WHERE changed_columns IS DISTINCT FROM ''
"""


def user_distribution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check user profiles against the value ranges and uniform distribution of synthetic users."""
    return profiling.check_user_distribution(table(spark, data_dir, "user_profiles"))


USER_DISTRIBUTION_CHECK_SQL = """
WITH cells AS (
    SELECT 'name' AS attribute, name IS NULL AS is_null, name AS class,
           (SELECT count(DISTINCT name) FROM user_profiles) AS class_count FROM user_profiles
    UNION ALL
    SELECT 'age', age IS NULL, CASE WHEN age BETWEEN 18 AND 60 THEN age::VARCHAR END, 43
    FROM user_profiles
    UNION ALL
    SELECT 'salary', salary IS NULL,
           CASE WHEN salary BETWEEN 30000 AND 150000
                THEN least(14, floor(salary::DOUBLE / 10000))::VARCHAR END, 12
    FROM user_profiles),
classes AS (SELECT *, count(*) AS size FROM cells GROUP BY ALL),
expected AS (
    SELECT *, sum(size) FILTER (class IS NOT NULL) OVER (PARTITION BY attribute) / class_count AS e
    FROM classes)
SELECT attribute, coalesce(sum(size) FILTER (is_null), 0)::BIGINT AS null_count,
       coalesce(sum(size) FILTER (class IS NOT NULL), 0)::BIGINT AS valid_count,
       coalesce(sum(size) FILTER (class IS NULL AND NOT is_null), 0)::BIGINT AS outside_count,
       class_count,
       sum((size - e) ** 2 / e) FILTER (class IS NOT NULL) + (class_count - count(class)) * e
           AS chi_square
FROM expected GROUP BY attribute, class_count, e
"""
