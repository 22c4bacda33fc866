"""Reports on upload completeness, overlap, volume and latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chunkyard.operators import lifecycle, monitoring, uploads
from chunkyard.queries import sql
from chunkyard.queries.lake import (
    RATING_COLUMNS,
    REQUEST_COLUMNS,
    union_raw_dataset_reports,
    table,
)


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each upload's loaded row count with the count declared by its sender."""
    files_df = table(spark, data_dir, "landed_files")

    def reconcile_dataset(
        name: str, df: DataFrame, _columns: Sequence[str]
    ) -> DataFrame:
        return uploads.reconcile_row_counts(df, files_df.filter(col("dataset") == name))

    return union_raw_dataset_reports(spark, data_dir, reconcile_dataset)


FILE_RECONCILIATION_SQL = f"""
SELECT dataset, file_id, count(record_id) AS row_count, declared_rows,
       CASE WHEN file_path IS NULL THEN 'unlisted' WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN row_count < declared_rows THEN 'short' WHEN row_count > declared_rows THEN 'excess'
            ELSE 'ok' END AS verdict
FROM ({sql.RAW_ROWS}) FULL JOIN landed_files USING (dataset, file_id)
WHERE dataset IN ('service_requests', 'film_ratings')
GROUP BY dataset, file_id, declared_rows, file_path
"""


def identical_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ratings upload, return the first upload with identical content and the copy count."""
    return uploads.identical_files(
        table(spark, data_dir, "film_ratings"), RATING_COLUMNS
    )


IDENTICAL_FILES_SQL = f"""
SELECT file_id, row_count, min(file_id) OVER same AS original_file_id,
       count(*) OVER same AS copy_count
FROM (SELECT file_id, count(*) AS row_count, list_sort(list([{sql.RATING_SELECT_LIST}])) AS content
      FROM film_ratings GROUP BY file_id)
WINDOW same AS (PARTITION BY content)
"""


def upload_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct rows and the previously unseen rows in each ratings upload."""
    return uploads.count_new_rows(
        table(spark, data_dir, "film_ratings"), RATING_COLUMNS, "record_id"
    )


UPLOAD_NOVELTY_SQL = f"""
SELECT file_id, count(*) AS row_count, count(DISTINCT first_copy) AS distinct_rows,
       count(*) FILTER (record_id = first_copy) AS new_rows
FROM (SELECT *, min(record_id) OVER (PARTITION BY {sql.RATING_SELECT_LIST}) AS first_copy
      FROM film_ratings)
GROUP BY file_id
"""


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the request uploads that share rows, directly or transitively."""
    requests_df = table(spark, data_dir, "service_requests")
    return uploads.find_overlap_groups(requests_df, REQUEST_COLUMNS, "request_key")


OVERLAPPING_FILE_GROUPS_SQL = f"""
WITH RECURSIVE holders AS (
    SELECT DISTINCT file_id, [{sql.REQUEST_SELECT_LIST}] AS content
    FROM service_requests WHERE request_key IS NOT NULL),
links AS (
    SELECT DISTINCT a.file_id, b.file_id AS neighbour
    FROM holders a JOIN holders b USING (content)),
sizes AS (SELECT file_id, count(*) AS size FROM service_requests GROUP BY file_id),
reached(file_id, origin) AS (
    SELECT file_id, file_id FROM sizes
    UNION SELECT neighbour, origin FROM reached JOIN links USING (file_id))
SELECT file_id, group_id, count(*) OVER same AS group_files,
       (sum(size) OVER same)::BIGINT AS group_rows
FROM (SELECT file_id, min(origin) AS group_id FROM reached GROUP BY file_id)
JOIN sizes USING (file_id)
WINDOW same AS (PARTITION BY group_id)
"""


def daily_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw dataset's daily rows and flag large deviations from the prior 7-day average."""
    file_ids_df = union_raw_dataset_reports(
        spark, data_dir, lambda _name, df, _columns: df.select("file_id")
    )
    return monitoring.daily_volume(file_ids_df, table(spark, data_dir, "landed_files"))


DAILY_VOLUME_MONITOR_SQL = f"""
WITH arrived AS (
    SELECT r.dataset, arrived_at::DATE AS arrival_date, count(*) AS size
    FROM ({sql.RAW_ROWS}) r JOIN landed_files USING (file_id) GROUP BY ALL),
calendar AS (
    SELECT dataset,
           unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY))::DATE
               AS arrival_date
    FROM arrived GROUP BY dataset),
days AS (
    SELECT dataset, arrival_date, coalesce(size, 0) AS row_count,
           CASE WHEN count(*) OVER week = 7 THEN avg(coalesce(size, 0)) OVER week END AS baseline
    FROM calendar LEFT JOIN arrived USING (dataset, arrival_date)
    WINDOW week AS (PARTITION BY dataset ORDER BY arrival_date
                    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN row_count < baseline / 2 THEN 'low' WHEN row_count > baseline * 2 THEN 'high'
               ELSE 'none' END AS alert
FROM days
"""


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily latency between requests' last update and their arrival in the raw zone."""
    requests_df = table(spark, data_dir, "service_requests")
    return monitoring.arrival_latency(
        requests_df, table(spark, data_dir, "landed_files"), "updated_at"
    )


DELIVERY_LATENESS_SQL = f"""
WITH lags AS (
    SELECT arrived_at::DATE AS arrival_date,
           date_diff('second', {sql.as_timestamp("updated_at")}, date_trunc('second', arrived_at)) AS lag
    FROM service_requests JOIN landed_files USING (file_id)),
ranked AS (
    SELECT *, count(lag) OVER (PARTITION BY arrival_date ORDER BY lag) AS up_to,
           count(lag) OVER (PARTITION BY arrival_date) AS timed
    FROM lags)
SELECT arrival_date, count(*) AS row_count, count(lag) AS timed_rows,
       count(*) FILTER (lag > 86400) AS late_rows, count(*) FILTER (lag < 0) AS early_rows,
       min(lag) FILTER (up_to >= 0.50 * timed) AS median_lag,
       min(lag) FILTER (up_to >= 0.95 * timed) AS p95_lag, max(lag) AS max_lag
FROM ranked GROUP BY arrival_date
"""


def raw_zone_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each upload a storage class based on its age and whether it is still current."""
    files_df = table(spark, data_dir, "landed_files")
    return lifecycle.assign_storage_classes(
        files_df, table(spark, data_dir, "upload_events")
    )


RAW_ZONE_LIFECYCLE_SQL = f"""
SELECT file_id, file_path, (pos + 1)::INT AS version_no,
       CASE WHEN removal.file_id IS NOT NULL THEN 'removed' WHEN pos = n - 1 THEN 'current'
            ELSE 'replaced' END AS state,
       (max(arrived_at::DATE) OVER () - arrived_at::DATE)::INT AS age_days,
       CASE WHEN max(arrived_at::DATE) OVER () - least(removed_at, lead(arrived_at) OVER (
                     PARTITION BY file_path ORDER BY pos))::DATE > 14 THEN 'expired'
            WHEN age_days > 45 THEN 'cold' WHEN age_days > 30 THEN 'infrequent'
            ELSE 'standard' END AS storage_class
FROM {sql.numbered("landed_files", "arrived_at, file_id", "file_path")}
LEFT JOIN (SELECT file_id, max(event_time) AS removed_at FROM upload_events
           WHERE event_type = 'removed' GROUP BY file_id) removal
USING (file_id)
"""
