"""Queries that publish the raw datasets and maintain the published tables."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    trunc,
    zeroifnull,
)

from chunkyard.functions.rows import text_bytes
from chunkyard.functions.text_types import parse_timestamp
from chunkyard.operators.joins import lookup_join
from chunkyard.operators.splitting import CHUNK_COLUMN
from chunkyard.operators.uploads import arrival_dates, file_versions
from chunkyard.operators.validation import ColumnRule
from chunkyard.plans import maintenance, publishing, repair
from chunkyard.plans.backfill import RUN_DATE_COLUMN, backfill
from chunkyard.queries import sql
from chunkyard.queries.lake import (
    LOAD_ORDER,
    RATING_COLUMNS,
    REQUEST_COLUMNS,
    REQUEST_REVISIONS,
    record_range_aggregates,
    table,
)
from chunkyard.scratch import checkpointed, new_scratch_path
from chunkyard.sources import files, parquet
from chunkyard.sources.versioned import VersionedTable

REQUEST_RULES = (
    ColumnRule("request_key", "bigint", is_required=True),
    ColumnRule("created_at", "timestamp", is_required=True),
    ColumnRule("updated_at", "timestamp"),
    ColumnRule("closed_at", "timestamp"),
    ColumnRule("reporter_id", "bigint"),
    ColumnRule("agency", is_required=True),
    ColumnRule("latitude", "double"),
    ColumnRule("longitude", "double"),
)


def validated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request row with its typed values if published, or ``bad_column`` if quarantined."""
    outputs = publishing.validate_and_publish(
        table(spark, data_dir, "service_requests"),
        REQUEST_RULES,
        new_scratch_path(spark, "published"),
        new_scratch_path(spark, "quarantine"),
    )
    typed_columns = [
        rule.column_name for rule in REQUEST_RULES if rule.data_type != "string"
    ]
    return outputs.quarantined.select("record_id", "bad_column").unionByName(
        outputs.published.select("record_id", *typed_columns), allowMissingColumns=True
    )


VALIDATED_PUBLISH_SQL = f"""
WITH typed AS (
    SELECT record_id, {sql.as_bigint("request_key")} AS request_key,
           {sql.as_timestamp("created_at")} AS created_at, {sql.as_timestamp("updated_at")} AS updated_at,
           {sql.as_timestamp("closed_at")} AS closed_at, {sql.as_bigint("reporter_id")} AS reporter_id,
           {sql.as_double("latitude")} AS latitude, {sql.as_double("longitude")} AS longitude
    FROM service_requests),
verdicts AS (
    SELECT record_id,
           CASE WHEN t.request_key IS NULL THEN 'request_key'
                WHEN t.created_at IS NULL THEN 'created_at'
                WHEN t.updated_at IS NULL AND r.updated_at IS NOT NULL THEN 'updated_at'
                WHEN t.closed_at IS NULL AND r.closed_at IS NOT NULL THEN 'closed_at'
                WHEN t.reporter_id IS NULL AND r.reporter_id IS NOT NULL THEN 'reporter_id'
                WHEN r.agency IS NULL THEN 'agency'
                WHEN t.latitude IS NULL AND r.latitude IS NOT NULL THEN 'latitude'
                WHEN t.longitude IS NULL AND r.longitude IS NOT NULL THEN 'longitude'
           END AS bad_column
    FROM service_requests r JOIN typed t USING (record_id))
SELECT v.*, t.* EXCLUDE (record_id)
FROM verdicts v LEFT JOIN typed t ON v.record_id = t.record_id AND bad_column IS NULL
"""


def readmit_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined requests that are published after their formatting is repaired."""
    requests_df = table(spark, data_dir, "service_requests")
    target = new_scratch_path(spark, "published")
    quarantine = new_scratch_path(spark, "quarantine")
    invalid_df = publishing.validate_and_publish(
        requests_df, REQUEST_RULES, target, quarantine
    ).quarantined
    target_table = VersionedTable(spark, target)
    publishing.reprocess_quarantined(
        invalid_df, REQUEST_RULES, target_table, "record_id"
    )
    return lookup_join(
        target_table.read(),
        invalid_df.select("record_id"),
        "record_id",
        "left_semi",
        skewed=False,
    )


_REPAIRED_EXPRS = {
    rule.column_name: sql.as_repaired(rule.column_name, rule.data_type)
    for rule in REQUEST_RULES
    if rule.data_type != "string"
}
_TRIMMED_COLUMNS_SQL = ", ".join(f"trim({n}) AS {n}" for n in _REPAIRED_EXPRS)
READMIT_QUARANTINED_SQL = f"""
WITH quarantined AS (FROM ({VALIDATED_PUBLISH_SQL}) WHERE bad_column IS NOT NULL)
SELECT * REPLACE ({", ".join(f"{expr} AS {n}" for n, expr in _REPAIRED_EXPRS.items())})
FROM (SELECT * REPLACE ({_TRIMMED_COLUMNS_SQL}) FROM service_requests SEMI JOIN quarantined USING (record_id))
WHERE request_key IS NOT NULL AND created_at IS NOT NULL AND agency IS NOT NULL
  AND {" AND ".join(f"({n} IS NULL OR {expr} IS NOT NULL)" for n, expr in _REPAIRED_EXPRS.items())}
"""


def daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the requests for all days, rerun the latest day, and summarize each chunk."""
    requests_df = table(spark, data_dir, "service_requests")
    files_df = table(spark, data_dir, "landed_files")
    target = new_scratch_path(spark, "by-day")
    published_df = backfill(requests_df, files_df, target, LOAD_ORDER)
    if latest_date := published_df.agg(F.max(RUN_DATE_COLUMN)).first()[0]:
        published_df = backfill(
            requests_df, files_df, target, LOAD_ORDER, days=(latest_date, latest_date)
        )
    return published_df.groupBy(RUN_DATE_COLUMN, CHUNK_COLUMN).agg(
        *record_range_aggregates()
    )


DAILY_BACKFILL_SQL = f"""
WITH dated AS (
    SELECT record_id, arrived_at::DATE AS run_date
    FROM service_requests LEFT JOIN landed_files USING (file_id))
SELECT run_date, {sql.chunk_id()} AS chunk_id, count(*) AS row_count,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM {sql.numbered("dated", group_by="run_date")} GROUP BY ALL
"""


def publish_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the unpublished raw requests twice to exercise idempotency, and return the table."""

    def read_with_origin(name: str, origin: str, row_id: str) -> DataFrame:
        lineage_columns = [lit(origin).alias("origin"), col(row_id).alias("source_id")]
        return table(spark, data_dir, name).select(*lineage_columns, *REQUEST_COLUMNS)

    target = new_scratch_path(spark, "published")
    parquet.overwrite(
        read_with_origin("published_requests", "kept", "stored_id"), target
    )
    raw_df = read_with_origin("service_requests", "appended", "record_id")
    for _ in range(2):
        publishing.append_unpublished(raw_df, target, REQUEST_COLUMNS, "source_id")
    return parquet.read_parquet(spark, target, raw_df.schema)


PUBLISH_APPEND_NEW_SQL = f"""
SELECT 'kept' AS origin, stored_id AS source_id, {sql.REQUEST_SELECT_LIST} FROM published_requests
UNION ALL
SELECT 'appended', min(record_id), {sql.REQUEST_SELECT_LIST}
FROM (FROM service_requests UNION ALL BY NAME FROM published_requests)
GROUP BY ALL HAVING count(stored_id) = 0
"""


def upsert_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw requests into the published table and return one row per request."""
    target_table = VersionedTable(spark, new_scratch_path(spark, "published"))
    quarantine = new_scratch_path(spark, "quarantine")
    for name, row_id in [
        ("published_requests", "stored_id"),
        ("service_requests", "record_id"),
    ]:
        df = table(spark, data_dir, name)
        missing_key_path = files.join(quarantine, name)
        publishing.upsert_latest(
            df, target_table, REQUEST_REVISIONS, row_id, missing_key_path
        )
    return target_table.read().drop(publishing.KEY_BUCKET)


UPSERT_PUBLISHED_SQL = f"""
WITH stored AS {sql.latest_requests("published_requests", "stored_id")},
changes AS (
    SELECT r.*, CASE WHEN stored_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM {sql.latest_requests("service_requests", "record_id")} r
    LEFT JOIN stored p ON r.request_key = p.request_key
    WHERE stored_id IS NULL
       OR (r.revised >= p.revised AND {sql.differing_columns("r.{0} IS DISTINCT FROM p.{0}")} != ''))
SELECT {sql.REQUEST_SELECT_LIST}, outcome FROM changes
UNION ALL SELECT {sql.REQUEST_SELECT_LIST}, 'kept' FROM stored ANTI JOIN changes USING (request_key)
"""


def late_rows_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings per rating date, in total and as added by the last week's refresh."""
    files_df = table(spark, data_dir, "landed_files")
    cutoff = files_df.agg(F.max("arrived_at")).scalar() - timedelta(hours=168)
    uploads_df = files_df.select(
        "file_id", (col("arrived_at") >= cutoff).alias("refreshed")
    )
    ratings_df = (
        lookup_join(
            table(spark, data_dir, "film_ratings"), checkpointed(uploads_df), "file_id"
        )
        .fillna({"refreshed": True})
        .withColumn("rated_date", parse_timestamp(col("rated_at")).cast("date"))
    )
    target = new_scratch_path(spark, "by-rating-day")
    is_refreshed = col("refreshed")
    for batch_filter in (~is_refreshed, is_refreshed, is_refreshed):
        publishing.append_missing(
            ratings_df.filter(batch_filter), target, "rated_date", "record_id"
        )
    grouped_by_date = parquet.read_parquet(spark, target, ratings_df.schema).groupBy(
        "rated_date"
    )
    return grouped_by_date.agg(
        count("*").alias("row_count"), count_if(is_refreshed).alias("added_rows")
    )


LATE_ROWS_REFRESH_SQL = f"""
SELECT ({sql.as_timestamp("rated_at")})::DATE AS rated_date, count(*) AS row_count,
       count(*) FILTER (arrived_at IS NULL OR arrived_at >=
           (SELECT max(arrived_at) - INTERVAL 168 HOUR FROM landed_files)) AS added_rows
FROM film_ratings LEFT JOIN landed_files USING (file_id) GROUP BY rated_date
"""


def publish_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two versions of the requests, roll back to the first, and summarize all three versions."""
    target_table = VersionedTable(spark, new_scratch_path(spark, "published"))
    first_version = target_table.overwrite(
        table(spark, data_dir, "published_requests").select(*REQUEST_COLUMNS)
    )
    target_table.overwrite(
        table(spark, data_dir, "service_requests").select(*REQUEST_COLUMNS)
    )
    target_table.restore(first_version)

    def summarize_version(version: int) -> DataFrame:
        return target_table.read(version).agg(
            lit(version).alias("version_no"),
            count("*").alias("row_count"),
            count_distinct("request_key").alias("key_count"),
            zeroifnull(F.sum(text_bytes(REQUEST_COLUMNS))).alias("text_bytes"),
            lit(version == target_table.version().number).alias("is_current"),
        )

    return reduce(
        DataFrame.unionByName, map(summarize_version, target_table.version_numbers())
    )


_VERSION_SOURCES = {
    1: "published_requests",
    2: "service_requests",
    3: "published_requests",
}
PUBLISH_ROLLBACK_SQL = " UNION ALL ".join(
    f"""SELECT {version} AS version_no, count(*) AS row_count,
               count(DISTINCT request_key) AS key_count,
               coalesce(sum({sql.text_bytes(REQUEST_COLUMNS)}), 0)::BIGINT AS text_bytes,
               {version} = 3 AS is_current
        FROM {name}""" for version, name in _VERSION_SOURCES.items()
)


def _write_partitioned_by_week(
    target_table: VersionedTable, df: DataFrame, files_df: DataFrame
) -> None:
    """Write ``df`` partitioned by arrival week, so that deleting uploads rewrites few partitions."""
    arrival_week = trunc("arrival_date", "week").alias("arrival_week")
    dated_df = lookup_join(
        df, arrival_dates(files_df).select("file_id", arrival_week), "file_id"
    )
    target_table.overwrite(dated_df, ["arrival_week"])


def replace_reuploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the rows of superseded uploads and return the remaining ratings."""
    target_table = VersionedTable(spark, new_scratch_path(spark, "ratings"))
    files_df = table(spark, data_dir, "landed_files")
    _write_partitioned_by_week(
        target_table, table(spark, data_dir, "film_ratings"), files_df
    )
    versions_df = checkpointed(file_versions(files_df))
    maintenance.delete_superseded(target_table, versions_df)
    remaining_df = lookup_join(
        target_table.read(), versions_df.select("file_id", "version_no"), "file_id"
    )
    return remaining_df.select("record_id", "file_id", "version_no", *RATING_COLUMNS)


REPLACE_REUPLOADED_FILES_SQL = f"""
SELECT record_id, file_id, (pos + 1)::INT AS version_no, {sql.RATING_SELECT_LIST}
FROM film_ratings
LEFT JOIN {sql.numbered("landed_files", "arrived_at, file_id", "file_path")} USING (file_id)
WHERE pos IS NULL OR pos = n - 1
"""


def archive_old_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the requests older than 30 days and summarize the live and archive tiers by month."""
    requests_df = table(spark, data_dir, "service_requests")
    files_df = table(spark, data_dir, "landed_files")
    live = VersionedTable(spark, new_scratch_path(spark, "live"))
    archive = new_scratch_path(spark, "archive")
    _write_partitioned_by_week(live, requests_df, files_df)
    maintenance.archive_old_rows(live, files_df, archive)

    dated_df = lookup_join(live.read(), arrival_dates(files_df), "file_id")
    live_df = dated_df.select(
        "record_id", trunc("arrival_date", "month").alias("arrival_month")
    )
    archived_df = parquet.read_if_present(spark, archive, live_df.schema)
    tiers_df = live_df.withColumn("tier", lit("live")).unionByName(
        archived_df.withColumn("tier", lit("archive"))
    )
    return tiers_df.groupBy("tier", "arrival_month").agg(*record_range_aggregates())


ARCHIVE_OLD_ROWS_SQL = """
WITH dated AS (
    SELECT record_id, arrived_at::DATE AS arrived, max(arrived_at::DATE) OVER () AS newest
    FROM service_requests LEFT JOIN landed_files USING (file_id))
SELECT CASE WHEN newest - arrived > 30 THEN 'archive' ELSE 'live' END AS tier,
       date_trunc('month', arrived)::DATE AS arrival_month, count(*) AS row_count,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM dated GROUP BY ALL
"""


def repair_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recopy missing or mismatched chunks, drop stale ones, and return the published zone's rows."""
    working_path = new_scratch_path(spark, "working")
    published_path = new_scratch_path(spark, "published")
    for name, zone_path in ("working_chunks", working_path), (
        "published_chunks",
        published_path,
    ):
        df = table(spark, data_dir, name).select(
            *repair.PARTITION_COLUMNS, *REQUEST_COLUMNS
        )
        parquet.overwrite(
            df.hint("rebalance", *repair.PARTITION_COLUMNS),
            zone_path,
            repair.PARTITION_COLUMNS,
        )
    report_df = repair.repair_publication(
        spark, working_path, published_path, df.schema
    )
    published_df = parquet.read_parquet(spark, published_path, df.schema)
    repaired_df = lookup_join(published_df, report_df, [RUN_DATE_COLUMN, CHUNK_COLUMN])
    return repaired_df.select(*df.columns, col("action").isNotNull().alias("recopied"))


REPAIR_PUBLICATION_SQL = """
WITH working AS (SELECT * EXCLUDE (work_id) FROM working_chunks),
published AS (SELECT * EXCLUDE (copy_id) FROM published_chunks),
faulty AS (
    SELECT DISTINCT run_date, chunk_id, true AS recopied
    FROM ((FROM working EXCEPT ALL FROM published)
          UNION ALL (FROM published EXCEPT ALL FROM working)))
SELECT working.*, recopied IS NOT NULL AS recopied
FROM working LEFT JOIN faulty USING (run_date, chunk_id)
UNION ALL SELECT *, false FROM published ANTI JOIN working USING (run_date)
"""
