"""Business reports on the ingested service requests."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, translate, trim

from chunkyard.functions.text_types import parse_timestamp
from chunkyard.operators.backlog import daily_backlog
from chunkyard.operators.revisions import RevisionSpec
from chunkyard.queries import sql
from chunkyard.queries.lake import table
from chunkyard.scratch import new_scratch_path
from chunkyard.sources import parquet


def request_backlog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily opened, closed and backlog counts per agency from the latest request revisions."""
    revision_spec = RevisionSpec(
        "request_key", "updated_at", ["agency", "created_at", "closed_at"]
    )
    requests_df = revision_spec.latest(
        table(spark, data_dir, "service_requests"), "record_id"
    )
    normalized_agency = translate(trim("agency"), ascii_lowercase, ascii_uppercase)
    timestamps = parse_timestamp(col("created_at")), parse_timestamp(col("closed_at"))
    report_df = daily_backlog(
        requests_df.withColumn("agency", normalized_agency), "agency", *timestamps
    )
    return parquet.overwrite(report_df, new_scratch_path(spark, "backlog"))


REQUEST_BACKLOG_REPORT_SQL = f"""
WITH requests AS (
    SELECT translate(trim(agency, ' '), '{ascii_lowercase}', '{ascii_uppercase}') AS agency,
           {sql.as_timestamp("created_at")} AS opened, {sql.as_timestamp("closed_at")} AS closed
    FROM {sql.latest_requests("service_requests", "record_id")}),
changes AS (
    SELECT agency, opened::DATE AS report_date, NULL AS took FROM requests WHERE opened IS NOT NULL
    UNION ALL SELECT agency, closed::DATE, date_diff('second', opened, closed)
              FROM requests WHERE closed >= opened)
SELECT agency, report_date, count(*) - count(took) AS opened_count, count(took) AS closed_count,
       (sum(count(*) - 2 * count(took)) OVER (PARTITION BY agency ORDER BY report_date))::BIGINT
           AS backlog,
       avg(took) AS mean_close_seconds
FROM changes GROUP BY agency, report_date
"""
