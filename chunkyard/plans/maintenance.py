"""Table maintenance jobs, each of which removes rows in a single step that can be rolled back."""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc, zeroifnull

from chunkyard.functions.rows import column, columns, row_digest
from chunkyard.operators.fingerprints import verify_copy
from chunkyard.operators.integrity import IntegrityError
from chunkyard.operators.joins import lookup_join
from chunkyard.operators.uploads import arrival_dates, count_rows_per_file
from chunkyard.plans.publishing import append_missing
from chunkyard.scratch import checkpointed
from chunkyard.sources import files, parquet
from chunkyard.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

ARCHIVE_CODEC = "zstd"
RETENTION_DAYS = 30


def compact(
    table: VersionedTable, dedup_cols: Sequence[str], run_col: str = "run_date"
) -> None:
    """Drop rows already written by an earlier run, and compact the table into fewer files.

    Duplicates within a row's earliest run are kept, since they may come from the source data.
    """
    df = table.read()
    hashed_df = df.withColumn("_digest", row_digest(df, dedup_cols))
    run_ranges_df = hashed_df.groupBy("_digest").agg(
        F.min(column(run_col)).alias("_first_run"),
        F.max(column(run_col)).alias("_last_run"),
    )
    duplicates_df = checkpointed(
        run_ranges_df.filter("_first_run < _last_run").drop("_last_run")
    )
    is_first_run = col("_first_run").isNull() | (column(run_col) == col("_first_run"))
    deduped_df = (
        lookup_join(hashed_df, duplicates_df, "_digest")
        .filter(is_first_run)
        .select(*columns(df.columns))
    )
    table.overwrite(
        parquet.rebalance_for_write(deduped_df, run_col), [run_col], label="compaction"
    )


def delete_superseded(table: VersionedTable, versions_df: DataFrame) -> DataFrame:
    """Delete rows from uploads superseded by a newer upload to the same path.

    ``versions_df`` comes from :func:`chunkyard.operators.uploads.file_versions`. Returns the
    ``deleted_rows`` count for each superseded upload that still had rows in the table.
    """
    superseded_df = versions_df.filter(~col("is_current")).drop("is_current")
    counts_df = count_rows_per_file(table.read()).withColumnRenamed(
        "row_count", "deleted_rows"
    )
    report_df = checkpointed(superseded_df.join(counts_df, "file_id"))
    table.delete(report_df, "file_id", label="superseded uploads")
    upload_count, deleted_count = report_df.agg(
        count("*"), zeroifnull(F.sum("deleted_rows"))
    ).first()
    log.info(
        "%s: deleted %d rows of %d superseded uploads",
        table.path,
        deleted_count,
        upload_count,
    )
    return report_df


def archive_old_rows(
    table: VersionedTable,
    listing_df: DataFrame,
    archive_path: str,
    retention_days: int = RETENTION_DAYS,
) -> int:
    """Move rows that arrived over ``retention_days`` before the latest arrival to a monthly archive.

    Rows are deleted from the live table only after their archived copy is read back and verified.
    Rerunning an interrupted job does not archive rows twice. Rows from unlisted files are kept.
    Returns the number of rows moved.
    """
    files.require_disjoint_paths(table.spark, table.path, archive_path)
    df = table.read()
    uploads_df = checkpointed(
        count_rows_per_file(df).join(arrival_dates(listing_df), "file_id")
    )
    latest_date = uploads_df.agg(F.max("arrival_date")).first()[0]
    if latest_date is None:
        return 0
    expired_files_df = uploads_df.filter(
        col("arrival_date") < latest_date - timedelta(days=retention_days)
    )
    expired_row_count = expired_files_df.agg(F.sum("row_count")).first()[0]
    if not expired_row_count:
        return 0

    months_df = expired_files_df.select(
        "file_id", trunc("arrival_date", "month").alias("arrival_month")
    )
    expired_rows_df = lookup_join(df, months_df, "file_id", "inner").select(
        *columns(df.columns), "arrival_month"
    )
    archived_df = append_missing(
        expired_rows_df, archive_path, "arrival_month", "record_id", ARCHIVE_CODEC
    )

    verification_df = verify_copy(expired_rows_df, archived_df, "file_id")
    if mismatch_count := verification_df.filter(
        col("verdict").isin("missing", "different")
    ).count():
        raise IntegrityError(
            f"{mismatch_count} uploads have no equal copy in {archive_path}; all rows stay"
        )
    table.delete(expired_files_df, "file_id", label="archived")
    log.info("%s: moved %d rows to %s", table.path, expired_row_count, archive_path)
    return expired_row_count
