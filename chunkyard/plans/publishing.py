"""Idempotent jobs that load raw rows into a published table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, coalesce, lit, pmod, xxhash64

from chunkyard.functions.constants import array_literal
from chunkyard.functions.rows import column, columns
from chunkyard.operators.distinct import find_new_row_ids
from chunkyard.operators.integrity import IntegrityError
from chunkyard.operators.joins import lookup_join
from chunkyard.operators.revisions import RevisionSpec
from chunkyard.operators.validation import ColumnRule, cast_valid_rows, with_bad_column
from chunkyard.scratch import checkpointed, materialize, scratch_folder
from chunkyard.sources import files, parquet
from chunkyard.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

KEY_BUCKET = "key_bucket"


@dataclass(frozen=True)
class ValidatedOutputs:
    """The two outputs of :func:`validate_and_publish`, read back from storage."""

    published: DataFrame
    quarantined: DataFrame


def validate_and_publish(
    df: DataFrame, rules: Sequence[ColumnRule], target_path: str, quarantine_path: str
) -> ValidatedOutputs:
    """Cast and publish the rows that pass all ``rules``, and quarantine the rest unchanged.

    Valid rows are written as a new version of the table at ``target_path``. That version becomes
    current only if the row counts of both stored outputs add up to the input row count.
    """
    spark = df.sparkSession
    files.require_disjoint_paths(spark, target_path, quarantine_path)
    invalid_df = parquet.overwrite(
        with_bad_column(df, rules).dropna(subset="bad_column"), quarantine_path
    )

    def audit_row_counts(written_df: DataFrame) -> None:
        valid_count = written_df.count()
        invalid_count = invalid_df.count()
        total = df.count()
        if valid_count + invalid_count != total:
            raise IntegrityError(
                f"{valid_count} good and {invalid_count} bad rows do not add up to {total}"
            )
        log.info(
            "%s: publishing %d rows, %d are in quarantine",
            target_path,
            valid_count,
            invalid_count,
        )

    table = VersionedTable(spark, target_path)
    table.overwrite(
        cast_valid_rows(df, rules), label="validated", audit=audit_row_counts
    )
    return ValidatedOutputs(table.read(), invalid_df)


def reprocess_quarantined(
    quarantined_df: DataFrame,
    rules: Sequence[ColumnRule],
    table: VersionedTable,
    row_id: str,
) -> int:
    """Publish the quarantined rows that pass all ``rules`` after their formatting is repaired.

    The quarantine is left intact as a record of the original input, and rows whose ``row_id`` is
    already published are skipped. Reads only that table column. Returns the number of rows appended.
    """
    repaired_df = quarantined_df.withColumns(
        {rule.column_name: rule.repaired_text() for rule in rules}
    )
    quarantined_ids = quarantined_df.select(column(row_id))
    stored_ids = table.read().select(column(row_id))
    published_ids = lookup_join(
        stored_ids, quarantined_ids, row_id, "left_semi", skewed=False
    )
    with scratch_folder(table.spark) as scratch_dir:
        unpublished_df = materialize(
            repaired_df.join(published_ids, row_id, "left_anti"), scratch_dir
        )
        valid_df = cast_valid_rows(unpublished_df, rules)
        if appended_count := valid_df.count():
            table.append(valid_df, label="readmitted")
    log.info("%s: readmitted %d rows", table.path, appended_count)
    return appended_count


def append_unpublished(
    df: DataFrame, table_path: str, compare_columns: Sequence[str], row_id: str
) -> int:
    """Deduplicate and append the rows missing from the table, keeping the lowest unique ``row_id``.

    New rows are identified by hash first, so a rerun that finds none moves no row data.
    Returns the number of rows appended.
    """
    existing_df = parquet.read_if_present(df.sparkSession, table_path, df.schema)
    new_ids = checkpointed(find_new_row_ids(df, existing_df, compare_columns, row_id))
    if appended_count := new_ids.count():
        new_df = lookup_join(df, new_ids, row_id, "left_semi", skewed=False)
        parquet.append(new_df.select(*columns(df.columns)), table_path)
    log.info("%s: appended %d rows", table_path, appended_count)
    return appended_count


def append_missing(
    df: DataFrame,
    table_path: str,
    partition_by: str,
    row_id: str,
    compression: str | None = None,
) -> DataFrame:
    """Append the rows whose unique ``row_id`` is not yet in a table partitioned by day or month.

    Reads only the ID column of the partitions that ``df`` affects, and rewrites no existing files.
    Returns the contents of those partitions after the append.
    """
    spark = df.sparkSession
    # Collect as strings so that calendar conversion cannot shift a mistyped date from centuries ago.
    partition_expr = coalesce(
        column(partition_by).cast("string"), lit(parquet.NULL_PARTITION)
    )
    partitions = [row[0] for row in df.select(partition_expr).distinct().collect()]
    partition_filter = array_contains(
        array_literal(partitions, "string"), partition_expr
    )

    existing_df = parquet.read_if_present(spark, table_path, df.schema).filter(
        partition_filter
    )
    new_df = df.join(existing_df.select(column(row_id)), row_id, "left_anti")
    new_df = parquet.rebalance_for_write(
        new_df.select(*columns(df.columns)), partition_by, len(partitions)
    )
    parquet.append(new_df, table_path, [partition_by], compression)
    return parquet.read_parquet(spark, table_path, df.schema).filter(partition_filter)


def upsert_latest(
    df: DataFrame,
    table: VersionedTable,
    revision_spec: RevisionSpec,
    row_id: str,
    quarantine_path: str,
    num_buckets: int = parquet.MAX_FILES_PER_TASK,
) -> None:
    """Upsert the latest incoming revision of each key into a table with one row per key.

    An older revision never replaces a newer one, and nothing is deleted. ``outcome`` records the
    action of the last merge that changed the row; rows from the initial load are ``kept``. Rows
    without a key overwrite ``quarantine_path``. The table is hash-partitioned into ``num_buckets``
    partitions by ``key_bucket``, and only partitions containing an updated key are rewritten.
    """
    spark = df.sparkSession
    files.require_disjoint_paths(spark, table.path, quarantine_path)
    parquet.overwrite(revision_spec.keyless(df), quarantine_path)
    incoming_df = revision_spec.latest(df, row_id).select(
        *columns(revision_spec.data_columns)
    )

    def bucket_by_key(merged_df: DataFrame) -> DataFrame:
        bucket = pmod(xxhash64(column(revision_spec.key)), lit(num_buckets)).cast("int")
        return parquet.rebalance_for_write(
            merged_df.withColumn(KEY_BUCKET, bucket), KEY_BUCKET, num_buckets
        )

    if not table.version_numbers():
        initial_df = bucket_by_key(incoming_df.withColumn("outcome", lit("kept")))
        table.overwrite(initial_df, [KEY_BUCKET], label="first load")
        return
    with scratch_folder(spark) as scratch_dir:
        changes_df = materialize(
            bucket_by_key(revision_spec.changes(table.read(), incoming_df)), scratch_dir
        )
        if not changes_df.isEmpty():
            table.upsert(
                changes_df.select(*columns(table.read().columns)),
                revision_spec.key,
                "merge",
            )
