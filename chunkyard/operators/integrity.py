"""Integrity checks within a dataset and across datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    expr,
    lit,
    when,
    zeroifnull,
)

from chunkyard.functions.rows import (
    column,
    columns,
    concat_matching_names,
    quote_identifier,
    row_digest,
)
from chunkyard.operators.joins import lookup_join
from chunkyard.scratch import checkpointed


class IntegrityError(RuntimeError):
    """Raised when a job's output does not reconcile with its input."""


def compare_tables(
    source_df: DataFrame,
    target_df: DataFrame,
    compare_cols: Sequence[str],
    key_cols: Sequence[str],
) -> DataFrame:
    """Run five reconciliation checks and return the number of ``violations`` per ``check_name``.

    ``row_count``, ``lost_rows`` and ``extra_rows`` compare the tables as multisets, using a single
    shuffle of row digests. ``null_keys`` and ``duplicate_keys`` validate the target's ``key_cols``.
    """

    def get_signed_digests(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            row_digest(df, compare_cols).alias("digest"), lit(sign).alias("sign")
        )

    def sum_or_zero(amount: Column) -> Column:
        return zeroifnull(F.sum(amount))

    def unpivot_checks(totals_df: DataFrame) -> DataFrame:
        return totals_df.unpivot([], totals_df.columns, "check_name", "violations")

    digests_df = get_signed_digests(source_df, 1).unionByName(
        get_signed_digests(target_df, -1)
    )
    count_diff = col("surplus")
    count_diffs_df = digests_df.groupBy("digest").agg(F.sum("sign").alias("surplus"))
    content_checks_df = count_diffs_df.agg(
        F.abs(sum_or_zero(count_diff)).alias("row_count"),
        sum_or_zero(when(count_diff > 0, count_diff)).alias("lost_rows"),
        sum_or_zero(when(count_diff < 0, -count_diff)).alias("extra_rows"),
    )

    has_null_key = array_contains(
        array(*[column(name).isNull() for name in key_cols]), True
    )
    key_counts_df = target_df.groupBy(*columns(key_cols)).agg(count("*").alias("_rows"))
    key_checks_df = key_counts_df.agg(
        sum_or_zero(when(has_null_key, col("_rows"))).alias("null_keys"),
        sum_or_zero(when(~has_null_key, col("_rows") - 1)).alias("duplicate_keys"),
    )
    return unpivot_checks(content_checks_df).unionByName(unpivot_checks(key_checks_df))


def audit_runs(
    raw_df: DataFrame,
    published_df: DataFrame,
    compare_cols: Sequence[str],
    run_col: str,
) -> DataFrame:
    """Summarize the rows each run wrote to a published table, to identify faulty runs.

    Out of a run's ``row_count``, ``repeated_rows`` were already written by an earlier run and
    ``foreign_rows`` match no raw row. Duplicates are pre-aggregated, so the window processes one
    row per digest and run.
    """
    digest = row_digest(raw_df, compare_cols).alias("digest")
    run_id = column(run_col)
    digests_df = published_df.select(
        digest, run_id, lit(False).alias("is_raw")
    ).unionByName(
        raw_df.select(digest, lit(True).alias("is_raw")), allowMissingColumns=True
    )
    digest_window = Window.partitionBy("digest")
    checks = {
        "repeated_rows": run_id > F.min(run_id).over(digest_window),
        "foreign_rows": ~F.max("is_raw").over(digest_window),
    }
    flagged_df = (
        digests_df.groupBy("digest", run_id, "is_raw").count().withColumns(checks)
    )
    violation_counts = [
        expr(f"sum(IF({check}, count, 0))").alias(check) for check in checks
    ]
    return (
        flagged_df.filter("NOT is_raw")
        .groupBy(run_id)
        .agg(F.sum("count").alias("row_count"), *violation_counts)
    )


def key_conflicts(
    df: DataFrame, key_cols: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return the fully non-null keys that have conflicting rows, with their ``differing_columns``.

    Conflicts are detected from digests, and only the affected rows are compared column by column.
    A column differs if its min and max differ, or if it is null in only some rows. Both checks are
    simple aggregates, so a key with many variants is never collected into a single task.
    """

    def has_conflict(name: str) -> Column:
        quoted = quote_identifier(name)
        return expr(
            f"min({quoted}) != max({quoted}) OR count({quoted}) BETWEEN 1 AND count(*) - 1"
        )

    value_cols = [name for name in compare_cols if name not in key_cols]
    keyed_df = df.dropna(subset=columns(key_cols))
    conflicts_df = checkpointed(
        keyed_df.groupBy(*columns(key_cols), row_digest(df, value_cols))
        .agg(count("*").alias("_rows"))
        .groupBy(*columns(key_cols))
        .agg(F.sum("_rows").alias("row_count"), count("*").alias("variant_count"))
        .filter("variant_count > 1")
    )
    differing_cols = concat_matching_names(
        {name: has_conflict(name) for name in value_cols}
    )
    affected_df = lookup_join(
        keyed_df.select(*columns([*key_cols, *value_cols])),
        conflicts_df,
        list(key_cols),
        "inner",
    )
    return affected_df.groupBy(*columns(conflicts_df.columns)).agg(
        differing_cols.alias("differing_columns")
    )


def find_orphan_keys(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the ``foreign_key`` values with no matching ``parent_key``, compared as exact strings.

    Values are aggregated before the join, so each distinct value is joined only once.
    """
    foreign_keys_df = (
        df.filter(column(foreign_key).isNotNull())
        .groupBy(column(foreign_key).alias("orphan_value"))
        .agg(count("*").alias("row_count"), F.min("record_id").alias("first_record_id"))
        .withColumn("orphan_value", col("orphan_value").cast("string"))
    )
    parent_keys_df = parent_df.select(
        column(parent_key).cast("string").alias("orphan_value")
    )
    unmatched_df = foreign_keys_df.join(parent_keys_df, "orphan_value", "left_anti")
    return unmatched_df.select(lit(foreign_key).alias("column_name"), "*")
