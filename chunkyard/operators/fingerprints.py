"""Compare groups of rows, such as uploads or chunks, without shuffling the full rows.

A group's fingerprint is the sum of its row digests. Sums are order-independent, account for
duplicates and support partial aggregation, so only one small row per group and task is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chunkyard.functions.rows import column, row_digest

# Digests are summed as nine 21-bit parts, so each sum fits in a bigint up to four trillion rows.
_WORDS, _PART_BITS = 3, 21


def compute_fingerprints(
    df: DataFrame, group_col: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return each group's ``row_count`` and the ``fingerprint`` of its ``compare_cols``."""
    hash_words = {f"_word{i}": xxhash64(lit(i), "_digest") for i in range(_WORDS)}
    sum_exprs = [
        f"sum(shiftright({word}, {shift}) & {2**_PART_BITS - 1})"
        for word in hash_words
        for shift in range(0, 64 - _PART_BITS, _PART_BITS)
    ]
    fingerprint = expr(f"concat_ws(':', {', '.join(sum_exprs)})")
    return (
        df.select(column(group_col), row_digest(df, compare_cols).alias("_digest"))
        .withColumns(hash_words)
        .groupBy(column(group_col))
        .agg(count("*").alias("row_count"), fingerprint.alias("fingerprint"))
    )


def verify_copy(
    original_df: DataFrame, copy_df: DataFrame, group_col: str
) -> DataFrame:
    """Return ``original_rows``, ``copied_rows`` and a ``verdict`` on the copy for each group.

    The verdict is ``ok`` if both sides contain the same multiset of rows, and otherwise
    ``missing``, ``unexpected`` or ``different``. Columns that exist only in the copy are ignored.
    """

    def fingerprint_side(df: DataFrame, side: str) -> DataFrame:
        # Wrap the join key in a struct to make the join null-safe.
        return compute_fingerprints(
            df, group_col, original_df.drop(group_col).columns
        ).select(
            struct(column(group_col)).alias("_group"),
            col("row_count").alias(f"{side}_rows"),
            col("fingerprint").alias(f"_{side}"),
        )

    verdict = (
        when(col("_copied").isNull(), "missing")
        .when(col("_original").isNull(), "unexpected")
        .when(col("_copied") == col("_original"), "ok")
        .otherwise("different")
    )
    joined_df = fingerprint_side(original_df, "original").join(
        fingerprint_side(copy_df, "copied"), "_group", "full"
    )
    count_cols = [
        zeroifnull(name).alias(name) for name in ("original_rows", "copied_rows")
    ]
    return joined_df.select("_group.*", *count_cols, verdict.alias("verdict"))
