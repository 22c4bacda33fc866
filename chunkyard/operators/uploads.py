"""Operators for uploaded data: rows tagged with a ``file_id``, and the raw zone's file listing.

A listing has one row per ``file_id``, with ``dataset``, ``file_path``, ``arrived_at`` and
``declared_rows``. Some uploads have rows but are missing from the listing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    min_by,
    when,
    zeroifnull,
)

from chunkyard.functions.rows import column, row_digest
from chunkyard.operators.components import connected_components
from chunkyard.operators.fingerprints import compute_fingerprints
from chunkyard.operators.joins import lookup_join
from chunkyard.operators.ordering import with_running_total
from chunkyard.scratch import checkpointed


def count_rows_per_file(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each upload."""
    return df.groupBy("file_id").agg(count("*").alias("row_count"))


def arrival_dates(listing_df: DataFrame, output_col: str = "arrival_date") -> DataFrame:
    """Return each listed ``file_id`` with its arrival date."""
    return listing_df.select(
        "file_id", col("arrived_at").cast("date").alias(output_col)
    )


def file_versions(listing_df: DataFrame) -> DataFrame:
    """Return each upload's 1-based ``version_no`` within its path and an ``is_current`` flag."""
    uploads_df = listing_df.select("file_id", "file_path", "arrived_at")
    numbered_df = with_running_total(
        uploads_df, ["arrived_at", "file_id"], group_by=["file_path"]
    )
    version_no = col("before") + 1
    return numbered_df.select(
        "file_id",
        "file_path",
        version_no.cast("int").alias("version_no"),
        (version_no == col("total")).alias("is_current"),
    )


def reconcile_row_counts(df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Compare each upload's loaded row count with the count declared by its sender.

    The ``verdict`` is ``unlisted``, ``undeclared``, ``short``, ``excess`` or ``ok``.
    """
    declared_df = listing_df.select(
        "file_id", "declared_rows", lit(True).alias("listed")
    )
    loaded_count = zeroifnull("row_count")
    verdict = (
        when(col("listed").isNull(), "unlisted")
        .when(col("declared_rows").isNull(), "undeclared")
        .when(loaded_count < col("declared_rows"), "short")
        .when(loaded_count > col("declared_rows"), "excess")
        .otherwise("ok")
    )
    joined_df = count_rows_per_file(df).join(declared_df, "file_id", "full")
    return joined_df.select(
        "file_id",
        loaded_count.alias("row_count"),
        "declared_rows",
        verdict.alias("verdict"),
    )


def identical_files(df: DataFrame, compare_cols: Sequence[str]) -> DataFrame:
    """For each upload, return the lowest id and the count of the uploads with identical rows."""
    fingerprints_df = checkpointed(compute_fingerprints(df, "file_id", compare_cols))
    join_keys = ["row_count", "fingerprint"]
    originals_df = fingerprints_df.groupBy(join_keys).agg(
        F.min("file_id").alias("original_file_id"), count("*").alias("copy_count")
    )
    matched_df = lookup_join(fingerprints_df, originals_df, join_keys)
    return matched_df.select("file_id", "row_count", "original_file_id", "copy_count")


def count_new_rows(
    df: DataFrame, compare_cols: Sequence[str], row_id_col: str
) -> DataFrame:
    """Return each upload's ``row_count``, ``distinct_rows`` and ``new_rows``.

    A distinct row counts as new in the upload where it occurs with the lowest ``row_id_col`` value.
    """
    digest = row_digest(df, compare_cols).alias("digest")
    digests_df = df.select(
        digest, col("file_id").alias("within"), "file_id", row_id_col
    )
    is_overall = col("is_overall")
    counts_df = digests_df.groupingSets(
        [["digest", "within"], ["digest"]], "digest", "within"
    ).agg(
        (grouping("within") == 1).alias("is_overall"),
        min_by("file_id", row_id_col).alias("file_id"),
        count("*").alias("copies"),
    )
    return counts_df.groupBy("file_id").agg(
        F.sum(when(~is_overall, col("copies"))).alias("row_count"),
        count_if(~is_overall).alias("distinct_rows"),
        count_if(is_overall).alias("new_rows"),
    )


def find_overlap_groups(
    df: DataFrame, compare_cols: Sequence[str], key_col: str
) -> DataFrame:
    """Find connected components of uploads that share rows; rows with a null key add no edges.

    Returns each file's ``group_id`` (the group's lowest file id), ``group_files`` and ``group_rows``.
    """
    edges_df = _build_overlap_edges(
        df.filter(column(key_col).isNotNull()), compare_cols
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "file_id")
    members_df = checkpointed(
        count_rows_per_file(df)
        .join(components_df, "file_id", "left")
        .select("file_id", coalesce("root", "file_id").alias("group_id"), "row_count")
    )
    group_stats_df = members_df.groupBy("group_id").agg(
        count("*").alias("group_files"), F.sum("row_count").alias("group_rows")
    )
    joined_df = lookup_join(members_df, group_stats_df, "group_id")
    return joined_df.select("file_id", "group_id", "group_files", "group_rows")


def _build_overlap_edges(df: DataFrame, compare_cols: Sequence[str]) -> DataFrame:
    """Link files that share a row to their lowest file id, giving n edges for n files, not n^2."""
    digests_df = checkpointed(
        df.select(row_digest(df, compare_cols).alias("digest"), "file_id")
    )
    id_ranges_df = digests_df.groupBy("digest").agg(
        F.min("file_id").alias("lowest"), F.max("file_id").alias("highest")
    )
    shared_df = checkpointed(id_ranges_df.filter("lowest < highest").drop("highest"))
    return lookup_join(digests_df, shared_df, "digest", "inner").select(
        "lowest", "file_id"
    )
