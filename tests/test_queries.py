"""Tests that compare named queries with their reference SQL and run them on empty tables."""

import sys

import pytest

from chunkyard.cli.reports import get_named_queries
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = get_named_queries()
REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}

# Queries that return a fixed number of rows (e.g. one per column or check) even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_split_boundaries": 4,
    "approx_user_quantiles": 198,
    "chunked_parquet_sink": 5,
    "column_profile": 14,
    "infer_column_types": 20,
    "integrity_check": 5,
    "parquet_compression": 4,
    "publish_rollback": 3,
    "random_weight_split": 200,
    "row_count": 2,
    "run_performance_report": 6,
    "user_distribution_check": 3,
    "validate_schema": 20,
}

# Queries that switch join strategy when a table is too large to broadcast.
QUERIES_WITH_LOOKUPS = [
    "archive_old_rows",
    "csv_convert_by_layout",
    "csv_malformed_quarantine",
    "csv_union_by_header",
    "daily_backfill",
    "delivery_lateness",
    "distinct_rows",
    "identical_files",
    "key_conflicts",
    "late_rows_refresh",
    "overlapping_file_groups",
    "publish_append_new",
    "readmit_quarantined",
    "replace_reuploaded_files",
    "split_whole_uploads",
    "upsert_published",
]


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, lake, name):
    result_df = QUERIES[name](spark, lake)
    assert_matches_sql(result_df, lake, REFERENCE_SQL[name])
    for slow_operator in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow_operator not in get_physical_plan(result_df)


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_query_matches_reference_sql_when_too_large_to_broadcast(
    spark, awkward_lake, nothing_is_small, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_lake), awkward_lake, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_lake, name):
    assert len(
        QUERIES[name](spark, empty_lake).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
