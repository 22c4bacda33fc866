"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from chunkyard.operators import estimates
from chunkyard.queries import approximations, sql
from tests.support import create_df, run_sql


def assert_has_rank(value, sorted_values: list, share: float, tolerance: float) -> None:
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert lower_rank < upper_rank
    assert (
        lower_rank / len(sorted_values) - tolerance
        <= share
        <= upper_rank / len(sorted_values) + tolerance
    )


def test_distinct_counts(spark, lake):
    statement = f"""SELECT arrived_at::DATE, {sql.RATING_SELECT_LIST}
                    FROM film_ratings JOIN landed_files USING (file_id)"""
    _, rows = run_sql(lake, statement)
    daily_counts = approximations.approx_distinct_counts(spark, lake).collect()
    assert sorted(day.arrival_date for day in daily_counts) == sorted(
        {row[0] for row in rows}
    )
    for day in daily_counts:
        daily_rows = [row[1:] for row in rows if row[0] == day.arrival_date]
        cumulative_rows = {row[1:] for row in rows if row[0] <= day.arrival_date}
        assert day.row_count == len(daily_rows)
        assert day.day_distinct == pytest.approx(len(set(daily_rows)), rel=0.03)
        assert day.total_distinct == pytest.approx(len(cumulative_rows), rel=0.03)


def test_distinct_counts_when_cardinality_far_exceeds_sketch_size(spark):
    df = spark.range(900_000).selectExpr(
        "id DIV 300000 AS file_id", "id % 500000 AS value"
    )
    arrivals = [(file_id, datetime(2025, 3, file_id + 1)) for file_id in range(3)]
    listing_df = create_df(spark, arrivals, "file_id bigint, arrived_at timestamp_ntz")
    daily_counts = sorted(
        estimates.approx_distinct_rows_by_day(df, listing_df, ["value"]).collect()
    )
    assert [day.day_distinct for day in daily_counts] == pytest.approx(
        [300_000] * 3, rel=0.03
    )
    assert [day.total_distinct for day in daily_counts] == pytest.approx(
        [3e5, 5e5, 5e5], rel=0.03
    )


def test_frequent_values(spark, lake):
    statement = f"""SELECT column_name, cell, count(*), (SELECT count(*) FROM service_requests)
                    FROM ({sql.RAW_CELLS}) WHERE dataset = 'service_requests' AND cell IS NOT NULL
                    GROUP BY 1, 2"""
    frequent_df = approximations.approx_frequent_values(spark, lake)
    estimated_counts = {row[:2]: row[2] for row in frequent_df.collect()}
    for column_name, value, count, total in run_sql(lake, statement)[1]:
        estimate = estimated_counts.pop((column_name, value), None)
        if estimate is None:
            assert count < 0.02 * total
        else:
            assert count >= 0.01 * total and abs(estimate - count) <= 0.005 * total
    assert not estimated_counts


def test_finds_frequent_value_in_high_cardinality_column(spark):
    value_expr = "CASE WHEN id % 50 = 0 THEN 'in' WHEN id % 101 = 1 THEN 'out' ELSE STRING(id) END AS v"
    [row] = estimates.frequent_values(
        spark.range(500_000).selectExpr(value_expr), ["v"]
    ).collect()
    assert row.frequent_value == "in" and row.estimated_rows == pytest.approx(
        10_000, abs=2_500
    )


def test_split_boundaries(spark, lake):
    statement = "SELECT address FROM service_requests WHERE address IS NOT NULL"
    addresses = sorted(row[0] for row in run_sql(lake, statement)[1])
    boundaries = sorted(approximations.approx_split_boundaries(spark, lake).collect())
    assert [boundary.target_share for boundary in boundaries] == [
        50 / 301,
        95 / 301,
        140 / 301,
        218 / 301,
    ]
    assert [boundary.cut_value for boundary in boundaries] == sorted(
        boundary.cut_value for boundary in boundaries
    )
    for boundary in boundaries:
        assert_has_rank(boundary.cut_value, addresses, boundary.target_share, 0.005)


@pytest.mark.parametrize("attribute", ["age", "salary"])
def test_user_percentiles(spark, lake, attribute):
    statement = f"SELECT {attribute}::DOUBLE AS v FROM user_profiles WHERE isfinite(v)"
    values = sorted(row[0] for row in run_sql(lake, statement)[1])
    result_df = approximations.approx_user_quantiles(spark, lake)
    percentiles = sorted(result_df.filter(col("attribute") == attribute).collect())
    assert [percentile.percent_point for percentile in percentiles] == list(
        range(1, 100)
    )
    assert [percentile.estimate for percentile in percentiles] == sorted(
        percentile.estimate for percentile in percentiles
    )
    for percentile in percentiles:
        assert percentile.value_count == len(values)
        assert_has_rank(
            percentile.estimate, values, percentile.percent_point / 100, 0.001
        )
