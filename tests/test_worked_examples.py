"""Tests for report queries on small synthetic datasets with hand-computed expected results."""

import math
from datetime import date, datetime

import pytest

from chunkyard.queries import deliveries, quality, service_reports
from tests import lakes
from tests.support import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on tables given as lists of dicts. Omitted values are null; row IDs start at 1."""

    def run_query(query, **tables):
        def build_row(table_name, row_id, row):
            record = {"record_id": row_id, "event_id": row_id, "file_id": 1, **row}
            return tuple(record.get(column) for column in lakes.SCHEMAS[table_name])

        rows_by_table = {
            name: [build_row(name, *row) for row in enumerate(tables[name], 1)]
            for name in tables
        }
        return query(spark, lakes.write_lake(tmp_path, rows_by_table))

    return run_query


def records(column_names: str, *rows) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in rows]


def march_timestamp(day: int, time: str = "00:00:00") -> str:
    return f"2025-03-{day:02} {time}"


def test_column_profile(run):
    requests = [
        {"status": value} for value in ["b", "b", "B", "B", " 😀", "", "a\t", None]
    ]
    result_df = run(quality.column_profile, service_requests=requests)
    assert_same_rows(
        result_df.filter("column_name IN ('status', 'agency')"),
        [("status", 1, 5, 1, 0, 2, "B", 2), ("agency", 8, 0, 0, None, None, None, 0)],
    )


def test_infer_column_types(run):
    typical_row = ("007", "1", "1", march_timestamp(1))
    outlier_row = ("TBD", "-1.5", " 1", "2025-02-29 00:00:00")
    borderline_row = ("7", "2.0", "1.", march_timestamp(2))
    ratings = records(
        "viewer_id film_id rating rated_at",
        *[typical_row] * 18,
        borderline_row,
        outlier_row,
    )
    result_df = run(quality.infer_column_types, film_ratings=ratings).filter(
        "dataset = 'film_ratings'"
    )
    expected = [
        ("viewer_id", 20, 19, 19, 0, "bigint"),
        ("film_id", 20, 18, 20, 0, "double"),
        ("rating", 20, 18, 18, 0, "string"),
        ("rated_at", 20, 0, 0, 19, "timestamp"),
        ("title", 0, 0, 0, 0, "string"),
        ("remark", 0, 0, 0, 0, "string"),
    ]
    assert_same_rows(result_df.drop("dataset"), expected)


def test_validate_schema(run):
    column_rules = records(
        "dataset column_name data_type is_required min_value max_value",
        ("film_ratings", "rating", "double", True, 0.5, 5.0),
        ("film_ratings", "film_id", "bigint", False, math.nan, None),
        ("film_ratings", "Title", "string", True),
    )
    raw_values = ["0.5", "5", "5.01", "0", "4,5", "4,5", "", None]
    ratings = [{"rating": value, "film_id": "-1"} for value in raw_values]
    result_df = run(
        quality.validate_schema, film_ratings=ratings, expected_columns=column_rules
    )
    expected = [
        ("rating", "failed", 3, 1, 2),
        ("film_id", "ok", 0, 0, 0),
        ("Title", "missing", None, None, None),
        ("title", "unexpected", None, None, None),
    ]
    filtered_df = result_df.filter(
        "lower(column_name) IN ('rating', 'film_id', 'title')"
    )
    assert_same_rows(filtered_df.drop("dataset"), expected)


def test_key_conflicts(run):
    requests = records(
        "request_key updated_at status agency",
        *[("1", "t", "open", "A")] * 2,
        ("1", "t", "Open", "A"),
        ("1", "t", "open", None),
        *[("2", "t", "open", "A")] * 2,
        ("2", "u", "closed", "A"),
        ("3", None, "open", "A"),
        ("3", None, "closed", "A"),
    )
    result_df = run(quality.key_conflicts, service_requests=requests)
    assert_same_rows(result_df, [("1", "t", 4, 3, "agency,status")])


def test_orphan_references(run):
    result_df = run(
        quality.orphan_references,
        service_requests=[
            {"reporter_id": value} for value in ["7", "07", None, "07", "8"]
        ],
        film_ratings=[{"viewer_id": " 7", "file_id": -2}],
        user_profiles=[{"user_id": 7}],
        landed_files=[{"file_id": 1}],
    )
    expected = [
        ("service_requests", "reporter_id", "07", 2, 2),
        ("service_requests", "reporter_id", "8", 1, 5),
        ("film_ratings", "viewer_id", " 7", 1, 1),
        ("film_ratings", "file_id", "-2", 1, 1),
    ]
    assert_same_rows(result_df, expected)


def test_delivery_lateness(run):
    listing = records(
        "file_id arrived_at",
        (1, datetime(2025, 3, 10, 0, 0, 0, 500)),
        (2, datetime(2025, 3, 11)),
    )
    timestamps = [
        march_timestamp(10, "00:00:01"),
        march_timestamp(10),
        march_timestamp(9),
        march_timestamp(8, "23:59:59"),
        "N/A",
    ]
    requests = [{"updated_at": value} for value in timestamps] + [
        {"file_id": 2},
        {"file_id": 3},
    ]
    result_df = run(
        deliveries.delivery_lateness, service_requests=requests, landed_files=listing
    )
    expected = [
        (date(2025, 3, 10), 5, 4, 1, 1, 0, 86_401, 86_401),
        (date(2025, 3, 11), 1, 0, 0, 0, None, None, None),
    ]
    assert_same_rows(result_df, expected)


def test_daily_volume_monitor(run):
    daily_counts = {1: 14, 8: 4, 9: 2, 11: 1}
    listing = records(
        "file_id arrived_at",
        *[(day, datetime(2025, 3, day)) for day in [*daily_counts, 20]],
    )
    ratings = [
        {"file_id": day}
        for day, count in {**daily_counts, 99: 5}.items()
        for _ in range(count)
    ]
    result_df = run(
        deliveries.daily_volume_monitor, film_ratings=ratings, landed_files=listing
    )
    daily_metrics = [(14, None, "none"), *[(0, None, "none")] * 6]
    daily_metrics += [
        (4, 2.0, "none"),
        (2, 4 / 7, "high"),
        (0, 6 / 7, "low"),
        (1, 6 / 7, "none"),
    ]
    expected = [
        ("film_ratings", date(2025, 3, day), *row)
        for day, row in enumerate(daily_metrics, 1)
    ]
    assert_same_rows(result_df, expected)


def test_upload_retention_starts_at_replacement_or_removal(run):
    def march_datetime(day: int) -> datetime:
        return datetime(2025, 3, day)

    listing = records(
        "file_id file_path arrived_at",
        *[(file_id, path, march_datetime(1)) for file_id, path in enumerate("abcd", 1)],
        (5, "a", march_datetime(16)),
        (6, "b", march_datetime(17)),
        (7, "e", march_datetime(31)),
    )
    events = records(
        "file_id event_type event_time",
        (3, "removed", march_datetime(2)),
        (4, "removed", march_datetime(30)),
    )
    result_df = run(
        deliveries.raw_zone_lifecycle, landed_files=listing, upload_events=events
    )
    expired_df = result_df.filter("storage_class = 'expired'").select(
        "file_id", "state"
    )
    assert_same_rows(expired_df, [(1, "replaced"), (3, "removed")])


def test_request_backlog_report(run):
    requests = records(
        "request_key updated_at agency created_at closed_at",
        (
            "1",
            march_timestamp(9),
            " é-a ",
            march_timestamp(8),
            march_timestamp(9, "03:00:00"),
        ),
        ("1", "N/A", "other", march_timestamp(1), None),
        ("2", None, "other", march_timestamp(1), None),
        ("2", None, "é-A", march_timestamp(8), march_timestamp(7)),
        ("3", None, None, march_timestamp(9), march_timestamp(9)),
        ("4", None, "other", "soon", march_timestamp(9)),
        (None, None, "other", march_timestamp(1), None),
    )
    expected = [
        ("é-A", date(2025, 3, 8), 2, 0, 2, None),
        ("é-A", date(2025, 3, 9), 0, 1, 1, 97_200.0),
        (None, date(2025, 3, 9), 1, 1, 0, 0.0),
    ]
    assert_same_rows(
        run(service_reports.request_backlog_report, service_requests=requests), expected
    )
