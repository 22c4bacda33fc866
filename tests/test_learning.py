"""Tests that evaluate fitted models on held-out data. The corrupted rows are synthetic."""

import math
from bisect import bisect_right
from collections import Counter
from statistics import correlation

import pytest

from chunkyard.learning import null_limits, row_anomalies
from chunkyard.queries.lake import REQUEST_COLUMNS, table
from tests.support import assert_same_rows, create_df

USER_SCHEMA = "name string, age int, salary float"


def assert_similar_distribution(generated: list[tuple], training: list[tuple]) -> None:
    """Assert that name frequencies, empirical CDFs and correlation match within sampling error."""
    tolerance = 0.02 + 2 / math.sqrt(len(generated))
    generated_names, *generated_columns = zip(*generated)
    training_names, *training_columns = zip(*training)
    generated_counts = Counter(generated_names)
    training_counts = Counter(training_names)
    assert generated_counts.keys() <= training_counts.keys()
    assert all(
        abs(generated_counts[n] / len(generated) - training_counts[n] / len(training))
        <= tolerance
        for n in training_counts
    )
    for sample, reference in zip(
        map(sorted, generated_columns), map(sorted, training_columns)
    ):
        assert reference[0] <= sample[0] and sample[-1] <= reference[-1]
        points = sample + reference
        cdf_diffs = (
            bisect_right(sample, x) / len(sample)
            - bisect_right(reference, x) / len(reference)
            for x in points
        )
        assert max(map(abs, cdf_diffs)) <= tolerance
    assert correlation(*generated_columns) == pytest.approx(
        correlation(*training_columns), abs=2 * tolerance
    )


def test_saved_thresholds_flag_upload_with_high_null_rate(spark, tmp_path):
    def make_null_rates_df(nulls_by_file: dict[int, int]):
        rows = [
            (file_id, None if i < null_count else "")
            for file_id, null_count in nulls_by_file.items()
            for i in range(20)
        ]
        return null_limits.compute_null_rates(
            create_df(spark, rows, "file_id int, a string"), ["a"]
        )

    null_limits.fit_null_thresholds(make_null_rates_df({1: 0, 2: 4}), str(tmp_path))
    result_df = null_limits.apply_null_thresholds(
        make_null_rates_df({3: 9, 4: 10}), str(tmp_path)
    )
    assert_same_rows(
        result_df, [(3, "a", 0.45, 0.45, False), (4, "a", 0.5, 0.45, True)]
    )


# Row corruption scenarios, each mapping the affected columns to SQL expressions.
CORRUPTIONS = {
    "shifted columns": dict(zip(REQUEST_COLUMNS[5:], REQUEST_COLUMNS[4:])),
    "swapped coordinates": {"latitude": "longitude", "longitude": "'46.20480'"},
    "wrong agency": {"agency": "'WATER'", "complaint_type": "'Pothole'"},
    "closed before creation": {
        "created_at": "'2025-03-20 10:00:00'",
        "updated_at": "'2025-03-20 10:00:00'",
        "closed_at": "'2024-03-20 10:00:00'",
    },
    "wrong encoding": {
        "description": "'The caf\u00c3\u00a9 reports loose cables at the corner.'"
    },
}


def test_flags_singleton_values_in_high_cardinality_column(spark, tmp_path):
    df = spark.range(240_200).selectExpr(
        "id", "string(IF(id < 200, -1 - id, id % 12000)) AS label"
    )
    features = row_anomalies.combination_feature("label")
    scores_df = row_anomalies.fit_and_score(df, "id", features, str(tmp_path / "model"))
    assert_same_rows(scores_df.filter("flagged").select("id"), spark.range(200))
