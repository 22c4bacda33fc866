"""Tests for split plans, chunk assignment and the jobs that write chunks."""

import logging
import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, xxhash64

from chunkyard.operators import splitting
from chunkyard.operators.splitting import SplitPlan, generate_weights
from chunkyard.plans.chunking import csv_to_chunks, split_dataset
from chunkyard.queries import splits, sql, storage
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    list_subdirs,
    create_df,
    get_physical_plan,
    run_sql,
    write_files,
)


@pytest.mark.parametrize(
    "total, weights, sizes",
    [
        (100, [10, 20, 30, 40], [10, 20, 30, 40]),
        (10, [1, 1, 1, 1], [2, 2, 2, 4]),
        (10, [1, 100, 100], [0, 5, 5]),
        (3, [100, 100, 100, 100, 1], [1, 1, 1, 0, 0]),
        (0, [5, 7], [0, 0]),
        (7, [9], [7]),
        (1500, generate_weights(), [249, 224, 224, 389, 414]),
    ],
)
def test_plan_sizes(total, weights, sizes):
    assert SplitPlan(total, weights).sizes == sizes


@given(st.integers(0, 10**13), st.lists(st.integers(1, 100), min_size=1, max_size=300))
def test_plan_sizes_sum_to_total_and_are_non_negative(total, weights):
    sizes = SplitPlan(total, weights).sizes
    assert len(sizes) == len(weights) and sum(sizes) == total and min(sizes) >= 0


def test_weights_are_deterministic_per_seed_and_cover_full_range():
    assert (
        tuple(generate_weights())
        == sql.DEFAULT_WEIGHTS
        != tuple(generate_weights(seed=1))
    )
    assert set(generate_weights(5000)) == set(range(1, 101))


@pytest.mark.parametrize(
    "values, weights, lossless, distinct",
    [
        ("ABCDE", [2, 1, 2], "AB/C/DE", "AB/C/DE"),
        ("AABACB", [2, 2, 2], "AA/BA/CB", "A/B/C"),
        ("-A-B", [2, 2], "-A/-B", "-A/B"),
        ("ABABCDEF", [2, 2, 3, 1], "AB/AB/CDE/F", "AB//CDE/F"),
    ],
)
def test_chunk_assignment(spark, many_ranges, values, weights, lossless, distinct):
    nullable_values = [None if value == "-" else value for value in values]
    df = create_df(spark, enumerate(nullable_values), "seq int, v string").repartition(
        3
    )
    for distinct_on, expected in [(None, lossless), (["v"], distinct)]:
        chunks = [""] * len(weights)
        for row in sorted(
            splitting.split(df, ["seq"], weights, distinct_on)[0].collect()
        ):
            chunks[row.chunk_id - 1] += row.v or "-"
        assert "/".join(chunks) == expected


def test_lossless_split_does_not_shuffle(spark):
    chunked_df, _ = splitting.split(
        spark.range(5000), [xxhash64("id")], generate_weights(40)
    )
    assert "Exchange" not in get_physical_plan(chunked_df)


def test_each_group_is_split_independently(spark, many_ranges):
    weights = [100, 100, 100, 100, 1]
    rows = [(size, position) for size in range(1, 40) for position in range(size)]
    df = create_df(spark, rows, "size int, position int")
    expected = [
        (
            size,
            position,
            1
            + sum(
                position >= boundary for boundary in SplitPlan(size, weights).borders
            ),
        )
        for size, position in rows
    ]
    assert_same_rows(
        splitting.split_within_groups(df, ["size"], ["position"], weights), expected
    )


def test_oversized_row_leaves_gaps_in_chunk_ids(spark):
    df = create_df(
        spark, [(1, 10**17), (2, 8 * 10**17), (3, 10**17)], "id int, size bigint"
    )
    chunked_df = splitting.split_by_volume(df, ["id"], col("size"), 100)
    assert_same_rows(chunked_df.select("id", "chunk_id"), [(1, 1), (2, 11), (3, 91)])


def test_random_split_approximates_weights_overall_and_in_each_half(spark, lake):
    rows = sorted(splits.approx_random_split(spark, lake).collect())
    _, ids = run_sql(lake, "SELECT record_id FROM service_requests")
    assert_same_rows([row[:1] for row in rows], ids)
    for subset in (rows, rows[: len(rows) // 2], rows[len(rows) // 2 :]):
        counts = Counter(row.chunk_id for row in subset)
        for chunk_id, weight in enumerate(generate_weights(), 1):
            expected_count = len(subset) * weight / 301
            assert abs(counts[chunk_id] - expected_count) <= 4 * math.sqrt(
                expected_count
            )


def test_hash_split_assignment_is_independent_of_other_rows(spark):
    full_df = splitting.split_by_hash(spark.range(500), "id", [1, 2, 3])
    subset_df = splitting.split_by_hash(spark.range(99, 0, -1, 3), "id", [1, 2, 3])
    assert set(subset_df.collect()) < set(full_df.collect())


def test_random_weight_split_sizes_match_weights(spark, lake):
    chunks = sorted(splits.random_weight_split(spark, lake).collect())
    ids = sorted(
        row[0] for row in run_sql(lake, "SELECT record_id FROM service_requests")[1]
    )
    total_rows = len(ids)
    total_weight = sum(chunk.weight for chunk in chunks)
    assert len({chunk.weight for chunk in chunks}) >= 60
    for chunk_id, chunk in enumerate(chunks, 1):
        size = (
            total_rows
            if chunk_id == 200
            else round(chunk.weight / total_weight * total_rows)
        )
        assigned_ids, ids = ids[:size], ids[size:]
        id_range = (min(assigned_ids, default=None), max(assigned_ids, default=None))
        assert tuple(chunk) == (chunk_id, chunk.weight, len(assigned_ids), *id_range)
    assert not ids


def test_chunk_metrics_for_service_requests(spark, lake):
    metrics = storage.output_metrics(spark, lake).collect()
    numbered_sql = sql.numbered("service_requests")
    statement = f"SELECT {sql.chunk_id()}, count(*), count(*) / max(n) FROM {numbered_sql} GROUP BY 1"
    assert_same_rows([row[:3] for row in metrics], run_sql(lake, statement)[1])
    assert all(0 < row.file_count < row.stored_bytes for row in metrics)


@pytest.fixture
def raw(tmp_path):
    file_contents = {
        "b.csv": "id,x.y\n10,C\n9,A\n",
        "a.csv": "id,x.y\n9,A\n\n007,B\n9,A\n8,A\n",
    }
    return write_files(tmp_path / "raw", file_contents)


def test_csv_split_preserves_file_order_and_string_values(spark, raw, tmp_path):
    result = csv_to_chunks(spark, raw, str(tmp_path / "out"), [1, 1, 1])
    ids = ["9", "007", "9", "8", "10", "9"]
    expected = [
        (raw_id, position, position // 2 + 1) for position, raw_id in enumerate(ids)
    ]
    assert_same_rows(result.rows.select("id", "row_pos", "chunk_id"), expected)
    assert list_subdirs(tmp_path / "out") == ["chunk_id=1", "chunk_id=2", "chunk_id=3"]


def test_chunk_with_only_duplicates_is_skipped_with_warning(
    spark, raw, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "chunkyard"):
        result = csv_to_chunks(
            spark, raw, str(tmp_path / "out"), [2, 1, 3], distinct=True
        )
    assert_same_rows(result.manifest(), [(1, 2, 2, 2), (2, 1, 1, 0), (3, 3, 3, 2)])
    assert list_subdirs(tmp_path / "out") == ["chunk_id=1", "chunk_id=3"]
    assert "stored 4 of 6 rows" in caplog.text and "chunk_id=2 is empty" in caplog.text


def test_csv_can_be_split_by_typed_sort_key(spark, tmp_path):
    raw_path = write_files(tmp_path / "raw", {"a.csv": "id,v\n10,A\n9,A\n100,B\n8,C\n"})
    options = {"order_by": ["id"], "types": {"id": "bigint"}, "distinct": ["v"]}
    result = csv_to_chunks(spark, raw_path, str(tmp_path / "out"), [1, 1], **options)
    assert_same_rows(result.rows, [(8, "C", 1), (9, "A", 1), (100, "B", 2)])


def test_split_fully_overwrites_previous_output(spark, tmp_path, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    source_path = str(tmp_path / "in")
    target_path = str(tmp_path / "out")
    spark.range(80).write.parquet(source_path)
    split_dataset(spark, source_path, target_path, ["id"], [1] * 8)
    previous_mtimes = get_file_mtimes(target_path)
    assert split_dataset(
        spark, source_path, target_path, ["id"], [1, 3]
    ).row_counts == [20, 60]
    assert list_subdirs(target_path) == ["chunk_id=1", "chunk_id=2"]
    assert not previous_mtimes.keys() & get_file_mtimes(target_path).keys()


@pytest.mark.parametrize("key, file_count", [("id", 22), ("id * 1009 % 6000", 20)])
def test_split_into_many_chunks_repartitions_only_unclustered_input(
    spark, tmp_path, key, file_count
):
    source_path = str(tmp_path / "in")
    target_path = str(tmp_path / "out")
    spark.range(0, 6000, 1, 3).selectExpr(f"{key} AS key").write.parquet(source_path)
    assert (
        split_dataset(spark, source_path, target_path, ["key"], [1] * 20).row_counts
        == [300] * 20
    )
    # Sorted input keeps its three partitions, so a chunk spanning two of them produces two files.
    assert len(get_file_mtimes(target_path)) == file_count


@pytest.mark.parametrize("target", ["raw", "raw/", "raw/inner", ".", "other/../raw"])
def test_rejects_target_that_overlaps_source(spark, raw, tmp_path, target):
    with pytest.raises(ValueError, match="overlaps"):
        csv_to_chunks(spark, raw, f"file://{tmp_path}/{target}")
    assert sorted(get_file_mtimes(raw)) == ["a.csv", "b.csv"]


@pytest.mark.parametrize("chunks", [0, -1, [], [3, 0]])
def test_rejects_invalid_chunk_count_or_weights(spark, raw, tmp_path, chunks):
    with pytest.raises(ValueError):
        csv_to_chunks(spark, raw, str(tmp_path / "out"), chunks)


def test_missing_source_fails_and_preserves_target(spark, raw, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        csv_to_chunks(spark, str(tmp_path / "absent"), raw)
    assert sorted(get_file_mtimes(raw)) == ["a.csv", "b.csv"]


@pytest.mark.parametrize("name", ["Chunk_Id", "row_pos"])
def test_rejects_input_with_reserved_column_name(spark, tmp_path, name):
    raw_path = write_files(tmp_path / "raw", {"a.csv": f"{name}\n1\n"})
    with pytest.raises(ValueError, match="already has a column"):
        csv_to_chunks(spark, raw_path, str(tmp_path / "out"))
