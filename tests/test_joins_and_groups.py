"""Tests for skew-resistant joins, row digests and connected components against brute force."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from chunkyard.functions.rows import row_digest
from chunkyard.operators import components, distinct, fingerprints, joins, uploads
from tests.support import assert_same_rows, create_df, get_physical_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_when_too_large_to_broadcast(
    spark, nothing_is_small, monkeypatch, how
):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    keys = [2] * 50 + [None] * 40 + [3] * 30 + list(range(40))
    df = create_df(spark, enumerate(keys), "id int, key int")
    lookup_df = create_df(
        spark,
        [(key, str(key)) for key in [None, *range(0, 60, 2)]],
        "key int, v string",
    )
    assert_same_rows(
        joins.lookup_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


def test_lookup_is_broadcast_only_within_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    df = spark.range(100_000)
    assert "hashpartitioning" not in get_physical_plan(
        joins.lookup_join(df, spark.range(100), "id")
    )
    assert "hashpartitioning" in get_physical_plan(
        joins.lookup_join(df, spark.range(50_000), "id")
    )


def test_join_key_range_is_pushed_down_to_scan(spark, tmp_path):
    spark.range(1000).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    matched_df = joins.lookup_join(df, spark.range(40, 50, 3), "id", "left_semi")
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,49)" in get_physical_plan(
        matched_df
    )
    assert_same_rows(matched_df, [(40,), (43,), (46,), (49,)])
    assert joins.lookup_join(df, spark.range(0), "id", "inner").isEmpty()


def test_lookup_join_spreads_hot_key_across_partitions(
    spark, nothing_is_small, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(0, 80_000, 1, 8).selectExpr("IF(id % 2 = 0, 7, id) AS key")
    lookup_df = spark.range(80_000).selectExpr("id AS key", "id AS v")
    partition_counts_df = (
        joins.lookup_join(df, lookup_df, "key")
        .groupBy(spark_partition_id())
        .agg(F.count("v"))
    )
    assert max(row[1] for row in partition_counts_df.collect()) < 10_000


def test_row_digest_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    values = [None, "", "a", "aa", "null", '","1":"', "\\", "\u00e9", "e\u0301"]
    df = create_df(
        spark, [(a, b) for a in values for b in values], "a string, b string"
    )
    assert df.select(row_digest(df, ["a", "b"])).distinct().count() == len(values) ** 2


@pytest.mark.parametrize(
    "values",
    [
        [
            "array('a', 'b')",
            "array('a, b')",
            "array('null')",
            "array(NULL)",
            "array()",
            "NULL",
        ],
        ["X'FE'", "X'FF'", "X''", "NULL"],
        [
            f"TIMESTAMP '2025-11-02 {time}Z'"
            for time in ("05:30:00", "06:30:00", "06:30:00.000001")
        ],
        [
            f"TIMESTAMP_NTZ '2025-03-09 {time}'"
            for time in ("02:30", "03:30", "03:30:00.000001")
        ],
    ],
    ids=["arrays", "bytes", "a repeated hour", "a skipped hour"],
)
def test_row_digest_distinguishes_non_string_values(spark, values):
    df = spark.sql(f"SELECT explode(array({', '.join(values)})) AS value")
    assert df.select(row_digest(df, ["value"])).distinct().count() == len(values)


def test_difference_hashes_each_side_once(spark):
    df, existing_df = (
        spark.range(count).selectExpr("string(id % 5) AS v") for count in (10, 3)
    )
    difference_df = distinct.difference(df, existing_df, ["v"])
    assert get_physical_plan(difference_df).count("sha2(") == 2
    assert_same_rows(difference_df, [("3",), ("4",)])


def expected_connected_components(
    edges: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]


@pytest.fixture(params=[1, 30, 10_000], ids=lambda size: f"{size} edges at a time")
def any_batch_size(request, configure, monkeypatch):
    """Vary the number of edges a task merges locally, down to one (no local merging)."""
    monkeypatch.setattr(components, "EDGES_PER_TASK", request.param)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(request.param))


def test_connected_components_of_random_graph(spark, any_batch_size):
    rng = random.Random(5)
    edges = [(rng.randint(-200, 200), rng.randint(-200, 200)) for _ in range(220)] + [
        (999, 999)
    ]
    roots_df = components.connected_components(
        create_df(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(roots_df, expected_connected_components(edges))


def test_long_chain_converges_in_logarithmic_iterations(
    spark, monkeypatch, any_batch_size
):
    checkpoint_calls = []
    original_checkpointed = components.checkpointed
    monkeypatch.setattr(
        components,
        "checkpointed",
        lambda df: checkpoint_calls.append(df) or original_checkpointed(df),
    )
    roots_df = components.connected_components(
        spark.range(1000).selectExpr("id", "id + 1 AS next")
    )
    assert_same_rows(roots_df, [(node, 0) for node in range(1, 1001)])
    assert len(checkpoint_calls) <= 12


def test_files_are_identical_only_if_row_frequencies_match(spark):
    contents = {5: "aab", 3: "aba", 4: "abb", 6: "ab", 7: "aabb", 8: "cc", 9: "dd"}
    rows = [
        (file_id, value) for file_id, values in contents.items() for value in values
    ]
    result_df = uploads.identical_files(
        create_df(spark, rows, "file_id int, v string"), ["v"]
    )
    unique_files = [
        (file_id, len(contents[file_id]), file_id, 1) for file_id in (4, 6, 7, 8, 9)
    ]
    assert_same_rows(result_df, [(3, 3, 3, 2), (5, 3, 3, 2), *unique_files])


def test_verify_copy_reports_status_per_group(spark):
    def make_df(values_by_group):
        rows = [
            (group, value)
            for group, values in values_by_group.items()
            for value in values
        ]
        return create_df(spark, rows, "g int, v string").repartition(3)

    original_df = make_df({None: "abb", 1: "aab", 2: ["a", None], 3: "a"})
    copy_df = make_df({None: "bab", 1: "abb", 2: ["a", ""], 4: "a"})
    expected = [(None, 3, 3, "ok"), (1, 3, 3, "different"), (2, 2, 2, "different")]
    expected += [(3, 1, 0, "missing"), (4, 0, 1, "unexpected")]
    assert_same_rows(fingerprints.verify_copy(original_df, copy_df, "g"), expected)
