"""Tests that compare row positions and running totals with plain Python results."""

import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id
from pyspark.sql.types import LongType

from chunkyard.functions.rows import nulls_last
from chunkyard.operators.ordering import RowOrder, with_running_total
from chunkyard.operators.search import SortedValues
from tests.support import assert_same_rows, create_df, get_physical_plan

pytestmark = pytest.mark.usefixtures("many_ranges")

# Ascending values for each data type. The timestamps span the repeated hour of a DST transition.
SORTED_VALUES_BY_TYPE = {
    "string": [None, "", " ", '"', "A", "\\", "a", "é", "\uff5e", "\U0001f600"],
    "bigint": [None, -(2**63), -1, 0, 2**53, 2**53 + 1, 2**63 - 1],
    "double": [None, -math.inf, -1e300, 0.1, 0.1 + 2e-17, math.inf, math.nan],
    "decimal(38,10)": [None, Decimal("-1E+27"), Decimal("1E-10"), Decimal("2E-10")],
    "binary": [None, b"", b"\x00", b"\x7f", b"\xff"],
    "date": [None, date(1, 1, 1), date(1582, 10, 10), date(2025, 3, 9)],
    "timestamp_ntz": [
        None,
        *[datetime(2025, 3, 9, 2, 30, 0, micro) for micro in range(5)],
    ],
    "timestamp": [
        datetime(2025, 11, 2, 5, 30, tzinfo=timezone.utc)
        + timedelta(hours=h, microseconds=m)
        for h in range(2)
        for m in range(3)
    ],
}


@pytest.mark.parametrize("length", [0, 1, 8, 9, 16, 100])
def test_rank_counts_elements_less_than_or_equal_to_value(spark, length):
    values = sorted(random.Random(length).choices(range(40), k=length))
    ranked_df = SortedValues.of(values, LongType()).rank(
        spark.range(-1, 42), col("id"), "rank"
    )
    expected = [
        (probe, sum(value <= probe for value in values)) for probe in range(-1, 42)
    ]
    assert_same_rows(ranked_df, expected)


def test_filter_on_rank_over_many_values_keeps_plan_small(spark):
    values = SortedValues.of(range(0, 130_000, 2), LongType())
    filtered_df = values.rank(spark.range(200_000), col("id"), "rank").filter(
        "rank = 60000"
    )
    assert get_physical_plan(filtered_df).count("CASE WHEN") <= 16
    assert_same_rows(filtered_df.select("id"), [(119_998,), (119_999,)])


@pytest.mark.parametrize("data_type", SORTED_VALUES_BY_TYPE)
def test_positions_and_segments_follow_sort_order_for_each_key_type(spark, data_type):
    sorted_values = [
        value for value in SORTED_VALUES_BY_TYPE[data_type] for _ in range(90)
    ]
    rows = [
        (value, position % 90, position) for position, value in enumerate(sorted_values)
    ]
    df = create_df(
        spark, rows, f"`the.key` {data_type}, tie int, position bigint"
    ).repartition(5)
    order = RowOrder(df, ["the.key", "tie"])
    boundaries = [0, 1, 90, 90, 137, 200, len(rows) - 1, len(rows)]

    result_df = order.keys_at(boundaries).rank(order.numbered(), order.key, "segment")
    expected = [
        (i, i, sum(i >= boundary for boundary in boundaries)) for i in range(len(rows))
    ]
    assert_same_rows(result_df.select("position", "row_pos", "segment"), expected)


@pytest.mark.parametrize(
    "start, stop", [(0, 0), (0, 1), (700, 701), (333, 2500), (2990, 9999)]
)
def test_numbered_returns_exactly_the_requested_range(spark, start, stop):
    order = RowOrder(spark.range(0, 9000, 3), [-col("id")])
    expected = [
        (8997 - 3 * position, position) for position in range(start, min(stop, 3000))
    ]
    assert_same_rows(order.numbered(start, stop), expected)


def test_supports_nulls_last_ordering(spark):
    df = create_df(spark, [(None, 1), ("b", 2), ("", 3)], "text string, id int")
    numbered_df = RowOrder(df, [*nulls_last("text"), "id"]).numbered()
    assert_same_rows(numbered_df, [("", 3, 0), ("b", 2, 1), (None, 1, 2)])


def test_rejects_split_between_duplicate_sort_keys(spark):
    order = RowOrder(create_df(spark, [(1,), (2,), (2,), (3,)], "id int"), ["id"])
    with pytest.raises(ValueError, match="share the sort key"):
        order.split_at(2)


def test_approximate_keys_stay_within_tolerance(spark):
    order = RowOrder(spark.range(50_000), ["id"], min_ranges=200)
    positions = list(range(0, 50_000, 1_999))
    keys = (
        spark.range(1).select(order.keys_at(positions, slack=200).as_array()).first()[0]
    )
    errors = [position - key.k0 for position, key in zip(positions, keys, strict=True)]
    assert min(errors) == 0 < max(errors) <= 200


def test_running_totals_restart_in_every_group(spark):
    rng = random.Random(1)
    groups = ["hot"] * 40 + [None] * 20 + [f"small {i}" for i in range(60)]
    rows = [(rng.choice(groups), row_id, rng.randint(-3, 3)) for row_id in range(2000)]
    expected = [
        (
            group,
            row_id,
            sum(
                amount
                for other_group, other_id, amount in rows
                if other_group == group and other_id < row_id
            ),
            sum(amount for other_group, _, amount in rows if other_group == group),
        )
        for group, row_id, _ in rows
    ]
    df = create_df(spark, rows, "group string, id int, amount int").repartition(7)
    totals_df = with_running_total(df, ["id"], col("amount"), ["group"])
    assert_same_rows(totals_df.drop("amount"), expected)


def test_row_numbering_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "64")
    df = spark.range(60_000).withColumn("key", expr("IF(id % 2 = 0, 7, id)"))
    global_order_df = RowOrder(df, ["key", "id"], min_ranges=32).numbered()
    group_order_df = with_running_total(df, ["id"], group_by=["key"], before="row_pos")
    for numbered_df in (global_order_df, group_order_df):
        partition_stats_df = numbered_df.groupBy(spark_partition_id()).agg(
            count("*"), F.max("row_pos")
        )
        assert max(row[1] for row in partition_stats_df.collect()) < 15_000
        assert "SinglePartition" not in get_physical_plan(numbered_df)
