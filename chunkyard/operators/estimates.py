"""Approximate aggregations with documented error, for when exact results need a large shuffle."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    element_at,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    try_element_at,
    when,
)

from chunkyard.functions.constants import array_literal, create_literal_df
from chunkyard.functions.rows import column, row_digest
from chunkyard.operators.joins import lookup_join
from chunkyard.operators.ordering import RowOrder
from chunkyard.operators.profiling import summarize_columns
from chunkyard.operators.uploads import arrival_dates


def approx_distinct_rows_by_day(
    df: DataFrame, listing: DataFrame, compared: Sequence[str], precision: int = 14
) -> DataFrame:
    """Estimate daily and cumulative distinct rows per arrival date, with the exact ``row_count``.

    Each day is reduced to a HyperLogLog sketch of ``2 ** precision`` registers, which has a
    standard error of 0.8% by default. The cumulative union processes only one sketch per day.
    """
    digests = df.select("file_id", row_digest(df, compared).alias("digest"))
    daily_sketches = (
        lookup_join(digests, arrival_dates(listing), "file_id", "inner")
        .groupBy("arrival_date")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("digest", precision).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("arrival_date"))
    return daily_sketches.select(
        "arrival_date",
        "row_count",
        hll_sketch_estimate("sketch").alias("day_distinct"),
        hll_sketch_estimate(cumulative_sketch).alias("total_distinct"),
    )


def frequent_values(
    df: DataFrame, cols: Sequence[str], share: float = 0.02
) -> DataFrame:
    """Find all values of each string column that occur in at least ``share`` of the rows.

    Values below ``share / 2`` are never returned. A single pass builds one frequent-items sketch
    per column, sized to keep the error under ``share / 4``, so ``0.75 * share`` is a safe cutoff.
    """
    num_candidates = math.ceil(2 / share) + 1

    def top_k(name: str) -> Column:
        sketch_sizes = lit(num_candidates), lit(20 * num_candidates)
        return call_function("approx_top_k", column(name), *sketch_sizes)

    aggregates = {
        name: [count("*").alias("rows"), top_k(name).alias("top")] for name in cols
    }
    items = summarize_columns(df, aggregates).select(
        "column_name", "rows", inline("top")
    )
    is_frequent = col("item").isNotNull() & (col("count") >= col("rows") * 0.75 * share)
    return items.filter(is_frequent).select(
        "column_name",
        col("item").alias("frequent_value"),
        col("count").alias("estimated_rows"),
    )


def approx_percentiles(
    df: DataFrame, cols: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate percentiles 1 to 99 of each numeric column's finite values in a single pass."""
    probabilities = array_literal(
        [percent / 100 for percent in range(1, 100)], "double"
    )

    def build_aggregates(name: str) -> list[Column]:
        value = column(name).cast("double")
        # Spark orders NaN above infinity, so this comparison excludes both.
        finite = when(F.abs(value) < math.inf, value)
        estimates = percentile_approx(finite, probabilities, math.ceil(1 / rank_error))
        return [count(finite).alias("value_count"), estimates.alias("estimates")]

    summaries = summarize_columns(df, {name: build_aggregates(name) for name in cols})
    exploded = summaries.withColumn("percent_point", explode(sequence(lit(1), lit(99))))
    return exploded.select(
        col("column_name").alias("attribute"),
        "percent_point",
        "value_count",
        element_at("estimates", col("percent_point")).alias("estimate"),
    )


def split_boundaries(
    df: DataFrame,
    col_name: str,
    row_id: str,
    weights: Sequence[int],
    rank_error: float = 0.005,
) -> DataFrame:
    """Find the boundaries that split any sortable column's non-null values into weighted ranges.

    Spark's quantile sketches only support numeric types. This counts the rank of each ``cut_value``
    instead, so ``rank_error`` is a guaranteed bound, and no rows are shuffled.
    """
    non_null_df = df.filter(column(col_name).isNotNull())
    order = RowOrder(
        non_null_df, [col_name, row_id], min_ranges=math.ceil(3 / rank_error)
    )
    quantiles = [weight / sum(weights) for weight in accumulate(weights[:-1])]
    positions = [int(q * order.total) for q in quantiles]
    keys = order.keys_at(positions, slack=int(rank_error * order.total)).as_array()

    targets = [
        {"boundary_no": i, "target_share": q} for i, q in enumerate(quantiles, 1)
    ]
    targets_df = create_literal_df(
        df.sparkSession, targets, "boundary_no: int, target_share: double"
    )
    return targets_df.withColumn(
        "cut_value", try_element_at(keys, col("boundary_no"))["k0"]
    )
