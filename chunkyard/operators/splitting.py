"""Split a table into chunks by weight, by data volume, per group or by hash.

A weighted chunk takes the next ``weight / total weight * rows`` rows, rounded half to even and
capped at the number of remaining rows. The last chunk takes the remainder. Chunk ids start at 1,
and empty chunks keep their ids.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    lag,
    lead,
    least,
    lit,
    map_from_arrays,
    rint,
    struct,
    when,
)
from pyspark.sql.types import LongType

from chunkyard.functions.constants import array_literal
from chunkyard.functions.draws import Draws
from chunkyard.functions.rows import column, require_no_column_conflicts, row_digest
from chunkyard.operators.distinct import deduplicate
from chunkyard.operators.joins import lookup_join
from chunkyard.operators.ordering import (
    OrderBy,
    RowOrder,
    sort_columns,
    sort_key,
    with_running_total,
)
from chunkyard.operators.search import SortedValues
from chunkyard.scratch import checkpointed, materialize

CHUNK_COLUMN = "chunk_id"
DEFAULT_CHUNKS = 5
DEFAULT_SEED = 42
MAX_WEIGHT = 100


def generate_weights(
    chunks: int = DEFAULT_CHUNKS, seed: int = DEFAULT_SEED
) -> list[int]:
    """Generate a uniform weight from 1 to 100 per chunk, reproducible by seed on any platform."""
    if chunks < 1:
        raise ValueError(f"the chunk count must be at least 1, not {chunks}")
    hash_inputs = (f"{seed}:weight:{index}".encode() for index in range(chunks))
    digests = (
        hashlib.md5(data, usedforsecurity=False).hexdigest() for data in hash_inputs
    )
    return [1 + int(digest[:15], 16) % MAX_WEIGHT for digest in digests]


def _leading_fractions(weights: Sequence[int]) -> list[float]:
    """Return the normalized weight of every chunk except the last."""
    if not weights or min(weights) <= 0:
        raise ValueError(
            f"a split needs one or more positive weights, not {list(weights)}"
        )
    total_weight = sum(weights)
    return [weight / total_weight for weight in weights[:-1]]


@dataclass(frozen=True)
class SplitPlan:
    """Allocation of ``total`` rows to chunks in proportion to ``weights``."""

    total: int
    weights: Sequence[int]

    @property
    def borders(self) -> list[int]:
        """The chunk boundaries: the start position of every chunk after the first."""
        target_sizes = (
            round(fraction * self.total)
            for fraction in _leading_fractions(self.weights)
        )
        return [min(boundary, self.total) for boundary in accumulate(target_sizes)]

    @property
    def sizes(self) -> list[int]:
        """The planned row count of each chunk. The counts sum to ``total``."""
        return [end - start for start, end in pairwise([0, *self.borders, self.total])]

    def assign(
        self, df: DataFrame, position: Column, output_col: str = CHUNK_COLUMN
    ) -> DataFrame:
        """Add a chunk id column based on each row's ``position``."""
        require_no_column_conflicts(df.columns, output_col)
        return SortedValues.of(self.borders, LongType()).rank(
            df, position, output_col, lowest=1
        )


def split(
    df: DataFrame,
    order_by: OrderBy,
    weights: Sequence[int],
    distinct_on: Sequence[str] | None = None,
    scratch_dir: str | None = None,
) -> tuple[DataFrame, SplitPlan]:
    """Assign each row a ``chunk_id`` by sort position and return the DataFrame and split plan.

    Full rows are not shuffled. With ``distinct_on``, rows are deduplicated on those columns, keeping
    the first, but boundaries are still planned over all rows. Computing boundaries takes several
    passes over the sort key; if the input is expensive to read, pass ``scratch_dir`` to materialize
    the key there.
    """
    require_no_column_conflicts(df.columns, CHUNK_COLUMN)
    keys_df = df.select(*sort_columns(order_by))
    order = (
        _materialize_order(keys_df, scratch_dir)
        if scratch_dir
        else RowOrder(keys_df, keys_df.columns)
    )
    plan = SplitPlan(order.total, weights)
    retained_df = deduplicate(df, distinct_on, order_by) if distinct_on else df
    return (
        order.keys_at(plan.borders).rank(
            retained_df, sort_key(order_by), CHUNK_COLUMN, lowest=1
        ),
        plan,
    )


def _materialize_order(keys_df: DataFrame, scratch_dir: str) -> RowOrder:
    """Materialize the sort keys, counting them during the write, and return their row order."""
    observation = Observation()
    materialized_df = materialize(
        keys_df.observe(observation, count("*").alias("rows")), scratch_dir
    )
    order = RowOrder(materialized_df, keys_df.columns)
    order.total = observation.get.get("rows", 0)
    return order


def split_with_positions(
    df: DataFrame, order_by: OrderBy, weights: Sequence[int]
) -> DataFrame:
    """Assign chunks like :func:`split` and also add ``row_pos``, at the cost of one shuffle."""
    order = RowOrder(df, order_by)
    return SplitPlan(order.total, weights).assign(order.numbered(), col("row_pos"))


def split_within_groups(
    df: DataFrame, group_by: Sequence[str], order_by: OrderBy, weights: Sequence[int]
) -> DataFrame:
    """Split each group independently into weighted chunks, using one shuffle for all groups."""

    def advance_boundary(acc: Column, fraction: Column) -> Column:
        boundary = acc["border"] + rint(fraction * col("_group_rows")).cast("bigint")
        chunk_id = acc["chunk"] + (col("_position") >= boundary).cast("int")
        return struct(boundary.alias("border"), chunk_id.alias("chunk"))

    require_no_column_conflicts(df.columns, CHUNK_COLUMN)
    fractions = array_literal(_leading_fractions(weights), "double")
    initial = struct(lit(0).cast("bigint").alias("border"), lit(1).alias("chunk"))
    numbered_df = with_running_total(
        df, order_by, group_by=group_by, before="_position", total="_group_rows"
    )
    chunked_df = numbered_df.withColumn(
        CHUNK_COLUMN, aggregate(fractions, initial, advance_boundary)["chunk"]
    )
    return chunked_df.drop("_position", "_group_rows")


def find_chunk_start_keys(
    keys_df: DataFrame, group_col: str, weights: Sequence[int]
) -> DataFrame:
    """Return the minimum sort ``key`` of each non-empty chunk per group, as ``first_key``."""
    chunked_df = split_within_groups(keys_df, [group_col], ["key"], weights)
    return chunked_df.groupBy(column(group_col), CHUNK_COLUMN).agg(
        F.min("key").alias("first_key")
    )


def split_between_groups(
    df: DataFrame, group_col: str, weights: Sequence[int]
) -> DataFrame:
    """Split into weighted chunks ordered by ``group_col``, keeping each group in a single chunk.

    A group is assigned to the chunk it starts in, so chunk sizes may deviate by up to one group.
    """
    require_no_column_conflicts(df.columns, CHUNK_COLUMN)
    # Wrap the join key in a struct to make the join null-safe.
    keyed_df = df.withColumn("_key", struct(column(group_col)))
    counts_df = checkpointed(keyed_df.groupBy("_key").count())
    num_groups, total_rows = counts_df.selectExpr(
        "count(*)", "zeroifnull(sum(count))"
    ).first()
    offsets_df = with_running_total(
        counts_df, ["_key"], col("count"), row_count=num_groups
    )
    chunks_df = (
        SplitPlan(total_rows, weights)
        .assign(offsets_df, col("before"))
        .select("_key", CHUNK_COLUMN)
    )
    return lookup_join(keyed_df, checkpointed(chunks_df), "_key").drop("_key")


def split_by_volume(
    df: DataFrame, order_by: OrderBy, row_size: Column, chunks: int
) -> DataFrame:
    """Split into chunks of roughly equal total size, given a positive ``row_size`` for each row.

    Adds ``row_bytes``, ``bytes_before`` and ``chunk_id``. A row is assigned to the chunk it starts
    in, so a very large row can cause the next chunk id to be skipped.
    """
    if chunks < 1:
        raise ValueError(f"the chunk count must be at least 1, not {chunks}")
    require_no_column_conflicts(df.columns, CHUNK_COLUMN, "row_bytes", "bytes_before")
    sized_df = df.withColumn("row_bytes", row_size.cast("bigint"))
    offsets_df = with_running_total(
        sized_df, order_by, col("row_bytes"), before="bytes_before", total="_all_bytes"
    )
    chunk_id = expr(
        f"CAST(bytes_before AS DECIMAL(20, 0)) * {chunks:d} DIV _all_bytes + 1"
    )
    return offsets_df.withColumn(CHUNK_COLUMN, chunk_id.cast("int")).drop("_all_bytes")


def split_by_hash(
    df: DataFrame, key_col: str, weights: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign rows to weighted chunks by hashing ``key_col``, without a count or a shuffle."""
    bucket_plan = SplitPlan(sum(weights), weights)
    bucket = Draws(column(key_col), seed).below("chunk", bucket_plan.total)
    return bucket_plan.assign(df, bucket)


def build_plan_table(config_df: DataFrame, total_rows: int) -> DataFrame:
    """Plan a split of ``total_rows`` for each plan in (``plan_name``, ``chunk_no``, ``weight``).

    Adds ``planned_size``, ``start_pos`` and ``end_pos``. Weights outside 1 to 100 are ignored.
    """
    plan_window = Window.partitionBy("plan_name")
    ordered_window = plan_window.orderBy("chunk_no")
    fraction = col("weight") / F.sum("weight").over(plan_window)
    total_lit = lit(total_rows).cast("bigint")
    is_last = lead("chunk_no").over(ordered_window).isNull()
    end_pos = when(is_last, total_lit).otherwise(
        least(F.sum("wanted").over(ordered_window), total_lit)
    )
    return (
        config_df.filter(col("weight").between(1, MAX_WEIGHT))
        .withColumn("wanted", rint(fraction * total_lit).cast("bigint"))
        .withColumn("end_pos", end_pos)
        .withColumn("start_pos", lag("end_pos", default=0).over(ordered_window))
        .withColumn("planned_size", col("end_pos") - col("start_pos"))
        .select(
            "plan_name", "chunk_no", "weight", "planned_size", "start_pos", "end_pos"
        )
    )


def preview_distinct_split(
    df: DataFrame, order_by: str, dedup_cols: Sequence[str], config_df: DataFrame
) -> DataFrame:
    """Return the :func:`build_plan_table` result with each chunk's deduplicated ``row_count``.

    The combined boundaries of all plans divide the table into ranges, at most one per config row.
    First occurrences are counted once per range, so additional plans need no additional passes.
    """
    order = RowOrder(df, [order_by])
    plans_df = build_plan_table(config_df, order.total)
    boundaries = sorted(
        {0, *(row.end_pos for row in plans_df.select("end_pos").collect())}
    )

    first_keys_df = df.groupBy(row_digest(df, dedup_cols)).agg(
        F.min(column(order_by)).alias(order_by)
    )
    ranges_df = order.keys_at(boundaries).rank(first_keys_df, order.key, "stretch")
    range_counts = dict(ranges_df.groupBy("stretch").count().collect())
    cumulative_counts = accumulate(
        range_counts.get(index, 0) for index in range(len(boundaries))
    )
    distinct_before = map_from_arrays(
        array_literal(boundaries, "bigint"),
        array_literal(list(cumulative_counts), "bigint"),
    )
    distinct_count = distinct_before[col("end_pos")] - distinct_before[col("start_pos")]
    return plans_df.withColumn("row_count", distinct_count)
