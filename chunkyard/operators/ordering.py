"""Exact row positions and running totals for any ordering, without a single-partition sort.

Rows are partitioned by sort key into similarly sized ranges, one per task. Per-range totals give
each range's starting offset, which is added to a window computed within the range. Sampling only
determines the range boundaries: every row is counted, so results do not depend on the sample.
Unlike with ``repartitionByRange``, the boundaries are literals, so every pass and task retry
assigns a row to the same range and no sorted copy of the table has to be materialized.

Orderings are ascending with nulls first and must end in a column that uniquely identifies the row.
This lets a very frequent leading value span multiple ranges, so it does not cause skew.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lag,
    lit,
    row_number,
    struct,
    to_json,
    transform,
    zeroifnull,
)

from chunkyard.functions.constants import MICROSECOND_TIMESTAMP_FORMATS, array_literal
from chunkyard.functions.rows import column, columns
from chunkyard.operators.search import SortedValues
from chunkyard.session import get_core_count

# Below this row count, sorting in one task is faster than the two passes needed to partition.
MIN_RANGE_ROWS = 60_000
MAX_RANGE_ROWS = 2_000_000
RANGES_PER_CORE = 2
MAX_RANGES = 65_536
SAMPLES_PER_RANGE = 100
MAX_SAMPLES = 1 << 20

OrderBy = Sequence[str | Column]


def sort_columns(order_by: OrderBy) -> list[Column]:
    """Return the sort expressions aliased as ``k0``, ``k1`` and so on."""
    return [column(sort_expr).alias(f"k{i}") for i, sort_expr in enumerate(order_by)]


def sort_key(order_by: OrderBy) -> Column:
    """Combine the :func:`sort_columns` into a single comparable struct."""
    return struct(*sort_columns(order_by))


def _compute_range_bounds(
    df: DataFrame, key: Column, total: int, min_ranges: int = 1
) -> SortedValues:
    """Sample the sort key to choose the lower bound of every range except the first."""
    parallelism = min(
        RANGES_PER_CORE * get_core_count(df.sparkSession), total // MIN_RANGE_ROWS
    )
    num_ranges = min(
        MAX_RANGES, total, max(min_ranges, parallelism, total // MAX_RANGE_ROWS)
    )
    keys_df = df.select(key.alias("key"))
    key_type = keys_df.schema["key"].dataType
    if num_ranges <= 1:
        return SortedValues([], key_type)

    stride = min(SAMPLES_PER_RANGE, min(total, MAX_SAMPLES) // num_ranges)
    sample_df = keys_df.sample(num_ranges * stride / total, seed=0)
    bounds = expr(
        f"filter(sort_array(collect_list(key)), (k, i) -> (i + 1) % {stride} = 0)"
    )
    bounds_json = sample_df.agg(
        transform(bounds, lambda bound: to_json(bound, MICROSECOND_TIMESTAMP_FORMATS))
    ).first()[0]
    return SortedValues(bounds_json, key_type)


class RowOrder:
    """Access a DataFrame's rows by zero-based position in a given sort order.

    The passes that compute counts and range boundaries read only the sort columns, and each runs
    at most once.
    """

    def __init__(self, df: DataFrame, order_by: OrderBy, min_ranges: int = 1):
        self.rows = df
        self.key = sort_key(order_by)
        self._order_by = order_by
        self._min_ranges = min_ranges

    @cached_property
    def total(self) -> int:
        """The number of rows."""
        return self.rows.count()

    def numbered(
        self, start: int = 0, stop: int | None = None, name: str = "row_pos"
    ) -> DataFrame:
        """Return the rows at positions ``[start, stop)``, with the position in column ``name``.

        Only the ranges that overlap this interval are shuffled.
        """
        stop = self.total if stop is None else min(stop, self.total)
        range_ids = range(
            self._range_of(start), self._range_of(max(start, stop - 1)) + 1
        )
        numbered_df = self._number_ranges(range_ids, name)
        return numbered_df.filter(col(name).between(start, stop - 1)).drop("_task")

    def keys_at(self, positions: Sequence[int], slack: int = 0) -> SortedValues:
        """Return the sort keys at ascending ``positions``, ignoring positions past the last row.

        A nonzero ``slack`` allows a key up to that many rows earlier to be returned instead. This
        avoids the final pass for positions close enough to the start of a range.
        """
        positions = [position for position in positions if position < self.total]
        keys_by_position = {}
        for position in positions:
            range_id = self._range_of(position)
            if slack and range_id > 0 and position - self._starts[range_id] <= slack:
                keys_by_position[position] = self._bounds.texts[range_id - 1]
        if missing := set(positions) - set(keys_by_position):
            keys_by_position.update(self._select(missing))
        return SortedValues(
            [keys_by_position[position] for position in positions],
            self._bounds.value_type,
        )

    def split_at(self, position: int) -> tuple[DataFrame, DataFrame]:
        """Split into the rows before ``position`` and the rest by filtering on the sort key."""
        if not 0 < position < self.total:
            return self.rows.filter(lit(position > 0)), self.rows.filter(
                lit(position <= 0)
            )
        split_key = self.keys_at([position]).at(0)
        head_df = self._around(None, split_key).filter(self.key < split_key)
        return head_df, self._around(split_key, None).filter(self.key >= split_key)

    @cached_property
    def _bounds(self) -> SortedValues:
        return _compute_range_bounds(self.rows, self.key, self.total, self._min_ranges)

    @cached_property
    def _starts(self) -> list[int]:
        if not self._bounds.texts:
            return [0]
        ranged_df = self._bounds.rank(self.rows, self.key, "_range")
        range_sizes = dict(ranged_df.groupBy("_range").count().collect())
        preceding_sizes = (
            range_sizes.get(range_id, 0) for range_id in range(len(self._bounds.texts))
        )
        return list(accumulate(preceding_sizes, initial=0))

    @property
    def _within_range(self) -> WindowSpec:
        return Window.partitionBy("_task").orderBy(*columns(self._order_by))

    def _range_of(self, position: int) -> int:
        return bisect_right(self._starts, position) - 1

    def _around(self, low: Column | None, high: Column | None) -> DataFrame:
        """Return a superset of the rows between two keys, using a filter that can skip files."""
        df = self.rows
        leading_col = column(self._order_by[0])
        if low is not None:
            df = df.filter(low["k0"].isNull() | (leading_col >= low["k0"]))
        if high is not None:
            df = df.filter(leading_col.isNull() | (leading_col <= high["k0"]))
        return df

    def _number_ranges(self, range_ids: Iterable[int], name: str) -> DataFrame:
        partition_by_range = {
            range_id: partition_id
            for partition_id, range_id in enumerate(sorted(set(range_ids)))
        }
        partition_lookup = array_literal(
            [partition_by_range.get(i) for i in range(len(self._starts))], "int"
        )
        offsets = array_literal(
            [self._starts[range_id] for range_id in partition_by_range], "bigint"
        )
        pruned_df = self._around(
            self._bounds.at(min(partition_by_range) - 1),
            self._bounds.at(max(partition_by_range)),
        )
        partition_id = col("_task")
        return (
            self._bounds.rank(pruned_df, self.key, "_task")
            .withColumn("_task", partition_lookup[partition_id])
            .filter(partition_id.isNotNull())
            .repartitionById(len(partition_by_range), partition_id)
            .withColumn(
                name, offsets[partition_id] + row_number().over(self._within_range) - 1
            )
        )

    def _select(self, positions: set[int]) -> dict[int, str]:
        key_rows = (
            self._number_ranges(map(self._range_of, positions), "_position")
            .withColumn("_tied", lag(self.key).over(self._within_range) == self.key)
            .filter(f"_position IN ({', '.join(map(str, positions))})")
            .select(
                "_position", to_json(self.key, MICROSECOND_TIMESTAMP_FORMATS), "_tied"
            )
            .collect()
        )
        if duplicate_keys := [key for _, key, is_duplicate in key_rows if is_duplicate]:
            raise ValueError(
                f"rows share the sort key {duplicate_keys[0]}; add a unique column to it"
            )
        return {position: key for position, key, _ in key_rows}


def with_running_total(
    df: DataFrame,
    order_by: OrderBy,
    amount: Column | None = None,
    group_by: Sequence[str] = (),
    before: str = "before",
    total: str = "total",
    row_count: int | None = None,
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows in each group, and the group total.

    If ``amount`` is omitted, rows are counted, so the two columns hold the row's position in its
    group and the group size. Large groups are distributed across tasks, and null keys form their
    own group. Pass ``row_count``, if known, to skip the counting pass.
    """
    key = sort_key([*group_by, *order_by])
    bounds = _compute_range_bounds(
        df, key, df.count() if row_count is None else row_count
    )
    ranged_df = bounds.rank(df, key, "_range").withColumns(
        {
            "_group": sort_key(group_by or [lit(0)]),
            "_amount": lit(1) if amount is None else amount,
        }
    )
    window = Window.partitionBy("_range", *columns(group_by)).orderBy(
        *columns(order_by)
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_totals = {
        before: zeroifnull(F.sum("_amount").over(preceding_window)),
        total: F.sum("_amount").over(full_window),
    }
    totals_df = ranged_df.repartitionById(
        len(bounds.texts) + 1, col("_range")
    ).withColumns(local_totals)
    if bounds.texts:
        global_totals = {
            before: col(before) + zeroifnull("_earlier"),
            total: col(total) + zeroifnull("_elsewhere"),
        }
        joined_df = totals_df.join(
            _sums_in_other_ranges(ranged_df), ["_range", "_group"], "left"
        )
        totals_df = joined_df.withColumns(global_totals)
    return totals_df.select(*columns(df.columns), before, total)


def _sums_in_other_ranges(ranged_df: DataFrame) -> DataFrame:
    """Compute per-range offsets for groups that span multiple ranges.

    ``_earlier`` is the group's sum over preceding ranges, and ``_elsewhere`` over all other ranges.
    """
    group_window = Window.partitionBy("_group")
    amount = col("_amount")
    subtotals_df = ranged_df.groupBy("_range", "_group").agg(
        F.sum(amount).alias("_amount")
    )
    offsets_df = subtotals_df.select(
        "_range",
        "_group",
        (F.sum(amount).over(group_window.orderBy("_range")) - amount).alias("_earlier"),
        (F.sum(amount).over(group_window) - amount).alias("_elsewhere"),
    )
    # Only a range's first and last groups can span ranges, so at most about 2 * MAX_RANGES rows
    # are broadcast.
    return broadcast(offsets_df.filter("_earlier != 0 OR _elsewhere != 0"))
