"""Skew-aware joins between a large DataFrame and a lookup table."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, desc, expr, lit
from pyspark.sql.types import AtomicType, BinaryType, StringType

from chunkyard.functions.rows import column, columns, quote_identifier
from chunkyard.scratch import checkpointed
from chunkyard.session import get_conf_bytes

HOT_KEYS = 2_000
MIN_HOT_ROWS = 10_000

_ROW_BYTES, _FIELD_BYTES = 16, 8
_RANGED_TYPES = ("int", "bigint", "string")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str],
    how: str = "left",
    table_bytes: int | None = None,
    skewed: bool = True,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has at most one row per join key, avoiding skew.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Unless ``table_bytes`` gives an
    upper bound on its size, the lookup table is scanned to estimate it, so checkpoint the table if
    it is expensive to compute. For inner and semi joins, that scan also yields a key range filter
    that enables file skipping on ``df``.

    A lookup table within the session's broadcast threshold is broadcast in full. Otherwise, only
    its rows for up to ``HOT_KEYS`` hot keys are broadcast. The remaining rows use a shuffle join,
    where each key has at most 1/``HOT_KEYS`` of the rows or fewer than ``MIN_HOT_ROWS``. Pass
    ``skewed=False`` to skip hot key detection when ``df`` cannot be skewed, e.g. on a unique id.
    """
    join_keys = [on] if isinstance(on, str) else on
    if table_bytes is None:
        drops_unmatched = how in ("inner", "left_semi")
        table_bytes, range_filter = _get_size_and_range_filter(
            lookup_df, join_keys if drops_unmatched else []
        )
        df = df.filter(range_filter)
    if table_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(lookup_df), join_keys, how)

    if not skewed or (hot_keys_df := _find_hot_keys(df, join_keys)).isEmpty():
        return df.join(lookup_df, join_keys, how)
    hot_keys_df = broadcast(hot_keys_df)
    is_hot = reduce(
        and_, [column(key).eqNullSafe(column(f"_hot_{key}")) for key in join_keys]
    )
    hot_lookup_df = broadcast(lookup_df.join(hot_keys_df, is_hot, "left_semi"))
    hot_joined_df = df.join(hot_keys_df, is_hot, "left_semi").join(
        hot_lookup_df, join_keys, how
    )
    return hot_joined_df.unionByName(
        df.join(hot_keys_df, is_hot, "left_anti").join(lookup_df, join_keys, how)
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes at which a table is broadcast in full."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def estimate_broadcast_bytes(df: DataFrame) -> int:
    """Estimate the memory needed to broadcast ``df``. Fixed-width columns are not read."""
    return _get_size_and_range_filter(df, [])[0]


def _get_size_and_range_filter(
    df: DataFrame, join_keys: list[str]
) -> tuple[int, Column]:
    """Compute the estimated size of ``df`` and a min/max filter on ``join_keys`` in one pass."""
    size_exprs = [f"{_ROW_BYTES + _FIELD_BYTES * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(
                f"coalesce(octet_length({quote_identifier(field.name)}), 0)"
            )
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"octet_length(to_json(array({quote_identifier(field.name)})))"
            )
    range_keys = [
        column(name)
        for name, dtype in df.dtypes
        if name in join_keys and dtype in _RANGED_TYPES
    ]
    min_max_exprs = [array(F.min(key), F.max(key)) for key in range_keys]
    size_bytes, *ranges = df.agg(
        expr(f"sum({' + '.join(size_exprs)})"), *min_max_exprs
    ).first()
    conditions = [
        key.between(low, high) for key, (low, high) in zip(range_keys, ranges)
    ]
    return size_bytes or 0, reduce(and_, conditions, lit(True))


def _find_hot_keys(df: DataFrame, join_keys: list[str]) -> DataFrame:
    key_counts_df = df.groupBy(*columns(join_keys)).agg(count("*").alias("_rows"))
    frequent_keys_df = key_counts_df.filter(col("_rows") >= MIN_HOT_ROWS)
    hot_keys_df = frequent_keys_df.orderBy(desc("_rows")).limit(HOT_KEYS)
    return checkpointed(
        hot_keys_df.select(*[column(key).alias(f"_hot_{key}") for key in join_keys])
    )
