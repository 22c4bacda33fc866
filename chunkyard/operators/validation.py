"""Validate raw string columns against a declared schema."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from chunkyard.functions.constants import create_literal_df
from chunkyard.functions.repairs import repair_value
from chunkyard.functions.rows import column
from chunkyard.functions.text_types import (
    NUMERIC_TYPES,
    cast_validated,
    is_parsable_as,
    parse_as,
)
from chunkyard.operators.profiling import summarize_columns


@dataclass(frozen=True)
class ColumnRule:
    """Type and constraints for one column. Bounds are inclusive and apply only to numeric types."""

    column_name: str
    data_type: str = "string"
    is_required: bool = False
    min_value: float | None = None
    max_value: float | None = None

    def typed_value(self) -> Column:
        """Cast the value to its declared type, assuming the row satisfies this rule."""
        return cast_validated(column(self.column_name), self.data_type)

    def repaired_text(self) -> Column:
        """Return the string value with harmless formatting errors fixed."""
        return repair_value(column(self.column_name), self.data_type)

    def is_unreadable(self) -> Column:
        """Flag non-null values that cannot be parsed as the declared type."""
        raw_value = column(self.column_name)
        return raw_value.isNotNull() & ~is_parsable_as(raw_value, self.data_type)

    def is_forbidden_null(self) -> Column:
        """Flag nulls in a required column."""
        return column(self.column_name).isNull() if self.is_required else lit(False)

    def is_out_of_range(self) -> Column:
        """Flag parsable numbers that are out of bounds. A NaN bound is treated as unbounded."""
        low = (
            -math.inf
            if self.min_value is None or math.isnan(self.min_value)
            else self.min_value
        )
        high = (
            math.inf
            if self.max_value is None or math.isnan(self.max_value)
            else self.max_value
        )
        if self.data_type not in NUMERIC_TYPES or (low, high) == (-math.inf, math.inf):
            return lit(False)
        return (
            ~parse_as(column(self.column_name), self.data_type)
            .cast("double")
            .between(low, high)
        )


def load_rules(config_df: DataFrame, dataset: str) -> list[ColumnRule]:
    """Load a dataset's rules from a config table with one row per dataset and column."""
    rules_df = config_df.filter(col("dataset") == dataset).select(
        "column_name", "data_type", "is_required", "min_value", "max_value"
    )
    return [ColumnRule(*row) for row in rules_df.collect()]


def validate_schema(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Count ``bad_casts``, ``bad_nulls`` and ``out_of_range`` per column in a single pass.

    ``status`` is ``ok`` or ``failed``. Declared columns absent from the data are ``missing`` and
    undeclared columns are ``unexpected``; in both cases the counts are null.
    """
    rules_by_column = {rule.column_name: rule for rule in rules}
    mismatches = [
        {
            "column_name": name,
            "status": "missing" if name in rules_by_column else "unexpected",
        }
        for name in sorted(rules_by_column.keys() ^ df.columns)
    ]
    report_df = create_literal_df(
        df.sparkSession,
        mismatches,
        "column_name: string, status: string, "
        "bad_casts: bigint, bad_nulls: bigint, out_of_range: bigint",
    )
    aggregates = {
        name: [
            count_if(rule.is_unreadable()).alias("bad_casts"),
            count_if(rule.is_forbidden_null()).alias("bad_nulls"),
            count_if(rule.is_out_of_range()).alias("out_of_range"),
        ]
        for name, rule in rules_by_column.items()
        if name in df.columns
    }
    if not aggregates:
        return report_df
    status = expr("IF(bad_casts + bad_nulls + out_of_range = 0, 'ok', 'failed')")
    return report_df.unionByName(
        summarize_columns(df, aggregates).withColumn("status", status)
    )


def with_bad_column(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Add ``bad_column``: the first column in schema order that violates its rule, or null."""
    if missing := [
        rule.column_name for rule in rules if rule.column_name not in df.columns
    ]:
        raise ValueError(
            f"declared columns are missing from the data: {', '.join(missing)}"
        )
    violations = [
        when(
            rule.is_forbidden_null() | rule.is_unreadable() | rule.is_out_of_range(),
            rule.column_name,
        )
        for rule in sorted(rules, key=lambda rule: df.columns.index(rule.column_name))
    ]
    return df.withColumn("bad_column", coalesce(*violations, lit(None).cast("string")))


def cast_valid_rows(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Return the rows that satisfy all rules, with columns cast to their declared types."""
    valid_df = (
        with_bad_column(df, rules).filter(col("bad_column").isNull()).drop("bad_column")
    )
    return valid_df.withColumns(
        {rule.column_name: rule.typed_value() for rule in rules}
    )
