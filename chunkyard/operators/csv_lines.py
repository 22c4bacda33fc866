"""Validate and parse CSV files given as rows of ``file_id``, ``line_id`` and ``line_text``.

A file's header is its first non-blank line, split on commas to get the column names. Each later
line is parsed independently, so a single large file can be distributed across all tasks.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from chunkyard.functions import csv_text
from chunkyard.functions.constants import array_literal
from chunkyard.functions.rows import prevent_inlining
from chunkyard.operators.joins import lookup_join
from chunkyard.operators.ordering import with_running_total
from chunkyard.scratch import checkpointed

BLANK = "blank"
HEADER = "header"
DATA = "data"
GOOD = "good"


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header`` and ``header_line_id`` (if any) and data/blank line counts."""
    non_blank = when(
        ~csv_text.is_blank(col("line_text")), struct("line_id", "line_text")
    )
    by_file = lines.select("file_id", non_blank.alias("line")).groupBy("file_id")
    file_stats = by_file.agg(
        F.min("line").alias("first"),
        count("line").alias("filled"),
        count("*").alias("all"),
    )
    return file_stats.select(
        "file_id",
        col("first.line_id").alias("header_line_id"),
        col("first.line_text").alias("header"),
        greatest(col("filled") - 1, lit(0)).alias("data_lines"),
        (col("all") - col("filled")).alias("blank_lines"),
    )


def field_at(position: int | str) -> Column:
    """Return ``fields[position]``, or null if empty or missing. ``position`` is parsed as SQL."""
    return expr(f"nullif(get(fields, {position}), '')")


def _normalize_names(names: Sequence[str]) -> Column:
    return array(*[csv_text.folded_name(lit(name)) for name in names])


def _normalize_header() -> Column:
    return transform(coalesce(split("header", ","), array()), csv_text.folded_name)


def detect_header_drift(lines: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Compare each file's header with the ``expected`` columns, ignoring case and punctuation.

    The ``verdict`` is ``same``, ``reordered`` or ``different``.
    """
    names = col("names")
    raw_expected = array_literal(expected, "string")
    expected_names = _normalize_names(expected)
    missing = F.filter(
        raw_expected, lambda _, index: ~array_contains(names, expected_names[index])
    )
    unexpected = F.filter(names, lambda name: ~array_contains(expected_names, name))
    drift_status = (
        when(names == expected_names, "same")
        .when(sort_array(names) == sort_array(expected_names), "reordered")
        .otherwise("different")
    )
    headers = extract_file_headers(lines).withColumn(
        "names", prevent_inlining(_normalize_header())
    )
    return headers.select(
        "file_id",
        size(names).alias("name_count"),
        array_join(missing, ",").alias("missing_columns"),
        size(unexpected).alias("unexpected_count"),
        drift_status.alias("verdict"),
    )


def parse_column_names(header: Column) -> Column:
    """Parse a header into column names, stripping quotes and byte order marks.

    Empty names become ``_c<position>``; duplicate names have their position appended.
    """

    def ascii_lower(text: Column) -> Column:
        return translate(text, string.ascii_uppercase, string.ascii_lowercase)

    cleaned = translate(header, '"\ufeff', "")

    def disambiguate_name(name: Column, position: Column) -> Column:
        matches = F.filter(
            split(ascii_lower(cleaned), ","), lambda x: x == ascii_lower(name)
        )
        suffix = position.cast("string")
        return (
            when(name == "", concat(lit("_c"), suffix))
            .when(size(matches) > 1, concat(name, suffix))
            .otherwise(name)
        )

    return transform(split(cleaned, ","), disambiguate_name)


class CsvLines:
    """Lines from multiple CSV files, with headers computed once by :func:`extract_file_headers`."""

    def __init__(self, lines: DataFrame):
        self.lines = lines
        self.headers = checkpointed(extract_file_headers(lines))

    def line_counts(self) -> dict[str, int]:
        """Count the ``header``, ``blank`` and ``data`` lines; ``data`` includes invalid lines."""
        totals = [
            zeroifnull(F.sum(f"{kind}_lines")).alias(kind) for kind in (BLANK, DATA)
        ]
        return self.headers.agg(count("header").alias(HEADER), *totals).first().asDict()

    def classified(self, headers: DataFrame | None = None) -> DataFrame:
        """Parse each line into a ``fields`` array and classify it by ``kind``.

        ``kind`` is ``blank``, ``header``, ``good``, or the reason the line is invalid. To attach
        extra per-file columns to the lines, add them to ``self.headers`` and pass the result as
        ``headers``.
        """
        line = col("line_text")
        field_count_diff = size("fields") - col("width")
        kind = (
            when(csv_text.is_blank(line), BLANK)
            .when(col("line_id") == col("header_line_id"), HEADER)
            .when(line == col("header"), "repeated_header")
            .when(col("fields").isNull(), "bad_quoting")
            .when(field_count_diff == 0, GOOD)
            .when(field_count_diff < 0, "too_few_fields")
            .otherwise("too_many_fields")
        )
        headers = (self.headers if headers is None else headers).drop(
            "data_lines", "blank_lines"
        )
        column_count = size(split("header", ","))
        return (
            lookup_join(
                self.lines, headers.withColumn("width", column_count), "file_id"
            )
            .withColumn("fields", prevent_inlining(csv_text.parse_csv_line(line)))
            .withColumn("kind", kind)
            .drop("header", "header_line_id", "width")
        )

    def good(self, headers: DataFrame | None = None) -> DataFrame:
        """Return the valid lines with their parsed ``fields``."""
        return self.classified(headers).filter(col("kind") == GOOD).drop("kind")

    def bad(self) -> DataFrame:
        """Return the invalid lines with their ``reason`` and 1-based ``line_no`` in the file."""
        invalid = (
            self.classified()
            .filter(~col("kind").isin(BLANK, HEADER, GOOD))
            .drop("fields")
        )
        join_keys = ["file_id", "line_id"]
        running_counts = with_running_total(
            self.lines.select(join_keys), ["line_id"], group_by=["file_id"]
        )
        line_numbers = running_counts.select(
            *join_keys, (col("before") + 1).alias("line_no")
        )
        return line_numbers.join(invalid.withColumnRenamed("kind", "reason"), join_keys)

    def by_name(self, expected: Sequence[str]) -> DataFrame:
        """Project valid lines onto the ``expected`` columns, using each first matching name."""
        positions = transform(
            _normalize_names(expected), lambda name: array_position("names", name) - 1
        )
        headers = self.headers.withColumn(
            "names", prevent_inlining(_normalize_header())
        )
        valid = self.good(
            headers.withColumn("places", positions.cast("array<int>")).drop("names")
        )
        values = [
            field_at(f"places[{index}]").alias(name)
            for index, name in enumerate(expected)
        ]
        return valid.select("line_id", "file_id", *values)

    def layouts(self) -> DataFrame:
        """Return each distinct ``header``, its ``file_count`` and min file ID as ``layout_id``."""
        files_with_header = self.headers.filter(col("header").isNotNull())
        return files_with_header.groupBy("header").agg(
            F.min("file_id").alias("layout_id"), count("*").alias("file_count")
        )
