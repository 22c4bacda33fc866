"""Strict parsing of numbers and timestamps from raw strings.

Spark's built-in casts also accept padding, exponents, ``NaN`` and partial dates. In source data
these are quality errors, so a string must match its type's exact format before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Maps each declared type to its validation regex and target Spark type.
_TYPE_PATTERNS = {
    "bigint": (r"\A-?[0-9]{1,18}\z", "bigint"),
    "double": (r"\A-?[0-9]{1,18}(?:\.[0-9]+)?\z", "double"),
    "timestamp": (
        r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
        "timestamp_ntz",
    ),
}

CHECKED_TYPES = tuple(_TYPE_PATTERNS)
NUMERIC_TYPES = ("bigint", "double")


def cast_validated(text: Column, data_type: str) -> Column:
    """Cast an already validated string to ``data_type``. Unchecked types pass through."""
    return (
        text.try_cast(_TYPE_PATTERNS[data_type][1])
        if data_type in _TYPE_PATTERNS
        else text
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as ``data_type``, or return null if invalid. Unchecked types pass through."""
    if data_type not in _TYPE_PATTERNS:
        return text
    return when(
        text.rlike(_TYPE_PATTERNS[data_type][0]), cast_validated(text, data_type)
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``; null if invalid."""
    return parse_as(text, "timestamp")


def is_parsable_as(text: Column, data_type: str) -> Column:
    """Check whether a value parses as ``data_type``. Numeric types only need a regex match."""
    if data_type in NUMERIC_TYPES:
        return text.rlike(_TYPE_PATTERNS[data_type][0])
    return parse_as(text, data_type).isNotNull()


def narrowest_type(text: Column) -> Column:
    """Infer the first matching type in ``CHECKED_TYPES``, or null. Evaluates at most one regex."""

    def type_if_parsable(data_type: str) -> Column:
        return when(is_parsable_as(text, data_type), data_type)

    begins_with_digit_or_minus = text.between("-", ":")
    return when(
        begins_with_digit_or_minus,
        when(text.contains(":"), type_if_parsable("timestamp"))
        .when(text.contains("."), type_if_parsable("double"))
        .otherwise(type_if_parsable("bigint")),
    )
