"""Row-level expressions over multiple columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, explode, octet_length, when
from pyspark.sql.types import StructType

from chunkyard.functions.constants import MICROSECOND_TIMESTAMP_FORMATS

# Null sentinel and column delimiter. Neither byte occurs in UTF-8, so no value collides with them.
_NULL_MARK = "string(X'FE')"
_BORDER_MARK = "string(X'FF')"

# Types that cast to string losslessly. Other types fall back to slower JSON serialization.
_LOSSLESS_STRING_TYPES = {"string", "bigint", "int", "boolean", "date", "timestamp_ntz"}
_LOSSLESS_JSON_OPTIONS = 'map("timeZone", "UTC", {})'.format(
    ", ".join(
        f'"{option}", "{value}"'
        for option, value in MICROSECOND_TIMESTAMP_FORMATS.items()
    )
)


def quote_identifier(name: str) -> str:
    """Quote an identifier for Spark SQL; CSV header names may contain dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Reference a column by its literal name. Column objects pass through unchanged."""
    return col(quote_identifier(name)) if isinstance(name, str) else name


def columns(cols: Iterable[str | Column]) -> list[str | Column]:
    """Quote column names for use as arguments to ``select``, ``groupBy`` and similar methods."""
    return [quote_identifier(name) if isinstance(name, str) else name for name in cols]


def cast_to_schema(schema: StructType) -> list[Column]:
    """Cast string columns to ``schema``. As in Spark's CSV reader, invalid values become null."""
    return [
        column(field.name).try_cast(field.dataType).alias(field.name)
        for field in schema
    ]


def require_no_column_conflicts(existing_cols: Iterable[str], *new_cols: str) -> None:
    """Raise ``ValueError`` if a new column would silently overwrite an existing one."""
    if conflicts := set(map(str.lower, existing_cols)).intersection(new_cols):
        raise ValueError(f"the data already has a column named {min(conflicts)}")


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so that filtering on its result does not re-evaluate it.

    Predicate pushdown inlines a regular column's expression into the filter, but not a generator's.
    """
    return explode(array(expr))


def row_digest(df: DataFrame, cols: Iterable[str]) -> Column:
    """Hash ``cols`` with SHA-256, distinguishing nulls, empty strings and column boundaries.

    When only row equality matters, the 32-byte digest is shuffled instead of the full row.
    """
    dtypes = dict(df.dtypes)

    def to_string_sql(name: str) -> str:
        if dtypes[name] in _LOSSLESS_STRING_TYPES:
            return f"coalesce(string({quote_identifier(name)}), {_NULL_MARK})"
        return f"to_json(array({quote_identifier(name)}), {_LOSSLESS_JSON_OPTIONS})"

    concat_args = ", ".join([_BORDER_MARK, *map(to_string_sql, cols)])
    # Make the digest non-nullable, since Spark re-evaluates a nullable join key for its null check.
    return F.expr(f"coalesce(unhex(sha2(concat_ws({concat_args}), 256)), X'')")


def text_bytes(cols: Iterable[str]) -> Column:
    """Return the total UTF-8 byte length of the non-null values in the given string columns."""
    return octet_length(concat_ws("", *columns(cols))).cast("bigint")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def nulls_last(name: str) -> list[Column]:
    """Return sort expressions that order a column with nulls last."""
    return [column(name).isNull(), column(name)]
