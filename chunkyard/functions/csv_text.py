"""Expressions over raw CSV text, for details that Spark's CSV reader does not expose.

All repeated groups are possessive, so matching takes linear time and constant stack on any line.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

# Matches the content between a field's opening and closing quotes.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'


def is_blank(line: Column) -> Column:
    """Check whether a line contains no characters above U+0020."""
    return ~line.rlike(r"[^\x00-\x20]")


def has_valid_quoting(line: Column) -> Column:
    """Check whether each field either has no quotes or is fully quoted with inner ones doubled."""
    return line.rlike(rf'\A(?:[^"]+|(?<![^,])"{_QUOTED_CONTENT_PATTERN}"(?![^,]))*+\z')


def parse_csv_line(line: Column) -> Column:
    """Parse a line into an array of unquoted, untrimmed values, or null if its quoting is invalid.

    A line never contains a newline, so a single replacement can both strip the enclosing quotes
    and insert newlines as field delimiters.
    """
    field_pattern = f'(?:"({_QUOTED_CONTENT_PATTERN})"|([^,]*)),'
    delimited = regexp_replace(concat(line, lit(",")), field_pattern, "\n$1$2")
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    fast_path = when(~line.contains('"'), split(line, ","))
    return fast_path.when(has_valid_quoting(line), split(unquoted, "\n"))


def folded_name(name: Column) -> Column:
    """Normalize a column name to lowercase ASCII letters and digits so that variants match."""
    return lower(regexp_replace(name, "[^A-Za-z0-9]", ""))
