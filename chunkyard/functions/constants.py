"""Small array and table literals embedded in the query plan."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit

# Spark's JSON functions truncate timestamps to milliseconds by default.
MICROSECOND_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is a single plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def create_literal_df(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small literal DataFrame with a ``schema`` such as ``"id: int, name: string"``."""
    return spark.tvf.inline(array_literal(records, f"struct<{schema}>"))
