"""Rank each row against a sorted list of literals, without a join or a shuffle."""

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, get, lit, when
from pyspark.sql.types import ArrayType, DataType

from chunkyard.functions.constants import MICROSECOND_TIMESTAMP_FORMATS
from chunkyard.functions.rows import prevent_inlining


@dataclass(frozen=True)
class SortedValues:
    """Ascending values, serialized as JSON so that any type can be embedded in a query plan."""

    texts: list[str]
    value_type: DataType

    @classmethod
    def of(cls, numbers: Iterable[float], value_type: DataType) -> "SortedValues":
        """Create an instance from Python numbers that are already in ascending order."""
        return cls([json.dumps(number) for number in numbers], value_type)

    def as_array(self, value_slice: slice = slice(None)) -> Column:
        """Return the values, or a slice of them, as an array literal."""
        json_array = "[" + ",".join(self.texts[value_slice]) + "]"
        return from_json(
            lit(json_array), ArrayType(self.value_type), MICROSECOND_TIMESTAMP_FORMATS
        )

    def at(self, index: int) -> Column | None:
        """Return the value at ``index`` as a literal, or ``None`` if the index is out of bounds."""
        return (
            self.as_array(slice(index, index + 1))[0]
            if 0 <= index < len(self.texts)
            else None
        )

    def rank(
        self, df: DataFrame, value: Column, name: str, lowest: int = 0
    ) -> DataFrame:
        """Add an int column ``name`` holding ``lowest`` plus the number of values <= ``value``.

        This is a binary search with one projection per level, so Spark can use code generation. A
        loop in a higher-order function would be interpreted, and a ``when`` chain grows linearly
        with the list.
        """
        node_index = col("_found")
        search_value = col("_sought")
        left_child = expr("2 * _found")
        right_child = expr("2 * _found + 1")
        df = df.withColumns({"_sought": value, "_found": lit(0)})
        for level in reversed(range(len(self.texts).bit_length())):
            pivot = get(
                self.as_array(slice(2**level - 1, None, 2 ** (level + 1))), node_index
            )
            df = df.withColumn(
                "_found", when(pivot <= search_value, right_child).otherwise(left_child)
            )
        return df.withColumn(name, prevent_inlining(node_index + lowest)).drop(
            "_sought", "_found"
        )
