"""Expressions that reduce a value to its character pattern or order of magnitude."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, log2, replace, signum


def mask_characters(value: Column) -> Column:
    """Mask uppercase as ``A``, lowercase as ``a``, digits as ``9``: ``12 Elm`` gives ``99 Aaa``."""
    return F.mask(value, lit("A"), lit("a"), lit("9"))


def collapse_mask(mask: Column) -> Column:
    """Drop ``a`` from a mask to ignore word length: ``99 Aaaa Aaaaaa`` becomes ``99 A A``."""
    return replace(mask, lit("a"))


def magnitude_bucket(value: Column) -> Column:
    """Bucket a number by its signed base-2 order of magnitude; absolute values below 1 map to 0."""
    return (signum(value) * floor(log2(F.abs(value) + 1))).cast("int")
