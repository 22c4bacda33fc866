"""Spelling normalization for categorical values, so that variants share a group or partition.

Variants differ only in padding, case or Unicode form. The canonical spelling is the most frequent
variant, trimmed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collate, min_by, struct, trim

from chunkyard.functions.rows import column, columns
from chunkyard.operators.joins import (
    get_broadcast_threshold,
    lookup_join,
    estimate_broadcast_bytes,
)
from chunkyard.scratch import checkpointed
from chunkyard.sources import parquet


def fit_spelling_model(df: DataFrame, cols: Sequence[str], model_path: str) -> None:
    """Save each non-canonical ``variant`` in ``cols`` with its canonical spelling (``usual``).

    Values are aggregated first, so the expensive collation only processes distinct spellings.
    """
    values_df = df.unpivot([], columns(cols), "column_name", "variant").dropna()
    counts_df = checkpointed(values_df.groupBy("column_name", "variant").count())
    collated_df = counts_df.withColumn("label", collate(trim("variant"), "UNICODE_CI"))
    most_frequent = min_by("variant", struct(-col("count"), "variant"))
    canonical_df = collated_df.groupBy("column_name", "label").agg(
        trim(most_frequent).alias("usual")
    )
    variants_df = lookup_join(
        collated_df, canonical_df, ["column_name", "label"]
    ).filter("variant != usual")
    parquet.overwrite(variants_df.drop("label"), model_path)


def normalize_spellings(
    df: DataFrame, cols: Sequence[str], model_path: str
) -> DataFrame:
    """Replace known variants in ``cols`` with canonical spellings; unseen values are unchanged."""
    model_df = df.sparkSession.read.parquet(model_path)
    result_df = df
    model_bytes = estimate_broadcast_bytes(model_df)
    for name in cols:
        if result_df is not df and model_bytes > get_broadcast_threshold(
            df.sparkSession
        ):
            # A lookup this large rescans its input, so checkpoint to avoid repeating earlier joins.
            result_df = checkpointed(result_df)
        variants_df = model_df.filter(col("column_name") == name).select(
            "variant", "usual"
        )
        joined_df = lookup_join(
            result_df, variants_df.toDF(name, "_usual"), name, table_bytes=model_bytes
        )
        result_df = joined_df.withColumn(name, coalesce("_usual", column(name))).drop(
            "_usual"
        )
    return result_df.select(*columns(df.columns))
