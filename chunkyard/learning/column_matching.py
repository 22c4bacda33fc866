"""Classification of CSV columns by their values, for renamed, duplicate or empty headers.

The model is multinomial naive Bayes over per-value features. Features are hashed into a fixed
number of buckets, so fitting is a single count with a small result and the model size is constant.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count_if,
    inline,
    lit,
    log,
    octet_length,
    pmod,
    posexplode,
    struct,
    substring_index,
    when,
    xxhash64,
)

from chunkyard.functions.rows import column
from chunkyard.functions.shapes import mask_characters, collapse_mask, magnitude_bucket
from chunkyard.operators.csv_lines import CsvLines
from chunkyard.scratch import checkpointed
from chunkyard.sources import parquet

NUM_FEATURES = 1 << 15
SMOOTHING = 0.01


def fit_column_model(
    df: DataFrame, column_labels: Mapping[str, str], model_path: str
) -> None:
    """Fit and save the model. ``column_labels`` maps each training column to its class label.

    The model has one row per hash bucket and one log-likelihood column per class.
    """
    labels = sorted(set(column_labels.values()))
    labeled_values = [
        struct(lit(labels.index(label)).alias("label"), column(name).alias("value"))
        for name, label in column_labels.items()
    ]
    values_df = df.select(inline(array(*labeled_values))).filter(col("value") != "")
    counts_df = checkpointed(
        _extract_features(values_df, ["label"]).groupBy("label", "slot").count()
    )
    label_totals = dict(counts_df.groupBy("label").sum("count").collect())

    log_likelihoods = [
        log(
            (F.sum(when(col("label") == i, col("count")).otherwise(0)) + SMOOTHING)
            / (label_totals.get(i, 0) + SMOOTHING * NUM_FEATURES)
        ).alias(label)
        for i, label in enumerate(labels)
    ]
    buckets_df = (
        df.sparkSession.range(NUM_FEATURES).toDF("slot").join(counts_df, "slot", "left")
    )
    parquet.overwrite(
        buckets_df.groupBy(col("slot").alias("_slot")).agg(*log_likelihoods), model_path
    )


def match_columns(
    lines_df: DataFrame, model_path: str, min_values: int = 20
) -> DataFrame:
    """Classify each file's columns with at least ``min_values`` non-empty values in valid lines."""
    # Safe to broadcast: NUM_FEATURES rows of a few doubles each, regardless of training data size.
    model_df = broadcast(lines_df.sparkSession.read.parquet(model_path))
    scores = [
        struct(F.sum(column(label)).alias("score"), lit(label).alias("label"))
        for label in model_df.drop("_slot").columns
    ]
    group_cols = ["file_id", "column_pos"]
    exploded_fields = posexplode("fields").alias("column_pos", "value")
    values_df = (
        CsvLines(lines_df)
        .good()
        .select("file_id", exploded_fields)
        .filter(col("value") != "")
    )
    return (
        _extract_features(values_df, group_cols)
        .join(model_df, col("slot") == col("_slot"))
        .groupBy(group_cols)
        .agg(
            count_if(col("trait") == 0).alias("value_count"),
            array_max(array(*scores))["label"].alias("predicted_class"),
        )
        .filter(col("value_count") >= min_values)
    )


def _extract_features(values_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per value and feature (``trait``), with its hash bucket (``slot``)."""
    value, mask = col("value"), col("mask")
    features = [
        value,
        mask,
        collapse_mask(mask),
        struct(magnitude_bucket(octet_length(value)), value.startswith("0")),
        substring_index(value, " ", -1),
    ]
    buckets = [
        pmod(xxhash64(lit(i), feature), lit(NUM_FEATURES))
        for i, feature in enumerate(features)
    ]
    masked_df = values_df.withColumn("mask", mask_characters(value))
    return masked_df.select(
        *keep_cols, posexplode(array(*buckets)).alias("trait", "slot")
    )
