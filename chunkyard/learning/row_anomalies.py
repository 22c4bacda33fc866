"""Anomaly scoring for raw rows, to detect misaligned, corrupt or implausible records.

Each row is described by named features, such as a value's character pattern or a pair of
categories. For each feature value, the model uses the fraction of rows whose value is about as rare
or rarer. That fraction is 1 when all values are equally rare, so keys and free text are not flagged
just for being unique. Feature values are counted by 64-bit hash, so collisions do not hide rare
values even at high cardinality.
"""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    greatest,
    lit,
    log,
    log2,
    octet_length,
    posexplode,
    struct,
    when,
    xxhash64,
)

from chunkyard.functions.constants import array_literal
from chunkyard.functions.rows import column, prevent_inlining
from chunkyard.functions.shapes import mask_characters, collapse_mask, magnitude_bucket
from chunkyard.functions.text_types import parse_as, parse_timestamp
from chunkyard.functions.times import seconds_between
from chunkyard.operators.joins import lookup_join
from chunkyard.scratch import checkpointed, materialize, new_scratch_path
from chunkyard.sources import files, parquet

COMMON_FREQUENCY = 0.05
ANOMALY_FREQUENCY = 0.001

_SUMMARY_FILE = "_summary.json"

Features = Mapping[str, Column]


def pattern_features(cols: Iterable[str]) -> Features:
    """Build one feature per column from its pattern of digits, words and punctuation."""
    return {
        f"shape of {name}": collapse_mask(mask_characters(column(name)))
        for name in cols
    }


def combination_feature(*cols: str) -> Features:
    """Build a feature from the exact values of one or more related categorical columns."""
    return {" with ".join(cols): struct(*map(column, cols))}


def magnitude_feature(name: str) -> Features:
    """Build a feature from the sign and order of magnitude of a numeric string column."""
    return {f"magnitude of {name}": magnitude_bucket(parse_as(column(name), "double"))}


def duration_feature(start: str, end: str) -> Features:
    """Build a feature from the signed order of magnitude of the days between two timestamps."""
    days = (
        seconds_between(parse_timestamp(column(start)), parse_timestamp(column(end)))
        / 86_400
    )
    return {f"time from {start} to {end}": magnitude_bucket(floor(days))}


def text_feature(name: str) -> Features:
    """A free text's order of length, and whether it shows the traces of a wrong encoding."""
    has_mojibake = column(name).rlike(r"[\x00-\x08\uFFFD]|[\xC2\xC3][\x80-\xBF]")
    return {
        f"text of {name}": struct(
            magnitude_bucket(octet_length(column(name))), has_mojibake
        )
    }


def fit_anomaly_model(df: DataFrame, features: Features, model_path: str) -> None:
    """Compute and save the ``rarity`` of every feature value in ``df``; common values score 0."""
    _fit(df.select(_hash_features(features)), list(features), model_path)


def score_rows(
    df: DataFrame, id_col: str, features: Features, model_path: str
) -> DataFrame:
    """Return each row's ``anomaly_score`` (sum of rarities) and rarest feature (``rarest_signal``).

    A row is ``flagged`` if it scores at least as high as a single feature value with a frequency
    of ``ANOMALY_FREQUENCY``. Values in ``id_col`` must be unique.
    """
    return _score(
        _materialize_features(df, id_col, features), id_col, list(features), model_path
    )


def fit_and_score(
    df: DataFrame, id_col: str, features: Features, model_path: str
) -> DataFrame:
    """Fit on ``df`` and score it, reading the input and computing its features only once."""
    hashed_df = _materialize_features(df, id_col, features)
    _fit(hashed_df, list(features), model_path)
    return _score(hashed_df, id_col, list(features), model_path)


def _hash_features(features: Features) -> Column:
    return prevent_inlining(array(*map(xxhash64, features.values()))).alias("readings")


def _materialize_features(df: DataFrame, id_col: str, features: Features) -> DataFrame:
    hashed_df = df.select(column(id_col).alias("row_id"), _hash_features(features))
    return materialize(hashed_df, new_scratch_path(df.sparkSession, "readings"))


def _fit(hashed_df: DataFrame, feature_names: list[str], model_path: str) -> None:
    row_count = hashed_df.count()
    features_df = hashed_df.select(posexplode("readings").alias("signal", "reading"))
    counts_df = checkpointed(features_df.groupBy("signal", "reading").count())
    # N rows yield fewer than sqrt(2 N) distinct counts, so each window partition is small.
    histogram_df = counts_df.groupBy("signal", "count").agg(
        F.sum("count").alias("rows")
    )
    frequency_window = (
        Window.partitionBy("signal")
        .orderBy(log2("count"))
        .rangeBetween(Window.unboundedPreceding, 1)
    )
    cumulative_frequency = F.sum("rows").over(frequency_window) / max(row_count, 1)
    rarity = greatest(log(COMMON_FREQUENCY / cumulative_frequency), lit(0.0))
    rarities_df = checkpointed(
        histogram_df.select("signal", "count", rarity.alias("rarity"))
    )
    parquet.overwrite(
        lookup_join(counts_df, rarities_df, ["signal", "count"]), model_path
    )
    summary = {"signals": feature_names, "row_count": row_count}
    files.write_json_record(hashed_df.sparkSession, model_path, _SUMMARY_FILE, summary)


def _score(
    hashed_df: DataFrame, id_col: str, feature_names: list[str], model_path: str
) -> DataFrame:
    summary = files.read_json_record(
        hashed_df.sparkSession, files.join(model_path, _SUMMARY_FILE)
    )
    if summary["signals"] != feature_names:
        raise ValueError(
            f"{model_path} was fitted with other signals: {summary['signals']}"
        )
    unseen_rarity = max(0.0, math.log(COMMON_FREQUENCY * (summary["row_count"] + 1)))
    model_df = hashed_df.sparkSession.read.parquet(model_path).drop("count")

    features_df = hashed_df.select(
        "row_id", posexplode("readings").alias("signal", "reading")
    )
    rarities_df = lookup_join(features_df, model_df, ["signal", "reading"]).fillna(
        {"rarity": unseen_rarity}
    )
    # Common values add nothing to the score, but keep the first feature so that no row is dropped.
    rarities_df = rarities_df.filter("rarity > 0 OR signal = 0")
    score = F.sum("rarity")
    rarest_idx = expr(
        "int(-max(named_struct('rarity', rarity, 'place', -signal)).place)"
    )
    scored_df = rarities_df.groupBy(col("row_id").alias(id_col)).agg(
        score.alias("anomaly_score"),
        when(score > 0, array_literal(feature_names, "string")[rarest_idx]).alias(
            "rarest_signal"
        ),
    )
    threshold = math.log(COMMON_FREQUENCY / ANOMALY_FREQUENCY)
    return scored_df.withColumn("flagged", col("anomaly_score") >= threshold)
