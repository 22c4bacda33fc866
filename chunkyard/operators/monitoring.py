"""Volume, latency and data quality monitoring for the raw zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    lead,
    sequence,
    when,
)

from chunkyard.functions.rows import column
from chunkyard.functions.text_types import parse_timestamp
from chunkyard.functions.times import truncate_to_hour, seconds_between
from chunkyard.operators.joins import lookup_join
from chunkyard.operators.ordering import with_running_total
from chunkyard.operators.uploads import arrival_dates
from chunkyard.scratch import checkpointed

QUALITY_METRICS = ("row_count", "null_keys", "bad_times", "bad_rows")


def daily_volume(
    df: DataFrame,
    listing_df: DataFrame,
    baseline_days: int = 7,
    alert_factor: float = 2.0,
) -> DataFrame:
    """Compare each ``dataset``'s row count per calendar day with its trailing average.

    ``alert`` is ``low`` or ``high`` when a day deviates from that ``baseline`` by more than
    ``alert_factor``. Rows are aggregated per file before the join, and the windows process one row
    per day.
    """
    file_counts_df = (
        df.groupBy("dataset", "file_id")
        .count()
        .join(arrival_dates(listing_df), "file_id")
    )
    daily_counts_df = file_counts_df.groupBy(
        "dataset", col("arrival_date").alias("day")
    ).agg(F.sum("count").alias("count"))
    next_arrival_date = lead("day").over(Window.partitionBy("dataset").orderBy("day"))
    gap_filled_df = (
        daily_counts_df.withColumn(
            "until", coalesce(date_sub(next_arrival_date, 1), "day")
        )
        .withColumn("arrival_date", explode(sequence("day", "until")))
        .withColumn("row_count", expr("IF(arrival_date = day, count, 0)"))
    )

    baseline_window = (
        Window.partitionBy("dataset")
        .orderBy("arrival_date")
        .rowsBetween(-baseline_days, -1)
    )
    baseline = when(
        count("*").over(baseline_window) == baseline_days,
        avg("row_count").over(baseline_window),
    )
    alert = (
        when(col("row_count") * alert_factor < col("baseline"), "low")
        .when(col("row_count") > col("baseline") * alert_factor, "high")
        .otherwise("none")
    )
    volume_df = gap_filled_df.select(
        "dataset", "arrival_date", "row_count", baseline.alias("baseline")
    )
    return volume_df.withColumn("alert", alert)


def arrival_latency(
    df: DataFrame,
    listing_df: DataFrame,
    event_time_col: str,
    late_seconds: int = 86_400,
) -> DataFrame:
    """Summarize the lag in seconds between event time and file arrival for each arrival date.

    Percentiles are exact. They are computed from a cumulative count over each day's lag histogram,
    so even the largest day is never collected into a single task.
    """
    arrivals_df = listing_df.select("file_id", "arrived_at")
    joined_df = lookup_join(
        df.select("file_id", column(event_time_col)), arrivals_df, "file_id", "inner"
    )
    histogram_df = joined_df.groupBy(
        col("arrived_at").cast("date").alias("arrival_date"),
        seconds_between(
            parse_timestamp(column(event_time_col)), col("arrived_at")
        ).alias("lag"),
    ).count()
    lag = col("lag")

    def count_where(condition: Column) -> Column:
        return when(condition, col("count")).otherwise(0)

    def percentile(percent: int) -> Column:
        reaches_percentile = (col("before") + col("count")) * 100 >= col(
            "total"
        ) * percent
        return F.min(when(reaches_percentile, lag))

    valid_lag_count = count_where(lag.isNotNull())
    cumulative_df = with_running_total(
        checkpointed(histogram_df), ["lag"], valid_lag_count, ["arrival_date"]
    )
    return cumulative_df.groupBy("arrival_date").agg(
        F.sum("count").alias("row_count"),
        F.sum(valid_lag_count).alias("timed_rows"),
        F.sum(count_where(lag > late_seconds)).alias("late_rows"),
        F.sum(count_where(lag < 0)).alias("early_rows"),
        percentile(50).alias("median_lag"),
        percentile(95).alias("p95_lag"),
        F.max(lag).alias("max_lag"),
    )


def quality_metrics_per_file(
    df: DataFrame, listing_df: DataFrame, key_col: str, event_time_col: str
) -> DataFrame:
    """Return the ``QUALITY_METRICS`` for each upload, with its arrival hour as ``window_start``."""
    flags_df = df.select(
        "file_id",
        column(key_col).isNull().alias("null_key"),
        parse_timestamp(column(event_time_col)).isNull().alias("bad_time"),
    )
    metrics_df = flags_df.groupBy("file_id").agg(
        count("*").alias("row_count"),
        count_if("null_key").alias("null_keys"),
        count_if("bad_time").alias("bad_times"),
        count_if(col("null_key") | col("bad_time")).alias("bad_rows"),
    )
    arrival_hours_df = listing_df.select(
        "file_id", truncate_to_hour(col("arrived_at")).alias("window_start")
    )
    return metrics_df.join(arrival_hours_df, "file_id", "left").select(
        "window_start", *QUALITY_METRICS
    )


def quality_metrics_per_hour(
    metrics_df: DataFrame, alarm_percent: int = 5
) -> DataFrame:
    """Sum quality metrics by hour and set ``alarm`` where bad rows exceed ``alarm_percent``."""
    hourly_df = metrics_df.groupBy("window_start").agg(
        *[F.sum(name).alias(name) for name in QUALITY_METRICS]
    )
    return hourly_df.withColumn(
        "alarm", col("bad_rows") * 100 > col("row_count") * alarm_percent
    )
