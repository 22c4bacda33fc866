"""Persistent step history for all runs, and a report that flags performance regressions.

Finished and failed steps are stored in two JSON tables, each with one small file per step.
"""

import uuid
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide

from chunkyard.sources import files

_STEP_SCHEMA = "run_id string, step string, finished_at timestamp, seconds double"
HISTORY_SCHEMA = f"{_STEP_SCHEMA}, row_count bigint, stored_bytes bigint"
FAILURE_SCHEMA = f"{_STEP_SCHEMA}, error string"


@dataclass(frozen=True)
class FinishedStep:
    """A successful step, with its duration and output size."""

    run_id: str
    step: str
    seconds: float
    row_count: int
    stored_bytes: int


@dataclass(frozen=True)
class FailedStep:
    """A failed step attempt, with its duration and error."""

    run_id: str
    step: str
    seconds: float
    error: str


def record_step(
    spark: SparkSession, table_path: str, record: FinishedStep | FailedStep
) -> None:
    """Append a step record, stamped with the current time, to the given history or failure table."""
    fields = {**asdict(record), "finished_at": datetime.now(timezone.utc).isoformat()}
    files.write_json_record(
        spark, table_path, f"{record.step}-{uuid.uuid4().hex}.json", fields
    )


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Return one row per finished step."""
    return spark.read.schema(HISTORY_SCHEMA).json(history_path)


def read_failures(spark: SparkSession, failures_path: str) -> DataFrame:
    """Return one row per failed attempt. The table does not exist until the first failure."""
    paths = [failures_path] if files.exists(spark, failures_path) else []
    return spark.read.schema(FAILURE_SCHEMA).json(paths)


def build_performance_report(
    steps_df: DataFrame, lookback_runs: int = 7, tolerance: float = 1.5
) -> DataFrame:
    """Add each step's throughput and compare it with that step's previous ``lookback_runs`` runs.

    A step is flagged ``slower`` if both its duration and its time per row exceed ``tolerance`` times
    the baseline, so an unusually large or small input does not trigger the flag by itself.
    """
    baseline_window = (
        Window.partitionBy("step")
        .orderBy("finished_at")
        .rowsBetween(-lookback_runs, -1)
    )
    metrics_df = steps_df.withColumns(
        {
            "rows_per_second": try_divide("row_count", "seconds"),
            "bytes_per_second": try_divide("stored_bytes", "seconds"),
            "usual_seconds": avg("seconds").over(baseline_window),
            "usual_rows_per_second": try_divide(
                F.sum("row_count").over(baseline_window),
                F.sum("seconds").over(baseline_window),
            ),
        }
    )
    duration_increased = col("seconds") > col("usual_seconds") * tolerance
    throughput_dropped = col("rows_per_second") * tolerance < col(
        "usual_rows_per_second"
    )
    return metrics_df.withColumn(
        "slower", coalesce(duration_increased & throughput_dropped, lit(False))
    )
