"""Helpers for building inputs and comparing results."""

import io
import math
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    return value


def to_multiset(rows) -> Counter:
    """Return rows as a multiset of tuples, with floats rounded to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert not unexpected and not missing, f"unexpected {unexpected}, missing {missing}"


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the DuckDB query result."""
    expected_columns, expected_rows = run_sql(data_dir, statement)
    assert actual_df.columns == expected_columns
    assert_same_rows(actual_df, expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def counting_tasks(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setJobGroup(job_group, "counted")
    yield task_counts
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    for job_id in tracker.getJobIdsForGroup(job_group):
        stage_ids = tracker.getJobInfo(job_id).stageIds
        task_counts += [
            tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids
        ]


def get_file_mtimes(directory) -> dict[str, int]:
    """Map the relative path of each non-hidden file under a directory to its modification time."""
    files = (path for path in Path(directory).rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}


def list_subdirs(directory) -> list[str]:
    """Return the sorted names of the immediate, non-hidden subdirectories."""
    return sorted(path.name for path in Path(directory).glob("[!._]*") if path.is_dir())


def write_files(directory: Path, file_contents: dict[str, str]) -> str:
    """Write each named file without newline translation and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in file_contents.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)
