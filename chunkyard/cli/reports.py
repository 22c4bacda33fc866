"""Commands for read-only reports and predefined queries."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chunkyard import queries
from chunkyard.cli.arguments import Commands
from chunkyard.operators import csv_lines, integrity, profiling
from chunkyard.plans import run_history, storage_reports
from chunkyard.sources import files, parquet
from chunkyard.sources.csv import read_lines


def register(commands: Commands) -> None:
    """Register the reporting subcommands."""
    commands.add(
        "profile source", _profile, "profile the text columns of a Parquet dataset"
    )
    commands.add(
        "check-headers source",
        _check_headers,
        "list the CSV files whose header is not the expected one",
        required=["--columns"],
    )

    parser = commands.add(
        "verify source target",
        _verify,
        "fail unless two Parquet datasets hold the same rows, under unique keys",
    )
    parser.add_argument("--key", nargs="+", required=True, metavar="COLUMN")

    commands.add(
        "metrics path", storage_reports.chunk_metrics, "report on stored chunks"
    )
    commands.add(
        "small-files path", storage_reports.fragmentation, "find folders to compact"
    )
    commands.add("history history", _history, "report on the speed of the daily runs")

    parser = commands.add(
        "query", _query, "run a ready-made query over the lake's tables"
    )
    registry = dict(sorted(get_named_queries().items()))
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(fn)}" for name, fn in registry.items()
    )
    parser.add_argument(
        "name", choices=list(registry), metavar="NAME", help="one of those listed below"
    )
    parser.add_argument("data_dir")
    parser.add_argument(
        "--output", help="Parquet folder to replace with the whole result"
    )


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the :mod:`chunkyard.queries` functions taking ``(spark, data_dir)``, keyed by name."""
    module_infos = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    modules = [importlib.import_module(info.name) for info in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _profile(spark, source):
    df = spark.read.parquet(source)
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    types_df = profiling.infer_types(df, string_cols).select(
        "column_name", "inferred_type"
    )
    return types_df.join(profiling.column_profile(df, string_cols), "column_name")


def _check_headers(spark, source, columns):
    lines_df = (
        read_lines(spark, source)
        .drop("file_id")
        .withColumnRenamed("file_path", "file_id")
    )
    return csv_lines.detect_header_drift(lines_df, columns).filter("verdict != 'same'")


def _verify(spark, source, target, key):
    source_df = spark.read.parquet(source)
    checks_df = integrity.compare_tables(
        source_df, spark.read.parquet(target), source_df.columns, key
    )
    if violations := dict(checks_df.filter("violations > 0").collect()):
        raise integrity.IntegrityError(
            f"{target} does not match {source}: {violations}"
        )


def _history(spark, history):
    report_df = run_history.build_performance_report(
        run_history.read_history(spark, history)
    )
    return report_df.orderBy("finished_at", ascending=False)


def _query(spark, name, data_dir, output):
    if output is None:
        return get_named_queries()[name](spark, data_dir)
    files.require_disjoint_paths(spark, data_dir, output)
    return parquet.overwrite(get_named_queries()[name](spark, data_dir), output)
