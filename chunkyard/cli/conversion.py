"""Commands that create Parquet datasets from raw CSV, existing datasets or synthetic data."""

import argparse
from datetime import date

from chunkyard.cli.arguments import Commands
from chunkyard.operators.splitting import DEFAULT_CHUNKS
from chunkyard.plans import (
    backfill,
    chunking,
    csv_repair,
    generation,
    staging,
    storage_reports,
)
from chunkyard.plans.daily import DailyPipeline
from chunkyard.plans.repair import repair_publication
from chunkyard.sources import files
from chunkyard.sources.csv import CsvSource, read_lines
from chunkyard.streaming import ingest

_CSV_CUT = "--chunks --seed --order-by --distinct --columns --types --csv-options"


def register(commands: Commands) -> None:
    """Register the conversion subcommands."""
    parser = commands.add(
        f"csv-to-chunks source target {_CSV_CUT}",
        _csv_to_chunks,
        "convert headered CSV to weighted Parquet chunks",
    )
    parser.add_argument(
        "--multiline", action="store_true", help="allow line breaks inside quotes"
    )

    commands.add(
        "convert source target --chunks --seed --retries --pause",
        _convert,
        "convert CSV of unknown columns to chunks in file order, without repeated rows",
    )
    commands.add(
        "repair working published",
        repair_publication,
        "copy the missing and damaged chunks of published runs again, and retire stale ones",
    )
    commands.add(
        "split source target --chunks --seed --distinct",
        _split,
        "cut a Parquet dataset into weighted chunks",
        required=["--order-by"],
    )

    parser = commands.add(
        f"daily raw working published --format --retries --pause {_CSV_CUT}",
        _daily,
        "stage raw data, cut it into chunks and publish them",
    )
    parser.add_argument("--run-id", help="give the id of a stopped run to resume it")
    parser.add_argument(
        "--single-line",
        dest="multiline",
        action="store_false",
        help="take each line as a record",
    )

    parser = commands.add(
        "backfill source listing target --chunks --seed",
        _backfill,
        "cut and publish the arrivals of each day on their own",
        required=["--order-by"],
    )
    parser.add_argument(
        "--days", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )

    parser = commands.add(
        "ingest source target progress",
        ingest.ingest_new_files,
        "convert the CSV files that are new since the last run",
    )
    parser.add_argument(
        "--schema", required=True, help='such as "id bigint, note string"'
    )
    parser.add_argument(
        "--remembered-days", type=int, default=argparse.SUPPRESS, help="default: all"
    )

    commands.add(
        "stage source target --format",
        staging.stage_dataset,
        "copy a dataset to the working zone",
    )
    commands.add(
        "combine source target",
        _combine,
        "convert CSV files with differing headers to one table, matching columns by name",
        required=["--columns"],
    )
    commands.add(
        "convert-layouts source target",
        _convert_layouts,
        "convert CSV files to one dataset per header",
    )
    commands.add(
        "sift-lines source accepted quarantine",
        _validate_lines,
        "set aside the CSV lines that a lenient read would pad, cut or garble",
    )

    parser = commands.add(
        "generate-users target --seed",
        generation.generate_users,
        "store synthetic users",
    )
    parser.add_argument("--count", type=int, default=generation.DEFAULT_USERS)

    parser = commands.add(
        "generate-datasets target --seed",
        _generate_datasets,
        "store synthetic users as datasets of unequal size",
    )
    parser.add_argument("--total", type=int, default=generation.DEFAULT_USERS)
    parser.add_argument("--datasets", type=int, default=DEFAULT_CHUNKS)


def _csv_to_chunks(spark, source, columns, multiline, csv_options, **options):
    source = CsvSource(source, columns, multiline, options=csv_options)
    return chunking.csv_to_chunks(spark, source, **options).manifest()


def _convert(spark, **options):
    return chunking.convert_unknown_csv(spark, **options).manifest()


def _split(spark, **options):
    return chunking.split_dataset(spark, **options).manifest()


def _daily(spark, run_id, retries, pause, **options):
    pipeline = DailyPipeline(spark, **options)
    pipeline.run(run_id, retries, pause)
    return storage_reports.chunk_metrics(spark, pipeline.published)


def _backfill(spark, source, listing, target, **options):
    files.require_disjoint_paths(spark, source, target)
    backfill.backfill(
        spark.read.parquet(source), spark.read.parquet(listing), target, **options
    )


def _combine(spark, source, target, columns):
    files.require_disjoint_paths(spark, source, target)
    csv_repair.union_by_header(read_lines(spark, source), columns, target)


def _convert_layouts(spark, source, target):
    files.require_disjoint_paths(spark, source, target)
    return csv_repair.convert_by_layout(read_lines(spark, source), target).rows


def _validate_lines(spark, source, accepted, quarantine):
    files.require_disjoint_paths(spark, source, accepted, quarantine)
    malformed_df = csv_repair.quarantine_malformed(
        read_lines(spark, source), accepted, quarantine
    )
    return malformed_df.groupBy("reason").count()


def _generate_datasets(spark, **options):
    return generation.generate_datasets(spark, **options).manifest()
