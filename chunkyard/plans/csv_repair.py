"""Jobs for CSV files with inconsistent headers or malformed lines."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if, posexplode

from chunkyard.operators.csv_lines import (
    BLANK,
    DATA,
    GOOD,
    HEADER,
    CsvLines,
    parse_column_names,
    field_at,
)
from chunkyard.operators.integrity import IntegrityError
from chunkyard.operators.joins import lookup_join
from chunkyard.scratch import checkpointed, scratch_folder
from chunkyard.sources import files, parquet

log = logging.getLogger(__name__)

PARALLEL_LAYOUTS = 8
PENDING_LAYOUTS = 64


@dataclass(frozen=True)
class ConversionResult:
    """The output of a conversion and the number of malformed data lines it skipped."""

    rows: DataFrame
    lines_left_out: int


def union_by_header(
    lines: DataFrame, expected_cols: Sequence[str], target: str
) -> ConversionResult:
    """Write the valid lines of all files as one table with the columns ``expected_cols``."""
    csv_lines = CsvLines(lines)
    written_df = parquet.overwrite(csv_lines.by_name(expected_cols), target)
    return ConversionResult(
        written_df, _count_skipped_lines(csv_lines, written_df, target)
    )


def quarantine_malformed(
    lines: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid and malformed lines separately, reconcile counts, and return the malformed lines."""
    files.require_disjoint_paths(lines.sparkSession, accepted_path, quarantine_path)
    csv_lines = CsvLines(lines)
    valid_df = parquet.overwrite(csv_lines.good().drop("fields"), accepted_path)
    malformed_df = parquet.overwrite(csv_lines.bad(), quarantine_path)

    total_lines = lines.count()
    line_counts = csv_lines.line_counts()
    counts = {
        GOOD: valid_df.count(),
        "bad": malformed_df.count(),
        BLANK: line_counts[BLANK],
        HEADER: line_counts[HEADER],
    }
    if sum(counts.values()) != total_lines:
        raise IntegrityError(f"the lines {counts} do not add up to {total_lines}")
    log.info("%d lines: %s", total_lines, counts)
    return malformed_df


def convert_by_layout(lines: DataFrame, target: str) -> ConversionResult:
    """Write one ``layout_<id>`` dataset of string columns under ``target`` per distinct header.

    Lines are parsed once and partitioned by layout, so each dataset's write reads only its own
    rows. The result lists this run's layouts and their columns, and is written to ``catalogue``.
    Stale layout datasets from earlier runs are retired.
    """
    spark = lines.sparkSession
    csv_lines = CsvLines(lines)
    layouts_df = checkpointed(
        csv_lines.layouts().withColumn("names", parse_column_names(col("header")))
    )
    headers_df = lookup_join(
        csv_lines.headers, layouts_df.select("header", "layout_id"), "header"
    )
    parsed_df = csv_lines.good(headers_df).select("fields", "layout_id")

    with scratch_folder(spark) as scratch_dir:
        parsed_df = parquet.overwrite(parsed_df, scratch_dir, ["layout_id"])
        catalog_path = files.join(target, "catalogue")
        previous_layouts_df = parquet.read_if_present(
            spark, catalog_path, "layout_id bigint"
        ).distinct()
        _retire_layouts(
            previous_layouts_df.join(layouts_df, "layout_id", "left_anti"), target
        )

        # Write the catalog first so that it also covers any partial output from a failed run.
        catalog_df = parquet.overwrite(
            _build_layout_catalog(layouts_df, parsed_df), catalog_path
        )
        layout_iter = layouts_df.select("layout_id", "names").toLocalIterator()
        with ThreadPoolExecutor(PARALLEL_LAYOUTS) as pool:
            while batch := list(islice(layout_iter, PENDING_LAYOUTS)):
                list(
                    pool.map(partial(_write_layout, spark, scratch_dir, target), batch)
                )
        return ConversionResult(
            catalog_df, _count_skipped_lines(csv_lines, parsed_df, target)
        )


def _count_skipped_lines(
    csv_lines: CsvLines, written_df: DataFrame, target: str
) -> int:
    skipped_count = csv_lines.line_counts()[DATA] - written_df.count()
    log.info("%s: %d lines were left out", target, skipped_count)
    return skipped_count


def _build_layout_catalog(layouts_df: DataFrame, parsed: DataFrame) -> DataFrame:
    values_df = parsed.select(
        "layout_id", posexplode("fields").alias("column_pos", "value")
    )
    counts_df = values_df.groupBy("layout_id", "column_pos").agg(
        count("*").alias("row_count"),
        count_if(col("value") != "").alias("filled_count"),
    )
    exploded_names = posexplode("names").alias("column_pos", "column_name")
    columns_df = layouts_df.select("layout_id", exploded_names, "file_count")
    return columns_df.join(counts_df, ["layout_id", "column_pos"], "left").fillna(0)


def _retire_layouts(stale_df: DataFrame, target: str) -> None:
    spark = stale_df.sparkSession
    dir_names = (f"layout_{row.layout_id}" for row in stale_df.toLocalIterator())
    existing_dirs = (
        name for name in dir_names if files.exists(spark, files.join(target, name))
    )
    files.retire(spark, target, existing_dirs)


def _write_layout(spark: SparkSession, parsed: str, target: str, layout: Row) -> None:
    partition_dir = files.join(
        parsed, parquet.partition_name("layout_id", layout.layout_id)
    )
    df = parquet.read_if_present(spark, partition_dir, "fields array<string>")
    output_cols = [
        field_at(i).alias(name)
        for i, name in enumerate(_deduplicate_column_names(layout.names))
    ]
    parquet.overwrite(
        df.select(*output_cols), files.join(target, f"layout_{layout.layout_id}")
    )


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores to resolve remaining name collisions, e.g. from the header ``a,a,a0``."""
    unique_names: dict[str, str] = {}
    for name in names:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())
