"""Jobs that split a dataset into weighted chunks and write one Parquet partition per chunk."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chunkyard.functions.constants import create_literal_df
from chunkyard.functions.rows import column
from chunkyard.operators.distinct import deduplicate
from chunkyard.operators.integrity import IntegrityError
from chunkyard.operators.ordering import OrderBy
from chunkyard.operators.splitting import (
    CHUNK_COLUMN,
    DEFAULT_CHUNKS,
    DEFAULT_SEED,
    SplitPlan,
    generate_weights,
    split,
)
from chunkyard.plans.retries import PAUSE_SECONDS, RETRIES, run_with_retries
from chunkyard.scratch import scratch_folder
from chunkyard.sources import files, parquet
from chunkyard.sources.csv import CsvSource

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredChunks:
    """Result of writing a split: the ``rows`` read back, the ``plan``, and per-chunk row counts."""

    rows: DataFrame
    plan: SplitPlan
    row_counts: list[int]
    stored_bytes: int

    def checked(self) -> "StoredChunks":
        """Verify that every chunk's row count matches the plan, and return ``self``."""
        if self.row_counts != self.plan.sizes:
            raise IntegrityError(
                f"planned chunks of {self.plan.sizes}, stored {self.row_counts}"
            )
        return self

    def manifest(self) -> DataFrame:
        """Return ``chunk_id``, ``weight``, ``planned_size`` and ``row_count`` per planned chunk."""
        chunk_stats = zip(self.plan.weights, self.plan.sizes, self.row_counts)
        records = [
            {
                CHUNK_COLUMN: chunk_id,
                "weight": weight,
                "planned_size": size,
                "row_count": count,
            }
            for chunk_id, (weight, size, count) in enumerate(chunk_stats, 1)
        ]
        schema = (
            f"{CHUNK_COLUMN}: int, weight: int, planned_size: bigint, row_count: bigint"
        )
        return create_literal_df(self.rows.sparkSession, records, schema)


def write_chunks(
    df: DataFrame, plan: SplitPlan, target: str, by: str = CHUNK_COLUMN
) -> StoredChunks:
    """Overwrite ``target`` with one partition per non-empty chunk; return its data and metrics."""
    # Empty input creates no partitions, so write one empty file to keep the schema readable.
    written_df = parquet.overwrite(df, target, [by] if plan.total else [])
    metrics = parquet.compute_file_metrics(written_df, [by]).collect()
    counts_by_chunk = {chunk[by]: chunk.row_count for chunk in metrics}
    row_counts = [
        counts_by_chunk.get(chunk_id, 0) for chunk_id in range(1, len(plan.weights) + 1)
    ]
    log.info("%s: stored %d of %d rows", target, sum(row_counts), plan.total)
    for chunk_id, count in enumerate(row_counts, 1):
        if count:
            log.info("%s=%d holds %d rows", by, chunk_id, count)
        else:
            log.warning("%s=%d is empty and has no folder", by, chunk_id)
    return StoredChunks(
        written_df, plan, row_counts, sum(chunk.stored_bytes for chunk in metrics)
    )


def split_dataset(
    spark: SparkSession,
    source: str,
    target: str,
    order_by: OrderBy,
    chunks: int | Sequence[int] = DEFAULT_CHUNKS,
    seed: int = DEFAULT_SEED,
    distinct: bool | Sequence[str] = False,
) -> StoredChunks:
    """Split the Parquet dataset at ``source`` into chunks, overwriting all of ``target``.

    ``chunks`` is a list of weights, or the number of weights to generate from ``seed``. ``distinct``
    deduplicates on all columns, or on those listed, keeping the first occurrence.
    """
    weights = _resolve_weights(chunks, seed)
    files.require_disjoint_paths(spark, source, target)
    return _split_by_sort_key(
        spark.read.parquet(source), target, order_by, weights, distinct
    )


def csv_to_chunks(
    spark: SparkSession,
    source: str | CsvSource,
    target: str,
    chunks: int | Sequence[int] = DEFAULT_CHUNKS,
    seed: int = DEFAULT_SEED,
    order_by: OrderBy | None = None,
    types: Mapping[str, str] | None = None,
    distinct: bool | Sequence[str] = False,
) -> StoredChunks:
    """Convert CSV with a header to weighted Parquet chunks, overwriting all of ``target``.

    Columns remain strings unless ``types`` maps them to a Spark type. Rows are split by ``order_by``
    if given; otherwise they are split in file order and written with their ``row_pos``. See
    :func:`split_dataset` for the other options. The number of passes is independent of chunk count.
    """
    weights = _resolve_weights(chunks, seed)
    source = source if isinstance(source, CsvSource) else CsvSource(source)
    files.require_disjoint_paths(spark, source.path, target)
    casts = {
        name: column(name).cast(data_type) for name, data_type in (types or {}).items()
    }

    if order_by:
        df = source.read(spark).withColumns(casts)
        with scratch_folder(spark) as scratch_dir:
            return _split_by_sort_key(
                df, target, order_by, weights, distinct, scratch_dir
            )

    df, total_rows = source.read_in_order(spark)
    df = df.withColumns(casts)
    plan = SplitPlan(total_rows, weights)
    if not distinct:
        return write_chunks(plan.assign(df, col("row_pos")), plan, target).checked()
    return write_chunks(_deduplicate_in_file_order(df, plan, distinct), plan, target)


def convert_unknown_csv(
    spark: SparkSession,
    source: str,
    target: str,
    chunks: int | Sequence[int] = DEFAULT_CHUNKS,
    seed: int = DEFAULT_SEED,
    retries: int = RETRIES,
    pause: float = PAUSE_SECONDS,
) -> StoredChunks:
    """Convert standard CSV with an unknown schema to deduplicated chunks.

    Columns are named from the header and remain strings, and rows are split in file order. Each
    distinct row goes to the chunk of its first occurrence, and only ``chunk_id`` is added. A failed
    run is retried up to ``retries`` times, waiting ``pause`` seconds before each retry.
    """
    weights = _resolve_weights(chunks, seed)
    files.require_disjoint_paths(spark, source, target)

    def convert() -> StoredChunks:
        df, total_rows = CsvSource(source, multiline=True).read_in_order(spark)
        plan = SplitPlan(total_rows, weights)
        return write_chunks(
            _deduplicate_in_file_order(df, plan, True).drop("row_pos"), plan, target
        )

    return run_with_retries(convert, retries, pause)


def _deduplicate_in_file_order(
    df: DataFrame, plan: SplitPlan, distinct: bool | Sequence[str]
) -> DataFrame:
    deduped_df = deduplicate(
        df,
        _resolve_dedup_columns(df.drop("row_pos"), distinct),
        ["row_pos"],
        packed=True,
    )
    return parquet.rebalance_for_write(
        plan.assign(deduped_df, col("row_pos")), CHUNK_COLUMN, len(plan.weights)
    )


def _resolve_weights(chunks: int | Sequence[int], seed: int) -> list[int]:
    return generate_weights(chunks, seed) if isinstance(chunks, int) else list(chunks)


def _resolve_dedup_columns(
    df: DataFrame, distinct: bool | Sequence[str]
) -> Sequence[str]:
    return df.columns if distinct is True else distinct or ()


def _split_by_sort_key(
    df: DataFrame,
    target: str,
    order_by: OrderBy,
    weights: Sequence[int],
    distinct: bool | Sequence[str],
    scratch_dir: str | None = None,
) -> StoredChunks:
    chunked_df, plan = split(
        df, order_by, weights, _resolve_dedup_columns(df, distinct), scratch_dir
    )
    dirs_per_task = len(weights)
    if dirs_per_task > parquet.MAX_FILES_PER_TASK and not distinct:
        # Input that is already roughly sorted needs no shuffle, regardless of the chunk count.
        dirs_per_task = parquet.estimate_partition_dirs_per_task(
            chunked_df, CHUNK_COLUMN
        )
    result = write_chunks(
        parquet.rebalance_for_write(chunked_df, CHUNK_COLUMN, dirs_per_task),
        plan,
        target,
    )
    return result if distinct else result.checked()
