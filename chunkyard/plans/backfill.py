"""Backfill daily runs: split each day's arrivals independently and publish them by date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, sort_array, struct

from chunkyard.functions.rows import require_no_column_conflicts
from chunkyard.operators.joins import lookup_join
from chunkyard.operators.ordering import OrderBy, sort_key
from chunkyard.operators.splitting import (
    CHUNK_COLUMN,
    DEFAULT_CHUNKS,
    DEFAULT_SEED,
    find_chunk_start_keys,
    generate_weights,
)
from chunkyard.operators.uploads import arrival_dates
from chunkyard.scratch import checkpointed, materialize, scratch_folder
from chunkyard.sources import files, parquet

RUN_DATE_COLUMN = "run_date"


def backfill(
    df: DataFrame,
    listing_df: DataFrame,
    target: str,
    order_by: OrderBy,
    days: tuple[date, date] | None = None,
    chunks: int = DEFAULT_CHUNKS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish rows that arrived in the inclusive date range ``days``, and read ``target`` back.

    Without ``days``, every date with rows is published, and rows from unlisted files get a null
    ``run_date``. Date partitions that have input rows or fall within ``days`` are replaced once all
    new files are written. Other partitions are untouched, so a date stays published after its raw
    rows are archived.

    Chunk boundaries for all dates are computed from the sort keys alone, then joined to the rows.
    """
    spark = df.sparkSession
    weights = generate_weights(chunks, seed)
    require_no_column_conflicts(df.columns, CHUNK_COLUMN, RUN_DATE_COLUMN)
    arrivals_df = arrival_dates(listing_df, RUN_DATE_COLUMN)
    key = sort_key(order_by)
    if days is None:
        dated_df = lookup_join(df, arrivals_df, "file_id")
    else:
        dated_df = lookup_join(
            df,
            arrivals_df.filter(col(RUN_DATE_COLUMN).between(*days)),
            "file_id",
            "inner",
        )
    date_partition = parquet.partition_path([RUN_DATE_COLUMN])
    with scratch_folder(spark) as scratch_dir:
        keys_df = materialize(
            dated_df.select(date_partition.alias("_day"), key.alias("key")), scratch_dir
        )
        starts_df = checkpointed(find_chunk_start_keys(keys_df, "_day", weights))

    # The start keys that are broadcast and collected have only one entry per date and chunk.
    boundaries = sort_array(collect_list(struct("first_key", CHUNK_COLUMN)), asc=False)
    boundaries = broadcast(starts_df.groupBy("_day").agg(boundaries.alias("_borders")))
    chunk_id = F.filter("_borders", lambda boundary: boundary["first_key"] <= key)[0][
        CHUNK_COLUMN
    ]
    chunked_df = dated_df.join(boundaries, date_partition == col("_day")).withColumn(
        CHUNK_COLUMN, chunk_id
    )
    chunked_df = chunked_df.drop("_day", "_borders")
    planned_dirs = {
        (row[0], f"{CHUNK_COLUMN}={row[1]}")
        for row in starts_df.select("_day", CHUNK_COLUMN).collect()
    }

    replaced_dirs = {
        date_dir for date_dir, _ in planned_dirs
    } | _find_existing_partitions(spark, target, days)
    parquet.overwrite_partitions(chunked_df, target, [RUN_DATE_COLUMN, CHUNK_COLUMN])
    stale_paths = [
        files.join(date_dir, name)
        for date_dir in replaced_dirs
        for name in files.list_visible_names(spark, files.join(target, date_dir))
        if (date_dir, name) not in planned_dirs
    ]
    files.retire(spark, target, stale_paths)
    return parquet.read_parquet(spark, target, chunked_df.schema)


def _find_existing_partitions(
    spark: SparkSession, target: str, days: tuple[date, date] | None
) -> set[str]:
    """Return the partition directories in ``target`` that fall within the range ``days``."""
    if days is None:
        return set()
    first, last = (parquet.partition_name(RUN_DATE_COLUMN, day) for day in days)
    return {name for name in files.list_names(spark, target) if first <= name <= last}
