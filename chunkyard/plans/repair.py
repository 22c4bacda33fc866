"""Repair failed or corrupt copies in the published zone without recopying valid chunks."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from chunkyard.operators.fingerprints import verify_copy
from chunkyard.operators.splitting import CHUNK_COLUMN
from chunkyard.plans.backfill import RUN_DATE_COLUMN
from chunkyard.scratch import checkpointed
from chunkyard.sources import files, parquet

log = logging.getLogger(__name__)

PARTITION_COLUMNS = (RUN_DATE_COLUMN, CHUNK_COLUMN)


def repair_publication(
    spark: SparkSession,
    working: str,
    published: str,
    schema: StructType | str | None = None,
    ignored: Sequence[str] = (),
) -> DataFrame:
    """Sync the published chunks of every run in ``working`` with their working copies.

    Both zones hold one Parquet partition per run and chunk. Chunks are compared by fingerprints of
    all columns except ``ignored``, so no data rows are shuffled. Missing or mismatched chunks are
    copied in full and replace the published ones only after all copies complete. Chunks no longer
    in their run are retired. Matching chunks and runs without a working copy are left untouched.

    Returns the ``action`` (``copied`` or ``deleted``) for each repaired chunk. ``schema`` is
    required only if the working zone may be empty.
    """
    files.require_disjoint_paths(spark, working, published)
    working_df = parquet.read_parquet(spark, working, schema)
    published_df = parquet.read_if_present(spark, published, working_df.schema)
    partition = parquet.partition_path(PARTITION_COLUMNS)
    chunk_key = struct(*PARTITION_COLUMNS, partition.alias("folder"))
    keyed_dfs = (
        df.drop(*ignored).withColumn("_chunk", chunk_key)
        for df in (working_df, published_df)
    )
    comparison_df = checkpointed(
        verify_copy(*keyed_dfs, "_chunk").select("_chunk.*", "verdict")
    )

    working_runs_df = comparison_df.filter("verdict != 'unexpected'").select(
        RUN_DATE_COLUMN
    )
    action = when(col("verdict") == "unexpected", "deleted").otherwise("copied")
    report_df = comparison_df.filter("verdict != 'ok'").join(
        working_runs_df, RUN_DATE_COLUMN, "left_semi"
    )
    report_df = report_df.withColumn("action", action)
    # Collects only one row per mismatched partition, regardless of chunk size.
    actions = dict(report_df.select("folder", "action").collect())
    to_copy = [path for path in actions if actions[path] == "copied"]
    if to_copy:
        parquet.overwrite_partitions(
            working_df.filter(partition.isin(to_copy)), published, PARTITION_COLUMNS
        )
    files.retire(spark, published, actions.keys() - to_copy)
    log.info(
        "%s: copied %d chunks, dropped %d",
        published,
        len(to_copy),
        len(actions) - len(to_copy),
    )
    return report_df.select(*PARTITION_COLUMNS, "action")
