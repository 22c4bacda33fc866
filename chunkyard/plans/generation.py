"""Jobs that generate and write synthetic user data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chunkyard.operators import synthetic
from chunkyard.operators.splitting import (
    DEFAULT_CHUNKS,
    DEFAULT_SEED,
    SplitPlan,
    generate_weights,
)
from chunkyard.plans.chunking import StoredChunks, write_chunks
from chunkyard.sources import parquet

DEFAULT_USERS = 5_000_000


def generate_users(
    spark: SparkSession,
    target: str,
    count: int = DEFAULT_USERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Overwrite ``target`` with ``count`` synthetic users, and read them back."""
    return parquet.overwrite(synthetic.users(spark, count, seed), target)


def generate_datasets(
    spark: SparkSession,
    target: str,
    total: int = DEFAULT_USERS,
    datasets: int = DEFAULT_CHUNKS,
    seed: int = DEFAULT_SEED,
) -> StoredChunks:
    """Overwrite ``target`` with datasets of varying size that sum to exactly ``total`` users.

    Output is partitioned by ``dataset_no``. User ids equal row positions, so no shuffle is needed.
    """
    plan = SplitPlan(total, generate_weights(datasets, seed))
    users_df = synthetic.users(spark, total, seed)
    chunked_df = plan.assign(users_df, col("user_id"), "dataset_no")
    return write_chunks(chunked_df, plan, target, by="dataset_no").checked()


def top_up_users(
    spark: SparkSession, table_path: str, target_count: int, seed: int = DEFAULT_SEED
) -> int:
    """Append users with new ids until the table has ``target_count`` rows; return the number added.

    If the table has an ``is_new`` column, it is set to true for the appended rows.
    """
    existing_df = spark.read.parquet(table_path)
    existing_count, max_id = existing_df.agg(F.count("*"), F.max("user_id")).first()
    if existing_count >= target_count:
        return 0
    first_id = 0 if max_id is None else max_id + 1
    new_df = synthetic.users(
        spark, target_count - existing_count, seed, first_id
    ).withColumn("is_new", lit(True))
    parquet.append(new_df.to(existing_df.schema), table_path)
    return target_count - existing_count
