"""Shared Spark helpers for corpus operators.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Reporting operators read
only those two columns, while operators that filter or edit documents pass all other columns
through unchanged. Extra input columns therefore never cause name collisions.
Most operators scan their input more than once, so prefer a materialized table to a costly query.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from chunkyard.llm.arrays import SLICE_BYTES, iter_slices
from chunkyard.scratch import materialize
from chunkyard.session import preferring

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized, non-null ``text``."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract the words matching ``pattern``; the default splits on ASCII whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda references it."""
    return transform(array(value), lambda x: body(x))[0]


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` labelled ids, sampled by id hash.

    ``labels`` has ``doc_id`` and a boolean ``label``. Null labels are ignored, and conflicting
    labels for an id resolve to true. The row limit makes the sampled ids safe to broadcast. Rows
    are deduplicated to one per id, chosen by text hash, so the limit also holds with duplicate ids.
    If ``balanced`` is set, each class is capped at half of ``max_rows``.
    """
    labelled = labels.where(col("label").isNotNull()).groupBy("doc_id")
    labelled = labelled.agg(F.max("label").alias("label")).join(
        documents(docs), "doc_id", "left_semi"
    )
    strata = (
        [labelled.where("label"), labelled.where("NOT label")]
        if balanced
        else [labelled]
    )
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    stratum_limit = max_rows // len(strata)
    sampled_labels = reduce(
        DataFrame.union, (df.orderBy(*sort_keys).limit(stratum_limit) for df in strata)
    )
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("text"))
    )
    deduplicated = sample.withColumn("place", row_number).where("place = 1")
    return deduplicated.select(sanitize_text().alias("text"), "label")


def text_bytes(docs: DataFrame, row_overhead: int = 0) -> int:
    """Return the total UTF-8 size of all texts, plus ``row_overhead`` bytes per row."""
    return (
        docs.agg(F.sum(zeroifnull(octet_length("text")) + row_overhead)).first()[0] or 0
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, scratch_dir: str) -> DataFrame:
    """Materialize ``df`` under a shared ``scratch_dir`` and let Spark clean up its shuffle files."""
    with preferring(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, scratch_dir)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches of long texts at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * SLICE_BYTES))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    schema: str,
    slice_col: str = "text",
) -> DataFrame:
    """Map batch slices with about 1 MB of ``slice_col`` each to the columns ``func`` returns."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[slice_col]):
                yield pa.record_batch(func(batch[row_slice]), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def make_sliced_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on row slices with about 1 MB of its first argument."""
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(columns[0])
        ]
        return pa.concat_arrays([result.cast(arrow_type) for result in results])

    return arrow_udf(apply_in_slices, return_type)
