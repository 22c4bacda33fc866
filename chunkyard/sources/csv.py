"""Read and write CSV files with a header row and standard quoting.

Records are read as strings in file order, with columns matched by position. Empty and missing
fields become null, extra fields are dropped, and whitespace is preserved.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from chunkyard.functions.constants import MICROSECOND_TIMESTAMP_FORMATS
from chunkyard.session import preferring
from chunkyard.sources import file_order
from chunkyard.sources.parquet import UNSORTED_WRITES


def build_csv_options(options: Mapping[str, str] | None = None) -> dict[str, str]:
    """Return Spark CSV options for a header row and standard quoting, overridden by ``options``."""
    merged_options = {"header": "true", "escape": '"', **(options or {})}
    # With this option's default value, the reader drops NUL characters inside quoted fields.
    return {"charToEscapeQuoteEscaping": merged_options["escape"], **merged_options}


@dataclass(frozen=True)
class CsvSource:
    """A CSV file or a directory of CSV files.

    ``columns`` defaults to the header of one of the files. With ``multiline``, quoted values may
    contain line breaks; Spark then reads each file in a single task, regardless of its size.
    ``options`` are passed to Spark's reader to support other dialects, such as ``{"sep": ";"}``.
    """

    path: str
    columns: Sequence[str] | None = None
    multiline: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the records with all columns as strings."""
        reader = spark.read.options(
            **build_csv_options(self.options), multiLine=self.multiline
        )
        if self.columns is not None:
            reader.schema(
                StructType([StructField(name, StringType()) for name in self.columns])
            )
        return reader.csv(self.path)

    def read_in_order(self, spark: SparkSession) -> tuple[DataFrame, int]:
        """Return the records with a zero-based ``row_pos``, and the total row count.

        Rows are numbered by file path, then by position within the file.
        """
        return file_order.number_across_files(
            file_order.make_scan_deterministic(spark, self._located)
        )

    def read_by_file(self, spark: SparkSession) -> DataFrame:
        """Read the records with their ``file_path`` and a one-based ``record_no`` per file."""
        records_df = file_order.make_scan_deterministic(spark, self._located)
        return file_order.number_within_files(records_df, "record_no")

    def _located(self, spark: SparkSession) -> DataFrame:
        return file_order.add_file_metadata(self.read(spark))


def write_csv(
    df: DataFrame,
    target_path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` as CSV with a header row.

    The data round-trips through a multiline read with the same ``options``, except that empty
    strings are read back as null.
    """
    writer = df.write.options(
        **MICROSECOND_TIMESTAMP_FORMATS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # In single-column output, an unquoted null would be a blank line, which readers skip.
        quoteAll=len(df.columns) - len(partition_by) == 1,
        partitionOverwriteMode="static",
    )
    with preferring(df.sparkSession, UNSORTED_WRITES):
        writer.options(**build_csv_options(options)).partitionBy(*partition_by).csv(
            target_path, mode=mode
        )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's files as unparsed lines, in the schema the raw CSV operators expect.

    ``file_id`` is a hash of ``file_path``, and ``line_id`` is the line number within the file.
    """
    lines_df = file_order.make_scan_deterministic(
        spark, lambda session: file_order.add_file_metadata(session.read.text(path))
    )
    return file_order.number_within_files(lines_df, "line_id").selectExpr(
        "line_id", "xxhash64(file_path) AS file_id", "value AS line_text", "file_path"
    )
