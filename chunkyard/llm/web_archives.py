"""Read ZIP-packaged web archives (WACZ) by byte range, and write pages as WACZ packages.

A package contains WARC files stored without ZIP compression, and CDXJ indexes that give each
record's location. Reading has three steps, each returning a DataFrame that can be filtered before
the next: :func:`list_members`, :func:`read_index` and :func:`read_records`. Packages are never
extracted, and a single large package is read by many tasks in parallel. :func:`resolve_revisits`
then restores the payloads of revisit records.

Spark has no byte-range reader, so tasks use :mod:`chunkyard.sources.task_files`.

Edge cases: null HTML becomes an empty payload and a null URL becomes ``about:blank``; whitespace in
a URL is percent-encoded. A null page ID sorts lowest and is read back as null. Every row produces a
record, and rows that tie for a payload's highest ID are all written as responses. Pages are never
split across records. Empty input produces no packages or records. A corrupt package fails the job.
"""

import gzip
import hashlib
import io
import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    from_json,
    get,
    lit,
    raise_error,
    split,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from chunkyard.llm import zip_directory
from chunkyard.llm.corpus import limit_arrow_batch_size, get_shuffle_partitions, stored
from chunkyard.llm.warc_records import build_records, parse_record_headers, split_record
from chunkyard.operators.joins import lookup_join
from chunkyard.scratch import new_scratch_path, scratch_folder
from chunkyard.sources import files
from chunkyard.sources.task_files import resolve_filesystem, open_file

# Roll over to a new package at either limit; each package's index is sorted in memory.
PACKAGE_BYTES = 1 << 30
PACKAGE_RECORDS = 200_000

# Records that start in the same block of this size are fetched with a single range read.
RANGE_BYTES = 1 << 20

_LISTING = "packages.parquet"
_LISTING_FIELDS = "package string, records long"
_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_INDEX_NAME = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_GZIP_MAGIC = b"\x1f\x8b"

_MEMBER_FIELDS = "package string, name string, method int, data_offset long, stored_bytes long, size long"
_INDEX_FIELDS = "url string, mime string, digest string, filename string, offset string, length string"
_RECORD_FIELDS = "warc_head string, http_head string, payload binary"


def write_packages(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new folder and return the committed packages.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    ID is written as a response and the rest as revisits of it. Each task attempt uses unique file
    names and Spark commits the manifest (see :func:`list_committed_packages`), so output from
    failed attempts is never read.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    output_dir = files.qualify_path(spark, files.ensure_dir(spark, folder))
    limits = (PACKAGE_BYTES, PACKAGE_RECORDS)
    timestamp = re.sub(r"\D", "", date)[:14]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        for first_record in records:
            package = f"{output_dir}/{uuid.uuid4().hex}.wacz"
            count = _write_package(
                package, chain([first_record], records), timestamp, *limits
            )
            yield pa.record_batch({"package": [package], "records": [count]})

    with scratch_folder(spark) as scratch:
        records = build_records(pages, date, min_revisit_bytes, scratch)
        records.mapInArrow(write_partition, _LISTING_FIELDS).write.parquet(
            files.join(folder, _LISTING)
        )
    return list_committed_packages(spark, folder)


def list_committed_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``package`` paths and ``records`` counts committed by :func:`write_packages`."""
    return spark.read.schema(_LISTING_FIELDS).parquet(files.join(folder, _LISTING))


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list ``package`` paths in a folder, including those written by other tools."""
    reader = spark.read.options(pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True)
    return reader.load(folder, "binaryFile").select(col("path").alias("package"))


def list_members(packages: DataFrame) -> DataFrame:
    """List the files in each ``package``, with the fields of :class:`~.zip_directory.Member`."""

    def read_member_rows(row: dict) -> Iterator[list]:
        with open_file(row["package"]) as archive:
            yield [
                (row["package"], *member)
                for member in zip_directory.read_members(archive)
            ]

    return _flat_map_rows(packages.select("package"), read_member_rows, _MEMBER_FIELDS)


def read_index(packages: DataFrame) -> DataFrame:
    """Return each indexed record's ``url``, ``timestamp``, ``mime``, ``digest`` and byte range.

    The range is ``length`` bytes at ``offset``, relative to the start of the ``package``. Blank and
    metadata lines are skipped; any other line without a record location fails the job.
    """

    def read_index_blocks(row: dict) -> Iterator[list]:
        with open_file(row["package"]) as archive:
            members = list(zip_directory.read_members(archive))
            base_offsets = [
                (member.name.removeprefix("archive/"), member.data_offset)
                for member in members
                if member.name.startswith("archive/")
                and member.method == zip_directory.STORED
            ]
            indexes = [
                member for member in members if _INDEX_NAME.fullmatch(member.name)
            ]
            if not indexes:
                raise ValueError(f"{row['package']} has no CDXJ index")
            for index in indexes:
                partial_line = b""
                for block in chain(zip_directory.read_blocks(archive, index), [b"\n"]):
                    lines, _, partial_line = (partial_line + block).rpartition(b"\n")
                    yield [(row["package"], base_offsets, lines.decode())]

    schema = "package string, origins map<string, long>, lines string"
    blocks = _flat_map_rows(packages.select("package"), read_index_blocks, schema)
    lines = blocks.select(
        "package", "origins", explode(split("lines", "\n")).alias("line")
    )
    parts = split("line", " ", 3)
    entries = lines.where(col("line").rlike(r"^(?!!)\s*\S")).withColumns(
        {"timestamp": get(parts, 1), "entry": from_json(get(parts, 2), _INDEX_FIELDS)}
    )

    def require(value: Column, label: str) -> Column:
        message = concat_ws(
            " ", "package", lit(f"has no {label} for the index line"), "line"
        )
        return coalesce(value, raise_error(message))

    base_offset = require(col("origins")[col("entry.filename")], "stored member")
    return entries.select(
        "entry.url",
        "timestamp",
        "entry.mime",
        "entry.digest",
        "package",
        (base_offset + require(col("entry.offset").try_cast("long"), "offset")).alias(
            "offset"
        ),
        require(col("entry.length").try_cast("long"), "length").alias("length"),
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by the given :func:`read_index` rows.

    Returns ``warc_head``, ``http_head``, ``payload``, ``url`` and ``record_type``. Pages written by
    :func:`write_packages` also have a ``page_id`` and, for revisits, the original's ID in
    ``refers_to``. ``payload_bytes`` and ``payload_digest`` describe the full payload, which a
    revisit declares but does not contain. ``digest_matches`` checks the digest against the header.
    """

    def read_range(row: dict) -> Iterator[list]:
        spans = [
            (span["offset"], span["offset"] + span["length"]) for span in row["places"]
        ]
        range_start = min(spans)[0]
        range_end = max(end for _, end in spans)
        with open_file(row["package"]) as archive:
            data = archive.read_at(range_end - range_start, range_start)
        records = (
            data[start - range_start : end - range_start] for start, end in spans
        )
        decompressed = (
            gzip.decompress(raw) if raw[:2] == _GZIP_MAGIC else raw for raw in records
        )
        yield list(map(split_record, decompressed))

    entries = index.selectExpr(
        "package", "offset", "length", f"offset DIV {RANGE_BYTES} AS range"
    )
    # Repartition explicitly: index entries are so small that Spark would put them all in one task.
    partitioned = entries.repartition(
        get_shuffle_partitions(index.sparkSession), "package", "range"
    )
    spans = collect_list(struct("offset", "length")).alias("places")
    ranges = partitioned.groupBy("package", "range").agg(spans)
    return parse_record_headers(_flat_map_rows(ranges, read_range, _RECORD_FIELDS))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Restore the ``payload`` of each revisit in :func:`read_records` output, joining on digest.

    The payload is null if no input record contains it. The join tolerates skew from many revisits
    sharing a payload. The records are materialized first, so the packages are read only once.
    """
    scratch = new_scratch_path(records.sparkSession, "revisits")
    records = stored(records, scratch)
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload")
    originals = records.where(~is_revisit)
    digests = stored(revisits.select("payload_digest").distinct(), scratch)
    payloads = lookup_join(
        originals.select("payload_digest", "payload"),
        digests,
        "payload_digest",
        "left_semi",
    )
    return originals.unionByName(
        lookup_join(revisits, stored(payloads.distinct(), scratch), "payload_digest")
    )


def _flat_map_rows(df: DataFrame, func, schema: str) -> DataFrame:
    """Apply ``func`` to each row (e.g. a file or range) and flatten the tuple lists it yields."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for output_rows in filter(None, func(row)):
                    yield pa.record_batch(
                        list(map(list, zip(*output_rows))), schema=arrow_schema
                    )

    return df.mapInArrow(map_partition, schema)


def _write_package(
    package: str,
    records: Iterator[dict],
    timestamp: str,
    max_bytes: int,
    max_records: int,
) -> int:
    """Write records as separate gzip members until a limit is reached, and return the count."""
    file_system, path = resolve_filesystem(package)
    index_lines = []
    offset = 0
    checksum = hashlib.sha256()
    stream = io.BufferedWriter(file_system.open_output_stream(path), RANGE_BYTES)
    with stream, zipfile.ZipFile(stream, "w") as archive:
        with archive.open(_WARC_MEMBER, "w", force_zip64=True) as warc:
            for record in records:
                compressed = gzip.compress(record["record"], compresslevel=1, mtime=0)
                warc.write(compressed)
                checksum.update(compressed)
                index_lines.append(
                    _format_cdxj_line(record, timestamp, offset, len(compressed))
                )
                offset += len(compressed)
                if offset >= max_bytes or len(index_lines) >= max_records:
                    break
        index = "".join(sorted(index_lines)).encode()
        archive.writestr(_INDEX_MEMBER, index, zipfile.ZIP_DEFLATED, 1)
        resources = [
            _build_resource_entry(_WARC_MEMBER, offset, checksum.hexdigest()),
            _build_resource_entry(
                _INDEX_MEMBER, len(index), hashlib.sha256(index).hexdigest()
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        archive.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _build_resource_entry(member: str, size: int, sha256: str) -> dict:
    return {
        "name": member.split("/")[1],
        "path": member,
        "bytes": size,
        "hash": f"sha256:{sha256}",
    }


def _format_cdxj_line(record: dict, timestamp: str, offset: int, length: int) -> str:
    """Format a CDXJ line with a SURT-style key: the lowercase URL with its host labels reversed."""
    host, _, path = (
        record["url"].lower().split("://")[-1].partition("#")[0].partition("/")
    )
    entry = {
        "url": record["url"],
        "mime": "warc/revisit" if record["is_revisit"] else "text/html",
        "status": "200",
        "digest": f"sha1:{record['digest']}",
        "filename": _WARC_MEMBER.removeprefix("archive/"),
        "offset": str(offset),
        "length": str(length),
    }
    reversed_host = ",".join(reversed(host.split("."))).lstrip("!")
    return f"{reversed_host})/{path} {timestamp} {json.dumps(entry)}\n"
