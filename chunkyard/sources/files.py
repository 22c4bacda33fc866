"""Utilities for paths and small metadata files on any file system that Spark supports."""

import json
import uuid
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import SparkSession

RETIRED_DIR = "_retired"


def join(directory: str, *names: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([str(directory).rstrip("/"), *names])


def resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop file system and fully qualified Hadoop path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme, normalized to remove ``..`` and any trailing slash."""
    return resolve_filesystem(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def ensure_dir(spark: SparkSession, directory: str) -> str:
    """Create ``directory`` if it does not exist, and return its path."""
    fs, hadoop_path = resolve_filesystem(spark, directory)
    fs.mkdirs(hadoop_path)
    return directory


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_filesystem(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_visible_names(spark: SparkSession, directory: str) -> set[str]:
    """Return the entry names in ``directory``, excluding hidden ones that Spark readers ignore."""
    names = list_names(spark, directory)
    return {
        name for name in names if name[0] != "." and (name[0] != "_" or "=" in name)
    }


def retire(
    spark: SparkSession, dataset_path: str, relative_paths: Iterable[str]
) -> None:
    """Soft-delete stale paths by moving them under the dataset's hidden ``_retired`` directory.

    The data is retained, so it can be restored by moving it back.
    """
    retired_dir = join(dataset_path, RETIRED_DIR, uuid.uuid4().hex)
    for relative_path in relative_paths:
        fs, target_path = resolve_filesystem(spark, join(retired_dir, relative_path))
        fs.mkdirs(target_path.getParent())
        if not fs.rename(
            resolve_filesystem(spark, join(dataset_path, relative_path))[1], target_path
        ):
            raise OSError(f"{join(dataset_path, relative_path)} could not be retired")


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files at or under ``path``, which may be a glob pattern."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any path equals or contains another, since writing one would corrupt the other."""
    prefixes = [(path, join(qualify_path(spark, path), "")) for path in paths]
    for (path, prefix), (other_path, other_prefix) in combinations(prefixes, 2):
        if prefix.startswith(other_prefix) or other_prefix.startswith(prefix):
            raise ValueError(f"{other_path} overlaps {path}")


def read_json_record(spark: SparkSession, path: str) -> dict:
    """Read a record written by :func:`write_json_record`."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json_record(
    spark: SparkSession, directory: str, name: str, record: dict
) -> None:
    """Atomically write ``record`` to a new file as a single line of JSON."""
    fs, target_path = resolve_filesystem(spark, join(directory, name))
    _, temp_path = resolve_filesystem(
        spark, join(directory, f"_draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(record).encode() + b"\n")
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{join(directory, name)} was written by another run")
