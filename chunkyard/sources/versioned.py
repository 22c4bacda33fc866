"""A Parquet table with atomic commits and version history.

Every write goes to a new directory under ``data``. Once it completes, a small manifest listing the
table's directories is committed to ``versions``. The highest-numbered manifest is the current
version, so readers never see a partial write. Concurrent writers are not supported.

Manifests list directories rather than files, so they do not grow with data volume. Upserts and
deletes rewrite the partitions containing their keys, so choose partition columns that group rows
that change together, such as a date.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from chunkyard.functions.constants import create_literal_df
from chunkyard.functions.rows import column, columns, require_no_column_conflicts
from chunkyard.operators.joins import lookup_join
from chunkyard.sources import files, parquet

_WRITE_ID = "write_id"


@dataclass(frozen=True)
class Version:
    """A table snapshot's manifest: its schema, partition columns and data directories."""

    number: int
    schema: dict
    partition_by: list[str]
    paths: list[str]
    label: str

    def followed_by(self, paths: list[str], label: str) -> "Version":
        """Return the next version, with the given paths and the same schema and partitioning."""
        return Version(self.number + 1, self.schema, self.partition_by, paths, label)


class VersionedTable:
    """The versioned table at ``path``, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._data = files.join(path, "data")
        self._records = files.join(path, "versions")

    def version_numbers(self) -> list[int]:
        """Return all version numbers in ascending order, or an empty list before the first write."""
        names = files.list_names(self.spark, self._records)
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def version(self, number: int | None = None) -> Version:
        """Return the manifest of a version, defaulting to the current one."""
        numbers = self.version_numbers()
        number = max(numbers, default=1) if number is None else number
        if number not in numbers:
            raise LookupError(f"{self.path} has no version {number}")
        return self._record(number)

    def history(self) -> DataFrame:
        """Return one row per version with ``version_no``, ``label`` and ``is_current``."""
        numbers = self.version_numbers()
        records = [
            {
                "version_no": n,
                "label": self._record(n).label,
                "is_current": n == numbers[-1],
            }
            for n in numbers
        ]
        fields = "version_no: int, label: string, is_current: boolean"
        return create_literal_df(self.spark, records, fields)

    def read(self, number: int | None = None) -> DataFrame:
        """Read the table as of a version, defaulting to the current one."""
        version = self.version(number)
        return self._scan(version, version.paths)

    def overwrite(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        label: str = "",
        audit: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Replace the table's contents with ``df`` and return the new version number.

        ``audit`` receives the written data before it is published and may raise to abort the commit.
        """
        number = max(self.version_numbers(), default=0) + 1
        paths = [self._write(df, partition_by)]
        version = Version(
            number, df.schema.jsonValue(), list(partition_by), paths, label
        )
        if audit:
            audit(self._scan(version, paths))
        return self._commit(version)

    def append(self, df: DataFrame, label: str = "") -> int:
        """Append ``df`` as a new version without rewriting existing files."""
        current = self.version()
        write_dir = self._write(
            df.to(StructType.fromJson(current.schema)), current.partition_by
        )
        return self._commit(current.followed_by([*current.paths, write_dir], label))

    def restore(self, number: int) -> int:
        """Restore an earlier version as a new version without copying any data."""
        snapshot = self.version(number)
        next_number = self.version().number + 1
        label = f"restore of {number}"
        return self._commit(
            Version(
                next_number,
                snapshot.schema,
                snapshot.partition_by,
                snapshot.paths,
                label,
            )
        )

    def delete(self, keys_df: DataFrame, on: str, label: str = "") -> int:
        """Delete rows that match ``keys_df`` on the column ``on``. The keys must be distinct."""
        keys_df = keys_df.select(column(on))
        if affected_dirs := self._folders_holding(keys_df, on):
            return self._rewrite(
                affected_dirs,
                lambda df: lookup_join(df, keys_df, on, "left_anti"),
                label,
            )
        return self.version().number

    def upsert(self, updates_df: DataFrame, on: str, label: str = "") -> int:
        """Upsert ``updates_df`` by the key ``on``, which must be unique in the updates and table."""
        keys_df = updates_df.select(column(on))

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            return updates_df.unionByName(
                lookup_join(existing_df, keys_df, on, "left_anti", skewed=False)
            )

        return self._rewrite(
            self._folders_holding(keys_df, on, skewed=False), merge_updates, label
        )

    def retired_folders(self, versions_to_keep: int = 1) -> list[str]:
        """List data directories not referenced by the latest ``versions_to_keep`` versions.

        Nothing is deleted; that is left to the caller's retention policy. Call this only while no
        job is writing, because directories of uncommitted writes are listed too.
        """
        if versions_to_keep < 1:
            raise ValueError("the current version must be kept")
        referenced_dirs = {
            path
            for n in self.version_numbers()[-versions_to_keep:]
            for path in self._record(n).paths
        }
        ancestor_dirs = {
            str(parent)
            for path in referenced_dirs
            for parent in PurePosixPath(path).parents
        }
        unreferenced_dirs = []
        stack = sorted(files.list_visible_names(self.spark, self._data))
        while stack:
            if (directory := stack.pop()) not in referenced_dirs:
                if directory in ancestor_dirs:
                    stack += self._children([directory])
                else:
                    unreferenced_dirs.append(files.join(self._data, directory))
        return sorted(unreferenced_dirs)

    def _folders_holding(
        self, keys_df: DataFrame, on: str, skewed: bool = True
    ) -> list[str]:
        """Return the current partition directories containing any key in ``keys_df``.

        The keys must be distinct. Only the key column is read.
        """
        partition_dir = regexp_extract(
            "_metadata.file_path", f".*/({_WRITE_ID}=.*)/", 1
        )
        key_dirs_df = self.read().select(column(on), partition_dir.alias("_folder"))
        matched_df = lookup_join(key_dirs_df, keys_df, on, "left_semi", skewed=skewed)
        return [
            unquote(name)
            for (name,) in matched_df.select("_folder").distinct().collect()
        ]

    def _rewrite(
        self,
        affected_dirs: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        label: str,
    ) -> int:
        """Rewrite the rows in ``affected_dirs`` with ``transform`` and commit one new version."""
        current = self.version()
        write_dir = self._write(
            transform(self._scan(current, affected_dirs)), current.partition_by
        )

        expanded_roots = partition_dirs = {
            path.partition("/")[0] for path in affected_dirs
        } & set(current.paths)
        for _ in current.partition_by:
            partition_dirs = self._children(partition_dirs)
        retained_dirs = (
            set(current.paths)
            .difference(expanded_roots)
            .union(partition_dirs)
            .difference(affected_dirs)
        )
        return self._commit(
            current.followed_by([*sorted(retained_dirs), write_dir], label)
        )

    def _children(self, directories: Iterable[str]) -> list[str]:
        return [
            files.join(directory, name)
            for directory in directories
            for name in files.list_visible_names(
                self.spark, files.join(self._data, directory)
            )
        ]

    def _record(self, number: int) -> Version:
        return Version(
            **files.read_json_record(
                self.spark, files.join(self._records, f"{number}.json")
            )
        )

    def _scan(self, version: Version, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        df = reader.parquet(*[files.join(self._data, path) for path in paths])
        return df.select(*columns(schema.names))

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> str:
        require_no_column_conflicts(df.columns, _WRITE_ID)
        write_dir = f"{_WRITE_ID}={uuid.uuid4()}"
        parquet.append(df, files.join(self._data, write_dir), partition_by)
        return write_dir

    def _commit(self, version: Version) -> int:
        files.write_json_record(
            self.spark, self._records, f"{version.number}.json", asdict(version)
        )
        return version.number
