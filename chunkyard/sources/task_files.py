"""Binary file I/O within tasks, for cases that Spark's readers and writers do not support.

Tasks access storage through Arrow, so paths may be shared local paths or ``hdfs``, ``s3``, ``s3a``,
``gs`` or ``abfs`` URIs. Credentials come from the executors' environment.
"""

import re
import sys
import uuid
from collections.abc import Iterable
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_arrow_uri(path: str) -> str:
    """Convert an absolute Hadoop path to an Arrow-compatible URI."""
    uri = re.sub(r"^s3[an]:", "s3:", re.sub(r"^(file:)?/+", "file:///", path))
    return quote(uri, safe=":/@")


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system for ``path`` and the path within that file system."""
    return FileSystem.from_uri(to_arrow_uri(path))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for sequential and range reads."""
    fs, fs_path = resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def write_file(path: str, blocks: Iterable[bytes]) -> None:
    """Write to a hidden temporary file unique to this attempt, then rename it to ``path``.

    This ensures that retried or speculative tasks leave a single complete file.
    """
    fs, fs_path = resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for block in blocks:
            stream.write(block)
    fs.move(temp_path, fs_path)
