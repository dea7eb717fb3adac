"""Write and range-read binary files from tasks, in a folder shared by all executors."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from trackside.errors import SettingsError
from trackside.sources import filesystem

_BUFFER_BYTES = 2**20


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves identically on every node."""
    hadoop_fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder, or raise ``SettingsError`` if it exists and is not empty."""
    if filesystem.count_files(spark, path, "*"):
        raise SettingsError(f"The output folder is not empty: {path}")
    hadoop_fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list the ``path`` and ``n_bytes`` of non-empty files without opening them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(folder).selectExpr("path", "length AS n_bytes")


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    arrow_fs, fs_path = _resolve_filesystem(path)
    return arrow_fs.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, then rename it, so a failed task leaves no partial output."""
    arrow_fs, fs_path = _resolve_filesystem(path)
    temp_path = posixpath.join(
        posixpath.dirname(fs_path), f"_unfinished-{uuid.uuid4().hex}"
    )
    with arrow_fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    arrow_fs.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")
