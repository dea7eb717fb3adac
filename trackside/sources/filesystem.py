"""File metadata and marker file helpers for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of a folder's entire contents."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_files(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in the folder that match a glob pattern."""
    return len(_glob_status(spark, folder, pattern))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List paths under the folder that match a glob pattern; empty if the folder is missing."""
    return [
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    ]


def extract_path_numbers(spark: SparkSession, folder: str, pattern: str) -> list[int]:
    """Extract the last number from each path matching a glob, without a JVM call per path."""
    if not (statuses := _glob_status(spark, folder, pattern)):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    paths_text = _java_array_to_string(spark, paths)
    common_prefix = paths[0].toString().rsplit("/", pattern.count("/") + 1)[0]
    return sorted(
        int(re.findall(r"\d+", suffix)[-1])
        for suffix in paths_text.split(common_prefix)[1:]
    )


def find_empty_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the zero-byte files that match a glob pattern, without a JVM call per file."""
    statuses_text = _java_array_to_string(
        spark, _glob_status(spark, folder, pattern) or None
    )
    return re.findall(
        r"\{path=((?:(?!; isDirectory=).)*); isDirectory=false; length=0;",
        statuses_text,
    )


def _java_array_to_string(spark: SparkSession, array) -> str:
    return getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(array)


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    fs, hadoop_path = resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small marker file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small marker file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
