"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import json
import posixpath
from typing import Any

from pyspark.sql import SparkSession

join = posixpath.join


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any path."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, join(directory, "_SUCCESS"))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return sizes in bytes keyed by path, for a single file or each file in a directory (non-recursive)."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    }


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, with special characters escaped."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def get_fingerprint(spark: SparkSession, path: str) -> str:
    """Build a fingerprint from the qualified path, its size and the latest modification time of its direct entries."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"Nothing at {path}")
    latest_mtime = max(
        (status.getModificationTime() for status in fs.listStatus(hadoop_path)),
        default=0,
    )
    return f"{fs.makeQualified(hadoop_path).toString()} {size_in_bytes(spark, path)} {latest_mtime}"


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. ``new_path`` must not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Create or overwrite a small JSON file."""
    write_text(spark, path, json.dumps(content, indent=2))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file, returning None if it is missing or malformed (e.g. after an interrupted write)."""
    try:
        return json.loads(read_bytes(spark, path)) if exists(spark, path) else None
    except json.JSONDecodeError:
        return None
