"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# The hex key dominates a stored trip's size. Zstd halves it, while Snappy doesn't compress it.
COMPRESSION = "zstd"

# Tasks read whole row groups, so large row groups would defeat the split size limit.
ROW_GROUP_OPTIONS = {"parquet.block.size": str(16 * 2**20)}

# Parquet v2 delta-encodes sorted timestamps and avoids repeating the length of fixed-length keys.
DELTA_ENCODING_OPTIONS = {"parquet.writer.version": "v2"}


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def size(spark: SparkSession, path: str) -> int:
    """Return a file's size in bytes."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_empty(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory is missing or has only metadata entries (prefixed with . or _)."""
    fs, hadoop_path = resolve(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return all(entry.getPath().getName().startswith((".", "_")) for entry in entries)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return [entry.getPath().toString() for entry in fs.globStatus(hadoop_path) or []]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file within the same file system. The target must not exist."""
    fs, hadoop_path = resolve(spark, path)
    if exists(spark, target) or not fs.rename(hadoop_path, resolve(spark, target)[1]):
        raise OSError(f"Could not move {path} to {target}.")


def touch(spark: SparkSession, path: str) -> bool:
    """Create an empty file. Return False if it already exists."""
    fs, hadoop_path = resolve(spark, path)
    return fs.createNewFile(hadoop_path)
