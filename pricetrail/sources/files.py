"""Utilities for small metadata files on any Hadoop file system (HDFS, object store, local)."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI (scheme and absolute path), as required by a catalog."""
    file_system, path = resolve(spark, location)
    return file_system.makeQualified(path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory within one file system. The target must not already exist."""
    (file_system, source_path), (_, target_path) = resolve(spark, source), resolve(
        spark, target
    )
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob, or an empty list if `folder` is missing."""
    file_system, path = resolve(spark, folder)
    if not file_system.exists(path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(path, glob_filter)
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> bool:
    """Create a UTF-8 text file with `create_file_atomically`."""
    return create_file_atomically(spark, location, text.encode())


def create_file_atomically(spark: SparkSession, location: str, content: bytes) -> bool:
    """Create a file atomically. Return False if the path already exists."""
    file_system, path = resolve(spark, location)
    _, temp_path = resolve(spark, f"{location.rpartition('/')[0]}/.draft-{uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if not file_system.exists(path) and file_system.rename(temp_path, path):
        return True
    file_system.delete(temp_path, False)
    return False


def escape_glob(location: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)
