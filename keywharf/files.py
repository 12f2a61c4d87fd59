"""Marker file and directory helpers for any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def plain_name(name: str) -> str:
    """Return ``name`` after validating that it is a single path segment, to prevent path traversal."""
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"a name must be one plain path segment, not {name!r}")
    return name


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder within one file system. The destination must not exist."""
    fs, source = get_fs_and_path(spark, path)
    _, destination = get_fs_and_path(spark, new_path)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"could not move {path} to {new_path}")


def read_marker(spark: SparkSession, path: str) -> Any:
    """Read a JSON marker file written by :func:`write_marker`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON marker file. An existing marker is never overwritten."""
    folder = path.rsplit("/", 1)[0]
    fs, hadoop_path = get_fs_and_path(spark, path)
    _, temp_path = get_fs_and_path(spark, f"{folder}/_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(f"{path} was written by another job")
