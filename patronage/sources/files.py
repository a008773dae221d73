"""Utilities for paths and small files on any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def _list_statuses(spark: SparkSession, path: str) -> list:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        list(file_system.listStatus(hadoop_path))
        if file_system.exists(hadoop_path)
        else []
    )


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    return sorted(status.getPath().getName() for status in _list_statuses(spark, path))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's immediate subdirectories."""
    return sorted(
        status.getPath().getName()
        for status in _list_statuses(spark, path)
        if status.isDirectory()
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a string that changes when a file, or the files in a directory, are added, removed or replaced."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    summary = file_system.getContentSummary(hadoop_path)
    metadata = (
        status.getPath().toString(),
        status.getModificationTime(),
        summary.getFileCount(),
        summary.getLength(),
    )
    return " ".join(map(str, metadata))


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Intended only for temporary directories created by the current run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, document) -> None:
    """Write a small JSON document. Fails if the path already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(json.dumps(document, indent=1, default=str), "utf-8"))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str):
    """Read a small JSON document. Returns ``None`` if it is missing or malformed, e.g. after a partial write."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
