"""Folder operations on the Hadoop FileSystem API, so paths resolve the same way as in Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import date

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified, using Spark's default scheme and working directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted child names of a small folder (e.g. one entry per date), or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def list_partition_dates(spark: SparkSession, folder: str, column: str) -> list[date]:
    """Return the dates of the ``column=YYYY-MM-DD`` partitions in ascending order, without opening any files."""
    dates = []
    for name in list_children(spark, folder):
        key, _, value = name.partition("=")
        if key == column:
            with suppress(ValueError):
                dates.append(date.fromisoformat(value))
    return dates


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, creating the target's parent folder if needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(hadoop_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], hadoop_path):
        raise OSError(f"Could not move {source} to {target}")


def create_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent`` that readers ignore, and delete it when the context exits."""
    folder = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
