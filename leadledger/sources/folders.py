"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    return sorted(entry.getPath().getName() for entry in _list_entries(spark, folder))


def count_entries(spark: SparkSession, folder: str) -> int:
    return len(_list_entries(spark, folder))


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file that becomes visible atomically. Fails if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def _list_entries(spark: SparkSession, folder: str) -> Sequence[JavaObject]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
