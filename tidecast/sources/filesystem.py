"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return a directory's local filesystem path, or None if it is on HDFS or an object store."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Only use this on directories that the caller wrote."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


class TemporaryFolder:
    """A new directory that is deleted on application exit unless removed earlier. The path must not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._system, self._hadoop_path = _resolve_hadoop_path(spark, path)
        if self._system.exists(self._hadoop_path):
            raise FileExistsError(path)
        self._system.mkdirs(self._hadoop_path)
        self._system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._hadoop_path, True)
        self._system.cancelDeleteOnExit(self._hadoop_path)
