"""File-system calls on job folders through Hadoop's FileSystem API.

Snapshot roots and run folders may live on any file system Spark can write to (local,
HDFS, object stores); listing, existence checks and removal go through the same Hadoop
``FileSystem`` the session uses, so they work wherever the data does.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def remove_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this library wrote, with everything below it."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def set_modification_time(spark: SparkSession, path: str, epoch_ms: int) -> None:
    """Set a file's modification time, in milliseconds since the epoch."""
    fs, p = _fs_and_path(spark, path)
    fs.setTimes(p, epoch_ms, -1)
