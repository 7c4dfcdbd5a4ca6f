"""Folders of stored tables, on whatever file system their path names.

Nothing of an earlier run is ever deleted: a folder that is replaced moves into
``_replaced`` beside it, which Spark's readers skip and the operator may empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

REPLACED = "_replaced"


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, fs = hadoop_path(spark, path)
    return bool(fs.exists(found))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The folders in ``path`` that hold data; none if there is no such folder."""
    found, fs = hadoop_path(spark, path)
    inside = fs.listStatus(found) if fs.exists(found) else []
    return [s.getPath().toString() for s in inside if s.isDirectory() and not s.getPath().getName().startswith("_")]


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` as the file system reports it."""
    found, fs = hadoop_path(spark, path)
    return fs.makeQualified(found).toString()


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder or file; false if the file system refuses."""
    (old, fs), (new, _) = hadoop_path(spark, source), hadoop_path(spark, target)
    fs.mkdirs(new.getParent())
    return bool(fs.rename(old, new))


def set_aside(spark: SparkSession, path: str) -> None:
    """Move a folder, if there is one, into ``_replaced`` beside it."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    if path_exists(spark, path) and not move(spark, path, f"{parent}/{REPLACED}/{name}-{uuid.uuid4().hex[:12]}"):
        raise OSError(f"could not move {path} aside")
