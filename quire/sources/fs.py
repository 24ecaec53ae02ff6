"""File-system helpers through the session's Hadoop configuration, so they
work for any URI Spark can write (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def full_path(spark: SparkSession, path: str) -> str:
    """The path with its file system, as file metadata shows it."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.getFileStatus(p).getPath().toString())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def file_versions(spark: SparkSession, path: str) -> tuple:
    """Name, size and modification time of every file under ``path``, to tell
    whether a result from it is still current."""
    fs, p = _fs_and_path(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append((str(f.getPath()), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))
