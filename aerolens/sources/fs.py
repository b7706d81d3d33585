"""Filesystem calls through Hadoop's FileSystem, so paths on cluster storage work like local ones."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder the calling job created earlier in the same run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)
