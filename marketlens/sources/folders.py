"""Moving table folders on whatever file system Spark stores them."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` as it names it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def _rename(spark: SparkSession, source: str, target: str) -> None:
    system, start = _open(spark, source)
    end = _open(spark, target)[1]
    system.mkdirs(end.getParent())
    if not system.rename(start, end):
        raise OSError(f"could not rename {source} to {target}")


def replace_folder(spark: SparkSession, new: str, path: str, aside: str) -> None:
    """Put the folder ``new`` at ``path``; what was there moves to ``aside``, and back if that fails.

    Both are renames: quick and atomic on HDFS and local disks, a copy on plain object stores.
    """
    system, old = _open(spark, path)
    replaces = system.exists(old)
    if replaces:
        _rename(spark, path, aside)
    try:
        _rename(spark, new, path)
    except BaseException:
        if replaces:
            _rename(spark, aside, path)
        raise


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    system, folder = _open(spark, path)
    system.delete(folder, True)
