"""Saved stages: build a table once, reuse it after a stop.

A stage counts as finished only when its ``_SUCCESS`` marker exists, so a
job killed half-way through writing rebuilds the stage instead of reading a
partial one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its terms."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end."""
    files, marker = _located(spark, f"{path.rstrip('/')}/_SUCCESS")
    return files.exists(marker)


def entries(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder ``path``; none if there is no such folder."""
    files, folder = _located(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []


def contents(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of change of the file ``path``, or of the files in that folder."""
    files, found = _located(spark, path)
    return sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files.listStatus(found))


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                partition_by: list[str] | None = None) -> DataFrame:
    """Read the finished stage at ``path``, or build it, save it and read it."""
    if not finished(spark, path):
        writer = build().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return spark.read.parquet(path)
