"""Bounds on what tasks hold of wide rows, and joins that leave texts in place."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir

BROADCAST_ROWS = 2_000_000
_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Send at most ``rows`` rows at a time to Python for the jobs run inside."""
    before = spark.conf.get(_KEY)
    spark.conf.set(_KEY, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(_KEY, before)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Free the shuffle files of each job run inside as soon as it ends.

    Every table made inside has to be checkpointed there: shuffles are not kept for a later use.
    """
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def join_narrow(docs: DataFrame, narrow: DataFrame, key: str, how: str) -> DataFrame:
    """Join documents with a narrow table, which is broadcast if it has few rows.

    Beyond ``BROADCAST_ROWS`` rows both sides are shuffled.
    """
    checkpoint_dir(docs.sparkSession)
    narrow = narrow.checkpoint()
    return docs.join(F.broadcast(narrow) if narrow.count() <= BROADCAST_ROWS else narrow, key, how)
