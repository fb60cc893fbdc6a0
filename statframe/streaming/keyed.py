"""Keyed tables kept current from a stream, whatever the order of its rows.

Each batch is reduced to one partial row per key and saved in a folder of its
own number.  Partial rows of one key can be merged in any order, so a late row
needs no special case.  After a stop the stream repeats the batch it was in,
with the same rows, and overwrites that batch's folder: nothing is lost and
nothing counts twice.

The work per batch depends on the batch, not on the table.  Every
``merge_every`` batches the partial rows so far are merged into one table, so a
reader meets that table and a bounded number of small ones.  Folders of
batches that a merged table covers are no longer read and may be deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources.stages import entries, finished
from ..sources.tables import SCHEMAS, table_path

Step = Callable[[DataFrame], DataFrame]


def table_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` as a stream of its files, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(base_dir, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")  # a pattern may match a single file, a plain path must be a folder


@dataclass(frozen=True)
class KeyedTable:
    """A table in ``folder``, made of the rows of a stream.

    ``prepare`` turns source rows into partial rows and ``merge`` leaves one of
    them per key, with unchanged columns.  ``logs`` are further tables to which
    each batch only adds rows, by name.
    """

    folder: str
    source: T.StructType
    prepare: Step
    merge: Step
    logs: Mapping[str, Step] = field(default_factory=dict)
    merge_every: int = 50

    def _path(self, kind: str, number: int) -> str:
        return f"{self.folder.rstrip('/')}/{kind}/{number:09d}"

    def _saved(self, spark: SparkSession, kind: str, after: int = -1, before: int | None = None) -> list[int]:
        numbers = sorted(int(name) for name in entries(spark, f"{self.folder.rstrip('/')}/{kind}") if name.isdigit())
        return [n for n in numbers if after < n and (before is None or n < before) and finished(spark, self._path(kind, n))]

    def _partials(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Merged rows of all batches, or of those numbered below ``before``."""
        merged = self._saved(spark, "merged", before=before)[-1:]
        batches = self._saved(spark, "batches", after=merged[0] if merged else -1, before=before)
        paths = [self._path("merged", n) for n in merged] + [self._path("batches", n) for n in batches]
        empty = self.merge(self.prepare(spark.createDataFrame([], self.source)))
        return self.merge(spark.read.schema(empty.schema).parquet(*paths)) if paths else empty

    def follow(self, rows: DataFrame, **trigger) -> StreamingQuery:
        """Start to apply ``rows``; by default, those there now, and then stop."""
        def apply(batch: DataFrame, number: int) -> None:
            spark = batch.sparkSession
            for name, step in self.logs.items():
                step(batch).write.mode("overwrite").parquet(self._path(name, number))
            self.merge(self.prepare(batch)).write.mode("overwrite").parquet(self._path("batches", number))
            if (number + 1) % self.merge_every == 0:
                self._partials(spark, before=number + 1).write.mode("overwrite").parquet(self._path("merged", number))

        return (rows.writeStream.foreachBatch(apply).option("checkpointLocation", f"{self.folder.rstrip('/')}/progress")
                .trigger(**(trigger or {"availableNow": True})).start())

    def current(self, spark: SparkSession) -> DataFrame:
        """One merged partial row per key, from every batch applied so far."""
        return self._partials(spark)

    def log(self, spark: SparkSession, name: str) -> DataFrame:
        """All rows added to the log ``name``."""
        paths = [self._path(name, n) for n in self._saved(spark, name)]
        empty = self.logs[name](spark.createDataFrame([], self.source))
        return spark.read.schema(empty.schema).parquet(*paths) if paths else empty
