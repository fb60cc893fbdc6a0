"""Delimited tables inside ZIP archives, as yearly extracts are published.

``ZipTables`` is a Spark data source, so archives are scanned in parallel:

    spark.dataSource.register(ZipTables)
    spark.read.format("zip_tables").schema(schema).option("member", "real_acct.txt").load(folder)

Each archive is one partition.  Its task decompresses the member as a stream
and parses it block by block, so neither the archive nor the table has to fit
in memory.  Fields are separated by tabs and empty fields are null.  A tab,
line break or backslash inside a value is written as ``\\t``, ``\\n``, ``\\r``
or ``\\b``, which keeps every row on one line.

Paths may name any file system that Arrow can open.
"""

from __future__ import annotations

import posixpath
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

# what stands for a character that would break a line; the backslash comes first on writing, last on reading
ESCAPES = (("\\", "\\b"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
BLOCK_BYTES = 1 << 24  # no line may be longer


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    parsed = urlparse(path)
    return (fs.LocalFileSystem(), parsed.path) if parsed.scheme in ("", "file") else fs.FileSystem.from_uri(path)


@dataclass
class Archive(InputPartition):
    path: str

    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class ZipReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict[str, str]):
        self.schema = schema
        self.folder = options["path"]
        self.member = options["member"]

    def partitions(self) -> list[Archive]:
        system, path = _file_system(self.folder)
        found = [info.path for info in system.get_file_info(fs.FileSelector(path)) if info.path.endswith(".zip")]
        return [Archive(path) for path in sorted(found)]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        system, wanted = _file_system(self.folder)[0], to_arrow_schema(self.schema)
        with system.open_input_file(partition.path) as file, zipfile.ZipFile(file) as archive:
            with archive.open(self.member) as member:
                blocks = csv.open_csv(
                    member,
                    csv.ReadOptions(block_size=BLOCK_BYTES, use_threads=False),
                    csv.ParseOptions(delimiter="\t", quote_char=False, double_quote=False, ignore_empty_lines=False),
                    csv.ConvertOptions(column_types=wanted, include_columns=wanted.names, null_values=[""],
                                       strings_can_be_null=True))
                for batch in blocks:
                    yield pa.RecordBatch.from_arrays([_plain(column) for column in batch.columns], schema=wanted)


def _plain(column: pa.Array) -> pa.Array:
    if not pa.types.is_string(column.type) or not pc.any(pc.match_substring(column, "\\")).as_py():
        return column
    for character, escape in reversed(ESCAPES):
        column = pc.replace_substring(column, escape, character)
    return column


class ZipTables(DataSource):
    """Reads the option ``member`` of every ``*.zip`` in a folder, with the schema given to the reader."""

    @classmethod
    def name(cls) -> str:
        return "zip_tables"

    def reader(self, schema: T.StructType) -> ZipReader:
        return ZipReader(schema, self.options)


def _field(df: DataFrame, name: str) -> Column:
    kind, value = df.schema[name].dataType, F.col(name)
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        value = F.date_format(value, TIME_FORMAT)
    value = value.cast("string")
    if isinstance(kind, T.StringType):
        for character, escape in ESCAPES:
            value = F.replace(value, F.lit(character), F.lit(escape))
    return F.coalesce(value, F.lit(""))


def write_archives(df: DataFrame, folder: str, by: str, member: str) -> DataFrame:
    """Write one archive per value of ``by`` to ``folder``: ``<value>.zip`` with a header line and the rows.

    Returns ``name`` and ``rows`` of every archive.  Rows stream into their
    archive in one task each, under a passing name until it is complete, so a
    task that is repeated leaves nothing half-written behind.
    """
    lines = df.select(F.coalesce(F.col(by).cast("string"), F.lit("none")).alias("name"),
                      F.concat_ws("\t", *[_field(df, name) for name in df.columns]).alias("line"))
    header = "\t".join(df.columns)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        system.create_dir(path)
        name, rows, passing, stack = None, 0, "", []

        def finish() -> pa.RecordBatch:
            while stack:
                stack.pop().close()
            system.move(passing, posixpath.join(path, f"{name}.zip"))
            return pa.record_batch({"name": [name], "rows": pa.array([rows], pa.int64())})

        for batch in batches:
            names = batch.column("name")
            for part in pc.unique(names).to_pylist():  # sorted, so each archive is one stretch
                if part != name:
                    if stack:
                        yield finish()
                    name, rows, passing = part, 0, posixpath.join(path, f".{part}-{uuid.uuid4()}")
                    stack.append(system.open_output_stream(passing))
                    stack.append(zipfile.ZipFile(stack[-1], "w", zipfile.ZIP_DEFLATED))
                    stack.append(stack[-1].open(member, "w", force_zip64=True))
                    stack[-1].write(f"{header}\n".encode())
                lines = batch.column("line").filter(pc.equal(names, part)).to_pylist()
                rows += len(lines)
                stack[-1].write("".join(f"{line}\n" for line in lines).encode())
        if stack:
            yield finish()

    return lines.repartition("name").sortWithinPartitions("name").mapInArrow(write, "name string, rows long")
