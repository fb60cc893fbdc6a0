"""Header CSV folders, one per tax year, and reading them back typed.

Values are written with a header line and ``NA`` for null; a field is
quoted when it holds the separator, a quote (doubled inside quotes) or
leading or trailing blanks, and blanks are never trimmed on either side.
Line breaks in a value would end its row for readers that split files, so
they are written as ``\\n`` and ``\\r``, and a backslash as ``\\b``.
Reading uses the table's declared schema, so no type is inferred, and the
year comes back from the ``yr=...`` folder names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "NA"

_OPTIONS = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


_CODES = [("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r")]  # the backslash comes first on writing and last on reading


def _replaced(df: DataFrame, pairs: list[tuple[str, str]], keep: str | None = None) -> DataFrame:
    texts = {f.name: F.col(f.name) for f in df.schema if isinstance(f.dataType, T.StringType) and f.name != keep}
    for old, new in pairs:
        texts = {name: F.replace(text, F.lit(old), F.lit(new)) for name, text in texts.items()}
    return df.withColumns(texts) if texts else df


def write_year_folders(df: DataFrame, out_dir: str, year: str = "yr") -> None:
    """Write ``df`` as header CSV under ``out_dir/<year>=<value>/``."""
    _replaced(df, _CODES, keep=year).repartition(year).write.mode("overwrite").options(**_OPTIONS).partitionBy(year).csv(out_dir)


def read_year_folders(spark: SparkSession, in_dir: str, schema: T.StructType) -> DataFrame:
    """Read every year folder under ``in_dir`` with ``schema`` (which names
    the folder column too)."""
    return _replaced(spark.read.options(**_OPTIONS, mode="FAILFAST").schema(schema).csv(in_dir),
                     [(code, text) for text, code in reversed(_CODES)])
