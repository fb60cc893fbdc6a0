"""ZIP extracts give back exactly the rows written, one task per archive."""

from __future__ import annotations

import os
import zipfile
from collections import Counter

import pandas as pd
import pytest

from statframe.plans import appraisal as A
from statframe.sources.zip_tables import ZipTables, write_archives

from .conftest import data_dir


def _multiset(pdf: pd.DataFrame) -> Counter:
    return Counter(tuple(None if pd.isna(v) or v == "" else v for v in row)
                   for row in pdf.astype(object).itertuples(index=False, name=None))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_extract_row_returns(spark, scale, scratch_dir):
    got = A.zip_extract_roundtrip(spark, data_dir(scale), os.path.join(scratch_dir, "zips"))
    want = pd.read_parquet(os.path.join(data_dir(scale), "appraisal_accounts.parquet"))
    archives = sorted(os.listdir(os.path.join(scratch_dir, "zips")))
    assert archives == [f"{year}.zip" for year in sorted(want["yr"].unique())]
    assert got.rdd.getNumPartitions() == len(archives)
    assert _multiset(got.toPandas()) == _multiset(want[got.columns])
    with zipfile.ZipFile(os.path.join(scratch_dir, "zips", archives[0])) as archive:
        assert archive.namelist() == ["real_acct.txt"]
        assert archive.read("real_acct.txt").decode().splitlines()[0] == "\t".join(want.columns)


def test_awkward_values(spark, scratch_dir):
    # made-up values that would break a tab-separated line, and one very long one
    values = ["a\tb", "line\nbreak", "\r", "\\t", "\\", "\\\\n", " blanks ", '"quoted" \'x', "NA", "null", "é" * 3_000_000, "", None]
    rows = pd.DataFrame({"year": [2015 + i % 2 for i in range(len(values))], "text": values,
                         "number": [float(i) / 7 for i in range(len(values))]})
    df = spark.createDataFrame(rows, "year int, text string, number double")
    written = write_archives(df, scratch_dir, "year", "rows.txt").collect()
    assert sorted(map(tuple, written)) == [("2015", 7), ("2016", 6)]
    spark.dataSource.register(ZipTables)
    reader = spark.read.format("zip_tables").option("member", "rows.txt")
    assert _multiset(reader.schema(df.schema).load(scratch_dir).toPandas()) == _multiset(rows)
    assert reader.schema("number double").load(scratch_dir).count() == len(values)
