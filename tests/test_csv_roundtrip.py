"""CSV year folders give back exactly the rows written."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

from statframe.plans import appraisal as A
from statframe.sources.csv_folders import read_year_folders, write_year_folders

from .conftest import data_dir


def _multiset(pdf):
    return Counter(tuple(None if pd.isna(v) else v for v in row) for row in pdf.itertuples(index=False, name=None))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_roundtrip_keeps_every_row(spark, scale, scratch_dir):
    base = data_dir(scale)
    got = A.csv_roundtrip(spark, base, out_dir=os.path.join(scratch_dir, "csv")).toPandas()
    want = pd.read_parquet(os.path.join(base, "building_records.parquet"))[list(got.columns)]
    want = want.astype(object).where(want.notna(), None)
    want = want.map(lambda v: None if v == "NA" else v)
    assert _multiset(got.astype(object)) == _multiset(want)
    years = sorted(d for d in os.listdir(os.path.join(scratch_dir, "csv")) if d.startswith("yr="))
    assert years == sorted(f"yr={y}" for y in want["yr"].dropna().unique())


def test_awkward_strings_survive(spark, scratch_dir):
    # made-up building records for the test
    rows = pd.DataFrame({
        "acct": ["a,1", ' "q" ', "  lead", "trail  ", "NA", None, ""],
        "bld_num": [1, 2, 3, 4, 5, 6, 7], "qa_cd": ["x"] * 7, "dscr": ["d"] * 7,
        "date_erected": [1990] * 7, "yr_remodel": ["2001"] + [None] * 6, "yr": [2015, 2015, 2016, 2016, 2017, 2017, 2017],
    })
    rows["bld_num"] = rows["bld_num"].astype("int32")
    rows["date_erected"] = rows["date_erected"].astype("int32")
    rows["yr"] = rows["yr"].astype("int32")
    rows.to_parquet(os.path.join(scratch_dir, "building_records.parquet"))
    got = A.csv_roundtrip(spark, scratch_dir, out_dir=os.path.join(scratch_dir, "csv")).toPandas()
    accts = sorted((a is None, a) for a in got["acct"])
    assert accts == sorted((a is None, a) for a in ["a,1", ' "q" ', "  lead", "trail  ", None, None, ""])


def test_line_breaks_and_backslashes_survive(spark, scratch_dir):
    # made-up values: line breaks, and backslashes that look like their codes
    texts = ["a\nb", "\r\n", "a\\nb", "\\", "\\b\\\\r\n", 'x"\n"y', "\\bn"]
    table = spark.createDataFrame([(t, 2015 + i % 2) for i, t in enumerate(texts)], "text string, yr int")
    write_year_folders(table, os.path.join(scratch_dir, "csv"))
    got = read_year_folders(spark, os.path.join(scratch_dir, "csv"), table.schema).collect()
    assert Counter(tuple(r) for r in got) == Counter(tuple(r) for r in table.collect())
