"""Shared fixtures: one local Spark session, the test-data folder and a
DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from statframe.session import ensure_checkpoint_dir

TABLES = [
    "appraisal_accounts", "structural_elements", "exterior_areas", "fixture_counts",
    "building_records", "school_profiles", "proficiency_train", "proficiency_test",
    "proficiency_key", "submissions", "weather_sites", "weather_payloads", "embeddings",
    "documents", "labels",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="statframe-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("statframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, scratch)
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="statframe-case-")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (AttributeError, ValueError):
            return v
    return v


def close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return str(a) == str(b)


def to_rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(list(v)) if hasattr(v, "__len__") and not isinstance(v, str) else _norm(v) for v in rec))
    return out


def assert_frames_match(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel=1e-6, abs_=1e-6):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    sort_cols = key or cols

    def sort_key(row):
        return tuple((v is None, str(v) if not isinstance(v, (int, float)) else v) for v in row)

    idx = [cols.index(c) for c in sort_cols]
    g = sorted(to_rows(got, cols), key=lambda r: sort_key([r[i] for i in idx]))
    e = sorted(to_rows(expected, cols), key=lambda r: sort_key([r[i] for i in idx]))
    for rg, re_ in zip(g, e):
        for c, x, y in zip(cols, rg, re_):
            assert close(x, y, rel, abs_), f"column {c}: {x!r} != {y!r} in row {rg} vs {re_}"


def check_sql(spark_df, sql: str, base_dir: str, key: list[str] | None = None, rel=1e-6, abs_=1e-6):
    expected = duck(base_dir).sql(sql).df()
    assert_frames_match(spark_df, expected, key, rel, abs_)
