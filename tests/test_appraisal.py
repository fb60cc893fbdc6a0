"""Appraisal jobs against DuckDB statements of the same rules."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from statframe.plans import appraisal as A

from .conftest import check_sql, data_dir, duck

SCALES = ["sf0.01", "odd"]

CASES = [
    (A.appraisal_history, A.APPRAISAL_HISTORY_SQL, ["acct"]),
    (A.history_long, A.HISTORY_LONG_SQL, ["acct", "year", "measure"]),
    (A.exterior_area_rollup, A.EXTERIOR_AREA_ROLLUP_SQL, ["acct", "yr"]),
    (A.fixture_rollup, A.FIXTURE_ROLLUP_SQL, ["acct", "yr"]),
    (A.quality_history, A.QUALITY_HISTORY_SQL, ["acct", "yr"]),
    (A.structure_labels, A.STRUCTURE_LABELS_SQL, ["acct", "yr"]),
    (A.building_details, A.BUILDING_DETAILS_SQL, ["acct", "year"]),
    (A.relative_neighborhood_value, A.RELATIVE_NEIGHBORHOOD_VALUE_SQL, ["acct"]),
    (A.top_values_per_neighborhood, A.TOP_VALUES_PER_NEIGHBORHOOD_SQL, ["acct"]),
    (A.largest_value_jumps, A.LARGEST_VALUE_JUMPS_SQL, ["acct"]),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, key):
    base = data_dir(scale)
    check_sql(job(spark, base), sql, base, key)


def test_history_stage_is_reused(spark, scratch_dir):
    base = data_dir("sf0.001")
    first = A.appraisal_history(spark, base, stage_dir=scratch_dir).count()
    saved = set(os.listdir(scratch_dir))
    assert A.appraisal_history(spark, base, stage_dir=scratch_dir).count() == first
    assert set(os.listdir(scratch_dir)) == saved
    # other inputs get a stage of their own
    other = data_dir("sf0.01")
    assert A.appraisal_history(spark, other, stage_dir=scratch_dir).count() == A.appraisal_history(spark, other).count()


@pytest.mark.parametrize("scale", SCALES)
def test_holdout_split_is_exact_and_stable(spark, scale, scratch_dir):
    base = data_dir(scale)
    out = A.holdout_package(spark, base, seed=9, out_dir=scratch_dir).toPandas()
    n = len(out)
    assert out["account"].nunique() == n
    assert (out["split"] == "train").sum() == int(0.6 * n)
    again = A.holdout_package(spark, base, seed=9).toPandas()
    assert set(out.loc[out.split == "train", "account"]) == set(again.loc[again.split == "train", "account"])
    test_cols = spark.read.option("header", True).csv(f"{scratch_dir}/test").columns
    assert "target" not in test_cols and "assessed_2019" not in test_cols
    key = spark.read.option("header", True).csv(f"{scratch_dir}/answer_key")
    assert key.count() == n - int(0.6 * n)


@pytest.mark.parametrize("scale", SCALES)
def test_profile_matches_duckdb(spark, scale):
    base = data_dir(scale)
    prof = A.table_profile(spark, base).toPandas().set_index("column")
    con = duck(base)
    for c in ["assessed_val", "yr", "bld_area"]:
        e = con.sql(
            f"SELECT count(*) AS rows, count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS d, avg({c}) AS mean, "
            f"stddev_samp({c}) AS sd, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
            f"quantile_cont({c}, 0.75) AS p75 FROM appraisal_accounts"
        ).fetchall()[0]
        g = prof.loc[c]
        assert (g["rows"], g["nulls"], g["distinct_values"]) == (e[0], e[1], e[2])
        for got, exp in zip([g["mean"], g["sd"], g["p25"], g["p50"], g["p75"]], e[3:]):
            assert abs(got - exp) <= 1e-6 * max(1, abs(exp))
    e = con.sql("SELECT count(*) FILTER (WHERE trim(acct) = '') , count(DISTINCT acct) FROM appraisal_accounts").fetchall()[0]
    assert prof.loc["acct", "blanks"] == e[0] and prof.loc["acct", "distinct_values"] == e[1]


def test_profile_counts_distinct_values_without_wide_copies(spark):
    rows = [(0.0, "a", None), (-0.0, "A", None), (float("nan"), " a", None), (float("nan"), "", None), (None, None, None)]
    prof = A.profile(spark.createDataFrame(rows, "x double, s string, none int"))
    assert {r.column: r.distinct_values for r in prof.collect()} == {"x": 2, "s": 4, "none": 0}
    assert "Expand" not in prof._jdf.queryExecution().toString()  # a copy of every row for each column


def test_approx_profile_within_bounds(spark):
    base = data_dir("sf0.01")
    prof = A.approx_table_profile(spark, base).toPandas().set_index("column")
    con = duck(base)
    for c in ["acct", "type", "code", "bld_num"]:
        exact = con.sql(f"SELECT count(DISTINCT {c}) FROM structural_elements").fetchall()[0][0]
        assert abs(prof.loc[c, "distinct_values"] - exact) <= 0.05 * exact
    vals = sorted(v[0] for v in con.sql("SELECT code FROM structural_elements WHERE code IS NOT NULL").fetchall())
    n = len(vals)
    for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
        v = prof.loc["code", col]
        lo = sum(1 for x in vals if x < v)
        hi = sum(1 for x in vals if x <= v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_saved_history_follows_its_extract(spark, scratch_dir):
    """A corrected extract in the same folder is not answered with the old table."""
    extract, stages = os.path.join(scratch_dir, "appraisal_accounts.parquet"), os.path.join(scratch_dir, "stages")
    rows = pq.read_table(os.path.join(data_dir("odd"), "appraisal_accounts.parquet"))
    sizes = []
    for part in (rows, rows, rows.slice(0, len(rows) // 2)):
        if not sizes or part is not rows:
            pq.write_table(part, extract)
        sizes.append(A.appraisal_history(spark, scratch_dir, stage_dir=stages).count())
    assert sizes[0] == sizes[1] > sizes[2]
    assert len(os.listdir(stages)) == 2
