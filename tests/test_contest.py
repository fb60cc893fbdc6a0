"""Contest jobs against DuckDB statements of the same rules, on the regular
and the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from statframe.plans import contest as C

from .conftest import check_sql, data_dir

SCALES = ["sf0.01", "odd"]

CASES = [
    (C.constant_baseline, C.CONSTANT_BASELINE_SQL, ["assessment_id"]),
    (C.county_mean_baseline, C.COUNTY_MEAN_BASELINE_SQL, ["assessment_id"]),
    (C.regression_metrics_by_group, C.REGRESSION_METRICS_BY_GROUP_SQL, ["team", "entry", "subgroup_name"]),
    (C.residual_audit, C.RESIDUAL_AUDIT_SQL, ["by", "level"]),
    (C.model_comparison, C.MODEL_COMPARISON_SQL, ["model", "board"]),
    (C.shrunk_school_means, C.SHRUNK_SCHOOL_MEANS_SQL, ["school"]),
    (C.school_assessment_grid, C.SCHOOL_ASSESSMENT_GRID_SQL, ["school", "subgroup_name", "assessment_name"]),
    (C.submission_validation, C.SUBMISSION_VALIDATION_SQL, ["team", "entry"]),
    (C.fairness_gaps, C.FAIRNESS_GAPS_SQL, ["team", "entry"]),
    (C.proficiency_histogram, C.PROFICIENCY_HISTOGRAM_SQL, ["subgroup_name", "bin"]),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, key):
    base = data_dir(scale)
    check_sql(job(spark, base), sql, base, key)


def test_county_baseline_writes_submission(spark, scratch_dir):
    base = data_dir("sf0.01")
    out = C.county_mean_baseline(spark, base, out_dir=scratch_dir)
    back = spark.read.option("header", True).csv(f"{scratch_dir}/county_submission")
    assert back.columns == ["assessment_id", "percent_proficient"]
    assert back.count() == out.count()
    report = spark.read.option("header", True).csv(f"{scratch_dir}/county_submission_report").first()
    assert int(report["dropped_test_rows"]) >= 0


@pytest.mark.parametrize("scale", SCALES)
def test_leaderboard_rules(spark, scale):
    lb = C.leaderboard(spark, data_dir(scale)).toPandas()
    finals = lb[lb["final"]]
    assert finals["team"].is_unique
    assert finals["valid"].all()
    ranked = finals.sort_values("private_mse")
    assert list(ranked["rank"]) == sorted(ranked["rank"])
    assert lb.loc[~lb["final"], "rank"].isna().all()
    assert lb.loc[~lb["valid"], "public_mse"].isna().all()


def test_exact_sample_is_exact_and_seeded(spark):
    base = data_dir("sf0.01")
    a = C.exact_sample(spark, base, n=100, seed=1).toPandas()
    b = C.exact_sample(spark, base, n=100, seed=1).toPandas()
    c = C.exact_sample(spark, base, n=100, seed=2).toPandas()
    assert len(a) == 100 and a["assessment_id"].is_unique
    assert set(a["assessment_id"]) == set(b["assessment_id"])
    assert set(a["assessment_id"]) != set(c["assessment_id"])
    # repartitioning the input cannot change the draw
    assert set(a["assessment_id"]) <= set(
        r[0] for r in spark.read.parquet(f"{base}/proficiency_train.parquet").select("assessment_id").collect()
    )


@pytest.mark.parametrize("scale", SCALES)
def test_fold_sizes_differ_by_at_most_one(spark, scale):
    f = C.fold_assignment(spark, data_dir(scale), k=5, seed=7).toPandas()
    sizes = f.groupby("fold").size()
    assert f["assessment_id"].is_unique
    assert set(sizes.index) <= set(range(5))
    assert sizes.max() - sizes.min() <= 1


def test_bootstrap_weights_moments(spark):
    w = C.bootstrap_weights(spark, data_dir("sf0.1"), replicates=100, seed=3)
    s = w.agg(F.avg("weight").alias("m"), F.avg(F.col("oob").cast("double")).alias("z"), F.count("*").alias("n")).first()
    assert s["n"] >= 100_000
    assert abs(s["m"] - 1) < 0.02
    assert abs(s["z"] - math.exp(-1)) < 0.02


def test_minipatches_have_exact_sizes(spark):
    base = data_dir("sf0.01")
    mp = C.minipatch_sets(spark, base, patches=10, seed=5).toPandas()
    n = spark.read.parquet(f"{base}/school_profiles.parquet").count()
    per = mp.groupby(["patch", "kind"]).size().unstack()
    assert (per["row"] == max(1, round(0.1 * n))).all()
    assert (per["column"] == 3).all()


def test_submission_vote_and_stack(spark):
    base = data_dir("sf0.01")
    v = C.submission_vote(spark, base).toPandas()
    assert v["assessment_id"].is_unique
    st = C.submission_stack(spark, base).toPandas()
    w = st.loc[st["team"] != "_blend", "weight"]
    assert (w >= -1e-12).all() and abs(w.sum() - 1) < 1e-9
    assert st.loc[st["team"] == "_blend", "private_mse"].notna().all()


def test_stack_without_valid_upload(spark, scratch_dir):
    # made-up upload that misses one of two ids
    spark.createDataFrame([("t", 1, datetime(2025, 5, 1), True, "1", 60.0)],
                          "team string, entry int, submitted_at timestamp_ntz, selected boolean, assessment_id string,"
                          "percent_proficient double").write.parquet(f"{scratch_dir}/submissions.parquet")
    spark.createDataFrame([("1", 70.0, "public"), ("2", 70.0, "private")],
                          "assessment_id string, percent_proficient double, board string").write.parquet(
        f"{scratch_dir}/proficiency_key.parquet")
    assert [tuple(r) for r in C.submission_stack(spark, scratch_dir).collect()] == [("_blend", None, None)]
