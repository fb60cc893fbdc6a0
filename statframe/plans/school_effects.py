"""What sets schools and student groups apart, once their tests and intake are taken into account."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.moments import gram, solve_min_norm
from ..session import checkpoint_dir
from ..sources.tables import load
from .contest import training_rows

EVERYONE = "All Students"
INTAKE = ["percent_econ_disadv", "percent_ell", "percent_swd"]


def achievement_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each student group scores from all students of the same school and test, with a t value.

    A school's gap is its mean over tests, and every school weighs the same.
    """
    means = training_rows(spark, base_dir).groupBy("school", "assessment_name", "subgroup_name").agg(
        F.avg("percent_proficient").alias("score"))
    everyone = means.where(F.col("subgroup_name") == EVERYONE).select(
        "school", "assessment_name", F.col("score").alias("everyone"))
    differences = means.where(F.col("subgroup_name") != EVERYONE).join(everyone, ["school", "assessment_name"])
    schools = differences.groupBy("school", "subgroup_name").agg(
        F.avg(F.col("score") - F.col("everyone")).alias("gap"), F.count(F.lit(1)).alias("tests"))
    return schools.groupBy("subgroup_name").agg(
        F.count(F.lit(1)).alias("schools"), F.sum("tests").alias("differences"),
        F.avg("gap").alias("mean_gap"), F.stddev_samp("gap").alias("sd_gap"),
    ).withColumn("t_value", F.when(F.col("sd_gap") >= 1e-9, F.col("mean_gap") / (F.col("sd_gap") / F.sqrt("schools"))))


ACHIEVEMENT_GAPS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM proficiency_train WHERE percent_proficient IS NOT NULL),
m AS (SELECT school, assessment_name, subgroup_name, avg(percent_proficient) AS score FROM r GROUP BY ALL),
s AS (SELECT g.school, g.subgroup_name, avg(g.score - e.score) AS gap, count(*) AS tests
      FROM m g JOIN m e ON e.school = g.school AND e.assessment_name = g.assessment_name
      WHERE e.subgroup_name = '{EVERYONE}' AND g.subgroup_name <> '{EVERYONE}' GROUP BY ALL)
SELECT subgroup_name, count(*) AS schools, sum(tests)::BIGINT AS differences, avg(gap) AS mean_gap,
       stddev_samp(gap) AS sd_gap,
       CASE WHEN stddev_samp(gap) >= 1e-9 THEN avg(gap) / (stddev_samp(gap) / sqrt(count(*))) END AS t_value
FROM s GROUP BY ALL
"""


def school_value_added(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each school lies above or below what its tests, student groups and intake lead one to expect.

    Scores are taken relative to the mean of their test and student group.  The
    expectation is a regression on the intake with one point per school, weighted
    by its scores; fitted values are unique even if the intake columns overlap.
    """
    checkpoint_dir(spark)
    profiles = load(spark, base_dir, "school_profiles").select("school", *INTAKE).dropna().dropDuplicates(["school"])
    rows = training_rows(spark, base_dir).join(profiles, "school")
    usual = rows.groupBy("subgroup_name", "assessment_name").agg(F.avg("percent_proficient")).toDF("subgroup", "test", "usual")
    same = F.col("subgroup_name").eqNullSafe(F.col("subgroup")) & F.col("assessment_name").eqNullSafe(F.col("test"))
    points = rows.join(usual, same).groupBy("school").agg(
        F.count(F.lit(1)).alias("scores"), F.avg(F.col("percent_proficient") - F.col("usual")).alias("observed"),
        *[F.first(c).alias(c) for c in INTAKE]).checkpoint()
    totals = points.agg(*[(F.sum(F.col("scores") * F.col(c)) / F.sum("scores")).alias(c) for c in INTAKE]).first()
    terms = {"one": F.lit(1.0), **{c: F.col(c) - F.lit(totals[c] or 0.0) for c in INTAKE}}
    _, m, _ = gram(points, {**terms, "observed": F.col("observed")}, F.col("scores"))[()]
    size = np.sqrt(np.where(np.diag(m)[:-1] > 0, np.diag(m)[:-1], 1.0))
    slopes = solve_min_norm(m[:-1, :-1] / np.outer(size, size), m[:-1, -1] / size) / size
    expected = sum((F.lit(float(b)) * x for b, x in zip(slopes, terms.values())), F.lit(0.0))
    return points.select("school", "scores", "observed", expected.alias("expected"), (F.col("observed") - expected).alias("value_added"))
