"""Proficiency prediction contest: baselines, scoring, validation, resampling.

Tables: ``proficiency_train`` (labelled assessments), ``proficiency_test``
(rows to predict), ``proficiency_key`` (hidden answers with a public or
private board), ``school_profiles`` (school covariates) and ``submissions``
(uploaded prediction files, one row per line).

Shared rules:

* Training rows are labelled rows with exact repeats counted once.
* Within an upload ``(team, entry)`` an id given several times keeps its
  mean prediction, and NaN counts as null.
* The contest closes at :data:`DEADLINE`; later uploads are late.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import hash64, poisson1, uniform
from ..operators.ordering import after_cut, hash_rank_cuts
from ..sources.tables import load

DEADLINE = "2025-05-14 23:55:00"
#: Mean squared error that earns no credit on the public board, unless another is given.
BASELINE_MSE = 700.703
GROUP_KEYS = ["county", "subgroup_name", "assessment_name"]


# ---------------------------------------------------------------- shared rows
def training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled training assessments, exact repeats once (copies share an id)."""
    tr = load(spark, base_dir, "proficiency_train")
    return tr.where(F.col("percent_proficient").isNotNull()).dropDuplicates(["assessment_id"])


def _scalar(df: DataFrame, expr: Column):
    return df.agg(expr.alias("v")).first()["v"]


def _clean(col: Column) -> Column:
    """NaN counts as null."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def upload_predictions(subs: DataFrame) -> DataFrame:
    """One mean prediction per upload and id: (team, entry, assessment_id, p)."""
    return subs.groupBy("team", "entry", "assessment_id").agg(
        F.avg(_clean(F.col("percent_proficient"))).alias("p")
    )


def uploads(subs: DataFrame) -> DataFrame:
    """One row per upload with its time, selection flag and lateness."""
    return subs.groupBy("team", "entry").agg(
        F.max("submitted_at").alias("submitted_at"),
        F.max(F.col("selected").cast("int")).cast("boolean").alias("selected"),
        (F.max("submitted_at") > F.lit(DEADLINE).cast("timestamp_ntz")).alias("late"),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV folder at ``path`` (overwritten)."""
    df.write.mode("overwrite").option("header", True).csv(path)


# ------------------------------------------------------------------ baselines
def constant_baseline(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict every test row with the mean training proficiency."""
    m = _scalar(training_rows(spark, base_dir), F.avg("percent_proficient"))
    test = load(spark, base_dir, "proficiency_test")
    out = test.select("assessment_id", F.lit(m).cast("double").alias("percent_proficient"))
    if out_dir:
        write_csv(out, f"{out_dir}/constant_submission")
    return out


CONSTANT_BASELINE_SQL = """
WITH tr AS (SELECT DISTINCT * FROM proficiency_train WHERE percent_proficient IS NOT NULL)
SELECT t.assessment_id, (SELECT avg(percent_proficient) FROM tr) AS percent_proficient
FROM proficiency_test t
"""


def county_group_means(spark: SparkSession, base_dir: str) -> tuple[DataFrame, float]:
    """The fitted county model: mean per (county, subgroup, test), and the
    overall training mean used for groups never seen in training.

    Aggregating before the join keeps the join to one row per group.
    """
    tr = training_rows(spark, base_dir)
    m = _scalar(tr, F.avg("percent_proficient"))
    prof = load(spark, base_dir, "school_profiles").select("school", "county")
    g = (
        tr.join(prof, "school")
        .groupBy(*GROUP_KEYS)
        .agg(F.avg("percent_proficient").alias("g"))
    )
    return g, m


def county_predictions(spark: SparkSession, base_dir: str, keep_unprofiled: bool = False) -> DataFrame:
    """County-group predictions for test rows: assessment_id, county, p, fallback."""
    g, m = county_group_means(spark, base_dir)
    prof = load(spark, base_dir, "school_profiles").select("school", "county")
    test = load(spark, base_dir, "proficiency_test")
    joined = test.join(prof, "school", "left" if keep_unprofiled else "inner")
    return joined.join(g, GROUP_KEYS, "left").select(
        "assessment_id",
        "county",
        "subgroup_name",
        "assessment_name",
        F.coalesce(F.col("g"), F.lit(m)).alias("percent_proficient"),
        F.col("g").isNull().alias("fallback"),
    )


def county_mean_baseline(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict each test row by the training mean of its county, student group
    and test; unseen groups fall back to the overall training mean.  Test rows
    whose school has no profile are dropped (and counted when writing)."""
    pred = county_predictions(spark, base_dir).select(
        "assessment_id", "county", "percent_proficient", "fallback"
    )
    if out_dir:
        write_csv(pred.select("assessment_id", "percent_proficient"), f"{out_dir}/county_submission")
        test = load(spark, base_dir, "proficiency_test")
        prof = load(spark, base_dir, "school_profiles").select("school")
        dropped = test.join(prof, "school", "left_anti").count()
        write_csv(
            spark.createDataFrame([(dropped,)], "dropped_test_rows long"),
            f"{out_dir}/county_submission_report",
        )
    return pred


COUNTY_MEAN_BASELINE_SQL = """
WITH tr AS (SELECT DISTINCT * FROM proficiency_train WHERE percent_proficient IS NOT NULL),
m AS (SELECT avg(percent_proficient) AS m FROM tr),
g AS (SELECT p.county, t.subgroup_name, t.assessment_name, avg(t.percent_proficient) AS g
      FROM tr t JOIN school_profiles p ON p.school = t.school GROUP BY 1, 2, 3)
SELECT t.assessment_id, p.county, coalesce(g.g, m.m) AS percent_proficient, g.g IS NULL AS fallback
FROM proficiency_test t JOIN school_profiles p ON p.school = t.school
LEFT JOIN g ON g.county = p.county AND g.subgroup_name = t.subgroup_name
           AND g.assessment_name = t.assessment_name
CROSS JOIN m
"""


# --------------------------------------------------------------- cross-check
def compare_uploads(subs: DataFrame, a: tuple[str, int], b: tuple[str, int], tol: float = 1e-8) -> DataFrame:
    """Agreement of two prediction sets over the same ids (one row)."""
    preds = upload_predictions(subs)

    def side(key, name):
        return preds.where((F.col("team") == key[0]) & (F.col("entry") == key[1])).select(
            "assessment_id", F.col("p").alias(name)
        )

    j = side(a, "pa").withColumn("in_a", F.lit(True)).join(
        side(b, "pb").withColumn("in_b", F.lit(True)), "assessment_id", "full"
    )
    both = F.col("in_a").isNotNull() & F.col("in_b").isNotNull()
    res = j.agg(
        F.count(F.col("in_a")).alias("rows_a"),
        F.count(F.col("in_b")).alias("rows_b"),
        F.count(F.when(F.col("in_b").isNull(), 1)).alias("only_a"),
        F.count(F.when(F.col("in_a").isNull(), 1)).alias("only_b"),
        F.count(F.when(both, 1)).alias("both"),
        F.count(F.when(both & (F.col("pa").isNull() != F.col("pb").isNull()), 1)).alias("null_mismatch"),
        F.max(F.when(both, F.abs(F.col("pa") - F.col("pb")))).alias("max_abs_diff"),
    )
    return res.withColumn(
        "agree",
        (F.col("rows_a") == F.col("rows_b"))
        & (F.col("only_a") == 0)
        & (F.col("only_b") == 0)
        & (F.col("null_mismatch") == 0)
        & F.coalesce(F.col("max_abs_diff") <= F.lit(tol), F.lit(True)),
    )


def default_crosscheck_pair(subs: DataFrame) -> tuple[tuple[str, int], tuple[str, int]]:
    """The two earliest uploads of the team with the most uploads (its first
    two files), a natural pair to compare."""
    up = subs.select("team", "entry").distinct()
    top = up.groupBy("team").count().orderBy(F.desc("count"), "team").first()["team"]
    entries = [r["entry"] for r in up.where(F.col("team") == top).orderBy("entry").limit(2).collect()]
    if len(entries) == 1:
        entries = entries * 2
    return (top, entries[0]), (top, entries[1])


def prediction_crosscheck(
    spark: SparkSession, base_dir: str, a=None, b=None, tol: float = 1e-8, fail: bool = False
) -> DataFrame:
    """Check two uploads for agreement; with ``fail=True`` raise when they differ."""
    subs = load(spark, base_dir, "submissions")
    if a is None or b is None:
        a, b = default_crosscheck_pair(subs)
    res = compare_uploads(subs, a, b, tol)
    if fail and not res.first()["agree"]:
        raise AssertionError(f"uploads {a} and {b} disagree")
    return res


# ---------------------------------------------------------------- leaderboard
def scored_uploads(spark: SparkSession, base_dir: str, drop_late: bool = True) -> DataFrame:
    """Every upload with validity and public/private MSE against the key."""
    subs = load(spark, base_dir, "submissions")
    key = load(spark, base_dir, "proficiency_key")
    n_key = key.count()
    up = uploads(subs)
    if drop_late:
        up = up.where(~F.col("late"))
    scored = (
        upload_predictions(subs)
        .join(key.select("assessment_id", F.col("percent_proficient").alias("y"), "board"), "assessment_id")
        .groupBy("team", "entry")
        .agg(
            F.count("p").alias("matched_nonnull"),
            F.avg(F.when(F.col("board") == "public", (F.col("y") - F.col("p")) ** 2)).alias("pub"),
            F.avg(F.when(F.col("board") == "private", (F.col("y") - F.col("p")) ** 2)).alias("priv"),
        )
    )
    j = up.join(scored, ["team", "entry"], "left")
    valid = F.coalesce(F.col("matched_nonnull") == F.lit(n_key), F.lit(False))
    return j.select(
        "team",
        "entry",
        "submitted_at",
        "selected",
        valid.alias("valid"),
        F.when(valid, F.col("pub")).alias("public_mse"),
        F.when(valid, F.col("priv")).alias("private_mse"),
    )


def with_final_choice(scored: DataFrame) -> DataFrame:
    """Mark each team's final upload: the valid selected one with the lowest
    private error, else the valid one with the lowest public error."""
    cls = (
        F.when(F.col("valid") & F.col("selected"), 0).when(F.col("valid"), 1).otherwise(2)
    )
    err = F.when(F.col("valid") & F.col("selected"), F.col("private_mse")).otherwise(F.col("public_mse"))
    w = Window.partitionBy("team").orderBy(cls, err.asc_nulls_last(), "entry")
    return scored.withColumn("final", (F.row_number().over(w) == 1) & (cls < 2))


def leaderboard(
    spark: SparkSession, base_dir: str, base: float = BASELINE_MSE, alpha: float = 1.0
) -> DataFrame:
    """Score on-time uploads, pick each team's final one and grade it:
    50 (1 + ((base - mse)/(base - best))^alpha) on the private board."""
    s = with_final_choice(scored_uploads(spark, base_dir))
    best = _scalar(s.where("final"), F.min("private_mse"))
    mse = F.col("private_mse")
    if best is None or base == best:
        score = F.lit(None).cast("double")
    else:
        ratio = (F.lit(base) - mse) / F.lit(base - best)
        score = F.when(mse > F.lit(base), None).otherwise(50.0 * (1.0 + F.pow(ratio, F.lit(alpha))))
    finals = s.where("final").select(
        "team", "entry", F.rank().over(Window.orderBy(mse)).alias("rank")
    )
    return (
        s.join(finals, ["team", "entry"], "left")
        .select(
            "team",
            "entry",
            "submitted_at",
            "valid",
            "public_mse",
            "private_mse",
            "final",
            F.when(F.col("final"), score).alias("score"),
            F.col("rank").cast("int").alias("rank"),
        )
    )


def final_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """(team, assessment_id, p) of each team's final upload."""
    subs = load(spark, base_dir, "submissions")
    finals = with_final_choice(scored_uploads(spark, base_dir)).where("final").select("team", "entry")
    return upload_predictions(subs).join(finals, ["team", "entry"]).select("team", "assessment_id", "p")


def submission_vote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average (and median) of the teams' final uploads per key id."""
    key = load(spark, base_dir, "proficiency_key").select("assessment_id")
    fp = final_predictions(spark, base_dir).where(F.col("p").isNotNull())
    agg = fp.groupBy("assessment_id").agg(
        F.count("p").alias("n"),
        F.avg("p").alias("mean_prediction"),
        F.percentile(F.col("p"), F.lit(0.5)).alias("median_prediction"),
    )
    return key.join(agg, "assessment_id", "left").select(
        "assessment_id",
        F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("n_models"),
        "mean_prediction",
        "median_prediction",
    )


# ------------------------------------------------------------ error reports
def regression_metrics_by_group(spark: SparkSession, base_dir: str, delta: float = 5.0, tau: float = 0.9) -> DataFrame:
    """Per upload and student group: MSE, RMSE, MAE, MAPE, R-squared, Huber
    (delta) and pinball (tau) loss against the answer key."""
    subs = load(spark, base_dir, "submissions")
    key = load(spark, base_dir, "proficiency_key").select("assessment_id", F.col("percent_proficient").alias("y"))
    test = load(spark, base_dir, "proficiency_test").select("assessment_id", "subgroup_name")
    rows = (
        upload_predictions(subs)
        .where(F.col("p").isNotNull())
        .join(key, "assessment_id")
        .join(test, "assessment_id")
        .withColumn("e", F.col("y") - F.col("p"))
    )
    return regression_metrics(rows, ["team", "entry", "subgroup_name"], delta, tau)


def regression_metrics(rows: DataFrame, by: list[str], delta: float = 5.0, tau: float = 0.9) -> DataFrame:
    """One aggregate per group over rows holding y and e = y - prediction."""
    e, y = F.col("e"), F.col("y")
    ae = F.abs(e)
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(ae).alias("mae"),
        F.avg(F.when(y != 0, ae / F.abs(y))).alias("mape"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
        F.avg(F.when(ae <= delta, e * e / 2).otherwise(delta * (ae - delta / 2))).alias("huber"),
        F.avg(F.greatest(tau * e, (tau - 1) * e)).alias("pinball"),
    )
    return agg.select(
        *by,
        "n",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        "mape",
        F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
        "huber",
        "pinball",
    )


REGRESSION_METRICS_BY_GROUP_SQL = """
WITH p AS (SELECT team, entry, assessment_id,
                  avg(CASE WHEN isnan(percent_proficient) THEN NULL ELSE percent_proficient END) AS p
           FROM submissions GROUP BY 1, 2, 3),
r AS (SELECT p.team, p.entry, t.subgroup_name, k.percent_proficient AS y, k.percent_proficient - p.p AS e
      FROM p JOIN proficiency_key k ON k.assessment_id = p.assessment_id
      JOIN proficiency_test t ON t.assessment_id = p.assessment_id
      WHERE p.p IS NOT NULL)
SELECT team, entry, subgroup_name, count(*) AS n, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
       avg(abs(e)) AS mae, avg(CASE WHEN y <> 0 THEN abs(e) / abs(y) END) AS mape,
       CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum(e * e) / (var_pop(y) * count(*)) END AS r2,
       avg(CASE WHEN abs(e) <= 5 THEN e * e / 2 ELSE 5 * (abs(e) - 2.5) END) AS huber,
       avg(greatest(0.9 * e, -0.1 * e)) AS pinball
FROM r GROUP BY 1, 2, 3
"""


def residual_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Systematic error of the county baseline by student group and by decade
    of the true score."""
    pred = county_predictions(spark, base_dir)
    key = load(spark, base_dir, "proficiency_key").select("assessment_id", F.col("percent_proficient").alias("y"))
    r = pred.join(key, "assessment_id").withColumn("r", F.col("y") - F.col("percent_proficient"))
    band = F.least(F.floor(F.col("y") / 10) * 10, F.lit(90)).cast("int").cast("string")
    sliced = r.select(
        F.explode(
            F.array(
                F.struct(F.lit("subgroup").alias("by"), F.col("subgroup_name").alias("level")),
                F.struct(F.lit("truth_band").alias("by"), band.alias("level")),
            )
        ).alias("s"),
        "r",
    )
    return sliced.groupBy(F.col("s.by").alias("by"), F.col("s.level").alias("level")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("r").alias("mean_residual"),
        F.stddev_samp("r").alias("sd_residual"),
        F.avg(F.abs("r")).alias("mean_abs_residual"),
    )


RESIDUAL_AUDIT_SQL = (
    "WITH pred AS (" + COUNTY_MEAN_BASELINE_SQL + """),
r AS (SELECT t.subgroup_name, k.percent_proficient AS y, k.percent_proficient - pred.percent_proficient AS r
      FROM pred JOIN proficiency_key k ON k.assessment_id = pred.assessment_id
      JOIN proficiency_test t ON t.assessment_id = pred.assessment_id),
s AS (SELECT 'subgroup' AS "by", subgroup_name AS level, r FROM r
      UNION ALL
      SELECT 'truth_band', CAST(CAST(least(floor(y / 10) * 10, 90) AS INTEGER) AS VARCHAR), r FROM r)
SELECT "by", level, count(*) AS n, avg(r) AS mean_residual, stddev_samp(r) AS sd_residual,
       avg(abs(r)) AS mean_abs_residual
FROM s GROUP BY 1, 2
"""
)


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank the overall-mean, school-mean and county-group-mean predictors on
    the public, private and combined boards."""
    tr = training_rows(spark, base_dir)
    m = _scalar(tr, F.avg("percent_proficient"))
    school = tr.groupBy("school").agg(F.avg("percent_proficient").alias("school_mean"))
    county = county_predictions(spark, base_dir, keep_unprofiled=True).select(
        "assessment_id", F.col("percent_proficient").alias("county_mean")
    )
    test = load(spark, base_dir, "proficiency_test").select("assessment_id", "school")
    key = load(spark, base_dir, "proficiency_key").select(
        "assessment_id", F.col("percent_proficient").alias("y"), "board"
    )
    rows = (
        key.join(test, "assessment_id", "left")
        .join(school, "school", "left")
        .join(county, "assessment_id", "left")
    )
    long = rows.select(
        "y",
        F.explode(F.array(F.col("board"), F.lit("all"))).alias("board"),
        F.col("school_mean"),
        F.col("county_mean"),
    ).select(
        "y",
        "board",
        F.explode(
            F.array(
                F.struct(F.lit("constant").alias("model"), F.lit(m).cast("double").alias("p")),
                F.struct(F.lit("school_mean").alias("model"), F.coalesce("school_mean", F.lit(m)).alias("p")),
                F.struct(F.lit("county_mean").alias("model"), F.coalesce("county_mean", F.lit(m)).alias("p")),
            )
        ).alias("mp"),
    )
    e = F.col("y") - F.col("mp.p")
    agg = long.groupBy(F.col("mp.model").alias("model"), "board").agg(
        F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae")
    )
    return agg.select(
        "model",
        "board",
        "n",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        F.rank().over(Window.partitionBy("board").orderBy("mse")).cast("int").alias("rank"),
    )


MODEL_COMPARISON_SQL = """
WITH tr AS (SELECT DISTINCT * FROM proficiency_train WHERE percent_proficient IS NOT NULL),
m AS (SELECT avg(percent_proficient) AS m FROM tr),
sm AS (SELECT school, avg(percent_proficient) AS school_mean FROM tr GROUP BY 1),
g AS (SELECT p.county, t.subgroup_name, t.assessment_name, avg(t.percent_proficient) AS g
      FROM tr t JOIN school_profiles p ON p.school = t.school GROUP BY 1, 2, 3),
rows AS (
  SELECT k.percent_proficient AS y, k.board, m.m AS constant,
         coalesce(sm.school_mean, m.m) AS school_mean, coalesce(g.g, m.m) AS county_mean
  FROM proficiency_key k
  LEFT JOIN proficiency_test t ON t.assessment_id = k.assessment_id
  LEFT JOIN school_profiles p ON p.school = t.school
  LEFT JOIN sm ON sm.school = t.school
  LEFT JOIN g ON g.county = p.county AND g.subgroup_name = t.subgroup_name
             AND g.assessment_name = t.assessment_name
  CROSS JOIN m),
boards AS (SELECT *, board AS b FROM rows UNION ALL SELECT *, 'all' AS b FROM rows),
long AS (SELECT 'constant' AS model, b AS board, y, constant AS p FROM boards
         UNION ALL SELECT 'school_mean', b, y, school_mean FROM boards
         UNION ALL SELECT 'county_mean', b, y, county_mean FROM boards),
agg AS (SELECT model, board, count(*) AS n, avg((y - p) * (y - p)) AS mse, avg(abs(y - p)) AS mae
        FROM long GROUP BY 1, 2)
SELECT model, board, n, mse, sqrt(mse) AS rmse, mae,
       CAST(rank() OVER (PARTITION BY board ORDER BY mse) AS INTEGER) AS rank
FROM agg
"""


def shrunk_school_means(spark: SparkSession, base_dir: str, clamp: float = 10.0, alpha: float = 1.0) -> DataFrame:
    """Per-school all-student means shrunk toward the overall mean by a
    positive-part, clamped, ridge (1 + alpha) and plug-in oracle rule."""
    rows = training_rows(spark, base_dir).where(F.col("subgroup_name") == "All Students")
    mu = _scalar(rows, F.avg("percent_proficient"))
    per = rows.groupBy("school").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("percent_proficient").alias("xbar"),
        F.var_samp("percent_proficient").alias("s2"),
    )
    d = F.col("xbar") - F.lit(mu)
    oracle = (
        F.when(F.col("s2").isNull(), None)
        .when(d == 0, F.lit(mu))
        .otherwise(F.lit(mu) + d * d * d / (d * d + F.col("s2") / F.col("n")))
    )
    return per.select(
        "school",
        "n",
        "xbar",
        "s2",
        (F.lit(mu) + F.greatest(d, F.lit(0.0))).alias("positive_part"),
        (F.lit(mu) + F.least(F.greatest(d, F.lit(-clamp)), F.lit(clamp))).alias("clamped"),
        (F.lit(mu) + d / (1 + alpha)).alias("ridge"),
        oracle.alias("oracle"),
    )


SHRUNK_SCHOOL_MEANS_SQL = """
WITH r AS (SELECT DISTINCT * FROM proficiency_train
           WHERE percent_proficient IS NOT NULL AND subgroup_name = 'All Students'),
mu AS (SELECT avg(percent_proficient) AS mu FROM r),
per AS (SELECT school, count(*) AS n, avg(percent_proficient) AS xbar, var_samp(percent_proficient) AS s2
        FROM r GROUP BY 1)
SELECT school, n, xbar, s2, mu + greatest(xbar - mu, 0) AS positive_part,
       mu + least(greatest(xbar - mu, -10), 10) AS clamped, mu + (xbar - mu) / 2 AS ridge,
       CASE WHEN s2 IS NULL THEN NULL WHEN xbar - mu = 0 THEN mu
            ELSE mu + power(xbar - mu, 3) / (power(xbar - mu, 2) + s2 / n) END AS oracle
FROM per CROSS JOIN mu
"""


def school_assessment_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every profiled school x student group x test, with training and test
    row counts (0 when unobserved).

    The group and test vocabularies are small categorical sets; they are
    attached to each school as a literal array and exploded, so no join of
    two large sides is needed.
    """
    tr = load(spark, base_dir, "proficiency_train").dropDuplicates(["assessment_id"])
    te = load(spark, base_dir, "proficiency_test")
    both = tr.select("subgroup_name", "assessment_name").unionByName(te.select("subgroup_name", "assessment_name"))
    groups = sorted(r[0] for r in both.select("subgroup_name").distinct().collect())
    tests = sorted(r[0] for r in both.select("assessment_name").distinct().collect())
    combos = F.array(
        *[F.struct(F.lit(g).alias("subgroup_name"), F.lit(t).alias("assessment_name")) for g in groups for t in tests]
    )
    schools = load(spark, base_dir, "school_profiles").select("school")
    grid = schools.select("school", F.inline(combos))
    keys = ["school", "subgroup_name", "assessment_name"]
    trc = tr.groupBy(*keys).agg(F.count(F.lit(1)).alias("train_rows"))
    tec = te.groupBy(*keys).agg(F.count(F.lit(1)).alias("test_rows"))
    return grid.join(trc, keys, "left").join(tec, keys, "left").select(
        *keys,
        F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
    )


SCHOOL_ASSESSMENT_GRID_SQL = """
WITH tr AS (SELECT DISTINCT * FROM proficiency_train),
g AS (SELECT subgroup_name FROM tr UNION SELECT subgroup_name FROM proficiency_test),
a AS (SELECT assessment_name FROM tr UNION SELECT assessment_name FROM proficiency_test),
trc AS (SELECT school, subgroup_name, assessment_name, count(*) AS c FROM tr GROUP BY 1, 2, 3),
tec AS (SELECT school, subgroup_name, assessment_name, count(*) AS c FROM proficiency_test GROUP BY 1, 2, 3)
SELECT s.school, g.subgroup_name, a.assessment_name,
       coalesce(trc.c, 0) AS train_rows, coalesce(tec.c, 0) AS test_rows
FROM school_profiles s CROSS JOIN g CROSS JOIN a
LEFT JOIN trc ON trc.school = s.school AND trc.subgroup_name = g.subgroup_name AND trc.assessment_name = a.assessment_name
LEFT JOIN tec ON tec.school = s.school AND tec.subgroup_name = g.subgroup_name AND tec.assessment_name = a.assessment_name
"""


# ---------------------------------------------------------------- validation
LINE_PROBLEMS = ["unknown_id", "repeated_id", "missing_value", "out_of_range"]


def checked_lines(subs: DataFrame, test: DataFrame) -> DataFrame:
    """Every upload line with a flag for each of :data:`LINE_PROBLEMS`, and whether its id is ``known``."""
    test_ids = test.select("assessment_id").withColumn("_known", F.lit(True))
    p = F.col("percent_proficient")
    lines = (
        subs.join(test_ids, "assessment_id", "left")
        .withColumn("_n_id", F.count(F.lit(1)).over(Window.partitionBy("team", "entry", "assessment_id")))
        .select(
            "team",
            "entry",
            "assessment_id",
            "submitted_at",
            F.col("_known").isNull().alias("unknown_id"),
            (F.col("_n_id") > 1).alias("repeated_id"),
            (p.isNull() | F.isnan(p)).alias("missing_value"),
            (~F.isnan(p) & ((p < 0) | (p > 100))).alias("out_of_range"),
            F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
        )
    )
    return lines.withColumn("out_of_range", F.coalesce("out_of_range", F.lit(False)))


def submission_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every upload line against the test set; count problems per
    upload and (with ``out_dir``) write the quarantined lines with reasons."""
    subs = load(spark, base_dir, "submissions")
    test = load(spark, base_dir, "proficiency_test")
    n_test = test.count()
    lines = checked_lines(subs, test)
    per = lines.groupBy("team", "entry").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("unknown_id").cast("long")).alias("unknown_id"),
        F.sum(F.col("repeated_id").cast("long")).alias("repeated_id"),
        F.sum(F.col("missing_value").cast("long")).alias("missing_value"),
        F.sum(F.col("out_of_range").cast("long")).alias("out_of_range"),
        F.count_distinct(F.when(F.col("known"), F.col("assessment_id"))).alias("_known_ids"),
        (F.max("submitted_at") > F.lit(DEADLINE).cast("timestamp_ntz")).alias("late"),
    )
    out = per.select(
        "team",
        "entry",
        "lines",
        "unknown_id",
        "repeated_id",
        "missing_value",
        "out_of_range",
        (F.lit(n_test) - F.col("_known_ids")).alias("missing_ids"),
        "late",
    ).withColumn(
        "accepted",
        (F.col("missing_ids") == 0)
        & (F.col("unknown_id") == 0)
        & (F.col("repeated_id") == 0)
        & (F.col("missing_value") == 0)
        & ~F.col("late"),
    )
    if out_dir:
        reasons = F.filter(
            F.array(
                *[F.when(F.col(c), F.lit(c)) for c in LINE_PROBLEMS]
            ),
            lambda x: x.isNotNull(),
        )
        q = lines.select("team", "entry", "assessment_id", F.explode(reasons).alias("reason"))
        q.write.mode("overwrite").parquet(f"{out_dir}/quarantined_lines")
    return out


SUBMISSION_VALIDATION_SQL = """
WITH t AS (SELECT assessment_id FROM proficiency_test),
l AS (SELECT s.team, s.entry, s.assessment_id, s.submitted_at, s.percent_proficient AS p,
             t.assessment_id IS NOT NULL AS known,
             count(*) OVER (PARTITION BY s.team, s.entry, s.assessment_id) AS n_id
      FROM submissions s LEFT JOIN t ON t.assessment_id = s.assessment_id),
per AS (SELECT team, entry, count(*) AS lines,
               sum(CASE WHEN NOT known THEN 1 ELSE 0 END) AS unknown_id,
               sum(CASE WHEN n_id > 1 THEN 1 ELSE 0 END) AS repeated_id,
               sum(CASE WHEN p IS NULL OR isnan(p) THEN 1 ELSE 0 END) AS missing_value,
               sum(CASE WHEN p IS NOT NULL AND NOT isnan(p) AND (p < 0 OR p > 100) THEN 1 ELSE 0 END) AS out_of_range,
               count(DISTINCT CASE WHEN known THEN assessment_id END) AS known_ids,
               max(submitted_at) > TIMESTAMP '2025-05-14 23:55:00' AS late
        FROM l GROUP BY 1, 2)
SELECT team, entry, lines, unknown_id, repeated_id, missing_value, out_of_range,
       (SELECT count(*) FROM t) - known_ids AS missing_ids, late,
       ((SELECT count(*) FROM t) - known_ids = 0 AND unknown_id = 0 AND repeated_id = 0
        AND missing_value = 0 AND NOT late) AS accepted
FROM per
"""


def fairness_gaps(
    spark: SparkSession,
    base_dir: str,
    group_a: str = "Economically Disadvantaged",
    group_b: str = "Not Economically Disadvantaged",
    cut: float = 50.0,
) -> DataFrame:
    """Demographic-parity and equal-opportunity gaps per upload between two
    student groups; a score at or above ``cut`` counts as positive."""
    subs = load(spark, base_dir, "submissions")
    key = load(spark, base_dir, "proficiency_key").select("assessment_id", F.col("percent_proficient").alias("y"))
    test = load(spark, base_dir, "proficiency_test").select("assessment_id", "subgroup_name")
    rows = (
        upload_predictions(subs)
        .where(F.col("p").isNotNull())
        .join(key, "assessment_id")
        .join(test.where(F.col("subgroup_name").isin(group_a, group_b)), "assessment_id")
    )
    pos, pred = F.col("y") >= cut, F.col("p") >= cut

    def rates(name, g):
        ing = F.col("subgroup_name") == g
        return [
            F.try_divide(F.count(F.when(ing & pred, 1)), F.count(F.when(ing, 1)).cast("double")).alias(
                f"positive_rate_{name}"
            ),
            F.try_divide(F.count(F.when(ing & pred & pos, 1)), F.count(F.when(ing & pos, 1)).cast("double")).alias(
                f"tpr_{name}"
            ),
        ]

    agg = rows.groupBy("team", "entry").agg(*rates("a", group_a), *rates("b", group_b))
    return subs.select("team", "entry").distinct().join(agg, ["team", "entry"], "left").select(
        "team",
        "entry",
        "positive_rate_a",
        "positive_rate_b",
        "tpr_a",
        "tpr_b",
        (F.col("positive_rate_a") - F.col("positive_rate_b")).alias("parity_gap"),
        (F.col("tpr_a") - F.col("tpr_b")).alias("opportunity_gap"),
    )


FAIRNESS_GAPS_SQL = """
WITH p AS (SELECT team, entry, assessment_id,
                  avg(CASE WHEN isnan(percent_proficient) THEN NULL ELSE percent_proficient END) AS p
           FROM submissions GROUP BY 1, 2, 3),
r AS (SELECT p.team, p.entry, t.subgroup_name AS g, k.percent_proficient >= 50 AS pos, p.p >= 50 AS pred
      FROM p JOIN proficiency_key k ON k.assessment_id = p.assessment_id
      JOIN proficiency_test t ON t.assessment_id = p.assessment_id
      WHERE p.p IS NOT NULL AND t.subgroup_name IN ('Economically Disadvantaged', 'Not Economically Disadvantaged')),
a AS (SELECT team, entry,
        count(CASE WHEN g = 'Economically Disadvantaged' AND pred THEN 1 END)
          / nullif(count(CASE WHEN g = 'Economically Disadvantaged' THEN 1 END), 0)::DOUBLE AS positive_rate_a,
        count(CASE WHEN g = 'Not Economically Disadvantaged' AND pred THEN 1 END)
          / nullif(count(CASE WHEN g = 'Not Economically Disadvantaged' THEN 1 END), 0)::DOUBLE AS positive_rate_b,
        count(CASE WHEN g = 'Economically Disadvantaged' AND pred AND pos THEN 1 END)
          / nullif(count(CASE WHEN g = 'Economically Disadvantaged' AND pos THEN 1 END), 0)::DOUBLE AS tpr_a,
        count(CASE WHEN g = 'Not Economically Disadvantaged' AND pred AND pos THEN 1 END)
          / nullif(count(CASE WHEN g = 'Not Economically Disadvantaged' AND pos THEN 1 END), 0)::DOUBLE AS tpr_b
      FROM r GROUP BY 1, 2)
SELECT *, positive_rate_a - positive_rate_b AS parity_gap, tpr_a - tpr_b AS opportunity_gap
FROM (SELECT DISTINCT team, entry FROM submissions) LEFT JOIN a USING (team, entry)
"""


def proficiency_histogram(spark: SparkSession, base_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width bin counts of training scores per student group, empty
    bins included."""
    tr = training_rows(spark, base_dir)
    stats = tr.agg(F.min("percent_proficient").alias("lo"), F.max("percent_proficient").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    width = (hi - lo) / bins
    y = F.col("percent_proficient")
    b = F.lit(0) if width == 0 else F.least(F.floor((y - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    counts = tr.groupBy("subgroup_name", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = tr.select("subgroup_name").distinct().select(
        "subgroup_name", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    bin_lo = F.lit(lo) + F.col("bin") * F.lit(width)
    return grid.join(counts, ["subgroup_name", "bin"], "left").select(
        "subgroup_name",
        F.col("bin").cast("int").alias("bin"),
        bin_lo.alias("bin_lo"),
        (bin_lo + F.lit(width)).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


PROFICIENCY_HISTOGRAM_SQL = """
WITH tr AS (SELECT DISTINCT * FROM proficiency_train WHERE percent_proficient IS NOT NULL),
s AS (SELECT min(percent_proficient) AS lo, max(percent_proficient) AS hi,
             (max(percent_proficient) - min(percent_proficient)) / 30 AS w FROM tr),
b AS (SELECT subgroup_name,
             CASE WHEN s.w = 0 THEN 0 ELSE least(CAST(floor((percent_proficient - s.lo) / s.w) AS INTEGER), 29) END AS bin
      FROM tr CROSS JOIN s),
c AS (SELECT subgroup_name, bin, count(*) AS c FROM b GROUP BY 1, 2),
g AS (SELECT DISTINCT subgroup_name FROM tr),
grid AS (SELECT g.subgroup_name, r.range AS bin FROM g CROSS JOIN range(0, 30) r)
SELECT grid.subgroup_name, CAST(grid.bin AS INTEGER) AS bin, s.lo + grid.bin * s.w AS bin_lo,
       s.lo + grid.bin * s.w + s.w AS bin_hi, coalesce(c.c, 0) AS count
FROM grid CROSS JOIN s LEFT JOIN c ON c.subgroup_name = grid.subgroup_name AND c.bin = grid.bin
"""


# ---------------------------------------------------------------- resampling
def exact_sample(spark: SparkSession, base_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, N) distinct training assessments, uniformly without
    replacement: the n smallest seeded hashes of the id (a distributed
    top-n, each task keeping at most n rows)."""
    pop = load(spark, base_dir, "proficiency_train").dropDuplicates(["assessment_id"])
    h = hash64(seed, "assessment_id")
    return pop.orderBy(h, "assessment_id").limit(n)


def fold_assignment(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Assign each distinct training id to one of k folds of sizes differing
    by at most one: folds are consecutive runs of the seeded hash order, cut
    at ranks floor(i N / k) found by radix selection."""
    ids = load(spark, base_dir, "proficiency_train").select("assessment_id").distinct()
    ids = ids.withColumn("_h", hash64(seed, "assessment_id"))
    n = ids.count()
    ranks = [i * n // k for i in range(1, k)]
    positive = [r for r in ranks if r > 0]
    cuts = dict(zip(positive, hash_rank_cuts(ids, "_h", "assessment_id", positive))) if positive else {}
    fold = F.lit(0)
    for r in ranks:
        fold = fold + (after_cut("_h", "assessment_id", cuts[r]).cast("int") if r > 0 else F.lit(1))
    return ids.select("assessment_id", fold.cast("int").alias("fold"))


def bootstrap_weights(spark: SparkSession, base_dir: str, replicates: int = 100, seed: int = 42) -> DataFrame:
    """Poisson(1) resampling weight of every distinct training id in each of
    B replicates; weight 0 marks the row out of bag."""
    ids = load(spark, base_dir, "proficiency_train").select("assessment_id").distinct()
    rep = ids.select("assessment_id", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"))
    w = poisson1(uniform(seed, "assessment_id", "replicate"))
    return rep.select("assessment_id", F.col("replicate").cast("int"), w.alias("weight")).withColumn(
        "oob", F.col("weight") == 0
    )


def minipatch_sets(
    spark: SparkSession,
    base_dir: str,
    patches: int = 50,
    row_frac: float = 0.1,
    col_frac: float = 0.5,
    seed: int = 42,
    covariates: list[str] | None = None,
) -> DataFrame:
    """B minipatches: each exactly round(row_frac n) schools and
    round(col_frac p) covariates, both drawn without replacement by the
    smallest seeded hashes within the patch."""
    covs = covariates or ["percent_econ_disadv", "percent_ell", "percent_swd", "attendance_rate",
                          "teacher_turnover_rate", "n_pupils"]
    schools = load(spark, base_dir, "school_profiles").select("school")
    n = schools.count()
    m_rows = max(1, int(math.floor(row_frac * n + 0.5))) if n else 0
    m_cols = int(math.floor(col_frac * len(covs) + 0.5))
    rows = schools.select("school", F.explode(F.sequence(F.lit(1), F.lit(patches))).alias("patch"))
    wr = Window.partitionBy("patch").orderBy(hash64(seed, "patch", "school"), "school")
    row_part = rows.withColumn("_r", F.row_number().over(wr)).where(F.col("_r") <= m_rows).select(
        F.col("patch").cast("int"), F.lit("row").alias("kind"), F.col("school").alias("member")
    )
    cols = spark.range(1, patches + 1).select(
        F.col("id").cast("int").alias("patch"), F.explode(F.array(*[F.lit(c) for c in covs])).alias("member")
    )
    wc = Window.partitionBy("patch").orderBy(hash64(seed, "patch", "member"), "member")
    col_part = cols.withColumn("_r", F.row_number().over(wc)).where(F.col("_r") <= m_cols).select(
        "patch", F.lit("column").alias("kind"), "member"
    )
    return row_part.unionByName(col_part)


# ----------------------------------------------------------------- blending
def _final_matrix(spark: SparkSession, base_dir: str, boards: list[str]):
    """Final uploads pivoted to one column per team over key ids."""
    fp = final_predictions(spark, base_dir)
    teams = sorted(r[0] for r in fp.select("team").distinct().collect())
    key = load(spark, base_dir, "proficiency_key").where(F.col("board").isin(boards))
    wide = fp.groupBy("assessment_id").pivot("team", teams).agg(F.first("p"))
    return key.join(wide, "assessment_id"), teams


def simplex_least_squares(q: np.ndarray, c: np.ndarray, iters: int = 20000, tol: float = 1e-13) -> np.ndarray:
    """Minimise w'Qw - 2c'w over the probability simplex by accelerated
    projected gradient, then polish on the support by an exact KKT solve."""
    k = len(c)
    lip = 2 * max(np.linalg.eigvalsh(q).max(), 1e-12)
    w = np.full(k, 1.0 / k)
    z, t = w.copy(), 1.0
    f = lambda v: v @ q @ v - 2 * c @ v
    for _ in range(iters):
        g = 2 * (q @ z - c)
        w_new = project_simplex(z - g / lip)
        t_new = (1 + math.sqrt(1 + 4 * t * t)) / 2
        z = w_new + (t - 1) / t_new * (w_new - w)
        if np.abs(w_new - w).sum() < tol:
            w = w_new
            break
        w, t = w_new, t_new
    support = w > 1e-10
    s = int(support.sum())
    kkt = np.zeros((s + 1, s + 1))
    kkt[:s, :s] = 2 * q[np.ix_(support, support)]
    kkt[:s, s] = 1
    kkt[s, :s] = 1
    rhs = np.concatenate([2 * c[support], [1.0]])
    sol = np.linalg.lstsq(kkt, rhs, rcond=None)[0][:s]
    if (sol >= 0).all():
        cand = np.zeros(k)
        cand[support] = sol
        if f(cand) <= f(w) + 1e-14:
            w = cand
    return w


def project_simplex(v: np.ndarray) -> np.ndarray:
    """Euclidean projection onto {w >= 0, sum w = 1}."""
    u = np.sort(v)[::-1]
    css = np.cumsum(u)
    ind = np.arange(1, len(v) + 1)
    cond = u - (css - 1) / ind > 0
    r = ind[cond][-1]
    theta = (css[cond][-1] - 1) / r
    return np.maximum(v - theta, 0)


def submission_stack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Convex blend weights of the final uploads fitted on the public board;
    the blend's private-board MSE is reported on the '_blend' row.  Without a
    valid upload that row is the only one, and its error is null.

    The only data reaching the Spark driver is the (teams + 1)^2 Gram matrix.
    """
    from ..operators.moments import gram

    mat, teams = _final_matrix(spark, base_dir, ["public", "private"])
    if not teams:
        return spark.createDataFrame([("_blend", None, None)], "team string, weight double, private_mse double")
    terms = {t: F.col(f"`{t}`") for t in teams}
    terms["y"] = F.col("percent_proficient")
    pub = gram(mat.where(F.col("board") == "public"), terms)[()]
    _, m, n = pub
    k = len(teams)
    q, c = m[:k, :k] / n, m[:k, k] / n
    w = simplex_least_squares(q, c)
    blend = sum((F.lit(float(w[i])) * F.col(f"`{t}`") for i, t in enumerate(teams)), F.lit(0.0))
    priv = _scalar(mat.where(F.col("board") == "private"), F.avg((F.col("percent_proficient") - blend) ** 2))
    rows = [(t, float(w[i]), None) for i, t in enumerate(teams)] + [("_blend", None, priv)]
    return spark.createDataFrame(rows, "team string, weight double, private_mse double")


def fair_weights(q: np.ndarray, c: np.ndarray, bias: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise w'Qw - 2c'w + penalty |bias'w| over the probability simplex.

    The penalty acts like a price on the bias, between -penalty and penalty.  The
    bias falls as the price rises: either an end of that range is right, or the
    price at which the bias is 0.  The bias is nearly always piecewise linear in
    the price, so straight lines find it quickly; every other step halves the range.
    """
    def at(price: float) -> tuple[np.ndarray, float]:
        w = simplex_least_squares(q, c - price * bias / 2)
        return w, float(bias @ w)

    low, high = -penalty, penalty
    (w_low, bias_low), (w_high, bias_high) = at(low), at(high)
    if bias_high >= 0:
        return w_high
    if bias_low <= 0:
        return w_low
    for step in range(80):
        part = 0.5 if step % 2 else bias_low / (bias_low - bias_high)
        middle = low + (high - low) * part
        w, left = at(middle)
        if abs(left) < 1e-10 or high - low < 1e-9 * penalty:
            break
        if left > 0:
            low, w_low, bias_low = middle, w, left
        else:
            high, w_high, bias_high = middle, w, left
    return w if abs(left) < 1e-10 else (w_high * bias_low - w_low * bias_high) / (bias_low - bias_high)


def fair_stack(spark: SparkSession, base_dir: str, penalty: float = 10.0) -> DataFrame:
    """Convex blend of the final uploads that also keeps its signed error alike for
    economically disadvantaged and other students.

    ``bias`` is the difference of mean errors on the public board; it is null if
    either group has no rows there, and then doesn't count.
    """
    from ..operators.moments import gram

    schema = "team string, weight double, bias double, private_mse double"
    mat, teams = _final_matrix(spark, base_dir, ["public", "private"])
    if not teams:
        return spark.createDataFrame([("_blend", None, None, None)], schema)
    groups = load(spark, base_dir, "proficiency_test").select("assessment_id", "subgroup_name").dropDuplicates(["assessment_id"])
    mat = mat.join(groups, "assessment_id", "left")
    public, y = mat.where(F.col("board") == "public"), F.col("percent_proficient")
    columns = [F.col(f"`{t}`") for t in teams]
    _, m, n = gram(public, {**dict(zip(teams, columns)), "": y})[()]
    poor, other = (F.col("subgroup_name") == f"{no}Economically Disadvantaged" for no in ("", "Not "))
    gaps = list(public.agg(*[F.avg(F.when(poor, p - y)) - F.avg(F.when(other, p - y)) for p in columns]).first())
    bias, k = np.array([g or 0.0 for g in gaps]), len(teams)
    w = fair_weights(m[:k, :k] / max(n, 1), m[:k, k] / max(n, 1), bias, penalty)
    blend = sum((F.lit(float(v)) * p for v, p in zip(w, columns)), F.lit(0.0))
    private = _scalar(mat.where(F.col("board") == "private"), F.avg((y - blend) ** 2))
    total = None if None in gaps else float(bias @ w)
    return spark.createDataFrame([(t, float(v), g, None) for t, v, g in zip(teams, w, gaps)] + [("_blend", None, total, private)], schema)
