"""Poisson models of counts: rooms and fixtures of buildings, and protests of neighbourhoods."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.glm import newton_fit
from ..session import checkpoint_dir
from ..sources.tables import load
from .appraisal import FIXTURE_GROUPS, TARGET_YEAR
from .reports import protest_rate_by_neighborhood

COUNTED = ["total_rooms", "bedrooms", "full_bath", "half_bath", "fireplaces"]
HIGH_GRADES = ["X", "A", "B+", "B"]


def building_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum ``total`` of the five room and fixture counts of each building in the last tax year.

    With one rate for all five counts, their sum is all that a Poisson model
    needs to know.
    """
    rows = load(spark, base_dir, "fixture_counts").where(F.col("yr") == TARGET_YEAR).withColumn("acct", F.trim("acct")).distinct()
    labels = [label for group in COUNTED for label in FIXTURE_GROUPS[group]]
    return rows.groupBy("acct", "bld_num").agg(
        F.sum(F.when(F.col("type_dscr").isin(labels), F.coalesce("units", F.lit(0.0))).otherwise(0.0)).alias("total"))


def _log_likelihood(rate: float | None) -> Column:
    """Of ``total`` under ``rate``, up to a term that all rates share; none fits a missing rate."""
    if rate is None:
        return F.lit(-math.inf)
    return F.when(F.col("total") > 0, F.col("total") * F.lit(math.log(rate) if rate > 0 else -math.inf)).otherwise(0.0) - len(COUNTED) * rate


def fixture_poisson_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a building is of high quality, from how many rooms and fixtures it has.

    Buildings without a grade, or with grades of both classes, take no part.
    """
    high = F.coalesce(F.trim("qa_cd").isin(HIGH_GRADES), F.lit(False))
    graded = load(spark, base_dir, "building_records").where(F.col("yr") == TARGET_YEAR).groupBy(
        F.trim("acct").alias("acct"), "bld_num").agg(F.min(high).alias("high"), F.max(high).alias("any_high"))
    rows = building_counts(spark, base_dir).join(graded.where("high = any_high"), ["acct", "bld_num"])
    sums = {r["high"]: (r["n"], r["total"]) for r in rows.groupBy("high").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").alias("total")).collect()}
    everything = sum(n for n, _ in sums.values())
    score = {c: _log_likelihood(sums[c][1] / (len(COUNTED) * sums[c][0])) + math.log(sums[c][0] / everything)
             if c in sums else F.lit(-math.inf) for c in (True, False)}
    posterior = 1 / (1 + F.exp(score[False] - score[True]))
    return rows.select("acct", "bld_num", F.when(F.col("high"), "high").otherwise("low").alias("class"),
                       posterior.alias("posterior_high"), F.when(posterior >= 0.5, "high").otherwise("low").alias("predicted"))


def poisson_hard_em(spark: SparkSession, base_dir: str, max_rounds: int = 100) -> DataFrame:
    """Two groups of buildings, with few and with many rooms and fixtures, each around a rate of its own.

    Buildings with equal totals always share a group, so the rounds run over the
    number of buildings per total.
    """
    checkpoint_dir(spark)
    rows = building_counts(spark, base_dir).checkpoint()
    totals = rows.groupBy("total").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    middle = rows.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY total)")).first()[0]
    first = F.col("total") <= F.lit(middle)
    rates: list[float | None] = [None, None]

    def measured(member: Column) -> Column:
        return F.sum(F.when(member, F.col("n") * F.col("total"))) / (len(COUNTED) * F.sum(F.when(member, F.col("n"))))

    for _ in range(max_rounds):
        found = totals.agg(measured(first), measured(~first)).first()
        rates = [old if new is None else new for old, new in zip(rates, found)]
        joined = _log_likelihood(rates[0]) >= _log_likelihood(rates[1])
        moved = totals.where(joined != first).limit(1).count()
        first = joined
        if not moved:
            break
    low, high = (1, 2) if None in rates or rates[0] <= rates[1] else (2, 1)
    return rows.select("acct", "bld_num", F.when(first, low).otherwise(high).alias("grp"),
                       F.when(first, F.lit(rates[0])).otherwise(F.lit(rates[1])).cast("double").alias("rate"))


# ------------------------------------------------------------------ protests
def has_finite_fit(rows: DataFrame) -> bool:
    """Whether a Poisson regression of ``y`` on an intercept and ``x`` has one finite best fit.

    It does if counts above 0 occur at two values of ``x``, or at one value with
    rows without counts on both sides of it.
    """
    counted = F.when(F.col("y") > 0, F.col("x"))
    r = rows.agg(F.min("x").alias("low"), F.max("x").alias("high"), F.min(counted).alias("first"), F.max(counted).alias("last")).first()
    return r["first"] is not None and (r["first"] < r["last"] or r["low"] < r["first"] < r["high"])


def protest_count_fit(rows: DataFrame) -> DataFrame:
    """Poisson regression of counts ``y`` on ``x`` with ``exposure``: estimates, rows and deviance."""
    spark, n = rows.sparkSession, rows.count()
    estimates, deviance = [None, None], None
    if has_finite_fit(rows):
        share = rows.agg(F.sum("y") / F.sum("exposure")).first()[0]
        fit, _, _ = newton_fit(
            rows, [F.lit(1.0), F.col("x")], F.col("y") / F.col("exposure"), lambda eta, y: (F.exp(eta) - y * eta, F.exp(eta) - y, F.exp(eta)),
            beta0=np.array([math.log(share), 0.0]), weight=F.col("exposure"))
        estimates = [float(b) for b in fit]
        mean = F.col("exposure") * F.exp(F.lit(estimates[0]) + F.lit(estimates[1]) * F.col("x"))
        log_ratio = F.when(F.col("y") > 0, F.col("y") * F.log(F.col("y") / mean)).otherwise(0.0)
        deviance = rows.agg(2 * F.sum(log_ratio - F.col("y") + mean)).first()[0]
    return spark.createDataFrame([(t, b, n, deviance) for t, b in zip(("intercept", "growth"), estimates)],
                                 "term string, estimate double, n long, deviance double")


def protest_count_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the number of protests in a neighbourhood rises with value growth, for its number of homes.

    Estimates and deviance are null if no finite fit is best, as without any protest.
    """
    checkpoint_dir(spark)
    rows = protest_rate_by_neighborhood(spark, base_dir).where("known > 0 and mean_growth is not null")
    return protest_count_fit(rows.select(
        F.col("protests").cast("double").alias("y"), F.col("mean_growth").alias("x"), F.col("known").cast("double").alias("exposure")).checkpoint())
