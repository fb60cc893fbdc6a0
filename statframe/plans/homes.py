"""Homes with their size, land and age: what they explain of the assessed value, and which homes compare."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.glm import newton_fit
from ..operators.moments import gram
from ..operators.ordering import with_positions
from ..session import checkpoint_dir
from .appraisal import (CURRENT_SQL, EXTERIOR_AREA_ROLLUP_SQL, QUALITY_HISTORY_SQL, TARGET_YEAR, current_2019,
                        exterior_area_rollup, quality_history)

FLOORS = ["floor_area_primary", "floor_area_upper", "floor_area_lower"]


def homes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with a value, living area, land and year built, of the last tax year.

    ``value``, ``living`` and ``land`` are in thousands, ``age`` in decades.
    """
    living = exterior_area_rollup(spark, base_dir).where(F.col("yr") == TARGET_YEAR).select(
        "acct", (sum((F.col(c) for c in FLOORS[1:]), F.col(FLOORS[0])) / 1000).alias("living"))
    built = quality_history(spark, base_dir).where((F.col("yr") == TARGET_YEAR) & (F.col("year_built") > 0)).select(
        "acct", ((TARGET_YEAR - F.col("year_built")) / 10).alias("age"))
    return current_2019(spark, base_dir).select(
        "acct", F.trim("neighborhood_code").alias("neighborhood_code"), "assessed_val",
        (F.col("assessed_val") / 1000).alias("value"), (F.col("land_area") / 1000).alias("land"),
    ).join(living, "acct").join(built, "acct").where("value > 0 and land > 0 and living > 0")


HOMES_SQL = f"""
homes AS (
  SELECT c.acct_t AS acct, trim(neighborhood_code) AS neighborhood_code, c.assessed_val / 1000 AS value,
         c.land_area_c / 1000 AS land, ({' + '.join(FLOORS)}) / 1000 AS living, (2019 - q.year_built) / 10 AS age
  FROM cur c JOIN ({EXTERIOR_AREA_ROLLUP_SQL}) e ON e.acct = c.acct_t AND e.yr = 2019
  JOIN ({QUALITY_HISTORY_SQL}) q ON q.acct = c.acct_t AND q.yr = 2019
  WHERE c.yr = 2019 AND c.assessed_val > 0 AND c.land_area_c > 0 AND living > 0 AND q.year_built > 0)
"""


# ------------------------------------------------------------- value model
def gamma_loss(eta: Column, y: Column):
    """ln(m) + y/m for a mean m = exp(eta), and its first two derivatives in eta."""
    ratio = y * F.exp(-eta)
    return eta + ratio, F.lit(1.0) - ratio, ratio


def hedonic_value_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gamma regression of assessed value on living area, land and age, whose coefficients are relative price effects.

    Estimates and deviance are null when more than one fit is best, as when all
    homes have the same age.
    """
    rows = homes(spark, base_dir).select("value", F.log("living").alias("living"), F.log("land").alias("land"), "age").persist()
    terms = {"intercept": F.lit(1.0), "living": F.col("living"), "land": F.col("land"), "age": F.col("age").cast("double")}
    _, m, n = gram(rows, terms)[()]
    estimates, deviance = [None] * len(terms), None
    size = np.sqrt(np.diag(m))
    if n and size.all() and np.linalg.eigvalsh(m / np.outer(size, size))[0] > 1e-12:
        start = np.array([np.log(rows.agg(F.avg("value")).first()[0]), 0.0, 0.0, 0.0])
        fit, total, _ = newton_fit(rows, list(terms.values()), F.col("value"), gamma_loss, beta0=start)
        estimates = [float(b) for b in fit]
        deviance = float(2 * (total - rows.agg(F.sum(F.log("value"))).first()[0] - n))
    rows.unpersist()
    return spark.createDataFrame([(t, b, n, deviance) for t, b in zip(terms, estimates)],
                                 "term string, estimate double, n long, deviance double")


# ------------------------------------------------------------- comparables
BLOCK = 1000
FEATURES = ["living", "land", "age"]


def _curve(features: list[Column], bits: int = 10, steps_per_unit: int = 32) -> Column:
    """A place on a Z-order curve, so that rows near each other on it have similar features."""
    place = F.lit(0).cast("long")
    for axis, x in enumerate(features):
        step = F.greatest(F.lit(0), F.least(F.lit(2 ** bits - 1), F.floor(x * steps_per_unit) + 2 ** (bits - 1)))
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1)), bit * len(features) + axis)
    return place


def _by_distance(left: pa.Table, right: pa.Table, k: int):
    """Each row of ``left`` with the places in ``right`` and distances of its ``k`` nearest others; ties by account."""
    right = right.sort_by("acct")
    names = np.array(right.column("acct").to_pylist(), dtype=object)
    x, y = (np.column_stack([t.column(c).to_numpy() for c in FEATURES]) for t in (left, right))
    for name, row in zip(left.column("acct").to_pylist(), x):
        distance = np.round(((y - row) ** 2).sum(axis=1), 9)
        near = np.argsort(distance, kind="stable")[:k + 1]
        near = near[names[near] != name][:k]
        yield name, names[near].tolist(), distance[near].tolist()


def _reach(k: int):
    """Rows of a block with the distance within which their ``k`` nearest lie."""
    def run(block: pa.Table) -> pa.Table:
        reach = {name: far[-1] if len(far) == k else np.inf for name, _, far in _by_distance(block, block, k)}
        return block.append_column("reach", pa.array([reach[name] for name in block.column("acct").to_pylist()], pa.float64()))
    return run


def _nearest(k: int):
    def run(asking: pa.Table, block: pa.Table) -> pa.Table:
        found = [(name, o, d) for name, others, far in _by_distance(asking, block, k) for o, d in zip(others, far)]
        return pa.table([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.string(), pa.float64()))],
                        ["acct", "other", "distance"])
    return run


def nearest_in_group(rows: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` nearest others of each row in its group, as (acct, other, distance); ties by account.

    Groups are cut into blocks of similar rows.  A row's own block bounds how far
    its nearest can be, and it then visits only blocks that come that close, so
    a large group is many tasks and most of its pairs are never compared.
    """
    placed = with_positions(rows.select("acct", group, *FEATURES, _curve([F.col(c) for c in FEATURES]).alias("curve")),
                            [group, "curve", "acct"], "at")
    blocks = placed.select("acct", group, *FEATURES, F.floor(F.col("at") / BLOCK).alias("block"))
    schema = f"acct string, {group} string, {', '.join(f'{c} double' for c in FEATURES)}, block long"
    reaching = blocks.groupBy(group, "block").applyInArrow(_reach(k), f"{schema}, reach double").drop("block")
    boxes = blocks.groupBy(group, F.col("block").alias("visited")).agg(*[f(c).alias(f"{c}_{f.__name__}") for c in FEATURES for f in (F.min, F.max)])
    outside = [F.greatest(F.col(f"{c}_min") - F.col(c), F.col(c) - F.col(f"{c}_max"), F.lit(0.0)) for c in FEATURES]
    visits = reaching.join(boxes, group).where(sum((d * d for d in outside), F.lit(0.0)) <= F.col("reach") + 1e-8)
    found = visits.select("acct", group, *FEATURES, "visited").groupBy(group, "visited").cogroup(
        blocks.groupBy(group, "block")).applyInArrow(_nearest(k), "acct string, other string, distance double")
    best = found.groupBy("acct").agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "other"))), 1, k).alias("best"))
    return best.select("acct", F.inline("best")).select("acct", "other", "distance")


def comparable_homes(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Each home's most similar homes in its neighbourhood, and its value per square foot against theirs.

    A blank neighbourhood code is a code of its own.
    """
    checkpoint_dir(spark)
    rows = homes(spark, base_dir).select(
        "acct", "neighborhood_code", F.coalesce("neighborhood_code", F.lit("")).alias("code"),
        F.log("living").alias("living"), F.log("land").alias("land"), F.col("age").cast("double").alias("age"),
        (F.col("value") / F.col("living")).alias("value_per_foot")).checkpoint()
    values = rows.select(F.col("acct").alias("other"), F.col("value_per_foot").alias("per_foot"))
    typical = nearest_in_group(rows, "code", k).join(values, "other").groupBy("acct").agg(
        F.array_sort(F.collect_list(F.struct("distance", "other"))).alias("near"), F.median("per_foot").alias("typical_per_foot"))
    return rows.join(typical, "acct", "left").select(
        "acct", "neighborhood_code", F.coalesce("near.other", F.array().cast("array<string>")).alias("comparables"),
        "value_per_foot", "typical_per_foot", (F.col("value_per_foot") / F.col("typical_per_foot")).alias("ratio"))


COMPARABLE_HOMES_SQL = f"""
WITH {CURRENT_SQL}, {HOMES_SQL},
p AS (SELECT a.acct, b.acct AS other, b.value / b.living AS per_foot,
             round((ln(a.living) - ln(b.living)) ** 2 + (ln(a.land) - ln(b.land)) ** 2 + (a.age - b.age) ** 2, 9) AS distance
      FROM homes a JOIN homes b ON a.neighborhood_code IS NOT DISTINCT FROM b.neighborhood_code AND a.acct <> b.acct
      QUALIFY row_number() OVER (PARTITION BY a.acct ORDER BY distance, b.acct) <= 5),
t AS (SELECT acct, list(other ORDER BY distance, other) AS comparables, median(per_foot) AS typical FROM p GROUP BY acct)
SELECT acct, neighborhood_code, coalesce(comparables, []) AS comparables, value / living AS value_per_foot,
       typical AS typical_per_foot, value / living / typical AS ratio
FROM homes LEFT JOIN t USING (acct)
"""
