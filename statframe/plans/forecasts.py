"""Predictions for rows without an answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import uniform
from ..session import checkpoint_dir
from ..sources.tables import load
from .contest import training_rows, write_csv

# From the general to the particular: what each level adds to the ones before it.
LEVELS = [["subgroup_name", "assessment_name"], ["county"], ["district"], ["school"], ["school", "subgroup_name"],
          ["school", "assessment_name"]]
SHRINKAGE = [0.5, 2.0, 5.0, 15.0, 50.0]


def shrunk_effects(train: DataFrame, rows: DataFrame, y: str, levels: list[list[str]], shrinkage: list[float]) -> DataFrame:
    """Predict ``y`` for ``rows`` as the overall mean plus an effect per level, once per value of ``shrinkage``.

    An effect is the sum of what the levels before it leave unexplained, divided
    by the number of rows plus the shrinkage, so rare keys move a prediction
    little, and unseen and null ones not at all.  Adds the columns ``p0``, ``p1``
    and so on.
    """
    names = [f"p{i}" for i in range(len(shrinkage))]
    mean = F.lit(train.agg(F.avg(y)).first()[0]).cast("double")
    train, rows = (d.withColumns({p: mean for p in names}) for d in (train, rows))
    for keys in levels:
        effects = train.dropna(subset=keys).groupBy(*keys).agg(
            *[(F.sum(F.col(y) - F.col(p)) / (F.count(F.lit(1)) + s)).alias(f"_{p}") for p, s in zip(names, shrinkage)]).checkpoint()
        train, rows = (
            d.join(effects, keys, "left").withColumns({p: F.col(p) + F.coalesce(f"_{p}", F.lit(0.0)) for p in names})
            .drop(*[f"_{p}" for p in names]) for d in (train, rows))
        train = train.checkpoint()
    return rows


def proficiency_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Predicted proficiency of every test assessment, from its test, student group, school and region.

    How far effects are shrunk is chosen on a fifth of the training rows, held
    out by a hash of their id.  With ``out_dir``, the submission is also written
    there as CSV with a header.
    """
    checkpoint_dir(spark)
    places = load(spark, base_dir, "school_profiles").select("school", "county", "district").dropDuplicates(["school"])
    train = training_rows(spark, base_dir).join(places, "school", "left").checkpoint()
    test = load(spark, base_dir, "proficiency_test").join(places, "school", "left")
    held_out = uniform(seed, "assessment_id") < 0.2
    tried = shrunk_effects(train.where(~held_out), train.where(held_out), "percent_proficient", LEVELS, SHRINKAGE)
    errors = tried.agg(*[F.avg((F.col("percent_proficient") - F.col(f"p{i}")) ** 2) for i in range(len(SHRINKAGE))]).first()
    best = min(range(len(SHRINKAGE)), key=lambda i: errors[i] or 0.0)  # none if nothing is held out
    predicted = shrunk_effects(train, test, "percent_proficient", LEVELS, [SHRINKAGE[best]])
    bounded = F.least(F.greatest(F.coalesce("p0", F.lit(50.0)), F.lit(0.0)), F.lit(100.0))
    out = predicted.select("assessment_id", bounded.alias("percent_proficient"))
    if out_dir:
        write_csv(out, out_dir)
    return out
