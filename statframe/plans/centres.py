"""Embedding clusters around medoids, mixtures of Gaussians, and the best of several k-means starts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.kmeans import assigned, lloyd_runs, matrix
from ..operators.ordering import prefix_sums
from ..session import checkpoint_dir
from .embeddings import vector_rows

START_ROWS = 5_000
VARIANCE_FLOOR = 1e-6


def total_distances(members: DataFrame) -> DataFrame:
    """Summed l1 distance of each row (``id``, ``a``, ``v``) to all rows of its cluster ``a``.

    Along one coordinate, a value's distance to all others follows from its
    rank and the running sum of the sorted values, so no pairs are formed.
    """
    cells = members.select("id", "a", F.posexplode("v").alias("dim", "x")).withColumn("one", F.lit(1).cast("long"))
    running = prefix_sums(cells, ["a", "dim", "x", "id"], ["one", "x"])
    # one row per cluster and coordinate
    groups = running.groupBy("a", "dim").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("all"), F.max("one_cum").alias("last"),
        F.max_by("x_cum", "one_cum").alias("reached"))
    rank = F.col("one_cum") - (F.col("last") - F.col("n"))
    below = F.col("x_cum") - (F.col("reached") - F.col("all"))
    return running.join(F.broadcast(groups), ["a", "dim"]).groupBy("a", "id").agg(
        F.sum(F.col("x") * (2 * rank - F.col("n")) + F.col("all") - 2 * below).alias("total"))


def _nearest_medoid(ids: np.ndarray, medoids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("v"))
            distance = np.column_stack([np.abs(x - m).sum(axis=1) for m in medoids])
            a = distance.argmin(axis=1)
            yield pa.record_batch({"id": batch.column("id"), "v": batch.column("v"), "a": pa.array(ids[a]),
                                   "distance": pa.array(distance[np.arange(len(x)), a])})
    return run


def medoid_clusters(rows: DataFrame, id_col: str, vec: str, k: int, rounds: int = 50) -> DataFrame:
    """Cluster rows around ``k`` of them that have the smallest total l1 distance to their cluster.

    Starts from the rows with the smallest ids.  Ties go to the smaller id;
    totals that differ by rounding only are ties.  Returns the id, ``medoid``
    and ``distance``.
    """
    checkpoint_dir(rows.sparkSession)
    rows = rows.select(F.col(id_col).alias("id"), F.col(vec).alias("v")).checkpoint()
    medoids = rows.orderBy("id").limit(k).collect()
    for turn in range(rounds + 1):
        medoids.sort(key=lambda row: row["id"])
        places = np.array([row["id"] for row in medoids], np.int64)
        members = rows.mapInArrow(_nearest_medoid(places, np.array([row["v"] for row in medoids])),
                                  "id long, v array<double>, a long, distance double").checkpoint()
        if turn == rounds or not medoids:
            break
        best = total_distances(members).groupBy("a").agg(F.min(F.struct(F.round("total", 8), "id")).alias("m"))
        chosen = [row["m"]["id"] for row in best.collect()]
        if set(chosen) == set(places.tolist()):
            break
        medoids = rows.where(F.col("id").isin(chosen)).collect()
    return members.select(F.col("id").alias(id_col), F.col("a").alias("medoid"), "distance")


def kmedoids(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Clusters of all embeddings around ``k`` medoids."""
    return medoid_clusters(vector_rows(spark, base_dir), "vec_id", "v", k)


@dataclass
class Mixture:
    """Shares, means and variances per coordinate of a mixture, and the log-likelihood before each round."""

    shares: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    likelihoods: list[float]

    def log_joint(self, x: np.ndarray) -> np.ndarray:
        """Log of share times density for each row and component."""
        return np.column_stack([
            math.log(share) - 0.5 * (np.log(2 * math.pi * variance) + (x - mean) ** 2 / variance).sum(axis=1)
            if share > 0 else np.full(len(x), -np.inf)
            for share, mean, variance in zip(self.shares, self.means, self.variances)])

    def memberships(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's component probabilities and log-density."""
        joint = self.log_joint(x)
        top = joint.max(axis=1, keepdims=True)
        weight = np.exp(joint - top)
        return weight / weight.sum(axis=1, keepdims=True), (top + np.log(weight.sum(axis=1, keepdims=True)))[:, 0]


def fit_mixture(rows: DataFrame, means: np.ndarray, variances: np.ndarray, rounds: int = 200,
                tolerance: float = 1e-7) -> Mixture:
    """Fit a mixture of axis-parallel Gaussians to the ``v`` column by expectation maximisation.

    Each round is one pass.  Tasks add up the moments of their Arrow batches
    around the current means, so a round returns one row per component.  Stops
    when the log-likelihood gains less than ``tolerance`` of its size.
    """
    k, p = means.shape
    found = Mixture(np.full(k, 1 / k), means.astype(float), np.maximum(variances.astype(float), VARIANCE_FLOOR), [])

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, 2 + 2 * p))
        for batch in batches:
            x = matrix(batch.column("v"))
            weight, density = found.memberships(x)
            sums[:, 0] += weight.sum(axis=0)
            sums[:, 1] += weight.T @ density
            for c in range(k):
                off = x - found.means[c]
                sums[c, 2 : 2 + p] += weight[:, c] @ off
                sums[c, 2 + p :] += weight[:, c] @ off**2
        yield pa.record_batch({"c": pa.array(range(k), pa.int64()), "sums": pa.array(list(sums), pa.list_(pa.float64()))})

    for _ in range(rounds):
        partial = rows.select("v").mapInArrow(moments, "c long, sums array<double>")
        table = partial.groupBy("c").agg(Summarizer.sum(array_to_vector("sums")).alias("s")).select(
            "c", vector_to_array("s").alias("s")).orderBy("c").collect()
        sums = np.array([row["s"] for row in table])
        if not len(sums) or not sums[:, 0].sum():
            break
        size = np.maximum(sums[:, :1], 1e-300)
        likelihoods = [*found.likelihoods, float(sums[:, 1].sum())]
        if len(likelihoods) > 1 and likelihoods[-1] - likelihoods[-2] <= tolerance * abs(likelihoods[-1]):
            found.likelihoods = likelihoods
            break
        shift = sums[:, 2 : 2 + p] / size
        found = Mixture(sums[:, 0] / sums[:, 0].sum(), found.means + shift,
                        np.maximum(sums[:, 2 + p :] / size - shift**2, VARIANCE_FLOOR), likelihoods)
    return found


def gaussian_mixture(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Soft clusters of all embeddings: the probability of each of ``k`` components for every row.

    The fit starts from k-means centres and the overall variances.
    """
    rows = vector_rows(spark, base_dir).select("vec_id", "v").cache()
    run = lloyd_runs(rows, {0: _spread_starts(rows, k, 1)[0]})[0]
    spread = rows.select(Summarizer.variance(array_to_vector("v")).alias("s")).select(vector_to_array("s").alias("s")).first()["s"]
    mixture = fit_mixture(rows, run.centres, np.tile(spread, (len(run.centres), 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight, _ = mixture.memberships(matrix(batch.column("v")))
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "p": pa.array(list(weight), pa.list_(pa.float64()))})

    soft = rows.mapInArrow(score, "vec_id long, p array<double>")
    return soft.select("vec_id", F.posexplode("p").alias("cluster", "probability")).withColumn("cluster", F.col("cluster") + 1)


def _spread_starts(rows: DataFrame, k: int, runs: int, seed: int = 0) -> dict[int, np.ndarray]:
    """Random starts whose centres are likely to be far apart, drawn from at most ``START_ROWS`` rows."""
    sample = np.array([r["v"] for r in rows.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(START_ROWS)
                       .select("v").collect()])
    starts = {}
    for run in range(runs):
        rng = np.random.default_rng([seed, run])
        taken = [int(rng.integers(len(sample)))] if len(sample) else []
        while len(taken) < min(k, len(sample)):
            away = np.min([((sample - sample[t]) ** 2).sum(axis=1) for t in taken], axis=0)
            taken.append(int(rng.choice(len(sample), p=away / away.sum())) if away.sum() > 0 else len(taken))
        starts[run] = sample[taken]
    return starts


def kmeans_restarts(spark: SparkSession, base_dir: str, k: int = 10, starts: int = 8) -> DataFrame:
    """The best of several k-means runs over all embeddings, which share every pass.

    Starts are random rows far from each other.  Returns the run with the
    smallest sum of squared distances: ``cluster`` (1 to k) and ``sq_distance``.
    """
    rows = vector_rows(spark, base_dir).select("vec_id", "v").cache()
    runs = lloyd_runs(rows, _spread_starts(rows, k, starts))
    total = {key: assigned(rows, run, "vec_id").agg(F.sum("sq_distance")).first()[0] or 0.0 for key, run in runs.items()}
    best = assigned(rows, runs[min(total, key=total.get)], "vec_id")
    return best.select("vec_id", (F.col("a") + 1).cast("int").alias("cluster"), "sq_distance")
