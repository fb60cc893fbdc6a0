"""Neighbours, votes, k-means and naive Bayes over the embedding table.

*Vector rows* are embedding rows whose vector is present with 64 elements,
none null or NaN, read as doubles; *embedding rows* are vector rows with a
label.

Neighbour searches run as blocked tiles (:mod:`..operators.neighbors`), so
no pair table is materialised.  K-means (:mod:`..operators.kmeans`) keeps its
centres on the Spark driver and makes one pass over the rows per round, which
all runs of the elbow curve share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.kmeans import assigned, lloyd_runs, matrix
from ..operators.moments import array_moments, solve_min_norm
from ..operators.neighbors import distance_sums, knn_join, sq_distance
from ..operators.neighbors import radius_pairs as radius_join
from ..sources.tables import load

DIM = 64
MAX_CLASSES = 10_000


def vector_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    e = F.col("embedding")
    ok = e.isNotNull() & (F.size(e) == DIM) & ~F.exists(e, lambda x: x.isNull() | F.isnan(x))
    return load(spark, base_dir, "embeddings").where(ok).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("v"), "label"
    )


def labelled_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return vector_rows(spark, base_dir).where(F.col("label").isNotNull())


def knn_neighbors(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Every row's k nearest other rows (ties at the cut kept), with the
    distance and rank = 1 + number of strictly closer rows."""
    rows = vector_rows(spark, base_dir).select("vec_id", "v")
    pairs = knn_join(rows, rows.withColumnRenamed("vec_id", "neighbor_id"), "vec_id", "neighbor_id", "v", k,
                     exclude_self=True)
    return pairs.select("vec_id", "neighbor_id", "distance", "rank")


def knn_label_vote(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Majority label of each row's k nearest other rows (ties at the
    distance cut kept; label ties to the smallest label)."""
    rows = labelled_rows(spark, base_dir)
    pairs = knn_join(rows.select("vec_id", "v"), rows.select(F.col("vec_id").alias("nid"), "v"),
                     "vec_id", "nid", "v", k, exclude_self=True)
    labels = rows.select(F.col("vec_id").alias("nid"), F.col("label").alias("nlabel"))
    votes = pairs.join(labels, "nid").groupBy("vec_id", "nlabel").agg(F.count(F.lit(1)).alias("votes"))
    best = votes.groupBy("vec_id").agg(
        F.max(F.struct(F.col("votes"), (-F.col("nlabel")).alias("neg"))).alias("b"),
        F.sum("votes").alias("neighbours"),
    )
    return rows.select("vec_id", "label").join(best, "vec_id", "left").select(
        "vec_id", "label", (-F.col("b.neg")).cast("int").alias("predicted"),
        F.col("b.votes").alias("votes"), F.col("neighbours"),
    )


def _first_rows(rows: DataFrame, k: int) -> np.ndarray:
    return np.array([r["v"] for r in rows.orderBy("vec_id").limit(k).select("v").collect()]).reshape(-1, DIM)


def lloyd_kmeans(spark: SparkSession, base_dir: str, k: int = 10, max_rounds: int = 100) -> DataFrame:
    """Lloyd's k-means from the k rows with the smallest vec_id; clusters
    are numbered 1..k by their smallest member vec_id."""
    rows = vector_rows(spark, base_dir).select("vec_id", "v").cache()
    out = assigned(rows, lloyd_runs(rows, {0: _first_rows(rows, k)}, max_rounds)[0], "vec_id")
    order = out.groupBy("a").agg(F.min("vec_id").alias("first"))
    numbered = order.select("a", F.row_number().over(_by_first()).cast("int").alias("cluster"))
    return out.join(F.broadcast(numbered), "a").select("vec_id", "cluster", "sq_distance")


def _by_first():
    # one row per non-empty cluster: at most k rows in this window
    return Window.orderBy("first")


def elbow_curve(spark: SparkSession, base_dir: str, ks=tuple(range(2, 13)), max_rounds: int = 100) -> DataFrame:
    """Within-cluster sum of squares and rounds of Lloyd's k-means for each
    k, all runs sharing each round's pass over the rows."""
    rows = vector_rows(spark, base_dir).select("vec_id", "v").cache()
    first = _first_rows(rows, max(ks))
    runs = lloyd_runs(rows, {k: first[:k] for k in ks}, max_rounds)
    out = [(k, assigned(rows, run, "vec_id").agg(F.sum("sq_distance")).first()[0], run.rounds)
           for k, run in runs.items()]
    return spark.createDataFrame(out, "k int, wss double, rounds int")


def gaussian_nb_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian naive Bayes with class means, class shares as priors and one
    pooled variance per dimension; dimensions with zero variance are
    skipped.  Two aggregate passes; scoring is a projection."""
    rows = labelled_rows(spark, base_dir).cache()
    stats = rows.groupBy("label").agg(
        Summarizer.mean(array_to_vector(F.col("v"))).alias("m"), F.count(F.lit(1)).alias("n")
    ).select("label", vector_to_array("m").alias("m"), "n").collect()
    if len(stats) > MAX_CLASSES:
        raise ValueError(f"{len(stats)} classes exceed the bound {MAX_CLASSES}")
    stats = sorted(stats, key=lambda r: r["label"])
    n = sum(r["n"] for r in stats)
    means = {r["label"]: [float(x) for x in r["m"]] for r in stats}
    mean_of = F.create_map(*[x for lab, m in means.items() for x in (F.lit(lab), F.array(*[F.lit(v) for v in m]))])
    resid = F.zip_with(F.col("v"), F.element_at(mean_of, F.col("label")), lambda x, m: (x - m) * (x - m))
    ss = rows.select(array_to_vector(resid).alias("r")).agg(Summarizer.sum(F.col("r")).alias("s")) \
        .select(vector_to_array("s").alias("s")).first()["s"]
    var = np.array(ss) / n
    keep = [j for j in range(len(var)) if var[j] > 0]
    scores = []
    for r in stats:
        lab, m = r["label"], means[r["label"]]
        const = math.log(r["n"] / n) - 0.5 * sum(math.log(2 * math.pi * var[j]) for j in keep)
        terms = [(F.col("v")[j] - F.lit(m[j])) ** 2 / F.lit(2 * var[j]) for j in keep]
        total = F.lit(0.0)
        for t in terms:
            total = total + t
        scores.append(F.struct((F.lit(const) - total).alias("s"), F.lit(lab).alias("label")))
    arr = F.array(*scores)
    best = F.aggregate(arr, arr[0], lambda acc, e: F.when(e["s"] > acc["s"], e).otherwise(acc))
    logz = F.aggregate(arr, F.lit(0.0), lambda acc, e: acc + F.exp(e["s"] - best["s"]))
    return rows.select(
        "vec_id", "label", best["label"].cast("int").alias("predicted"), (F.lit(1.0) / logz).alias("posterior")
    )


def radius_pairs(spark: SparkSession, base_dir: str, eps: float = 1.0) -> DataFrame:
    """Every unordered pair of distinct vector rows within Euclidean
    distance ``eps``, written with a_id < b_id."""
    rows = vector_rows(spark, base_dir).select("vec_id", "v")
    return radius_join(rows, "vec_id", "v", eps).select("a_id", "b_id", "distance")


def adjusted_rand(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Chance-corrected agreement (adjusted Rand index) between the given
    labels and the k-means clusters, from the contingency counts."""
    clusters = lloyd_kmeans(spark, base_dir, k)
    labels = vector_rows(spark, base_dir).where(F.col("label").isNotNull()).select("vec_id", "label")
    cells = clusters.join(labels, "vec_id").groupBy("label", "cluster").agg(F.count(F.lit(1)).alias("n"))

    def pairs(c: str):
        return F.sum(F.col(c) * (F.col(c) - 1) / 2)

    sa = cells.groupBy("label").agg(F.sum("n").alias("a")).agg(pairs("a")).first()[0]
    sb = cells.groupBy("cluster").agg(F.sum("n").alias("b")).agg(pairs("b")).first()[0]
    sn = cells.agg(pairs("n"), F.sum("n")).first()
    s, n = sn[0], sn[1] or 0
    ari = None
    if n >= 2:
        e = sa * sb / (n * (n - 1) / 2)
        den = (sa + sb) / 2 - e
        ari = (s - e) / den if den != 0 else None
    return spark.createDataFrame([(int(n), None if ari is None else float(ari))], "n bigint, ari double")


def cluster_prototypes(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """One weighted prototype per non-empty k-means cluster: member count,
    mean vector and the members' squared distances to it."""
    clusters = lloyd_kmeans(spark, base_dir, k).select("vec_id", "cluster")
    members = clusters.join(vector_rows(spark, base_dir).select("vec_id", "v"), "vec_id")
    protos = members.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("weight"), Summarizer.mean(array_to_vector(F.col("v"))).alias("m")
    ).select("cluster", "weight", vector_to_array("m").alias("prototype"))
    # at most k prototypes of 64 numbers each
    sse = members.join(F.broadcast(protos.select("cluster", "prototype")), "cluster").groupBy("cluster").agg(
        F.sum(sq_distance(F.col("v"), F.col("prototype"))).alias("sse"))
    return protos.join(sse, "cluster").select("cluster", "weight", "prototype", "sse")


def _dot(vec: Column, coefs) -> Column:
    lit = F.array(*[F.lit(float(c)) for c in coefs])
    return F.aggregate(F.zip_with(vec, lit, lambda x, c: x * c), F.lit(0.0), lambda acc, t: acc + t)


def _pick(scores: list, with_posterior: bool):
    """Highest score (ties: first, i.e. smallest label) and optionally its
    softmax posterior, over structs (s, label)."""
    arr = F.array(*scores)
    best = F.aggregate(arr, arr[0], lambda acc, e: F.when(e["s"] > acc["s"], e).otherwise(acc))
    z = F.aggregate(arr, F.lit(0.0), lambda acc, e: acc + F.exp(e["s"] - best["s"])) if with_posterior else None
    return best, z


def _class_moments(rows: DataFrame):
    mom = array_moments(rows, "v", by="label")
    if len(mom) > MAX_CLASSES:
        raise ValueError(f"{len(mom)} classes exceed the bound {MAX_CLASSES}")
    return dict(sorted(mom.items()))


def lda_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear discriminant analysis: class means, class shares as priors
    and one pooled covariance (pseudo-inverted when singular), from one
    moments pass per class; scoring is a projection."""
    rows = labelled_rows(spark, base_dir).cache()
    mom = _class_moments(rows)
    n = sum(m[0] for m in mom.values())
    kk = len(mom)
    means = {c: s / nc for c, (nc, s, _) in mom.items()}
    scatter = sum(g - nc * np.outer(means[c], means[c]) for c, (nc, _, g) in mom.items())
    sinv = np.linalg.pinv(scatter / (n - kk), hermitian=True)
    scores = []
    for c, (nc, _, _) in mom.items():
        w = sinv @ means[c]
        const = -0.5 * float(means[c] @ w) + math.log(nc / n)
        scores.append(F.struct((_dot(F.col("v"), w) + F.lit(const)).alias("s"), F.lit(int(c)).alias("label")))
    best, z = _pick(scores, True)
    return rows.select("vec_id", "label", best["label"].cast("int").alias("predicted"),
                       (F.lit(1.0) / z).alias("posterior"))


def one_vs_rest_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """One least-squares scorer per class (target +1 for the class, -1 for
    the rest, with an intercept, minimum norm when singular); the highest
    score wins.  Every scorer comes from the same per-class moments."""
    rows = labelled_rows(spark, base_dir).cache()
    mom = _class_moments(rows)
    n = sum(m[0] for m in mom.values())
    s_all = sum(m[1] for m in mom.values())
    g_all = sum(m[2] for m in mom.values())
    p = len(s_all)
    xtx = np.zeros((p + 1, p + 1))
    xtx[0, 0], xtx[0, 1:], xtx[1:, 0], xtx[1:, 1:] = n, s_all, s_all, g_all
    scores = []
    for c, (nc, sc, _) in mom.items():
        xty = np.concatenate([[2 * nc - n], 2 * sc - s_all])
        b = solve_min_norm(xtx, xty)
        scores.append(F.struct((_dot(F.col("v"), b[1:]) + F.lit(float(b[0]))).alias("s"), F.lit(int(c)).alias("label")))
    best, _ = _pick(scores, False)
    return rows.select("vec_id", "label", best["label"].cast("int").alias("predicted"), best["s"].alias("score"))


def one_vs_one_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Majority vote of one least-squares scorer per pair of classes.

    Each scorer is fitted to the rows of its two classes (+1 for the smaller
    label, -1 for the other, with an intercept, minimum norm when singular)
    and votes on every row.  All of them come from the same per-class moments.
    Ties go to the smallest label; with a single class, every row has it with 0 votes.
    """
    rows = labelled_rows(spark, base_dir).select("vec_id", "label", "v").cache()
    mom = _class_moments(rows)
    classes = list(mom)
    pairs = list(combinations(range(len(classes)), 2))
    fits = []
    for a, b in pairs:
        (na, sa, ga), (nb, sb, gb) = mom[classes[a]], mom[classes[b]]
        xtx = np.block([[np.array([[na + nb]]), (sa + sb)[None]], [(sa + sb)[:, None], ga + gb]])
        fits.append(solve_min_norm(xtx, np.concatenate([[na - nb], sa - sb])))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("v"))
            votes = np.zeros((len(x), len(classes)), np.int32)
            for (a, b), fit in zip(pairs, fits):
                first = x @ fit[1:] + fit[0] >= 0
                votes[:, a] += first
                votes[:, b] += ~first
            best = votes.argmax(axis=1)
            yield pa.record_batch({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                "predicted": pa.array(np.array(classes, np.int32)[best]), "votes": pa.array(votes.max(axis=1))})

    return rows.mapInArrow(vote, f"vec_id long, label {rows.schema['label'].dataType.simpleString()}, predicted int, votes int")


def qda_labels(spark: SparkSession, base_dir: str, ridge: float = 0.001) -> DataFrame:
    """Quadratic discriminant analysis: each class (with at least two rows)
    has its own covariance plus ``ridge`` on the diagonal; priors are class
    shares among those classes.  Parameters come from one moments pass; rows
    are scored in Arrow batches with NumPy (K small p x p solves)."""
    rows = labelled_rows(spark, base_dir)
    mom = {c: m for c, m in _class_moments(rows).items() if m[0] >= 2}
    n = sum(m[0] for m in mom.values())
    params = []
    for c, (nc, sc, gc) in mom.items():
        mean = sc / nc
        cov = (gc - nc * np.outer(mean, mean)) / (nc - 1) + ridge * np.eye(len(mean))
        chol = np.linalg.cholesky(cov)
        const = -np.log(np.diag(chol)).sum() + math.log(nc / n)
        params.append((int(c), mean, np.linalg.inv(chol), const))
    # at most MAX_CLASSES parameter sets of p x p numbers, shipped with the task
    labels = np.array([c for c, _, _, _ in params])

    def score(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["v"].to_numpy())
            s = np.column_stack([const - 0.5 * (((x - mean) @ linv.T) ** 2).sum(1) for _, mean, linv, const in params])
            best = s.argmax(1)
            top = s[np.arange(len(x)), best]
            post = 1.0 / np.exp(s - top[:, None]).sum(1)
            yield pd.DataFrame({"vec_id": pdf["vec_id"].to_numpy(), "label": pdf["label"].to_numpy(),
                                "predicted": labels[best].astype("int32"), "posterior": post})

    schema = "vec_id bigint, label int, predicted int, posterior double"
    return rows.select("vec_id", "label", "v").mapInPandas(score, schema)


def silhouette_scores(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Silhouette width of every row in its k-means cluster (Euclidean).

    Tiles hand on one sum of distances per row and cluster, never the pairs
    themselves; with the clusters' sizes these give all means."""
    clusters = lloyd_kmeans(spark, base_dir, k).select("vec_id", "cluster")
    rows = clusters.join(vector_rows(spark, base_dir).select("vec_id", "v"), "vec_id").cache()
    sizes = dict(rows.groupBy("cluster").count().collect())  # at most k
    if not sizes:
        return rows.select("vec_id", "cluster", *[F.lit(0.0).alias(c) for c in ("a", "b", "silhouette")])
    sums = distance_sums(rows, "vec_id", "v", "cluster", max(sizes))
    own, own_size, others = F.lit(None).cast("double"), F.lit(0), [F.lit(None).cast("double")]
    for c, n in sizes.items():
        inside = F.col("cluster") == c
        own, own_size = F.when(inside, F.col(f"s{c}")).otherwise(own), F.when(inside, n).otherwise(own_size)
        others.append(F.when(~inside, F.col(f"s{c}") / (n * F.col("copies"))))
    # rows that share an id are one row; the sums hold it once per copy
    one = rows.groupBy("vec_id", "cluster").agg(F.count(F.lit(1)).alias("copies"))
    rest = own_size - F.col("copies")
    per = one.join(sums, "vec_id").select(
        "vec_id", "cluster", (rest == 0).alias("alone"),
        F.when(rest > 0, own / (rest * F.col("copies"))).otherwise(F.lit(0.0)).alias("a"), F.array_min(F.array(*others)).alias("b"))
    sil = (F.when(F.col("alone") | ((F.col("a") == 0) & (F.col("b") == 0)), F.lit(0.0))
           .otherwise((F.col("b") - F.col("a")) / F.greatest(F.col("a"), F.col("b"))))
    return per.select("vec_id", "cluster", "a", "b", sil.alias("silhouette"))
