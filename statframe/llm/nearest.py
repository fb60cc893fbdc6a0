"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are dealt to lists around centroids.  A query probes its nearest lists.
Within a list, vectors are compared in blocks of rotated dimensions: after
each block a test decides from the partial distance whether a candidate can
still be among the nearest, and most are given up early.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from ..sources.tables import load

SAMPLE_ROWS = 20_000  # centroids are fitted on this many vectors; every vector is indexed
MAX_LISTS = 1024
VECTORS_PER_LIST = 500
TARGET_RECALL = 0.97  # share of the sample's true neighbours that probed lists must hold
DIMENSIONS_PER_BLOCK = 16
TEST_WIDTH = 2.1  # standard errors by which a partial distance must exceed the bound
TILE_VECTORS = 8192
TILE_QUERIES = 1024
_BATCH = 1024


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def fit_centroids(sample: np.ndarray, k: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Plain k-means on a sample."""
    centres = sample[np.random.default_rng(seed).choice(len(sample), k, replace=False)]
    for _ in range(rounds):
        near = _squared(sample, centres).argmin(axis=1)
        counts = np.bincount(near, minlength=k)
        sums = np.stack([np.bincount(near, column, k) for column in sample.T], axis=1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def probes_needed(sample: np.ndarray, centres: np.ndarray, k: int, queries: int = 256) -> int:
    """How many lists a query has to probe to meet ``TARGET_RECALL``, measured on the sample.

    Neighbours within a sample are further away than those in the whole table,
    so the number errs on the high side.
    """
    asked = sample[:queries]
    far = _squared(asked, sample)
    far[np.arange(len(asked)), np.arange(len(asked))] = np.inf
    true = far.argsort(axis=1)[:, :k]
    place = _squared(asked, centres).argsort(axis=1).argsort(axis=1)
    home = _squared(sample, centres).argmin(axis=1)
    return int(np.quantile(np.take_along_axis(place, home[true], axis=1), TARGET_RECALL)) + 1


def _squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ y.T + (y * y).sum(1)


def scan(query: np.ndarray, turned_query: np.ndarray, vectors: np.ndarray, turned: np.ndarray,
         ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest vectors found (distances and ids), ties to smaller ids."""
    d = vectors.shape[1]
    best, best_ids = np.zeros(0), np.zeros(0, np.int64)
    for begin in range(0, len(ids), _BATCH):
        alive = np.arange(begin, min(begin + _BATCH, len(ids)))
        if len(best) == k:
            bound, partial = best[-1] ** 2 * (1 + 1e-9), np.zeros(len(alive))
            for seen in range(0, d, DIMENSIONS_PER_BLOCK):
                step = turned[alive, seen : seen + DIMENSIONS_PER_BLOCK] - turned_query[seen : seen + DIMENSIONS_PER_BLOCK]
                partial = partial + (step * step).sum(axis=1)
                now = min(seen + DIMENSIONS_PER_BLOCK, d)
                slack = (1 + TEST_WIDTH / np.sqrt(now)) ** 2 if now < d else 1 + 1e-9
                keep = partial * (d / now) <= bound * slack
                alive, partial = alive[keep], partial[keep]
        exact = np.sqrt(((vectors[alive] - query) ** 2).sum(axis=1))
        best, best_ids = np.concatenate([best, exact]), np.concatenate([best_ids, ids[alive]])
        order = np.lexsort((best_ids, best))[:k]
        best, best_ids = best[order], best_ids[order]
    return best, best_ids


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors found for each query.

    Returns ``query_id``, ``rank`` from 1, the id column and ``score``, the
    Euclidean distance in double precision.  Null and zero vectors, those with
    null or non-finite components, those of another length than most and those
    with a null id take no part.  A query never finds its own id.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)

    def valid(df: DataFrame) -> DataFrame:
        v = F.col(vector_col)
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.col(id_col).isNotNull() & finite & F.exists(v, lambda x: x != 0)).select(
            F.col(id_col).cast("long").alias("id"), v.cast("array<double>").alias("v"))

    rows, asked = valid(vectors), valid(queries)
    sizes = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    empty = f"query_id long, rank int, {id_col} long, score double"
    if sizes is None:
        return spark.createDataFrame([], empty)
    d, n = sizes["d"], sizes["count"]
    rows, asked = rows.where(F.size("v") == d), asked.where(F.size("v") == d)
    sample = _matrix(rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("v").toArrow().column("v"))
    lists = int(min(MAX_LISTS, max(1, n // VECTORS_PER_LIST), len(sample)))
    centres = fit_centroids(sample, lists)
    turn = np.linalg.qr(np.random.default_rng(11).normal(size=(d, d)))[0]

    def deal(batches):
        for batch in batches:
            near = _squared(_matrix(batch.column("v")), centres).argmin(axis=1) if len(batch) else []
            yield pa.record_batch({"list": pa.array(near, pa.int32()), "id": batch.column("id"), "v": batch.column("v")})

    dealt = rows.mapInArrow(deal, "list int, id long, v array<double>").checkpoint()
    filled = np.zeros(lists, np.int64)
    for r in dealt.groupBy("list").count().collect():
        filled[r["list"]] = r["count"]
    probes = probes_needed(sample, centres, k)

    def probe(batches):
        for batch in batches:
            if not len(batch):
                continue
            order = _squared(_matrix(batch.column("v")), centres).argsort(axis=1)
            before = np.cumsum(filled[order], axis=1) - filled[order]
            # go on beyond the usual number of lists while they hold too few candidates
            row, place = np.nonzero((np.arange(lists) < probes) | (before < k + 1))
            at = pa.array(row)
            yield pa.record_batch({"list": pa.array(order[row, place].astype(np.int32)),
                                   "id": batch.column("id").take(at), "v": batch.column("v").take(at)})

    probed = asked.mapInArrow(probe, "list int, id long, v array<double>").checkpoint()
    tiles = (
        dealt.groupBy("list").agg(F.ceil(F.count("*") / TILE_VECTORS).cast("int").alias("rows"))
        .join(probed.groupBy("list").agg(F.ceil(F.count("*") / TILE_QUERIES).cast("int").alias("asks")), "list")
    )

    def tiled(df: DataFrame, own: str, other: str) -> DataFrame:
        """Cut large lists into tiles, and give each the tiles of the other side."""
        return (
            df.join(F.broadcast(tiles), "list")
            .withColumn(f"{own}_tile", F.pmod(F.xxhash64("id"), own))
            .withColumn(f"{other}_tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other).cast("long") - 1)))
            .select("list", "rows_tile", "asks_tile", "id", "v")
        )

    def search(asks: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asks) or not len(held):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        x, y, ids = _matrix(asks.column("v")), _matrix(held.column("v")), held.column("id").to_numpy()
        turned_x, turned_y = x @ turn, y @ turn
        found: list[list[np.ndarray]] = [[], [], []]
        for q, query in enumerate(asks.column("id").to_pylist()):
            scores, near = scan(x[q], turned_x[q], y, turned_y, ids, k + 1)
            other = near != query
            for part, values in zip(found, (np.full(other.sum(), query), near[other], scores[other])):
                part.append(values)
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, found))))

    keys = ["list", "rows_tile", "asks_tile"]
    found = (
        tiled(probed, "asks", "rows").groupBy(*keys).cogroup(tiled(dealt, "rows", "asks").groupBy(*keys))
        .applyInArrow(search, "query_id long, id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten nearest neighbours in ``embeddings`` of every row whose id is divisible by 100."""
    vectors = load(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
