"""Sparse factors, affinity graphs, medoids and mixtures against NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from statframe.plans import centres as C

from .conftest import data_dir
from .test_embeddings import SCALES, _rows


def _cells(spark, dense):
    i, j = np.nonzero(dense)
    return spark.createDataFrame(pd.DataFrame({"i": i, "j": j, "x": dense[i, j]}), "i long, j long, x double")


def _medoids(ids, x, k, rounds=50):
    d = np.abs(x[:, None] - x[None]).sum(axis=-1)
    medoids = sorted(np.argsort(ids)[:k], key=lambda m: ids[m])
    for _ in range(rounds):
        a = np.array(medoids)[d[:, medoids].argmin(axis=1)]
        new = []
        for m in medoids:
            members = np.flatnonzero(a == m)
            totals = d[np.ix_(members, members)].sum(axis=1).round(8)
            new.append(members[np.lexsort((ids[members], totals))[0]])
        new.sort(key=lambda m: ids[m])
        if new == medoids:
            break
        medoids = new
    a = np.array(medoids)[d[:, medoids].argmin(axis=1)]
    return {i: (ids[m], d[j, m]) for j, (i, m) in enumerate(zip(ids, a))}


@pytest.mark.parametrize("scale", SCALES)
def test_kmedoids(spark, scale):
    ids, x, _ = _rows(data_dir(scale))
    want = _medoids(ids, x, 5)
    got = C.kmedoids(spark, data_dir(scale)).toPandas()
    assert len(got) == len(ids)
    for row in got.itertuples():
        assert (row.medoid, pytest.approx(row.distance)) == want[row.vec_id]


def test_mixture_matches_numpy(spark):
    # made-up groups of different shape
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.normal(0, [1, 3], (200, 2)), rng.normal([6, 1], [2, 0.5], (100, 2))])
    start = np.array([[1.0, 1.0], [4.0, 0.0]])
    rows = spark.createDataFrame([(row,) for row in x.tolist()], "v array<double>")
    got = C.fit_mixture(rows, start, np.ones((2, 2)), rounds=25, tolerance=-1)  # never ends early
    share, mean, variance, fits = np.full(2, 0.5), start, np.ones((2, 2)), []
    for _ in range(25):
        density = share * np.exp(-((x[:, None] - mean) ** 2 / variance).sum(-1) / 2) / (2 * np.pi * np.sqrt(variance.prod(1)))
        fits.append(np.log(density.sum(axis=1)).sum())
        r = density / density.sum(axis=1, keepdims=True)
        share, mean = r.mean(axis=0), r.T @ x / r.sum(axis=0)[:, None]
        variance = np.array([r[:, c] @ (x - mean[c]) ** 2 / r[:, c].sum() for c in range(2)])
    assert np.allclose(got.likelihoods, fits) and (np.diff(got.likelihoods) > -1e-9).all()
    assert np.allclose(got.means, mean) and np.allclose(got.variances, variance) and np.allclose(got.shares, share)


@pytest.mark.parametrize("scale", SCALES)
def test_soft_and_restarted_clusters_cover_every_row(spark, scale):
    ids, x, _ = _rows(data_dir(scale))
    soft = C.gaussian_mixture(spark, data_dir(scale)).toPandas()
    assert len(soft) == 10 * len(ids) and np.allclose(soft.groupby("vec_id")["probability"].sum(), 1)
    best = C.kmeans_restarts(spark, data_dir(scale)).toPandas().set_index("vec_id").loc[ids]
    for _, group in best.groupby("cluster"):
        members = x[np.isin(ids, group.index)]
        assert np.allclose(((members - members.mean(axis=0)) ** 2).sum(), group["sq_distance"].sum())
