"""Embedding jobs against NumPy brute force on the given and odd tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from statframe.plans import embeddings as E

from .conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _rows(base, labelled=False):
    df = pd.read_parquet(os.path.join(base, "embeddings.parquet"))
    ok = df["embedding"].map(lambda v: v is not None and len(v) == 64 and not np.isnan(np.asarray(v, dtype=float)).any())
    df = df[ok]
    if labelled:
        df = df[df["label"].notna()]
    x = np.vstack([np.asarray(v, dtype=np.float64) for v in df["embedding"]]) if len(df) else np.zeros((0, 64))
    return df["vec_id"].to_numpy(), x, df["label"].to_numpy()


def _dist(x):
    return np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))


@pytest.mark.parametrize("scale", SCALES)
def test_knn_neighbors(spark, scale):
    ids, x, _ = _rows(data_dir(scale))
    d = _dist(x)
    np.fill_diagonal(d, np.inf)
    want = set()
    for i in range(len(ids)):
        kth = np.sort(d[i])[9]
        for j in np.nonzero(d[i] <= kth + 1e-12)[0]:
            want.add((ids[i], ids[j], 1 + int((d[i] < d[i, j] - 1e-12).sum())))
    got = E.knn_neighbors(spark, data_dir(scale)).toPandas()
    assert set(zip(got.vec_id, got.neighbor_id, got["rank"])) == want
    assert np.allclose(got.distance, [d[np.searchsorted(ids, a), np.searchsorted(ids, b)] for a, b in zip(got.vec_id, got.neighbor_id)]) if (np.diff(ids) > 0).all() else True


@pytest.mark.parametrize("scale", SCALES)
def test_knn_label_vote(spark, scale):
    ids, x, labels = _rows(data_dir(scale), labelled=True)
    d = _dist(x)
    np.fill_diagonal(d, np.inf)
    got = E.knn_label_vote(spark, data_dir(scale)).toPandas().set_index("vec_id")
    assert len(got) == len(ids)
    for i in range(len(ids)):
        kth = np.sort(d[i])[4]
        nb = labels[d[i] <= kth + 1e-12].astype(int)
        vals, counts = np.unique(nb, return_counts=True)
        best = vals[np.argmax(counts)]
        r = got.loc[ids[i]]
        assert (r.predicted, r.votes, r.neighbours) == (best, counts.max(), len(nb))


def _lloyd(x, ids, k, max_rounds=100):
    order = np.argsort(ids)
    c = x[order[:k]].copy()
    prev, rounds = None, 0
    for _ in range(max_rounds):
        d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        a = d2.argmin(1)
        rounds += 1
        if prev is not None and (a == prev).all():
            break
        for j in range(k):
            if (a == j).any():
                c[j] = x[a == j].mean(0)
        prev = a
    d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    return a, d2[np.arange(len(x)), a], rounds


@pytest.mark.parametrize("scale", SCALES)
def test_lloyd_kmeans(spark, scale):
    ids, x, _ = _rows(data_dir(scale))
    a, sq, _ = _lloyd(x, ids, 10)
    first = {j: ids[a == j].min() for j in set(a)}
    number = {j: n + 1 for n, j in enumerate(sorted(first, key=first.get))}
    got = E.lloyd_kmeans(spark, data_dir(scale)).toPandas().set_index("vec_id").loc[ids]
    assert list(got.cluster) == [number[j] for j in a]
    assert np.allclose(got.sq_distance, sq, rtol=1e-9, atol=1e-9)


def test_elbow_curve(spark):
    ids, x, _ = _rows(data_dir("sf0.01"))
    got = E.elbow_curve(spark, data_dir("sf0.01"), ks=(2, 5, 12)).toPandas().set_index("k")
    for k in (2, 5, 12):
        _, sq, rounds = _lloyd(x, ids, k)
        assert math.isclose(got.loc[k, "wss"], sq.sum(), rel_tol=1e-9)
        assert got.loc[k, "rounds"] == rounds


@pytest.mark.parametrize("scale", SCALES)
def test_gaussian_nb(spark, scale):
    ids, x, labels = _rows(data_dir(scale), labelled=True)
    classes = np.unique(labels)
    means = np.vstack([x[labels == c].mean(0) for c in classes])
    idx = np.searchsorted(classes, labels)
    var = ((x - means[idx]) ** 2).sum(0) / len(x)
    keep = var > 0
    prior = np.array([(labels == c).mean() for c in classes])
    s = np.log(prior)[None, :] - 0.5 * np.log(2 * np.pi * var[keep]).sum() \
        - (((x[:, None, keep] - means[None, :, keep]) ** 2) / (2 * var[keep])).sum(-1)
    best = s.argmax(1)
    post = 1 / np.exp(s - s[np.arange(len(x)), best][:, None]).sum(1)
    got = E.gaussian_nb_labels(spark, data_dir(scale)).toPandas().set_index("vec_id").loc[ids]
    assert list(got.predicted) == list(classes[best])
    assert np.allclose(got.posterior, post, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("scale", SCALES)
def test_radius_pairs(spark, scale):
    ids, x, _ = _rows(data_dir(scale))
    d = _dist(x)
    i, j = np.nonzero(np.triu(d <= 1.0, 1))
    want = {(min(ids[a], ids[b]), max(ids[a], ids[b])) for a, b in zip(i, j)}
    got = E.radius_pairs(spark, data_dir(scale)).toPandas()
    assert len(got) == len(want)
    assert set(zip(got.a_id, got.b_id)) == want


def _ari(a, b):
    n = len(a)
    c2 = lambda m: m * (m - 1) / 2
    _, ia = np.unique(a, return_inverse=True)
    _, ib = np.unique(b, return_inverse=True)
    t = np.zeros((ia.max() + 1, ib.max() + 1))
    np.add.at(t, (ia, ib), 1)
    s, sa, sb = c2(t).sum(), c2(t.sum(1)).sum(), c2(t.sum(0)).sum()
    e = sa * sb / c2(n)
    return (s - e) / ((sa + sb) / 2 - e)


@pytest.mark.parametrize("scale", SCALES)
def test_adjusted_rand_and_prototypes(spark, scale):
    ids, x, labels = _rows(data_dir(scale))
    a, _, _ = _lloyd(x, ids, 10)
    has = pd.notna(labels)
    got = E.adjusted_rand(spark, data_dir(scale)).first()
    assert got.n == has.sum()
    assert math.isclose(got.ari, _ari(labels[has].astype(int), a[has]), rel_tol=1e-9)
    protos = E.cluster_prototypes(spark, data_dir(scale)).toPandas()
    assert sorted(protos.weight) == sorted(np.bincount(a)[np.bincount(a) > 0])
    assert math.isclose(protos.sse.sum(), sum(((x[a == j] - x[a == j].mean(0)) ** 2).sum() for j in set(a)), rel_tol=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_lda_and_one_vs_rest(spark, scale):
    ids, x, labels = _rows(data_dir(scale), labelled=True)
    labels = labels.astype(int)
    classes = np.unique(labels)
    n, k = len(x), len(classes)
    means = np.vstack([x[labels == c].mean(0) for c in classes])
    r = x - means[np.searchsorted(classes, labels)]
    sinv = np.linalg.pinv(r.T @ r / (n - k), hermitian=True)
    prior = np.array([(labels == c).mean() for c in classes])
    s = x @ sinv @ means.T - 0.5 * np.einsum("ij,jk,ik->i", means, sinv, means)[None, :] + np.log(prior)[None, :]
    best = s.argmax(1)
    post = 1 / np.exp(s - s[np.arange(n), best][:, None]).sum(1)
    got = E.lda_labels(spark, data_dir(scale)).toPandas().set_index("vec_id").loc[ids]
    assert list(got.predicted) == list(classes[best])
    assert np.allclose(got.posterior, post, rtol=1e-6, atol=1e-9)
    xt = np.c_[np.ones(n), x]
    scores = np.column_stack([xt @ (np.linalg.pinv(xt) @ np.where(labels == c, 1.0, -1.0)) for c in classes])
    best = scores.argmax(1)
    got = E.one_vs_rest_labels(spark, data_dir(scale)).toPandas().set_index("vec_id").loc[ids]
    assert list(got.predicted) == list(classes[best])
    assert np.allclose(got.score, scores[np.arange(n), best], rtol=1e-6, atol=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_one_vs_one(spark, scale):
    ids, x, labels = _rows(data_dir(scale), labelled=True)
    labels = labels.astype(int)
    classes = np.unique(labels)
    xt = np.c_[np.ones(len(x)), x]
    votes = np.zeros((len(x), len(classes)), int)
    for b in range(len(classes)):
        for a in range(b):
            pair = np.isin(labels, classes[[a, b]])
            fit = np.linalg.pinv(xt[pair]) @ np.where(labels[pair] == classes[a], 1.0, -1.0)
            votes[np.arange(len(x)), np.where(xt @ fit >= 0, a, b)] += 1
    got = E.one_vs_one_labels(spark, data_dir(scale)).toPandas().set_index("vec_id").loc[ids]
    assert list(got.predicted) == list(classes[votes.argmax(1)])
    assert list(got.votes) == list(votes.max(1)) and list(got.label) == list(labels)


@pytest.mark.parametrize("scale", SCALES)
def test_qda(spark, scale):
    ids, x, labels = _rows(data_dir(scale), labelled=True)
    labels = labels.astype(int)
    classes = [c for c in np.unique(labels) if (labels == c).sum() >= 2]
    n = sum((labels == c).sum() for c in classes)
    s = []
    for c in classes:
        xc = x[labels == c]
        m = xc.mean(0)
        cov = np.cov(xc.T) + 0.001 * np.eye(64)
        _, logdet = np.linalg.slogdet(cov)
        r = x - m
        s.append(-0.5 * logdet - 0.5 * np.einsum("ij,ij->i", r @ np.linalg.inv(cov), r) + np.log(len(xc) / n))
    s = np.column_stack(s)
    best = s.argmax(1)
    post = 1 / np.exp(s - s[np.arange(len(x)), best][:, None]).sum(1)
    got = E.qda_labels(spark, data_dir(scale)).toPandas().set_index("vec_id").loc[ids]
    assert list(got.predicted) == list(np.array(classes)[best])
    assert np.allclose(got.posterior, post, rtol=1e-6, atol=1e-9)


def test_silhouette(spark):
    ids, x, _ = _rows(data_dir("sf0.01"))
    a_, _, _ = _lloyd(x, ids, 10)
    d = _dist(x)
    got = E.silhouette_scores(spark, data_dir("sf0.01")).toPandas().set_index("vec_id").loc[ids]
    for i in range(len(ids)):
        own = (a_ == a_[i])
        own[i] = False
        a = d[i, own].mean() if own.any() else 0.0
        b = min(d[i, a_ == c].mean() for c in set(a_) if c != a_[i])
        s = 0.0 if not own.any() or (a == 0 and b == 0) else (b - a) / max(a, b)
        assert math.isclose(got.iloc[i].silhouette, s, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(got.iloc[i].b, b, rel_tol=1e-9)
