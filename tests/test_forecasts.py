"""Forecasts beat simple baselines, and the fair blend beats every other one."""

from __future__ import annotations

import numpy as np
import pytest

from statframe.plans import contest as C
from statframe.plans import forecasts as P

from .conftest import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_proficiency_forecast(spark, scale):
    base = data_dir(scale)
    got = P.proficiency_forecast(spark, base).toPandas()
    key = duck(base).sql("SELECT assessment_id, percent_proficient AS y FROM proficiency_key").df()
    assert sorted(got["assessment_id"]) == sorted(duck(base).sql("SELECT assessment_id FROM proficiency_test").df()["assessment_id"])
    assert got["percent_proficient"].between(0, 100).all()
    both = key.merge(got, on="assessment_id")
    error = ((both["y"] - both["percent_proficient"]) ** 2).mean()
    others = C.model_comparison(spark, base).where("board = 'all'").toPandas()
    assert len(both) >= 200 and error < others["mse"].min()


def test_fair_weights_are_best():
    rng = np.random.default_rng(4)
    for trial in range(30):
        k = int(rng.integers(1, 6))
        p, y, bias = rng.normal(0, 5, (40, k)), rng.normal(0, 5, 40), rng.normal(rng.integers(-1, 2), 1, k)
        if trial % 3 == 0 and k > 1:
            p[:, 1] = p[:, 0]  # two equal uploads
        q, c = p.T @ p / 40, p.T @ y / 40

        def loss(w):
            return np.einsum("...i,ij,...j", w, q, w) - 2 * w @ c + 10 * np.abs(w @ bias)

        w = C.fair_weights(q, c, bias, 10.0)
        assert w.min() >= -1e-9 and w.sum() == pytest.approx(1)
        near = np.abs(w + rng.normal(0, 1, (4000, k)) * 10.0 ** rng.uniform(-6, 0, (4000, 1)))
        assert loss(w) <= loss(near / near.sum(axis=1, keepdims=True)).min() + 1e-7


def test_fair_stack(spark):
    base = data_dir("sf0.01")
    rows = {r["team"]: r for r in C.fair_stack(spark, base).collect()}
    blend = rows.pop("_blend")
    assert sum(r["weight"] for r in rows.values()) == pytest.approx(1)
    assert blend["bias"] == pytest.approx(sum(r["weight"] * r["bias"] for r in rows.values()), abs=1e-9)
    plain = {r["team"]: r["weight"] for r in C.submission_stack(spark, base).collect()}
    assert abs(blend["bias"]) <= abs(sum(plain[t] * r["bias"] for t, r in rows.items())) + 1e-6
    assert blend["private_mse"] > 0
