"""Value models and comparable homes against SQL and NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from statframe.plans import homes as H
from statframe.plans.appraisal import CURRENT_SQL

from .conftest import check_sql, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_comparable_homes(spark, scale, monkeypatch):
    monkeypatch.setattr(H, "BLOCK", 20)
    check_sql(H.comparable_homes(spark, data_dir(scale)), H.COMPARABLE_HOMES_SQL, data_dir(scale), ["acct"])


def test_nearest_in_one_large_group(spark, monkeypatch):
    """Rows on a coarse grid, so that many are equal or equally near."""
    monkeypatch.setattr(H, "BLOCK", 32)
    x = np.random.default_rng(1).integers(0, 6, (400, 3)) / 4
    names = [f"{i:04d}" for i in range(len(x))]
    rows = spark.createDataFrame([(n, "g", *map(float, r)) for n, r in zip(names, x)], "acct string, g string, living double, land double, age double")
    got = {}
    for r in H.nearest_in_group(rows, "g", 5).collect():
        got.setdefault(r["acct"], []).append((r["distance"], r["other"]))
    for i, name in enumerate(names):
        want = sorted((round(float(((x[i] - x[j]) ** 2).sum()), 9), names[j]) for j in range(len(x)) if j != i)[:5]
        assert sorted(got[name]) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hedonic_value_model(spark, scale):
    homes = duck(data_dir(scale)).sql(f"WITH {CURRENT_SQL}, {H.HOMES_SQL} SELECT * FROM homes").df()
    y = homes["value"].to_numpy()
    x = np.column_stack([np.ones(len(y)), np.log(homes["living"]), np.log(homes["land"]), homes["age"]])
    b = np.linalg.lstsq(x, np.log(y), rcond=None)[0]
    for _ in range(100):  # scoring steps: the expected second derivative of the loss is 1
        b = b + np.linalg.lstsq(x, y * np.exp(-x @ b) - 1, rcond=None)[0]
    m = np.exp(x @ b)
    got = {r["term"]: r for r in H.hedonic_value_model(spark, data_dir(scale)).collect()}
    for term, want in zip(("intercept", "living", "land", "age"), b):
        assert got[term]["estimate"] == pytest.approx(want, rel=1e-5, abs=1e-7) and got[term]["n"] == len(y)
    assert got["age"]["deviance"] == pytest.approx(2 * ((y - m) / m - np.log(y / m)).sum(), rel=1e-8)


def test_no_model_if_all_homes_have_one_age(spark, monkeypatch):
    rows = spark.createDataFrame([(100.0 + i, 1.0 + i, 2.0 + i * i, 3.0) for i in range(9)], "value double, living double, land double, age double")
    monkeypatch.setattr(H, "homes", lambda spark, base: rows)
    assert {(r["estimate"], r["n"], r["deviance"]) for r in H.hedonic_value_model(spark, "").collect()} == {(None, 9, None)}
