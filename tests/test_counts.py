"""Poisson models against plain Python on the given tables and on hand-made rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from statframe.plans import counts as C

from .conftest import data_dir, duck

TOTALS = """
WITH f AS (SELECT DISTINCT trim(acct) AS acct, * EXCLUDE (acct) FROM fixture_counts WHERE yr = 2019),
t AS (SELECT acct, bld_num, coalesce(sum(units) FILTER (type_dscr IN ('Room:  Total', 'Room:  Bedroom', 'Room:  Full Bath',
        'Room:  Half Bath', 'Fireplace: Metal Prefab', 'Fireplace: Masonry Firebrick', 'Fireplace: Direct Vent')), 0) AS total
      FROM f GROUP BY ALL)"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fixture_poisson_classifier(spark, scale):
    rows = duck(data_dir(scale)).sql(TOTALS + """,
        g AS (SELECT trim(acct) AS acct, bld_num, coalesce(trim(qa_cd) IN ('X', 'A', 'B+', 'B'), false) AS high
              FROM building_records WHERE yr = 2019)
        SELECT acct, bld_num, total, bool_and(high) AS high FROM t JOIN g USING (acct, bld_num)
        GROUP BY ALL HAVING bool_and(high) = bool_or(high)""").fetchall()
    groups = {h: [t for *_, t, high in rows if high == h] for h in (True, False)}
    rate = {h: sum(v) / (5 * len(v)) for h, v in groups.items()}
    got = {(r["acct"], r["bld_num"]): r for r in C.fixture_poisson_classifier(spark, data_dir(scale)).collect()}
    assert len(got) == len(rows) > 50
    for acct, building, total, high in rows:
        fit = {h: math.log(len(groups[h])) + total * math.log(rate[h]) - 5 * rate[h] for h in rate}
        want, r = 1 / (1 + math.exp(fit[False] - fit[True])), got[acct, building]
        assert r["posterior_high"] == pytest.approx(want, rel=1e-9)
        assert (r["class"], r["predicted"]) == ("high" if high else "low", "high" if want >= 0.5 else "low")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_poisson_hard_em(spark, scale):
    rows = duck(data_dir(scale)).sql(TOTALS + " SELECT * FROM t").fetchall()
    x = np.array([float(r[2]) for r in rows])
    first = x <= np.sort(x)[(len(x) - 1) // 2]
    for _ in range(100):
        a, b = x[first].mean() / 5, x[~first].mean() / 5
        joined = x * np.log(a) - 5 * a >= x * np.log(b) - 5 * b
        if (joined == first).all():
            break
        first = joined
    got = {(r["acct"], r["bld_num"]): (r["grp"], r["rate"]) for r in C.poisson_hard_em(spark, data_dir(scale)).collect()}
    assert len(got) == len(rows)
    for (acct, building, _), member in zip(rows, first):
        assert got[acct, building] == (1 if member else 2, pytest.approx(a if member else b))


def _fit(spark, rows):
    table = spark.createDataFrame([tuple(map(float, r)) for r in rows], "y double, x double, exposure double")
    return {r["term"]: r for r in C.protest_count_fit(table).collect()}


def test_protest_counts(spark):
    rng = np.random.default_rng(2)
    x, exposure = rng.normal(0.05, 0.1, 60), rng.integers(5, 300, 60)
    y = rng.poisson(exposure * np.exp(-2 + 3 * x))
    design, b = np.column_stack([np.ones(60), x]), np.array([math.log(y.sum() / exposure.sum()), 0.0])
    for _ in range(50):
        m = exposure * np.exp(design @ b)
        b = b + np.linalg.solve(design.T * m @ design, design.T @ (y - m))
    got = _fit(spark, zip(y, x, exposure))
    assert [got[t]["estimate"] for t in ("intercept", "growth")] == pytest.approx(list(b), rel=1e-6)
    want = 2 * (np.where(y > 0, y * np.log(np.maximum(y, 1) / m), 0) - y + m).sum()
    assert got["growth"]["deviance"] == pytest.approx(want, rel=1e-8) and got["growth"]["n"] == 60


@pytest.mark.parametrize("rows,finite", [
    ([(0, 1, 9), (0, 2, 9)], False),  # no counts
    ([(3, 1, 9), (4, 1, 9)], False),  # one value of x
    ([(3, 1, 9), (0, 2, 9), (0, 3, 9)], False),  # counts at one end only
    ([(0, 0, 9), (3, 1, 9), (0, 2, 9)], True),
    ([(3, 1, 9), (1, 2, 9)], True),
])
def test_counts_without_a_finite_fit(spark, rows, finite):
    assert all((r["estimate"] is not None) == (r["deviance"] is not None) == finite for r in _fit(spark, rows).values())
