"""Value and protest models: confusion tables and curves against DuckDB,
fitted curves and likelihood fits against NumPy brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from statframe.plans import valuation as V

from .conftest import check_sql, data_dir

SCALES = ["sf0.01", "odd"]

CASES = [
    (V.confusion_report, V.CONFUSION_REPORT_SQL, ["grp"]),
    (V.roc_auc, V.ROC_AUC_SQL, ["threshold"]),
    (V.cost_threshold, V.COST_THRESHOLD_SQL, None),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, key):
    base = data_dir(scale)
    check_sql(job(spark, base), sql, base, key)


def _local_linear(x, y, g, span=0.3):
    n = len(x)
    m = math.ceil(span * n)
    d = np.abs(x - g)
    radius = np.sort(d)[m - 1]
    keep = d <= radius
    xs, ys, ds = x[keep], y[keep], d[keep]
    w = np.ones_like(ds) if radius == 0 else (1 - (ds / radius) ** 3) ** 3
    mx, my = np.average(xs, weights=w), np.average(ys, weights=w)
    vx = np.average((xs - mx) ** 2, weights=w)
    if vx <= 1e-12 * np.average(xs ** 2, weights=w):
        return int(keep.sum()), None
    slope = np.average((xs - mx) * (ys - my), weights=w) / vx
    return int(keep.sum()), my + slope * (g - mx)


def test_local_value_curve_matches_brute_force(spark):
    base = data_dir("sf0.01")
    rows = V.value_rows(spark, base).select("x1", "y").toPandas()
    x, y = rows["x1"].to_numpy(), rows["y"].to_numpy()
    got = V.local_value_curve(spark, base).toPandas().sort_values("q")
    assert len(got) == 19
    xs = np.sort(x)
    for r in got.itertuples():
        pos = (len(xs) - 1) * r.q
        lo = int(math.floor(pos))
        g = xs[lo] + (pos - lo) * (xs[min(lo + 1, len(xs) - 1)] - xs[lo])
        assert math.isclose(r.g, g, rel_tol=1e-9)
        n, fit = _local_linear(x, y, g)
        assert r.neighbours == n
        assert (fit is None and (r.fit is None or math.isnan(r.fit))) or math.isclose(r.fit, fit, rel_tol=1e-6)


def test_unpenalised_logistic_matches_numpy_newton(spark):
    base = data_dir("sf0.01")
    rows = V.protest_rows(spark, base).toPandas()
    x = np.c_[np.ones(len(rows)), rows["g"], rows["v"]]
    y = rows["y"].to_numpy()
    b = np.zeros(3)
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ b)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (p - y))
        b = b - step
        if np.abs(step).max() < 1e-12:
            break
    got = V.protest_logistic(spark, base, settings=((0.0, 0.0),)).toPandas()
    est = got.set_index("term")["estimate"]
    for i, t in enumerate(V.PROTEST_TERMS):
        assert math.isclose(est[t], b[i], rel_tol=1e-6, abs_tol=1e-9)


def test_separated_classes_have_no_unpenalised_fit(spark, monkeypatch):
    # made-up rows: every protest has higher growth than every other row
    rows = spark.createDataFrame([(float(i >= 6), i / 10, float(i % 4)) for i in range(12)], "y double, g double, v double")
    monkeypatch.setattr(V, "protest_rows", lambda *_: rows)
    found = {}
    for r in V.protest_logistic(spark, "", settings=((0.0, 0.0), (0.0, 1.0))).collect():
        found.setdefault((r[0], r[1]), []).append(r["estimate"])
    assert found[0.0, 0.0] == [None] * 3 and None not in found[0.0, 1.0]
