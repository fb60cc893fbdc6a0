"""Trends against the optimality conditions and a direct solve of each whole series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from statframe.plans import trends as T
from statframe.plans import weather as W

from .conftest import data_dir


def _is_step_optimum(y: np.ndarray, trend: np.ndarray, penalty: float) -> None:
    """The running residual stays within the penalty, and reaches it on the right side at every jump."""
    residual = np.cumsum(y - trend)
    assert abs(residual[-1]) < 1e-7 and np.abs(residual).max() <= penalty + 1e-7
    jump = np.diff(trend)
    moved = np.abs(jump) > 1e-9
    assert np.allclose(residual[:-1][moved], -penalty * np.sign(jump[moved]), atol=1e-6)


def _smooth(y: np.ndarray, penalty: float) -> np.ndarray:
    second = np.diff(np.eye(len(y)), 2, axis=0) if len(y) > 2 else np.zeros((0, len(y)))
    return np.linalg.solve(np.eye(len(y)) + penalty * second.T @ second, y)


def _per_site(got) -> dict[int, pd.DataFrame]:
    return {site: rows.sort_values("ts") for site, rows in got.toPandas().groupby("site_id")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_temperature_trends(spark, scale):
    base = data_dir(scale)
    want = W.readings(spark, base).where("temperature is not null").toPandas()
    steps, smooth = _per_site(T.temperature_trend_filter(spark, base)), _per_site(T.smooth_ridge_trend(spark, base))
    assert set(steps) == set(smooth) == set(want["site_id"])
    for site, rows in want.groupby("site_id"):
        rows = rows.sort_values("ts")
        for got in (steps[site], smooth[site]):
            assert (got["ts"].to_numpy() == rows["ts"].to_numpy()).all()
            assert (got["temperature"].to_numpy() == rows["temperature"].to_numpy()).all()
        _is_step_optimum(rows["temperature"].to_numpy(), steps[site]["trend"].to_numpy(), 5.0)
        assert np.allclose(smooth[site]["trend"], _smooth(rows["temperature"].to_numpy(), 100.0), atol=1e-8)


@pytest.fixture(scope="module")
def series(spark):
    """Made-up series: noise around levels, a constant, a ramp, ties, and very short ones."""
    rng = np.random.default_rng(11)
    values = {1: np.repeat(rng.normal(0, 8, 12), 60) + rng.normal(0, 1, 720), 2: np.full(300, 4.5),
              3: np.arange(200) / 50, 4: rng.integers(0, 3, 333).astype(float), 5: [3.0], 6: [1.0, 9.0], 7: [5.0, 1.0, 2.0],
              8: 20 * np.sin(np.arange(129) / 9)}
    rows = pd.concat([pd.DataFrame({"site_id": site, "temperature": y,
                                    "ts": pd.date_range("2024-01-01", periods=len(y), freq="h")})
                      for site, y in values.items()])
    return spark.createDataFrame(rows, "site_id long, temperature double, ts timestamp_ntz"), values


@pytest.mark.parametrize("segment, margin, penalty", [(16, 2, 5.0), (50, 10, 0.3), (512, 128, 40.0)])
def test_step_trends_do_not_depend_on_segments(series, segment, margin, penalty):
    df, values = series
    got = _per_site(T.step_trends(T.numbered(df), penalty, segment, margin))
    for site, y in values.items():
        _is_step_optimum(np.asarray(y), got[site]["trend"].to_numpy(), penalty)


@pytest.mark.parametrize("segment, penalty", [(5, 100.0), (43, 1.0), (512, 1e4)])
def test_smooth_trends_do_not_depend_on_segments(series, segment, penalty):
    df, values = series
    got = _per_site(T.smooth_trends(T.numbered(df), penalty, segment))
    for site, y in values.items():
        assert np.allclose(got[site]["trend"], _smooth(np.asarray(y), penalty), atol=1e-7)


def test_no_readings(series):
    none = T.numbered(series[0].where("false"))
    assert T.step_trends(none, 1.0).count() == T.smooth_trends(none, 1.0).count() == 0


def _grid(rows, max_gap):
    hours = {}
    for site, ts, t in rows:
        if t is not None and t == t:
            hours.setdefault(site, {}).setdefault(ts.replace(minute=0), []).append(t)
    want = {}
    for site, found in hours.items():
        known = sorted((h, sum(v) / len(v)) for h, v in found.items())
        for (h, t), (h2, t2) in zip(known, known[1:] + [(None, None)]):
            want[site, h] = (t, "measured", 0)
            n = int((h2 - h).total_seconds() // 3600) if h2 else 1
            for k in range(1, n):
                filled = n - 1 <= max_gap
                want[site, h + dt.timedelta(hours=k)] = (t + (t2 - t) * k / n if filled else None, "filled" if filled else "missing", n - 1)
    return want


def test_hourly_grid(spark):
    # made-up readings: two in one hour, gaps of 2, 3 and 30 hours, nulls at both ends, and a site without any
    start = dt.datetime(2024, 3, 31, 0, 0)
    rows = [(1, start + dt.timedelta(minutes=m), t) for m, t in
            [(-60, None), (5, 1.0), (50, 3.0), (180, 5.0), (240, None), (420, 9.0), (480, 8.0), (2340, 1.0), (2400, None)]]
    rows.append((2, start, None))
    table = spark.createDataFrame(rows, "site_id long, ts timestamp_ntz, temperature double")
    got = {(r[0], r[1]): tuple(r[2:]) for r in T.hourly_grid(table, 2).collect()}
    want = _grid(rows, 2)
    assert got.keys() == want.keys() and {s for _, s, _ in want.values()} == {"measured", "filled", "missing"}
    for key, (t, *rest) in want.items():
        assert got[key] == (t if t is None else pytest.approx(t), *rest)


def test_gap_filled_readings(spark):
    base = data_dir("sf0.01")
    rows = [tuple(r) for r in W.readings(spark, base).select("site_id", "ts", "temperature").collect()]
    got = {(r[0], r[1]): tuple(r[2:]) for r in T.gap_filled_readings(spark, base).collect()}
    want = _grid(rows, 6)
    assert got.keys() == want.keys()
    assert all(got[k] == (t if t is None else pytest.approx(t), *rest) for k, (t, *rest) in want.items())
