"""Weather readings and series jobs against a plain-Python brute force, on
the given tables and on small made-up payloads with broken and overlapping
bodies."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import numpy as np
import pandas as pd
import pytest

from statframe.plans import weather as W

from .conftest import data_dir


def _sound(body):
    try:
        locs = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(locs, list):
        return None
    for loc in locs:
        if not isinstance(loc, dict):
            return None
        lat, lon, hourly = loc.get("latitude"), loc.get("longitude"), loc.get("hourly")
        if not isinstance(lat, (int, float)) or not isinstance(lon, (int, float)) or not isinstance(hourly, dict):
            return None
        t, v = hourly.get("time"), hourly.get("temperature_2m")
        if not isinstance(t, list) or not isinstance(v, list) or len(t) != len(v):
            return None
    return locs


def brute_readings(payloads: pd.DataFrame, sites: pd.DataFrame) -> pd.DataFrame:
    raw = []
    for p in payloads.itertuples():
        locs = _sound(p.body)
        if locs is None:
            continue
        for loc in locs:
            cands = []
            for s in sites.itertuples():
                dlat, dlon = loc["latitude"] - s.lat, loc["longitude"] - s.lon
                if abs(dlat) <= 0.2 and abs(dlon) <= 0.2:
                    cands.append((dlat * dlat + dlon * dlon, s.site_id))
            if not cands:
                continue
            site = min(cands)[1]
            for t, v in zip(loc["hourly"]["time"], loc["hourly"]["temperature_2m"]):
                ts = dt.datetime.strptime(t, "%Y-%m-%dT%H:%M")
                raw.append((site, ts, None if v is None else float(v), p.requested_at, p.payload_id))
    best = {}
    for site, ts, v, req, pid in raw:
        key = (site, ts)
        rank = (v is not None, req, pid)
        cur = best.get(key)
        if cur is None:
            best[key] = {"rank": rank, "v": v, "latest": req, "pids": {pid}}
        else:
            cur["pids"].add(pid)
            cur["latest"] = max(cur["latest"], req)
            if rank > cur["rank"]:
                cur["rank"], cur["v"] = rank, v
    rows = []
    for (site, ts), b in best.items():
        present = b["rank"][0]
        rows.append((site, ts, b["v"], b["rank"][1] if present else b["latest"], len(b["pids"])))
    return pd.DataFrame(rows, columns=["site_id", "ts", "temperature", "requested_at", "payloads"])


def _same(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float):
        return b is not None and not (isinstance(b, float) and math.isnan(b)) and abs(a - b) <= tol * max(1, abs(a))
    return a == b


def _compare(got: pd.DataFrame, want: pd.DataFrame, key: list[str]):
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    g = got.sort_values(key).reset_index(drop=True)
    w = want.sort_values(key).reset_index(drop=True)
    for c in got.columns:
        for x, y in zip(g[c].tolist(), w[c].tolist()):
            if isinstance(x, pd.Timestamp):
                x = x.to_pydatetime()
            if isinstance(y, pd.Timestamp):
                y = y.to_pydatetime()
            assert _same(y, x), (c, x, y)


def _tables(base):
    payloads = pd.read_parquet(os.path.join(base, "weather_payloads.parquet"))
    sites = pd.read_parquet(os.path.join(base, "weather_sites.parquet"))
    return payloads, sites


def _made_up(scratch):
    """Payloads made up for the test: overlapping hours, a revision with a
    null, a cut-off body, unequal arrays, a string coordinate, a location
    far from every site and one nearer to the second of two close sites."""
    sites = pd.DataFrame({
        "site_id": [1, 2, 3], "site_name": ["a", "b", "c"],
        "lat": [10.0, 10.5, 20.0], "lon": [5.0, 5.0, 5.0], "elevation_m": [1.0, None, 3.0],
    })

    def loc(lat, lon, times, temps):
        return {"latitude": lat, "longitude": lon, "hourly": {"time": times, "temperature_2m": temps}}

    hours = [f"2024-01-0{d}T{h:02d}:00" for d in (1, 2) for h in range(24)]
    temps = [float(i % 7) - 2.5 for i in range(len(hours))]
    bodies = [
        (1, dt.datetime(2024, 1, 3, 6), json.dumps([loc(10.1, 5.05, hours, temps), loc(30.0, 5.0, hours[:3], [1.0, 2.0, 3.0])])),
        (2, dt.datetime(2024, 1, 3, 7), json.dumps([loc(10.05, 4.9, hours[20:30], [None] * 5 + [9.5] * 5)])),
        (3, dt.datetime(2024, 1, 3, 7), json.dumps([loc(10.31, 5.0, hours[:2], [7.0, None])])),
        (4, dt.datetime(2024, 1, 4, 7), json.dumps([loc(10.0, 5.0, hours, temps)])[:-40]),
        (5, dt.datetime(2024, 1, 4, 8), json.dumps([loc(10.0, 5.0, hours[:3], [1.0, 2.0])])),
        (6, dt.datetime(2024, 1, 4, 9), json.dumps([loc("10.0", 5.0, hours[:3], [1.0, 2.0, 3.0])])),
        (7, dt.datetime(2024, 1, 4, 9), json.dumps([loc(19.9, 5.1, hours[5:12], [3.0, None, 4.0, 1.0, 8.0, 2.0, 2.0])])),
    ]
    payloads = pd.DataFrame(bodies, columns=["payload_id", "requested_at", "body"])
    payloads["requested_at"] = payloads["requested_at"].astype("datetime64[us]")
    payloads.to_parquet(os.path.join(scratch, "weather_payloads.parquet"))
    sites.to_parquet(os.path.join(scratch, "weather_sites.parquet"))
    return payloads, sites


@pytest.fixture(params=["given", "made_up"])
def weather_case(request, scratch_dir):
    if request.param == "given":
        base = data_dir("sf0.01")
        return base, *_tables(base)
    payloads, sites = _made_up(scratch_dir)
    return scratch_dir, payloads, sites


def test_hourly_readings(spark, weather_case):
    base, payloads, sites = weather_case
    want = brute_readings(payloads, sites)
    got = W.hourly_readings(spark, base).toPandas()
    _compare(got, want, ["site_id", "ts"])


def test_quarantine_reasons(spark, scratch_dir):
    _made_up(scratch_dir)
    got = W.quarantined_payloads(spark, scratch_dir).toPandas()
    assert sorted(got["payload_id"]) == [4, 5, 6]
    assert got["reason"].notna().all()


def test_written_readings_are_partitioned_by_day(spark, scratch_dir):
    _made_up(scratch_dir)
    out = os.path.join(scratch_dir, "out")
    n = W.hourly_readings(spark, scratch_dir, out_dir=out).count()
    days = sorted(d for d in os.listdir(os.path.join(out, "readings")) if d.startswith("day="))
    assert days == ["day=2024-01-01", "day=2024-01-02"]
    assert n == len(brute_readings(*_tables(scratch_dir)))


def test_daily_summary(spark, weather_case):
    base, payloads, sites = weather_case
    r = brute_readings(payloads, sites)
    r["day"] = r["ts"].map(lambda t: t.date())
    rows = []
    for (site, day), g in r.groupby(["site_id", "day"]):
        v = g["temperature"].dropna()
        mn, mx = (v.min(), v.max()) if len(v) else (None, None)
        name = sites.set_index("site_id").loc[site, "site_name"]
        rows.append((site, name, day, len(g), int(g["temperature"].isna().sum()), mn, mx,
                     v.mean() if len(v) else None, None if mn is None else mx - mn))
    want = pd.DataFrame(rows, columns=["site_id", "site_name", "day", "hours", "missing", "min_temp",
                                       "max_temp", "mean_temp", "range"])
    got = W.daily_temperature_summary(spark, base).toPandas()
    _compare(got, want, ["site_id", "day"])


def test_lags(spark, weather_case):
    base, payloads, sites = weather_case
    r = brute_readings(payloads, sites)
    temp = {(s, t): v for s, t, v in zip(r["site_id"], r["ts"], r["temperature"])}
    rows = []
    for s, t, v in zip(r["site_id"], r["ts"], r["temperature"]):
        lags = [temp.get((s, t - dt.timedelta(hours=h))) for h in (1, 3, 24)]
        rows.append((s, t, v, *lags))
    want = pd.DataFrame(rows, columns=["site_id", "ts", "temperature", "lag_1h", "lag_3h", "lag_24h"])
    got = W.temperature_lags(spark, base).toPandas()
    _compare(got, want, ["site_id", "ts"])


def test_running_median(spark, weather_case):
    base, payloads, sites = weather_case
    r = brute_readings(payloads, sites).dropna(subset=["temperature"]).sort_values(["site_id", "ts"])
    rows = []
    for site, g in r.groupby("site_id"):
        v = g["temperature"].to_numpy()
        n = len(v)
        for i, t in enumerate(g["ts"]):
            if n < 5:
                m = float(np.median(v))
            else:
                c = min(max(i, 2), n - 3)
                m = float(np.median(v[c - 2:c + 3]))
            rows.append((site, t, v[i], m))
    want = pd.DataFrame(rows, columns=["site_id", "ts", "temperature", "smoothed"])
    got = W.running_median_temperature(spark, base).toPandas()
    _compare(got, want, ["site_id", "ts"])
