"""Feed and market reports against SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pandas as pd
import pytest

from statframe.plans import reports as R
from statframe.plans import weather as W

from .conftest import check_sql, data_dir
from .test_weather import _sound, _tables, brute_readings

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql,key", [
    (R.protest_rate_by_neighborhood, R.PROTEST_RATE_BY_NEIGHBORHOOD_SQL, ["neighborhood_code", "yr"]),
    (R.upload_history, R.UPLOAD_HISTORY_SQL, ["team", "entry"]),
], ids=["protests", "uploads"])
def test_matches_sql(spark, scale, job, sql, key):
    check_sql(job(spark, data_dir(scale)), sql, data_dir(scale), key)


def _coverage(rows):
    """``rows``: (site, time, temperature)."""
    present, measured = {}, {}
    for site, ts, temperature in rows:
        hour = ts.replace(minute=0)
        present.setdefault(site, set()).add(hour)
        if not pd.isna(temperature):
            measured.setdefault(site, set()).add(hour)
    want = {}
    for site, hours in present.items():
        hour = min(hours)
        while hour <= max(hours):
            day = want.setdefault((site, hour.date()), [0, 0, 0, 0])
            there = hour in measured.get(site, ())
            for place, flag in enumerate([True, hour in hours, there, not there]):
                day[place] += flag
            hour += dt.timedelta(hours=1)
    return want


def _found(df):
    return {(r[0], r[1]): list(r[2:]) for r in df.collect()}


def test_weather_coverage(spark):
    base = data_dir("sf0.01")
    rows = brute_readings(*_tables(base))[["site_id", "ts", "temperature"]].itertuples(index=False, name=None)
    assert _found(R.weather_coverage(spark, base)) == _coverage(rows)


def test_coverage_of_gaps(spark):
    # made-up readings: two in one hour, a day without any, and a site with a single one
    rows = [(1, dt.datetime(2024, 3, 30, 22, 5), None), (1, dt.datetime(2024, 3, 30, 22, 40), 3.0),
            (1, dt.datetime(2024, 4, 1, 1, 0), None), (2, dt.datetime(2024, 4, 1, 0, 0), 1.0)]
    table = spark.createDataFrame(rows, "site_id long, ts timestamp_ntz, temperature double")
    got = _found(R.coverage(table))
    assert got == _coverage(rows)
    assert got[1, dt.date(2024, 3, 31)] == [24, 0, 0, 24] and got[1, dt.date(2024, 4, 1)] == [2, 1, 0, 2]


def _payload_problem(body):
    try:
        json.loads(body)
    except (ValueError, TypeError):
        return "invalid_json"
    locs = _sound(body)
    if locs is None:
        return "wrong_shape"
    for loc in locs:
        for t in loc["hourly"]["time"]:
            try:
                dt.datetime.strptime(t, "%Y-%m-%dT%H:%M")
            except (ValueError, TypeError):
                return "bad_time"
    return None


def test_payload_problems(spark):
    # made-up bodies: cut off, no array, unequal arrays, a text coordinate, impossible times, and sound ones
    def body(times, temps, lat=1.0):
        return json.dumps([{"latitude": lat, "longitude": 2.0, "hourly": {"time": times, "temperature_2m": temps}}])

    good = "2024-02-29T10:00"
    bodies = [None, "", body([good], [1.0])[:-5], "{}", "3", "[]", "[1]", body([good], []), body([good], [1.0], "1"),
              body(["2023-02-29T10:00"], [1.0]), body(["2024-02-29"], [1.0]), body([None], [1.0]), body([good], [None])]
    table = spark.createDataFrame(list(enumerate(bodies)), "payload_id long, body string")
    got = dict(W.payload_problems(table).select("payload_id", "problem").collect())
    assert got == {i: _payload_problem(b) for i, b in enumerate(bodies)}


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_summary(spark, scale):
    base = data_dir(scale)
    payloads = pd.read_parquet(os.path.join(base, "weather_payloads.parquet"))
    want = Counter(("payload", _payload_problem(b)) for b in payloads["body"])
    want["payload", "any"] = len(payloads) - want.pop(("payload", None), 0)
    lines = pd.read_parquet(os.path.join(base, "submissions.parquet"))
    known = pd.read_parquet(os.path.join(base, "proficiency_test.parquet"))["assessment_id"]
    flags = pd.DataFrame({
        "unknown_id": ~lines["assessment_id"].isin(known),
        "repeated_id": lines.duplicated(["team", "entry", "assessment_id"], keep=False),
        "missing_value": lines["percent_proficient"].isna(),
        "out_of_range": (lines["percent_proficient"] < 0) | (lines["percent_proficient"] > 100)})
    flags["any"] = flags.any(axis=1)
    want.update({("upload", name): int(flags[name].sum()) for name in flags})
    got = R.quarantine_summary(spark, base).collect()
    assert len(got) == 9
    for row in got:
        total = len(payloads) if row.feed == "payload" else len(lines)
        assert (row.quarantined, row.total) == (want[row.feed, row.reason], total)
        assert row.share == pytest.approx(row.quarantined / total)


def test_reading_revisions(spark, scratch_dir):
    # made-up responses for one site: a revised hour, an unchanged one, a forecast and a body sent twice
    def body(values):
        hourly = {"time": list(values), "temperature_2m": list(values.values())}
        return json.dumps([{"latitude": 1.0, "longitude": 2.0, "hourly": hourly}])

    first = body({"2024-01-01T00:00": 1.0, "2024-01-01T01:00": 5.0, "2024-01-03T00:00": 2.0})
    last = body({"2024-01-01T00:00": 4.0, "2024-01-01T01:00": 5.0, "2024-01-03T00:00": 2.5})
    at = dt.datetime
    rows = [(1, at(2024, 1, 2, 0, 30), first), (2, at(2024, 1, 5), last), (3, at(2024, 1, 6), first), (4, at(2024, 1, 7), "[")]
    spark.createDataFrame(rows, "payload_id long, requested_at timestamp_ntz, body string").write.parquet(
        f"{scratch_dir}/weather_payloads.parquet")
    spark.createDataFrame([(7, "s", 1.0, 2.0, None)], "site_id long, site_name string, lat double, lon double,"
                          "elevation_m double").write.parquet(f"{scratch_dir}/weather_sites.parquet")
    got = {r[0]: tuple(r[1:]) for r in R.reading_revisions(spark, scratch_dir).collect()}
    assert got == {1: (1, 1, 3.0, 3.0), 0: (1, 0, 0.0, 0.0), -1: (1, 1, 0.5, 0.5)}
    assert R.reading_revisions(spark, data_dir("odd")).count() > 0
