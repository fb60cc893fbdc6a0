"""Trends through each site's hourly temperatures.

Both fits are exact and work on segments of a series, so a site with a long
record is many tasks.  A series is a site's readings with a temperature, in
time order; clock gaps don't matter.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordering import with_positions
from ..session import checkpoint_dir
from .weather import readings

SEGMENT = 512
MARGIN = 128


def numbered(series: DataFrame) -> DataFrame:
    """Add ``k``, a reading's place in its site's series from 0, and ``n``, the length of the series."""
    placed = with_positions(series.where(F.col("temperature").isNotNull()).select("site_id", "ts", "temperature"),
                            ["site_id", "ts"], "k")
    spans = placed.groupBy("site_id").agg(F.min("k").alias("first"), F.count(F.lit(1)).alias("n"))
    return placed.join(spans, "site_id").select("site_id", "ts", "temperature", (F.col("k") - F.col("first")).alias("k"), "n")


def taut_string(lower: np.ndarray, upper: np.ndarray) -> list[tuple[int, float]]:
    """Corners of the shortest line between two bounds that are equal at both ends.

    From the last fixed corner, the line can still go anywhere between two
    hulls: the upper bounds' from below and the lower bounds' from above.  A
    bound beyond the other hull fixes that hull's first point as a corner.
    """
    def slope(a: tuple[int, float], b: tuple[int, float]) -> float:
        return (b[1] - a[1]) / (b[0] - a[0])

    apex = (0, float(lower[0]))
    corners = [apex]
    above: deque = deque()
    below: deque = deque()
    for k, (low, high) in enumerate(zip(lower[1:].tolist(), upper[1:].tolist()), 1):
        for hull, other, point, sign in ((above, below, (k, high), 1), (below, above, (k, low), -1)):
            while hull and sign * slope(hull[-2] if len(hull) > 1 else apex, hull[-1]) >= sign * slope(hull[-1], point):
                hull.pop()
            while not hull and other and sign * slope(apex, point) < sign * slope(apex, other[0]):
                apex = other.popleft()
                corners.append(apex)
            hull.append(point)
    return [*corners, below[-1]]


def _step_trend(y: np.ndarray, begin: int, end: int, penalty: float, first: bool, last: bool) -> np.ndarray | None:
    """Trend of ``y[begin:end]`` within a longer series, or None if ``y`` has too little of what surrounds it.

    The running sum of the trend is a taut string around the running sum of
    ``y``.  Where ``y`` was cut from its series the string may pass anywhere
    between the bounds.  The strings through the highest and the lowest points
    enclose the true one, which is known wherever they share two corners.
    """
    total = np.concatenate([[0.0], np.cumsum(y - y.mean())])
    strings = []
    for side in (1, -1):
        lower, upper = total - penalty, total + penalty
        lower[0] = upper[0] = total[0] + (0 if first else side * penalty)
        lower[-1] = upper[-1] = total[-1] + (0 if last else side * penalty)
        strings.append(taut_string(lower, upper))
    shared = sorted(set(strings[0]) & set(strings[1]))
    if not shared or shared[0][0] > begin or shared[-1][0] < end:
        return None
    low, high = max(k for k, _ in shared if k <= begin), min(k for k, _ in shared if k >= end)
    at, value = (np.array(part) for part in zip(*[c for c in strings[0] if low <= c[0] <= high]))
    return np.repeat(np.diff(value) / np.diff(at), np.diff(at))[begin - low : end - low] + y.mean()


def step_trends(series: DataFrame, penalty: float, segment: int = SEGMENT, margin: int = MARGIN) -> DataFrame:
    """Piecewise-constant trend that penalises the absolute jumps between neighbouring readings.

    Minimises half the squared residuals plus ``penalty`` times the jumps, over
    every numbered series.  A segment is fitted with ``margin`` readings on
    either side.  If these don't settle it, that segment is fitted again with
    four times as many, up to the whole series.
    """
    checkpoint_dir(series.sparkSession)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("k")
        k, part, n = rows["k"].to_numpy(), rows["part"].iloc[0], rows["n"].iloc[0]
        inside = (k // segment == part)
        begin, end = int(inside.argmax()), int(inside.argmax() + inside.sum())
        trend = _step_trend(rows["temperature"].to_numpy(), begin, end, penalty, k[0] == 0, k[-1] == n - 1)
        return rows[inside].assign(trend=trend)[names]

    names = ["site_id", "part", "ts", "temperature", "trend"]
    schema = "site_id long, part long, ts timestamp_ntz, temperature double, trend double"
    open_parts, done = None, None
    while True:
        spread = series.withColumn("part", F.explode(F.sequence(
            F.floor(F.greatest(F.col("k") - margin, F.lit(0)) / segment),
            F.floor(F.least(F.col("k") + margin, F.col("n") - 1) / segment))))
        if open_parts is not None:
            spread = spread.join(open_parts, ["site_id", "part"])
        fitted = spread.groupBy("site_id", "part").applyInPandas(fit, schema).checkpoint()
        settled = fitted.where("trend is not null").drop("part")
        done = settled if done is None else done.unionAll(settled)
        open_parts = fitted.where("trend is null").select("site_id", "part").distinct()
        if open_parts.isEmpty():
            return done
        margin *= 4


def _bands(t: np.ndarray, n: int, penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries (t, t), (t, t + 1) and (t, t + 2) of identity plus squared second differences."""
    here, before, earlier = (((t - back >= 0) & (t - back <= n - 3)).astype(float) for back in range(3))
    return 1 + penalty * (here + 4 * before + earlier), -2 * penalty * (here + before), penalty * here


def _square(t: np.ndarray, n: int, penalty: float) -> np.ndarray:
    main, one, two = _bands(t, n, penalty)
    out = np.diag(main)
    for shift, band in ((1, one), (2, two)):
        if len(t) > shift:
            out += np.diag(band[:-shift], shift) + np.diag(band[:-shift], -shift)
    return out


def smooth_trends(series: DataFrame, penalty: float, segment: int = SEGMENT) -> DataFrame:
    """Smooth trend that penalises squared second differences, over every numbered series.

    The last two readings of a segment separate it from the next.  Each
    segment is solved in terms of the four separating values around it, which
    leaves a small system per site for those values.  Its solution goes back to
    the readings by a join.
    """
    checkpoint_dir(series.sparkSession)

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("k")
        k, y, n = rows["k"].to_numpy(), rows["temperature"].to_numpy(), int(rows["n"].iloc[0])
        joints = 0 if k[-1] == n - 1 else 2  # separating values at the end
        inner = len(k) - joints
        outside = np.zeros((inner, 4))  # weights of the two values before and the two after
        _, one, two = _bands(np.arange(k[0] - 2, k[-1] + 1), n, penalty)
        if k[0] > 0:
            outside[0, :2] = two[0], one[1]
            outside[1:2, 1] = two[1]
        if joints:
            outside[inner - 1, 2:] = one[inner + 1], two[inner + 1]
            outside[inner - 2, 2] = two[inner]
        parts = np.linalg.solve(_square(k[:inner], n, penalty), np.column_stack([y[:inner], outside]))
        own = np.zeros((joints, 5))
        own[:, 3:] = -np.eye(2)[:joints]
        joint = np.concatenate([(outside.T @ parts).ravel(), y[inner:]])
        return rows.assign(parts=list(np.concatenate([parts, own])),
                           joint=[joint] + [None] * (len(rows) - 1))[names]

    names = ["site_id", "segment", "ts", "temperature", "n", "parts", "joint"]
    solved = series.withColumn("segment", F.floor(F.col("k") / segment)).groupBy("site_id", "segment").applyInPandas(
        solve, "site_id long, segment long, ts timestamp_ntz, temperature double, n long, "
               "parts array<double>, joint array<double>").checkpoint()

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        """Eliminate the separating values from first to last, then substitute back."""
        rows = rows.sort_values("segment")
        n, count = int(rows["n"].iloc[0]), len(rows)
        values = np.zeros((count + 1, 2))
        factors = []
        carried = (np.zeros((2, 2)), np.zeros(2))
        joints = [np.asarray(joint) for joint in rows["joint"]]
        tables = [joint[:20].reshape(4, 5) for joint in joints]
        for i in range(count - 1):
            behind, ahead = tables[i], tables[i + 1]
            at = np.arange((i + 1) * segment - 2, (i + 1) * segment)
            left = _square(at, n, penalty) - behind[2:, 3:] - ahead[:2, 1:3] - carried[0]
            right = joints[i][20:] - behind[2:, 0] - ahead[:2, 0] - carried[1]
            link = -ahead[:2, 3:]
            factors.append((np.linalg.solve(left, right), np.linalg.solve(left, link)))
            carried = (link.T @ factors[-1][1], link.T @ factors[-1][0])
        for i in range(count - 2, -1, -1):
            values[i + 1] = factors[i][0] - factors[i][1] @ values[i + 2]
        return pd.DataFrame({"site_id": rows["site_id"], "segment": rows["segment"],
                             "around": list(np.column_stack([values[:-1], values[1:]]))})

    around = solved.where(F.col("joint").isNotNull()).select("site_id", "segment", "n", "joint") \
        .groupBy("site_id").applyInPandas(connect, "site_id long, segment long, around array<double>")
    trend = F.col("parts")[0]
    for i in range(4):
        trend = trend - F.col("parts")[i + 1] * F.col("around")[i]
    return solved.join(around, ["site_id", "segment"]).select("site_id", "ts", "temperature", trend.alias("trend"))


def temperature_trend_filter(spark: SparkSession, base_dir: str, penalty: float = 5.0) -> DataFrame:
    """Level shifts of each site's temperature: a piecewise-constant trend."""
    return step_trends(numbered(readings(spark, base_dir)), penalty)


def smooth_ridge_trend(spark: SparkSession, base_dir: str, penalty: float = 100.0) -> DataFrame:
    """Smooth course of each site's temperature."""
    return smooth_trends(numbered(readings(spark, base_dir)), penalty)


# ---------------------------------------------------------------- whole hours
def hourly_grid(rows: DataFrame, max_gap: int = 6) -> DataFrame:
    """Every clock hour of each site between its first and last measured one, with short gaps filled.

    Temperatures of one hour are averaged.  Gaps of up to ``max_gap`` hours are
    filled on a straight line over time; in longer ones ``temperature`` is null
    and ``source`` is ``missing``.  A site has one row per hour before its hours
    are put in order, however often it was measured.
    """
    into_hour = F.make_dt_interval(mins=F.minute("ts"), secs=F.extract(F.lit("SECOND"), "ts"))
    measured = rows.where("temperature is not null").groupBy("site_id", (F.col("ts") - into_hour).alias("ts")).agg(
        F.avg("temperature").alias("temperature"))
    following = F.lead(F.struct("ts", "temperature")).over(Window.partitionBy("site_id").orderBy("ts"))
    wait = F.col("next.ts") - F.col("ts")
    hours = (F.extract(F.lit("DAY"), wait) * 24 + F.extract(F.lit("HOUR"), wait)).cast("int")
    spans = measured.withColumn("next", following).withColumn("hours", F.coalesce(hours, F.lit(1)))
    steps = spans.select("*", F.explode(F.sequence(F.lit(0), F.col("hours") - 1)).alias("step"))
    gap, step = F.col("hours") - 1, F.col("step")
    line = F.col("temperature") + (F.col("next.temperature") - F.col("temperature")) * step / F.col("hours")
    return steps.select(
        "site_id", (F.col("ts") + F.make_dt_interval(hours=step)).alias("ts"),
        F.when(step == 0, F.col("temperature")).when(gap <= max_gap, line).alias("temperature"),
        F.when(step == 0, "measured").when(gap <= max_gap, "filled").otherwise("missing").alias("source"),
        F.when(step == 0, 0).otherwise(gap).alias("gap_hours"))


def gap_filled_readings(spark: SparkSession, base_dir: str, max_gap: int = 6) -> DataFrame:
    """Each site's temperatures on a complete hourly grid, as lags, smoothing and component analysis need them."""
    return hourly_grid(readings(spark, base_dir), max_gap)
