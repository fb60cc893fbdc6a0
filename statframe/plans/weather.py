"""Hourly site temperatures from forecast-service payloads, and the series
jobs built on them.

A payload body is a JSON array with one object per requested location,
each carrying ``latitude``, ``longitude`` and ``hourly`` parallel arrays
``time`` (UTC wall clock, ``yyyy-MM-ddTHH:mm``) and ``temperature_2m``.
Bodies are parsed with a declared schema; a payload whose body is not such
an array (cut-off JSON, missing coordinates, arrays of unequal length) is
quarantined whole with a reason.

Each location is matched to the site within 0.2 degrees in latitude and
longitude (nearest by squared degree distance, then lowest ``site_id``)
*before* its hourly arrays are exploded, through an equi-join on a 0.2
degree grid cell, so matching costs one row per location, never per
reading.  Overlapping responses are resolved per site and hour: the
non-null temperature of the latest request wins.

Series jobs never put a whole site into one task: lags are a single
shuffle keyed by (site, hour), and the running median keys every reading by
its global position in (site, ts) order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ordering import with_positions
from ..sources.tables import load

MATCH_DEGREES = 0.2

BODY_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField(
                "hourly",
                T.StructType(
                    [
                        T.StructField("time", T.ArrayType(T.StringType())),
                        T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
                    ]
                ),
            ),
        ]
    )
)


def _problem(parsed: Column, body: Column) -> Column:
    """Reason a payload cannot be used, or null when it is sound."""
    bad_loc = F.exists(
        parsed,
        lambda e: e.isNull()
        | e["latitude"].isNull()
        | e["longitude"].isNull()
        | e["hourly"]["time"].isNull()
        | e["hourly"]["temperature_2m"].isNull()
        | (F.size(e["hourly"]["time"]) != F.size(e["hourly"]["temperature_2m"])),
    )
    return (
        F.when(F.json_array_length(body).isNull(), F.lit("body is not a JSON array"))
        .when(parsed.isNull(), F.lit("body does not match the payload schema"))
        .when(bad_loc, F.lit("location without numeric coordinates or equal-length hourly arrays"))
    )


def parse_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split payloads into sound ones, one row per location
    (payload_id, requested_at, loc, latitude, longitude, time, temperature_2m),
    and quarantined ones (payload_id, requested_at, reason)."""
    parsed = payloads.select(
        "payload_id",
        "requested_at",
        F.from_json("body", BODY_SCHEMA, {"mode": "PERMISSIVE"}).alias("locs"),
        "body",
    ).withColumn("reason", _problem(F.col("locs"), F.col("body")))
    quarantine = parsed.where(F.col("reason").isNotNull()).select("payload_id", "requested_at", "reason")
    locations = parsed.where(F.col("reason").isNull()).select(
        "payload_id", "requested_at", F.posexplode("locs").alias("loc", "l")
    ).select(
        "payload_id",
        "requested_at",
        "loc",
        F.col("l.latitude").alias("latitude"),
        F.col("l.longitude").alias("longitude"),
        F.col("l.hourly.time").alias("time"),
        F.col("l.hourly.temperature_2m").alias("temperature_2m"),
    )
    return locations, quarantine


def payload_problems(payloads: DataFrame) -> DataFrame:
    """Every payload's id with its first ``problem``, or null: ``invalid_json``, ``wrong_shape`` or ``bad_time``."""
    locations = F.from_json("body", BODY_SCHEMA, {"mode": "PERMISSIVE"})
    bad_time = F.exists("locs", lambda e: F.exists(e["hourly"]["time"], lambda t: F.coalesce(
        ~t.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d$") | t.try_cast("timestamp_ntz").isNull(), F.lit(True))))
    return payloads.select("payload_id", "body", locations.alias("locs")).select(
        "payload_id",
        F.when(F.try_parse_json("body").isNull(), "invalid_json")
        .when(_problem(F.col("locs"), F.col("body")).isNotNull(), "wrong_shape")
        .when(bad_time, "bad_time").alias("problem"))


def _cell(v: Column) -> Column:
    return F.floor(v / F.lit(MATCH_DEGREES)).cast("long")


def match_sites(locations: DataFrame, sites: DataFrame) -> DataFrame:
    """Attach ``site_id`` to each location within 0.2 degrees of a site;
    unmatched locations are dropped.  Sites are spread over the 3 x 3 grid
    cells around their own, so a location finds every candidate through an
    equi-join on its own cell."""
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    site_cells = sites.select(
        "site_id", "lat", "lon",
        F.explode(offsets).alias("di"),
    ).select(
        "site_id", "lat", "lon",
        (_cell(F.col("lat")) + F.col("di")).alias("ci"),
        F.explode(offsets).alias("dj"),
    ).select("site_id", "lat", "lon", "ci", (_cell(F.col("lon")) + F.col("dj")).alias("cj"))
    keys = locations.select(
        "payload_id", "loc", "latitude", "longitude",
        _cell(F.col("latitude")).alias("ci"), _cell(F.col("longitude")).alias("cj"),
    )
    dlat = F.col("latitude") - F.col("lat")
    dlon = F.col("longitude") - F.col("lon")
    best = (
        keys.join(site_cells, ["ci", "cj"])
        .where((F.abs(dlat) <= MATCH_DEGREES) & (F.abs(dlon) <= MATCH_DEGREES))
        .groupBy("payload_id", "loc")
        .agg(F.min(F.struct((dlat * dlat + dlon * dlon).alias("d2"), F.col("site_id"))).alias("m"))
        .select("payload_id", "loc", F.col("m.site_id").alias("site_id"))
    )
    return locations.join(best, ["payload_id", "loc"])


def raw_readings(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Every (site_id, ts, temperature, requested_at, payload_id) a sound
    payload gives, before overlapping responses are resolved."""
    locations, _ = parse_payloads(payloads)
    matched = match_sites(locations, sites)
    return matched.select(
        "site_id", "payload_id", "requested_at",
        F.inline(F.arrays_zip(F.col("time").alias("t"), F.col("temperature_2m").alias("temperature"))),
    ).select(
        "site_id",
        F.col("t").try_cast("timestamp_ntz").alias("ts"),
        F.col("temperature").cast("double").alias("temperature"),
        "requested_at",
        "payload_id",
    )


def resolve_readings(raw: DataFrame) -> DataFrame:
    """One row per site and hour: the non-null temperature of the latest
    request (ties: greatest payload_id), that request's time (the latest one
    when every value is null) and the number of distinct payloads."""
    pick = F.max(
        F.struct(
            F.col("temperature").isNotNull().alias("present"),
            F.col("requested_at"),
            F.col("payload_id"),
            F.col("temperature"),
        )
    )
    return (
        raw.where(F.col("ts").isNotNull())
        .groupBy("site_id", "ts")
        .agg(pick.alias("p"), F.max("requested_at").alias("latest"), F.countDistinct("payload_id").alias("payloads"))
        .select(
            "site_id",
            "ts",
            F.col("p.temperature").alias("temperature"),
            F.when(F.col("p.present"), F.col("p.requested_at")).otherwise(F.col("latest")).alias("requested_at"),
            F.col("payloads").cast("int").alias("payloads"),
        )
    )


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return resolve_readings(raw_readings(load(spark, base_dir, "weather_payloads"), load(spark, base_dir, "weather_sites")))


def hourly_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One temperature per site and hour from all payloads.

    With ``out_dir``, the readings are also written as Parquet partitioned
    by day under ``out_dir/readings`` and the quarantined payloads under
    ``out_dir/quarantine``."""
    out = readings(spark, base_dir)
    if out_dir:
        payloads = load(spark, base_dir, "weather_payloads")
        _, quarantine = parse_payloads(payloads)
        (out.withColumn("day", F.to_date("ts")).repartition("day")
         .write.mode("overwrite").partitionBy("day").parquet(f"{out_dir}/readings"))
        quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
        out = spark.read.parquet(f"{out_dir}/readings").drop("day")
    return out


def quarantined_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads that cannot be used, with the reason."""
    return parse_payloads(load(spark, base_dir, "weather_payloads"))[1]


def daily_temperature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and UTC day: readings, missing readings, and min, max, mean
    and range of the non-null temperatures."""
    r = readings(spark, base_dir)
    t = F.col("temperature")
    daily = r.groupBy("site_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.sum(F.when(t.isNull(), 1).otherwise(0)).cast("int").alias("missing"),
        F.min(t).alias("min_temp"),
        F.max(t).alias("max_temp"),
        F.avg(t).alias("mean_temp"),
    ).withColumn("range", F.col("max_temp") - F.col("min_temp"))
    sites = load(spark, base_dir, "weather_sites").select("site_id", "site_name")
    return daily.join(sites, "site_id", "left").select(
        "site_id", "site_name", "day", "hours", "missing", "min_temp", "max_temp", "mean_temp", "range"
    )


LAG_HOURS = (1, 3, 24)


def temperature_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading with the same site's temperature exactly 1, 3 and 24
    clock hours earlier.

    Every reading is also sent forward to the hours it is a lag of, and one
    aggregation keyed by (site, hour) gathers them: a single evenly spread
    shuffle, and a missing hour simply yields null."""
    r = readings(spark, base_dir).select("site_id", "ts", "temperature")
    shifts = F.array(*[F.lit(h) for h in (0,) + LAG_HOURS])
    sent = r.select("site_id", "ts", "temperature", F.explode(shifts).alias("lag")).select(
        "site_id",
        (F.col("ts") + F.make_dt_interval(hours=F.col("lag"))).alias("ts"),
        "lag",
        "temperature",
    )
    cols = [F.max(F.when(F.col("lag") == h, F.col("temperature"))).alias(f"lag_{h}h") for h in LAG_HOURS]
    return (
        sent.groupBy("site_id", "ts")
        .agg(F.max((F.col("lag") == 0).cast("int")).alias("own"),
             F.max(F.when(F.col("lag") == 0, F.col("temperature"))).alias("temperature"), *cols)
        .where(F.col("own") == 1)
        .select("site_id", "ts", "temperature", *[f"lag_{h}h" for h in LAG_HOURS])
    )


def _median(values: Column) -> Column:
    s = F.array_sort(values)
    n = F.size(s)
    mid = F.element_at(s, (n / 2).cast("int") + 1)
    low = F.element_at(s, (n / 2).cast("int"))
    return F.when(n % 2 == 1, mid).otherwise((low + mid) / 2)


def running_median_temperature(spark: SparkSession, base_dir: str, width: int = 5) -> DataFrame:
    """Centred running median of ``width`` readings per site (non-null
    temperatures; the first and last half-windows reuse the site's first and
    last full window; a site with fewer readings takes the median of all).

    Readings get global positions in (site, ts) order; a row's window then
    lies within ``width - 1`` positions of it, so every reading is sent to
    the 2(width - 1) + 1 positions around it and one aggregation keyed by
    position gathers each window."""
    half = width // 2
    r = readings(spark, base_dir).where(F.col("temperature").isNotNull()).select("site_id", "ts", "temperature")
    pos = with_positions(r, ["site_id", "ts"], "pos")
    bounds = pos.groupBy("site_id").agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
    own = pos.join(bounds, "site_id")
    short = (F.col("last") - F.col("first") + 1) < width
    centre = F.least(F.greatest(F.col("pos"), F.col("first") + half), F.col("last") - half)
    own = own.select(
        "site_id", "ts", "temperature", "pos",
        F.when(short, F.col("first")).otherwise(centre - half).alias("lo"),
        F.when(short, F.col("last")).otherwise(centre + half).alias("hi"),
    )
    reach = width - 1
    sent = pos.select(
        F.col("pos").alias("src"), "temperature",
        F.explode(F.sequence(F.col("pos") - reach, F.col("pos") + reach)).alias("pos"),
    )
    gathered = sent.groupBy("pos").agg(F.collect_list(F.struct("src", "temperature")).alias("near"))
    out = own.join(gathered, "pos").select(
        "site_id", "ts", "temperature",
        _median(F.transform(
            F.filter("near", lambda e: (e["src"] >= F.col("lo")) & (e["src"] <= F.col("hi"))),
            lambda e: e["temperature"],
        )).alias("smoothed"),
    )
    return out
