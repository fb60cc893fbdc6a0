"""Small reports for watching the feeds and the markets behind the larger jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import load
from .appraisal import CURRENT_SQL, latest_versions, single_family
from .contest import DEADLINE, LINE_PROBLEMS, checked_lines, scored_uploads
from .weather import payload_problems, raw_readings, readings


# ------------------------------------------------------------------- weather
def coverage(rows: DataFrame) -> DataFrame:
    """Expected, present and measured hours per site and UTC day of ``rows`` (``site_id``, ``ts``, ``temperature``).

    A site's hours are expected from its first reading to its last, so days
    without any reading have rows too.  A clock hour counts once, however many
    readings it has, and is measured if one of them has a temperature.
    """
    hours = rows.groupBy("site_id", F.to_date("ts").alias("day"), F.hour("ts").alias("hour")).agg(
        F.max(F.col("temperature").isNotNull().cast("int")).alias("measured"))
    days = hours.groupBy("site_id", "day").agg(
        F.count(F.lit(1)).alias("present"), F.sum("measured").alias("measured"),
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))
    sites = days.groupBy("site_id").agg(
        F.min(F.struct("day", "first_hour")).alias("first"), F.max(F.struct("day", "last_hour")).alias("last"))
    calendar = sites.select("site_id", "first", "last", F.explode(F.sequence("first.day", "last.day")).alias("day"))
    start = F.when(F.col("day") == F.col("first.day"), F.col("first.first_hour")).otherwise(0)
    end = F.when(F.col("day") == F.col("last.day"), F.col("last.last_hour")).otherwise(23)
    return calendar.join(days, ["site_id", "day"], "left").select(
        "site_id", "day", (end - start + 1).cast("int").alias("hours_expected"),
        F.coalesce("present", F.lit(0)).cast("int").alias("hours_present"),
        F.coalesce("measured", F.lit(0)).cast("int").alias("hours_measured"),
    ).withColumn("hours_missing", F.col("hours_expected") - F.col("hours_measured"))


def weather_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours with a temperature against hours expected, per site and day: shows gaps before lags and smoothing."""
    return coverage(readings(spark, base_dir))


def reading_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much temperatures still change after a response, by their age in whole days when requested.

    The last response with a temperature is final, and each earlier one is
    compared with it.  Payloads with equal bodies count once, as the earliest,
    so sending one again changes nothing.  Hours still ahead have negative ages.
    """
    payloads = load(spark, base_dir, "weather_payloads").groupBy("body").agg(
        F.min(F.struct("requested_at", "payload_id")).alias("first")).select("body", "first.*")
    known = raw_readings(payloads, load(spark, base_dir, "weather_sites")).where("ts is not null and temperature is not null")
    once = known.groupBy("site_id", "ts", "requested_at", "payload_id").agg(F.max("temperature").alias("temperature"))
    latest_first = Window.partitionBy("site_id", "ts").orderBy(F.desc("requested_at"), F.desc("payload_id"))
    earlier = once.withColumn("final", F.first("temperature").over(latest_first)).withColumn(
        "place", F.row_number().over(latest_first)).where("place > 1")
    age = F.col("requested_at") - F.col("ts")
    days = F.extract(F.lit("DAY"), age).cast("int")  # cut towards 0
    change = F.abs(F.col("final") - F.col("temperature"))
    return earlier.groupBy((days - (age < F.make_dt_interval(days)).cast("int")).alias("age_days")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(change > 0).alias("revised"),
        F.avg(change).alias("mean_change"), F.max(change).alias("max_change"))


# ----------------------------------------------------------------- appraisal
def protest_rate_by_neighborhood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of protested assessments and mean growth of market value per neighbourhood and tax year.

    Growth compares an account's building and land value with the year before;
    it needs all four values and an earlier total above 0.  A blank
    neighbourhood code is a code of its own.
    """
    current = latest_versions(single_family(spark, base_dir)).select(
        "acct", "yr", F.trim("neighborhood_code").alias("neighborhood_code"), "protested",
        (F.col("bld_val") + F.col("land_val")).cast("double").alias("value"))
    by_account = Window.partitionBy("acct").orderBy("yr")
    before = F.lag(F.struct("yr", "value")).over(by_account)
    grown = current.withColumn("before", before).withColumn(
        "growth", F.when((F.col("before.yr") == F.col("yr") - 1) & (F.col("before.value") > 0),
                         F.col("value") / F.col("before.value") - 1))
    known, protests = F.count("protested"), F.count(F.when(F.col("protested") == "Y", 1))
    return grown.groupBy("neighborhood_code", "yr").agg(
        F.count(F.lit(1)).alias("accounts"), known.alias("known"), protests.alias("protests"),
        F.when(known > 0, protests / known).alias("protest_share"),
        F.count("growth").alias("growth_accounts"), F.avg("growth").alias("mean_growth"))


PROTEST_RATE_BY_NEIGHBORHOOD_SQL = f"""
WITH {CURRENT_SQL},
g AS (SELECT trim(c.neighborhood_code) AS neighborhood_code, c.yr, c.protested,
             CASE WHEN p.bld_val + p.land_val > 0
                  THEN (c.bld_val + c.land_val)::DOUBLE / (p.bld_val + p.land_val) - 1 END AS growth
      FROM cur c LEFT JOIN cur p ON p.acct_t = c.acct_t AND p.yr = c.yr - 1)
SELECT neighborhood_code, yr, count(*) AS accounts, count(protested) AS known,
       count(*) FILTER (protested = 'Y') AS protests,
       count(*) FILTER (protested = 'Y') / nullif(count(protested), 0) AS protest_share,
       count(growth) AS growth_accounts, avg(growth) AS mean_growth
FROM g GROUP BY 1, 2
"""


# ------------------------------------------------------------------- contest
def upload_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team's uploads in time order, with the public error and whether it beat the team's best so far.

    Late and invalid uploads take a place in the order but have no error.  An
    improvement must exceed one part in a billion, so rounding is none.
    """
    scored = scored_uploads(spark, base_dir, drop_late=False)
    late = F.col("submitted_at") > F.lit(DEADLINE).cast("timestamp_ntz")
    in_order = Window.partitionBy("team").orderBy("submitted_at", "entry")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    best = F.col("best_before")
    return scored.select(
        "team", "entry", F.row_number().over(in_order).alias("attempt"), "submitted_at", late.alias("late"),
        F.when(~late, F.col("public_mse")).alias("public_mse"),
    ).withColumn("best_before", F.min("public_mse").over(earlier)).withColumn(
        "improved", F.col("public_mse").isNotNull()
        & (best.isNull() | F.coalesce(F.col("public_mse") < best - 1e-9 * best, F.lit(False))))


UPLOAD_HISTORY_SQL = f"""
WITH p AS (SELECT team, entry, assessment_id,
                  avg(CASE WHEN NOT isnan(percent_proficient) THEN percent_proficient END) AS p
           FROM submissions GROUP BY ALL),
e AS (SELECT p.team, p.entry, count(p.p) AS n,
             avg((k.percent_proficient - p.p) ** 2) FILTER (k.board = 'public') AS mse
      FROM p JOIN proficiency_key k USING (assessment_id) GROUP BY ALL),
u AS (SELECT team, entry, max(submitted_at) AS submitted_at, max(submitted_at) > TIMESTAMP '{DEADLINE}' AS late
      FROM submissions GROUP BY ALL),
s AS (SELECT u.*, CASE WHEN NOT late AND n = (SELECT count(*) FROM proficiency_key) THEN mse END AS public_mse
      FROM u LEFT JOIN e USING (team, entry)),
b AS (SELECT *, row_number() OVER w AS attempt,
             min(public_mse) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
      FROM s WINDOW w AS (PARTITION BY team ORDER BY submitted_at, entry))
SELECT team, entry, attempt, submitted_at, late, public_mse, best_before,
       public_mse IS NOT NULL AND (best_before IS NULL OR public_mse < best_before * (1 - 1e-9)) AS improved
FROM b
"""


# ---------------------------------------------------------------- both feeds
def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather payloads and upload lines that can't be used, counted by reason, to watch both feeds.

    A payload has at most one reason, an upload line may have several; the
    reason ``any`` counts each item once.  Reasons that never occur have rows too.
    """
    payloads = payload_problems(load(spark, base_dir, "weather_payloads"))
    lines = checked_lines(load(spark, base_dir, "submissions"), load(spark, base_dir, "proficiency_test"))
    payload_reasons = {name: F.col("problem") == name for name in ("invalid_json", "wrong_shape", "bad_time")}
    line_reasons = {name: F.col(name) for name in LINE_PROBLEMS}

    def counted(items: DataFrame, feed: str, reasons: dict) -> DataFrame:
        found = {name: F.coalesce(flag, F.lit(False)) for name, flag in reasons.items()}
        found["any"] = F.greatest(*found.values())
        sums = items.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(flag).alias(name) for name, flag in found.items()])
        rows = F.array(*[F.struct(F.lit(name).alias("reason"), F.col(name).alias("quarantined")) for name in found])
        return sums.select(F.lit(feed).alias("feed"), "total", F.inline(rows))

    both = counted(payloads, "payload", payload_reasons).unionByName(counted(lines, "upload", line_reasons))
    return both.select("feed", "reason", "quarantined", "total",
                       F.when(F.col("total") > 0, F.col("quarantined") / F.col("total")).alias("share"))
