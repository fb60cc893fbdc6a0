"""Feeds applied as they arrive: account extracts, weather payloads and uploads.

Each job reads its table as a stream and gives the result that the whole table
gives at once, whatever the batches, the order of arrival or the restarts.
``state_dir`` keeps the table and the progress; a later call with the same
folder applies new files only.  Without it, a fresh folder under the session's
checkpoint folder is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.contest import DEADLINE
from ..plans.rolls import merged_versions, published_rows
from ..plans.weather import parse_payloads, raw_readings
from ..session import checkpoint_dir
from ..sources.tables import SCHEMAS, load
from .keyed import KeyedTable, table_stream


def _state(spark: SparkSession, state_dir: str | None, name: str) -> str:
    return state_dir or f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


# ------------------------------------------------------------------ accounts
def account_table(folder: str, **options) -> KeyedTable:
    """Every published version of each account and tax year."""
    return KeyedTable(folder, SCHEMAS["appraisal_accounts"], published_rows, merged_versions, **options)


def current_accounts(versions: DataFrame) -> DataFrame:
    """The latest version of each account and tax year, with the number of versions and the time of the first."""
    latest = versions.groupBy("acct", "yr").agg(
        F.max(F.struct("extract_ts", "values")).alias("latest"),
        F.count("extract_ts").alias("versions"), F.min("extract_ts").alias("first_ts"))
    values = ["state_class", "building_area", "land_area", "bld_val", "land_val", "assessed_val", "protested"]
    return latest.select("acct", "yr", *[f"latest.values.{v}" for v in values], "latest.extract_ts", "versions", "first_ts")


def account_extract_upsert(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Current values of every account and tax year, from extract rows that stream in.

    A row with an older ``extract_ts`` never replaces a newer one, and repeated
    rows add nothing.
    """
    table = account_table(_state(spark, state_dir, "accounts"))
    table.follow(table_stream(spark, base_dir, "appraisal_accounts")).awaitTermination()
    return current_accounts(table.current(spark))


ACCOUNT_EXTRACT_UPSERT_SQL = """
WITH e AS (SELECT trim(acct) AS acct_t, *, coalesce(bld_area, bld_ar) AS building_area,
                  coalesce(land_area, land_ar) AS land FROM appraisal_accounts),
n AS (SELECT acct_t, yr, count(DISTINCT extract_ts) AS versions, min(extract_ts) AS first_ts FROM e GROUP BY ALL),
c AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY acct_t, yr
             ORDER BY extract_ts DESC, assessed_val DESC NULLS LAST) = 1)
SELECT acct_t AS acct, yr, state_class, building_area, land AS land_area, bld_val, land_val, assessed_val, protested,
       extract_ts, versions, first_ts
FROM c JOIN n USING (acct_t, yr)
"""


# ------------------------------------------------------------------- weather
def reading_table(folder: str, sites: DataFrame, **options) -> KeyedTable:
    """The best known temperature of each site and hour; ``quarantine`` logs unusable payloads."""
    def prepare(payloads: DataFrame) -> DataFrame:
        return raw_readings(payloads, sites).where("ts is not null").select(
            "site_id", "ts",
            F.struct(F.col("temperature").isNotNull().alias("present"), "requested_at", "payload_id", "temperature").alias("best"),
            F.col("requested_at").alias("latest"), F.array_compact(F.array("payload_id")).alias("payload_ids"))

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("site_id", "ts").agg(
            F.max("best").alias("best"), F.max("latest").alias("latest"),
            F.array_distinct(F.flatten(F.collect_set("payload_ids"))).alias("payload_ids"))

    return KeyedTable(folder, SCHEMAS["weather_payloads"], prepare, merge,
                      {"quarantine": lambda payloads: parse_payloads(payloads)[1]}, **options)


def current_readings(rows: DataFrame) -> DataFrame:
    """One temperature per site and hour: that of the latest response that has one."""
    return rows.select(
        "site_id", "ts", "best.temperature",
        F.when(F.col("best.present"), F.col("best.requested_at")).otherwise(F.col("latest")).alias("requested_at"),
        F.size("payload_ids").alias("payloads"))


def payload_stream_readings(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Hourly temperatures per site from payloads that stream in; newer responses revise older ones."""
    table = reading_table(_state(spark, state_dir, "readings"), load(spark, base_dir, "weather_sites"))
    table.follow(table_stream(spark, base_dir, "weather_payloads")).awaitTermination()
    return current_readings(table.current(spark))


# ------------------------------------------------------------------- uploads
def prediction_table(folder: str, **options) -> KeyedTable:
    """Lines, and the sum and number of usable predictions, per upload and assessment."""
    def prepare(lines: DataFrame) -> DataFrame:
        usable = F.nanvl("percent_proficient", F.lit(None).cast("double"))
        return lines.select("team", "entry", "assessment_id", "submitted_at", F.lit(1).cast("long").alias("lines"),
                            F.coalesce(usable, F.lit(0.0)).alias("total"), usable.isNotNull().cast("long").alias("usable"))

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("team", "entry", "assessment_id").agg(
            F.max("submitted_at").alias("submitted_at"), *[F.sum(c).alias(c) for c in ("lines", "total", "usable")])

    return KeyedTable(folder, SCHEMAS["submissions"], prepare, merge, **options)


def upload_scores(predictions: DataFrame, key: DataFrame) -> DataFrame:
    """Coverage and errors of each upload; repeated ids count with their mean prediction."""
    key = key.where("assessment_id is not null").dropDuplicates(["assessment_id"]).select(
        "assessment_id", F.col("percent_proficient").alias("truth"), "board", F.lit(True).alias("known"))
    guess = F.when(F.col("usable") > 0, F.col("total") / F.col("usable"))
    error = (guess - F.col("truth")) ** 2
    matched = F.count("known")
    return predictions.join(key, "assessment_id", "left").groupBy("team", "entry").agg(
        F.sum("lines").alias("rows"), F.count("assessment_id").alias("distinct_ids"), matched.alias("matched"),
        (F.lit(key.count()) - matched).alias("missing"),
        F.count_if(F.col("known") & (F.col("usable") == 0)).alias("nulls"),
        *[F.avg(F.when(F.col("board") == board, error)).alias(f"{board}_mse") for board in ("public", "private")],
        (F.max("submitted_at") > F.lit(DEADLINE).cast("timestamp_ntz")).alias("late"))


def submission_stream_scores(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Coverage and public and private errors of every upload, from lines that stream in."""
    table = prediction_table(_state(spark, state_dir, "uploads"))
    table.follow(table_stream(spark, base_dir, "submissions")).awaitTermination()
    return upload_scores(table.current(spark), load(spark, base_dir, "proficiency_key"))


SUBMISSION_STREAM_SCORES_SQL = f"""
WITH p AS (SELECT team, entry, assessment_id, count(*) AS n, max(submitted_at) AS sent,
                  avg(percent_proficient) FILTER (NOT isnan(percent_proficient)) AS guess
           FROM submissions GROUP BY ALL),
j AS (SELECT p.*, k.assessment_id IS NOT NULL AS known, board, (guess - k.percent_proficient) ** 2 AS error
      FROM p LEFT JOIN proficiency_key k USING (assessment_id))
SELECT team, entry, sum(n)::BIGINT AS rows, count(assessment_id) AS distinct_ids, count(*) FILTER (known) AS matched,
       (SELECT count(*) FROM proficiency_key) - count(*) FILTER (known) AS missing,
       count(*) FILTER (known AND guess IS NULL) AS nulls, avg(error) FILTER (board = 'public') AS public_mse,
       avg(error) FILTER (board = 'private') AS private_mse, max(sent) > TIMESTAMP '{DEADLINE}' AS late
FROM j GROUP BY ALL
"""
