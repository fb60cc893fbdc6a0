"""How the appraisal roll changes: published versions, year-to-year value, alterations and pseudonyms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import pseudonym
from ..operators.ordering import group_medians
from ..operators.tidy import blank_to_null
from ..sources.tables import load
from .appraisal import CURRENT_SQL, DEFAULT_SALT, QUALITY_HISTORY_SQL, YEARS, appraisal_history, current_2019, quality_history

VALUES = ["assessed_val", "state_class", "building_area", "land_area", "bld_val", "land_val", "protested"]


# ------------------------------------------------------------------ versions
def published_rows(accounts: DataFrame) -> DataFrame:
    """Extract rows of all state classes as (acct, yr, extract_ts, values), with one name for each area column."""
    named = accounts.withColumn("building_area", F.coalesce("bld_area", "bld_ar")).withColumn(
        "land_area", F.coalesce("land_area", "land_ar"))
    return named.select(F.trim("acct").alias("acct"), "yr", "extract_ts", F.struct(*VALUES).alias("values"))


def merged_versions(rows: DataFrame) -> DataFrame:
    """One row per account, tax year and publication: the one with the greatest assessed value."""
    return rows.groupBy("acct", "yr", "extract_ts").agg(F.max("values").alias("values"))


def account_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each account and tax year with its period of validity.

    A version that changes nothing extends the one before it.  The roll as known
    at time t is the rows with ``valid_from`` <= t and ``valid_to`` null or later.
    """
    by_time = Window.partitionBy("acct", "yr").orderBy("extract_ts")
    changed = merged_versions(published_rows(load(spark, base_dir, "appraisal_accounts"))).withColumn(
        "same", F.col("values").eqNullSafe(F.lag("values").over(by_time))).where("not same")
    return changed.select(
        "acct", "yr", F.row_number().over(by_time).alias("version"), F.col("extract_ts").alias("valid_from"),
        F.lead("extract_ts").over(by_time).alias("valid_to"),
        "values.state_class", "values.building_area", "values.land_area", "values.bld_val", "values.land_val",
        "values.assessed_val", "values.protested",
        (F.col("values.assessed_val") - F.lag("values.assessed_val").over(by_time)).alias("value_change"))


_VERSION_FIELDS = "state_class, building_area, land_area, bld_val, land_val, assessed_val, protested"
ACCOUNT_VERSIONS_SQL = f"""
WITH v AS (
  SELECT trim(acct) AS acct, yr, extract_ts, state_class, coalesce(bld_area, bld_ar) AS building_area,
         coalesce(land_area, land_ar) AS land_area, bld_val, land_val, assessed_val, protested
  FROM appraisal_accounts
  QUALIFY row_number() OVER (PARTITION BY trim(acct), yr, extract_ts ORDER BY assessed_val DESC NULLS LAST) = 1),
c AS (SELECT * FROM v QUALIFY row({_VERSION_FIELDS})::VARCHAR IS DISTINCT FROM
             lag(row({_VERSION_FIELDS})::VARCHAR) OVER (PARTITION BY acct, yr ORDER BY extract_ts))
SELECT acct, yr, row_number() OVER w AS version, extract_ts AS valid_from, lead(extract_ts) OVER w AS valid_to,
       {_VERSION_FIELDS}, assessed_val - lag(assessed_val) OVER w AS value_change
FROM c WINDOW w AS (PARTITION BY acct, yr ORDER BY extract_ts)
"""


# -------------------------------------------------------------- year to year
def roll_value_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts and total value by what happened since the year before, per market area.

    Over all rows of a year, ``value_before`` and ``value_after`` add up to the
    whole roll of both years.  Each current row is sent to its own year and to
    the next, so one grouping by account and year pairs them.
    """
    rows = load(spark, base_dir, "appraisal_accounts").groupBy(F.trim("acct").alias("acct"), "yr").agg(
        F.max(F.struct("extract_ts", "assessed_val", F.trim("market_area_1").alias("area"))).alias("row"))
    years = load(spark, base_dir, "appraisal_accounts").select("yr").distinct()
    compared = years.join(years.select((F.col("yr") + 1).alias("yr")), "yr")
    sides = rows.select("acct", "row", F.explode(F.array(
        F.struct("yr", F.lit("after").alias("side")), F.struct((F.col("yr") + 1).alias("yr"), F.lit("before").alias("side"))
    )).alias("to")).select("acct", "row", "to.*")
    pairs = sides.join(F.broadcast(compared), "yr").groupBy("acct", "yr").agg(
        *[F.max(F.when(F.col("side") == side, F.col("row"))).alias(side) for side in ("before", "after")])
    before, after = F.col("before.assessed_val"), F.col("after.assessed_val")
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "dropped")
              .when(before.isNull() | after.isNull(), "unvalued").when(after > before, "raised")
              .when(after < before, "lowered").otherwise("unchanged"))
    area = F.when(F.col("after").isNull(), F.col("before.area")).otherwise(F.col("after.area"))
    return pairs.groupBy("yr", area.alias("market_area"), change.alias("change")).agg(
        F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum(before), F.lit(0.0)).alias("value_before"),
        F.coalesce(F.sum(after), F.lit(0.0)).alias("value_after"))


ROLL_VALUE_BRIDGE_SQL = """
WITH cur AS (
  SELECT trim(acct) AS acct, yr, assessed_val AS v, trim(market_area_1) AS area, true AS there FROM appraisal_accounts
  QUALIFY row_number() OVER (PARTITION BY trim(acct), yr ORDER BY extract_ts DESC, assessed_val DESC NULLS LAST) = 1),
p AS (SELECT coalesce(a.yr, b.yr + 1) AS yr, b.v AS before, a.v AS after, a.there AS in_after, b.there AS in_before,
             CASE WHEN a.there THEN a.area ELSE b.area END AS market_area
      FROM cur a FULL JOIN cur b ON a.acct = b.acct AND a.yr = b.yr + 1)
SELECT yr, market_area,
       CASE WHEN in_before IS NULL THEN 'added' WHEN in_after IS NULL THEN 'dropped'
            WHEN before IS NULL OR after IS NULL THEN 'unvalued' WHEN after > before THEN 'raised'
            WHEN after < before THEN 'lowered' ELSE 'unchanged' END AS change,
       count(*) AS accounts, coalesce(sum(before), 0) AS value_before, coalesce(sum(after), 0) AS value_after
FROM p WHERE yr IN (SELECT yr FROM cur) AND yr - 1 IN (SELECT yr FROM cur) GROUP BY ALL
"""


def alteration_value_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and median growth of assessed value in the year a home is rebuilt or remodelled, against unaltered homes."""
    history = appraisal_history(spark, base_dir)
    steps = F.array(*[F.struct(F.lit(y).alias("yr"), F.col(f"assessed_{y}").alias("value"), F.col(f"assessed_{y - 1}").alias("before"))
                      for y in YEARS[1:]])
    grown = history.select("acct", F.inline(steps)).where("before > 0 and value is not null").select(
        "acct", "yr", (F.col("value") / F.col("before") - 1).alias("growth"))
    last = F.lag(F.struct("yr", "year_built", "year_remodeled")).over(Window.partitionBy("acct").orderBy("yr"))
    built = quality_history(spark, base_dir).withColumn("last", last).where(F.col("last.yr") == F.col("yr") - 1)
    remodeled = F.coalesce("year_remodeled", F.lit(0))
    alteration = (
        F.when((F.col("last.year_built") > 0) & (F.col("year_built") > F.col("last.year_built")), "rebuilt")
        .when((remodeled >= F.col("yr") - 1) & (remodeled > F.coalesce("last.year_remodeled", F.lit(0))), "remodeled")
        .otherwise("unaltered"))
    rows = grown.join(built.select("acct", "yr", alteration.alias("alteration")), ["acct", "yr"])
    keys = ["yr", "alteration"]
    return group_medians(rows, keys, "growth", "acct", F.count(F.lit(1)).alias("accounts"), F.avg("growth").alias("mean_growth")).select(
        *keys, "accounts", "mean_growth", F.col("median").alias("median_growth"))


ALTERATION_VALUE_SHIFT_SQL = f"""
WITH {CURRENT_SQL}, q AS ({QUALITY_HISTORY_SQL}),
g AS (SELECT n.yr, c.assessed_val / b.assessed_val - 1 AS growth,
             CASE WHEN o.year_built > 0 AND n.year_built > o.year_built THEN 'rebuilt'
                  WHEN coalesce(n.year_remodeled, 0) >= n.yr - 1
                       AND coalesce(n.year_remodeled, 0) > coalesce(o.year_remodeled, 0) THEN 'remodeled'
                  ELSE 'unaltered' END AS alteration
      FROM q n JOIN q o ON o.acct = n.acct AND o.yr = n.yr - 1
      JOIN cur c ON c.acct_t = n.acct AND c.yr = n.yr JOIN cur b ON b.acct_t = n.acct AND b.yr = n.yr - 1
      WHERE n.acct IN (SELECT acct_t FROM hist) AND n.yr BETWEEN 2016 AND 2019
        AND c.assessed_val IS NOT NULL AND b.assessed_val > 0)
SELECT yr, alteration, count(*) AS accounts, avg(growth) AS mean_growth, median(growth) AS median_growth
FROM g GROUP BY ALL
"""


# ---------------------------------------------------------------- pseudonyms
SOURCES = {"account": "acct", "zone": "map_facet", "subneighborhood": "neighborhood_code",
           "neighborhood": "neighborhood_grp", "region": "market_area_1"}


def pseudonym_map(spark: SparkSession, base_dir: str, salt: str = DEFAULT_SALT, out_dir: str | None = None) -> DataFrame:
    """The original value behind every pseudonym published with ``salt``, and the accounts that have it.

    With ``out_dir``, the map is saved there, and beside it the history with
    original instead of hashed geography codes.
    """
    rows = current_2019(spark, base_dir).select(*[blank_to_null(F.col(c)).alias(f) for f, c in SOURCES.items()])
    pairs = rows.select(F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("original")) for f in SOURCES])))
    found = pairs.where("original is not null").groupBy("field", "original").agg(F.count(F.lit(1)).alias("accounts")).select(
        "field", "original", pseudonym(salt, F.col("original")).alias("pseudonym"), "accounts")
    if not out_dir:
        return found
    found.write.mode("overwrite").parquet(f"{out_dir}/pseudonyms")
    places = [f for f in SOURCES if f != "account"]
    named = appraisal_history(spark, base_dir, salt).drop(*places).join(rows.withColumnRenamed("account", "acct"), "acct", "left")
    named.write.mode("overwrite").parquet(f"{out_dir}/history")
    return spark.read.parquet(f"{out_dir}/pseudonyms")


PSEUDONYM_MAP_SQL = f"WITH {CURRENT_SQL}, h AS (SELECT * FROM cur WHERE yr = 2019 AND assessed_val IS NOT NULL), p AS (" + " UNION ALL ".join(
    f"SELECT '{f}' AS field, trim({c}) AS original FROM h" for f, c in SOURCES.items()) + f""")
SELECT field, original, sha1('{DEFAULT_SALT}' || original) AS pseudonym, count(*) AS accounts
FROM p WHERE original <> '' GROUP BY ALL
"""
