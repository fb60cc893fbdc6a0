"""Property appraisal extracts: from raw yearly rolls to model-ready tables.

``appraisal_accounts`` holds one row per account, tax year and publication of
the roll; re-issued rows carry a later ``extract_ts``.  The *current* row of an
account and year is the one with the latest ``extract_ts`` (ties: greatest
``assessed_val``, nulls lowest) among single-family (``A1``) rows, with the
account key trimmed of blanks.

*History accounts* are those whose current 2019 row has an assessed value;
every job here keys on them.  The four building extracts (exterior areas,
fixtures, building records, structural elements) are rolled up per history
account and tax year, and the wide history is split into a training and a
test package with salted pseudonyms.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import hash64, pseudonym
from ..operators.ordering import after_cut, hash_rank_cuts
from ..operators.tidy import blank_to_null, collapse_distinct, first_substring_match, rollup_categories, whole_number
from ..sources.stages import contents, materialize
from ..sources.tables import load, table_path

DEFAULT_SALT = "statframe-salt"
YEARS = [2015, 2016, 2017, 2018, 2019]
TARGET_YEAR = 2019
MEASURES = ["building_area", "land_area", "building_value", "land_value", "assessed"]


# ------------------------------------------------------------- current rows
def single_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """A1 rows with trimmed keys and one name for each renamed area column
    (``bld_ar``/``land_ar`` in 2015-2016, ``bld_area``/``land_area`` later)."""
    a = load(spark, base_dir, "appraisal_accounts")
    return (
        a.where(F.trim("state_class") == "A1")
        .withColumn("acct", F.trim("acct"))
        .withColumn("building_area", F.coalesce("bld_area", "bld_ar"))
        .withColumn("land_area", F.coalesce("land_area", "land_ar"))
    )


CURRENT_FIELDS = [
    "building_area", "land_area", "bld_val", "land_val", "assessed_val", "protested", "yr_impr",
    "school_dist", "map_facet", "neighborhood_code", "neighborhood_grp", "market_area_1",
    "state_class", "extract_ts",
]


def _version(fields: list[str] = CURRENT_FIELDS) -> Column:
    """Struct ordered by (extract_ts, assessed_val) then the other fields, so
    ``max`` picks the current version and breaks exact ties stably."""
    return F.struct(
        F.col("extract_ts").alias("_ts"), F.col("assessed_val").alias("_av"), *[F.col(f) for f in fields]
    )


def current_rows(spark: SparkSession, base_dir: str, years: list[int]) -> DataFrame:
    """Current A1 row per (acct, yr) for the given years."""
    return latest_versions(single_family(spark, base_dir).where(F.col("yr").isin(years)))


def latest_versions(rows: DataFrame) -> DataFrame:
    """The current one of each account and tax year's ``rows``."""
    agg = rows.groupBy("acct", "yr").agg(F.max(_version()).alias("_m"))
    return agg.select("acct", "yr", *[F.col(f"_m.{f}").alias(f) for f in CURRENT_FIELDS])


def history_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts whose current 2019 A1 row has an assessed value."""
    return (
        current_rows(spark, base_dir, [TARGET_YEAR])
        .where(F.col("assessed_val").isNotNull())
        .select("acct")
    )


def assessed_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with an assessed value in any published version of their 2019 A1 row."""
    rows = single_family(spark, base_dir).where((F.col("yr") == TARGET_YEAR) & F.col("assessed_val").isNotNull())
    return rows.select("acct").distinct()


CURRENT_SQL = """
ever AS (SELECT trim(acct) AS acct_t FROM appraisal_accounts
         WHERE trim(state_class) = 'A1' AND yr = 2019 AND assessed_val IS NOT NULL),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT trim(acct) AS acct_t, *, coalesce(bld_area, bld_ar) AS building_area_c,
           coalesce(land_area, land_ar) AS land_area_c,
           row_number() OVER (PARTITION BY trim(acct), yr
                              ORDER BY extract_ts DESC, assessed_val DESC NULLS LAST) AS rn
    FROM appraisal_accounts WHERE trim(state_class) = 'A1') WHERE rn = 1),
hist AS (SELECT acct_t FROM cur WHERE yr = 2019 AND assessed_val IS NOT NULL)
"""


# ------------------------------------------------------------------ history
def _build_history(spark: SparkSession, base_dir: str, salt: str) -> DataFrame:
    a = single_family(spark, base_dir).where(F.col("yr").isin(YEARS))
    per_year = [F.max(F.when(F.col("yr") == y, _version())).alias(f"r{y}") for y in YEARS]
    wide = a.groupBy("acct").agg(*per_year).where(F.col(f"r{TARGET_YEAR}.assessed_val").isNotNull())
    cols = ["acct"]
    for y in YEARS:
        r = f"r{y}"
        cols += [
            F.col(f"{r}.building_area").alias(f"building_area_{y}"),
            F.col(f"{r}.land_area").alias(f"land_area_{y}"),
            F.col(f"{r}.bld_val").alias(f"building_value_{y}"),
            F.col(f"{r}.land_val").alias(f"land_value_{y}"),
            F.col(f"{r}.assessed_val").alias(f"assessed_{y}"),
            F.when(F.col(f"{r}.protested").isNull(), F.lit(None).cast("boolean"))
            .otherwise(F.col(f"{r}.protested") == "Y")
            .alias(f"protested_{y}"),
        ]
    t = f"r{TARGET_YEAR}"
    cols += [
        blank_to_null(F.col(f"{t}.school_dist")).try_cast("int").alias("school_dist"),
        pseudonym(salt, blank_to_null(F.col(f"{t}.map_facet"))).alias("zone"),
        pseudonym(salt, blank_to_null(F.col(f"{t}.neighborhood_code"))).alias("subneighborhood"),
        pseudonym(salt, blank_to_null(F.col(f"{t}.neighborhood_grp"))).alias("neighborhood"),
        pseudonym(salt, blank_to_null(F.col(f"{t}.market_area_1"))).alias("region"),
        F.col(f"{t}.assessed_val").alias("target"),
    ]
    return wide.select(*cols)


def appraisal_history(
    spark: SparkSession, base_dir: str, salt: str = DEFAULT_SALT, stage_dir: str | None = None
) -> DataFrame:
    """One wide row per history account: yearly areas, values, assessments and
    protest flags for 2015-2019, hashed geography and the 2019 target.

    Built in one shuffle: a single ``groupBy(acct)`` keeps the current version
    of each year as ``max`` of a struct.  With ``stage_dir`` the finished table
    is saved and reused after a stop instead of being rebuilt, until the extract's
    files change.
    """
    if stage_dir:
        files = contents(spark, table_path(base_dir, "appraisal_accounts"))
        made_from = hashlib.sha256(f"{base_dir}\n{salt}\n{files}".encode()).hexdigest()[:16]
        return materialize(spark, f"{stage_dir}/appraisal_history-{made_from}", lambda: _build_history(spark, base_dir, salt))
    return _build_history(spark, base_dir, salt)


def _history_sql() -> str:
    parts = []
    for y in YEARS:
        c = f"max(CASE WHEN yr = {y} THEN"
        parts += [
            f"{c} building_area_c END) AS building_area_{y}",
            f"{c} land_area_c END) AS land_area_{y}",
            f"{c} bld_val END) AS building_value_{y}",
            f"{c} land_val END) AS land_value_{y}",
            f"{c} assessed_val END) AS assessed_{y}",
            f"bool_or(CASE WHEN yr = {y} THEN protested = 'Y' END) AS protested_{y}",
        ]

    def h(c):
        return (f"CASE WHEN nullif(trim(max(CASE WHEN yr = 2019 THEN {c} END)), '') IS NULL THEN NULL "
                f"ELSE sha1('{DEFAULT_SALT}' || trim(max(CASE WHEN yr = 2019 THEN {c} END))) END")

    parts += [
        "CAST(nullif(trim(max(CASE WHEN yr = 2019 THEN school_dist END)), '') AS INTEGER) AS school_dist",
        f"{h('map_facet')} AS zone", f"{h('neighborhood_code')} AS subneighborhood",
        f"{h('neighborhood_grp')} AS neighborhood", f"{h('market_area_1')} AS region",
        "max(CASE WHEN yr = 2019 THEN assessed_val END) AS target",
    ]
    return ("WITH " + CURRENT_SQL + ", wide AS (SELECT acct_t AS acct, " + ", ".join(parts)
            + " FROM cur WHERE acct_t IN (SELECT acct_t FROM hist) AND yr BETWEEN 2015 AND 2019 GROUP BY acct_t)"
            " SELECT * FROM wide")


APPRAISAL_HISTORY_SQL = _history_sql()


def history_long(spark: SparkSession, base_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """The wide history reshaped to one row per account, year and measure
    (25 per account), missing values kept."""
    h = appraisal_history(spark, base_dir, salt)
    cells = [
        F.struct(F.lit(y).alias("year"), F.lit(m).alias("measure"), F.col(f"{m}_{y}").alias("value"))
        for y in YEARS
        for m in MEASURES
    ]
    return h.select("acct", F.inline(F.array(*cells))).select(
        "acct", F.col("year").cast("int"), "measure", F.col("value").cast("double")
    )


HISTORY_LONG_SQL = (
    "WITH h AS (" + APPRAISAL_HISTORY_SQL + ") "
    + " UNION ALL ".join(
        f"SELECT acct, {y} AS year, '{m}' AS measure, {m}_{y} AS value FROM h" for y in YEARS for m in MEASURES
    )
)


# ------------------------------------------------------------ building rolls
def _details(spark: SparkSession, base_dir: str, table: str, accounts=history_accounts) -> DataFrame:
    """Detail rows of history accounts: keys trimmed, exact repeats once.

    The semi-join keeps only the ``accounts`` asked for before any aggregation.
    """
    d = load(spark, base_dir, table).withColumn("acct", F.trim("acct")).distinct()
    return d.join(accounts(spark, base_dir), "acct", "left_semi")


EXTERIOR_GROUPS = {
    "floor_area_primary": ["BASE AREA PRI"],
    "floor_area_upper": ["BASE AREA UPR"],
    "floor_area_lower": ["BASE AREA LWR", "BASEMENT", "PART BASEMENT", "UNFIN BASEMENT LWR"],
    "garage_area": ["MAS/BRK GARAGE PRI", "FRAME GARAGE PRI", "FRAME GARAGE LWR", "CARPORT PRI",
                    "MAS/BRK GARAGE LWR"],
    "porch_area": ["OPEN FRAME PORCH PRI", "OPEN MAS PORCH PRI", "ENCL FRAME PORCH PRI",
                   "OPEN FRAME PORCH UPR", "OPEN MAS PORCH UPR", "OPEN FRAME PORCH LWR",
                   "ENCL MAS PORCH PRI"],
    "patio_area": ["MAS/CONC PATIO PRI", "STONE/TILE PATIO PRI", "MAS/CONC PATIO LWR",
                   "STONE/TILE PATIO UPPER", "STONE/TILE PATIO LWR"],
    "deck_area": ["WOOD DECK PRI", "WOOD DECK UPR", "WOOD DECK LWR"],
}
MOBILE_HOME_PREFIX = "MOBILE HOME "


def exterior_area_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exterior segment areas summed per history account and year into floor,
    garage, porch, patio, deck and mobile-home areas."""
    d = _details(spark, base_dir, "exterior_areas")
    label = F.trim("sar_dscr")
    groups: dict = dict(EXTERIOR_GROUPS)
    groups["mobile_home_area"] = label.startswith(MOBILE_HOME_PREFIX)
    return rollup_categories(d, ["acct", "yr"], label, F.col("area"), groups)


def _rollup_sql(table, label, value, groups, extra="", accounts="hist"):
    cols = []
    for name, members in groups.items():
        if isinstance(members, str):
            cond = members
        else:
            cond = f"{label} IN (" + ", ".join("'" + m + "'" for m in members) + ")"
        cols.append(f"coalesce(sum(CASE WHEN {cond} THEN coalesce({value}, 0) END), 0) AS {name}")
    return (
        "WITH " + CURRENT_SQL + f", d AS (SELECT DISTINCT trim(acct) AS acct, * EXCLUDE (acct) FROM {table}) "
        f"SELECT acct, yr, " + ", ".join(cols) + extra
        + f" FROM d WHERE acct IN (SELECT acct_t FROM {accounts}) GROUP BY acct, yr"
    )


EXTERIOR_AREA_ROLLUP_SQL = _rollup_sql(
    "exterior_areas", "trim(sar_dscr)", "area",
    {**EXTERIOR_GROUPS, "mobile_home_area": "starts_with(trim(sar_dscr), 'MOBILE HOME ')"},
)

FIXTURE_GROUPS = {
    "floors": ["Story Height Index"],
    "half_bath": ["Room:  Half Bath"],
    "full_bath": ["Room:  Full Bath"],
    "total_rooms": ["Room:  Total"],
    "bedrooms": ["Room:  Bedroom"],
    "fireplaces": ["Fireplace: Metal Prefab", "Fireplace: Masonry Firebrick", "Fireplace: Direct Vent"],
}
ELEVATOR_LABELS = ["Elevator Stops", "Elev:  Elect / Pass"]


def fixture_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Floors, bathrooms, rooms, bedrooms, fireplaces and an elevator flag per
    history account and year (labels compared exactly)."""
    d = _details(spark, base_dir, "fixture_counts", assessed_accounts)
    groups = dict(FIXTURE_GROUPS)
    groups["_elev"] = ELEVATOR_LABELS
    r = rollup_categories(d, ["acct", "yr"], F.col("type_dscr"), F.col("units"), groups)
    return r.withColumn("elevator", F.col("_elev") > 0).drop("_elev")


FIXTURE_ROLLUP_SQL = _rollup_sql(
    "fixture_counts", "type_dscr", "units", {**FIXTURE_GROUPS},
    extra=", coalesce(sum(CASE WHEN type_dscr IN ('Elevator Stops', 'Elev:  Elect / Pass') "
          "THEN coalesce(units, 0) END), 0) > 0 AS elevator",
    accounts="ever",
)


def quality_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality grade, its wording, year built and year remodelled of the first
    building per history account and year.  Conflicting records resolve to
    the latest remodel, then the latest build year, then the first grade."""
    d = _details(spark, base_dir, "building_records", assessed_accounts).where(F.col("bld_num") == 1)
    rec = d.select(
        "acct",
        "yr",
        F.trim("qa_cd").alias("quality"),
        F.col("dscr").alias("quality_description"),
        F.col("date_erected").alias("year_built"),
        whole_number(F.col("yr_remodel")).alias("year_remodeled"),
    ).distinct()
    w = Window.partitionBy("acct", "yr").orderBy(
        F.col("year_remodeled").desc_nulls_last(), F.col("year_built").desc(), "quality", "quality_description"
    )
    return rec.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


QUALITY_HISTORY_SQL = (
    "WITH " + CURRENT_SQL + """,
d AS (SELECT DISTINCT trim(acct) AS acct, yr, trim(qa_cd) AS quality, dscr AS quality_description,
             date_erected AS year_built,
             CASE WHEN regexp_full_match(trim(yr_remodel), '[0-9]+') THEN CAST(trim(yr_remodel) AS INTEGER) END
               AS year_remodeled
      FROM building_records WHERE bld_num = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY acct, yr ORDER BY year_remodeled DESC NULLS LAST,
                 year_built DESC, quality, quality_description) AS rn
      FROM d WHERE acct IN (SELECT acct_t FROM ever))
SELECT acct, yr, quality, quality_description, year_built, year_remodeled FROM r WHERE rn = 1
"""
)

#: Foundation descriptions, first case-sensitive substring match wins.
FOUNDATION_MAP = [("Crawl", "Crawl Space"), ("Basement", "Basement"), ("Piers", "Pier and Beam"), ("Slab", "Slab")]
#: Exterior wall descriptions, first case-sensitive substring match wins.
WALL_MAP = [("Frame", "Concrete Block"), ("Veneer", "Brick Veneer"), ("Masonry", "Brick Masonry"),
            ("Stucco", "Stucco"), ("Stone", "Stone"), ("Vinyl", "Vinyl")]
STRUCTURE_TYPES = ["CDU", "FND", "GRD", "HAC", "PCR", "XWR"]


def structure_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Condition, grade, physical condition, foundation, walls and heating and
    cooling flags of the first building per history account and year."""
    d = (
        _details(spark, base_dir, "structural_elements")
        .where(F.col("bld_num") == 1)
        .withColumn("type", F.trim("type"))
        .where(F.col("type").isin(STRUCTURE_TYPES))
    )
    t, desc = F.col("type"), F.col("category_dscr")
    hac = t == "HAC"
    code = F.col("code")
    return d.groupBy("acct", "yr").agg(
        collapse_distinct(F.when(t == "CDU", desc)).alias("building_condition"),
        collapse_distinct(F.when(t == "GRD", desc)).alias("grade"),
        collapse_distinct(F.when(t == "PCR", desc)).alias("physical_condition"),
        collapse_distinct(F.when(t == "FND", first_substring_match(desc, FOUNDATION_MAP))).alias("foundation_type"),
        collapse_distinct(F.when(t == "XWR", first_substring_match(desc, WALL_MAP, "Other"))).alias("exterior_walls"),
        F.when(
            F.max(hac.cast("int")) == 1,
            F.coalesce(F.sum(F.when(hac & desc.isin("Central Heat/AC", "A/C Only"), code)), F.lit(0)) > 0,
        ).alias("has_cooling"),
        F.when(
            F.max(hac.cast("int")) == 1,
            F.coalesce(F.sum(F.when(hac & desc.isin("Central Heat/AC", "Central Heat"), code)), F.lit(0)) > 0,
        ).alias("has_heat"),
    )


def _case_map(col, mapping, default="NULL"):
    whens = " ".join(f"WHEN contains({col}, '{a}') THEN '{b}'" for a, b in mapping)
    return f"CASE {whens} ELSE {default} END"


STRUCTURE_LABELS_SQL = (
    "WITH " + CURRENT_SQL + f""",
d AS (SELECT DISTINCT trim(acct) AS acct, bld_num, trim(type) AS type, category_dscr, code, yr
      FROM structural_elements),
r AS (SELECT * FROM d WHERE bld_num = 1 AND type IN ('CDU', 'FND', 'GRD', 'HAC', 'PCR', 'XWR')
      AND acct IN (SELECT acct_t FROM hist))
SELECT acct, yr,
  nullif(array_to_string(list_sort(list_distinct(list(CASE WHEN type = 'CDU' THEN category_dscr END))), ' and '), '') AS building_condition,
  nullif(array_to_string(list_sort(list_distinct(list(CASE WHEN type = 'GRD' THEN category_dscr END))), ' and '), '') AS grade,
  nullif(array_to_string(list_sort(list_distinct(list(CASE WHEN type = 'PCR' THEN category_dscr END))), ' and '), '') AS physical_condition,
  nullif(array_to_string(list_sort(list_distinct(list(CASE WHEN type = 'FND' THEN {_case_map('category_dscr', FOUNDATION_MAP)} END))), ' and '), '') AS foundation_type,
  nullif(array_to_string(list_sort(list_distinct(list(CASE WHEN type = 'XWR' THEN {_case_map('category_dscr', WALL_MAP, "'Other'")} END))), ' and '), '') AS exterior_walls,
  CASE WHEN bool_or(type = 'HAC') THEN coalesce(sum(CASE WHEN type = 'HAC' AND category_dscr IN ('Central Heat/AC', 'A/C Only') THEN code END), 0) > 0 END AS has_cooling,
  CASE WHEN bool_or(type = 'HAC') THEN coalesce(sum(CASE WHEN type = 'HAC' AND category_dscr IN ('Central Heat/AC', 'Central Heat') THEN code END), 0) > 0 END AS has_heat
FROM r GROUP BY acct, yr
"""
)


def building_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per history account and tax year from the four building
    extracts: segment areas, room counts, quality, years built and
    remodelled, condition, foundation, walls, heating and cooling.

    The four roll-ups are each one grouped pass keyed on ``(acct, yr)``; a
    full outer join on that key merges them.
    """
    keys = ["acct", "yr"]
    parts = [
        exterior_area_rollup(spark, base_dir),
        fixture_rollup(spark, base_dir),
        quality_history(spark, base_dir),
        structure_labels(spark, base_dir),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, keys, "full")
    # two of the roll-ups also keep accounts whose 2019 value was withdrawn later
    return out.join(history_accounts(spark, base_dir), "acct", "left_semi").withColumnRenamed("yr", "year")


BUILDING_DETAILS_SQL = f"""
WITH {CURRENT_SQL}
SELECT * RENAME (yr AS year)
FROM ({EXTERIOR_AREA_ROLLUP_SQL}) FULL JOIN ({FIXTURE_ROLLUP_SQL}) USING (acct, yr)
FULL JOIN ({QUALITY_HISTORY_SQL}) USING (acct, yr) FULL JOIN ({STRUCTURE_LABELS_SQL}) USING (acct, yr)
WHERE acct IN (SELECT acct_t FROM hist)
"""


# ------------------------------------------------------------------- holdout
def holdout_package(
    spark: SparkSession,
    base_dir: str,
    salt: str = DEFAULT_SALT,
    seed: int = 42,
    train_frac: float = 0.6,
    out_dir: str | None = None,
) -> DataFrame:
    """Split history accounts into exactly floor(f n) training accounts and
    the rest, by a seeded hash order cut with radix selection; pseudonymise
    the account and (with ``out_dir``) write the training table, the test
    table without the target or its parts, the answer key and an example
    submission as header CSV."""
    h = appraisal_history(spark, base_dir, salt)
    h = h.withColumn("account", pseudonym(salt, F.col("acct"))).withColumn("_h", hash64(seed, "acct"))
    keyed = h.select("acct", "_h")
    n = keyed.count()
    m = int(train_frac * n)
    if m <= 0:
        is_train = F.lit(False)
    elif m >= n:
        is_train = F.lit(True)
    else:
        cut = hash_rank_cuts(keyed, "_h", "acct", [m])[0]
        is_train = ~after_cut("_h", "acct", cut)
    h = h.withColumn("split", F.when(is_train, "train").otherwise("test"))
    mean_train = h.where(F.col("split") == "train").agg(F.avg("target")).first()[0]
    out = h.select("account", "split", "target", F.lit(mean_train).cast("double").alias("example_prediction"))
    if out_dir:
        from .contest import write_csv

        hist_cols = [c for c in h.columns if c not in ("acct", "account", "_h", "split")]
        train = h.where(F.col("split") == "train").select("account", *hist_cols)
        write_csv(train, f"{out_dir}/train")
        drop = {"target", f"assessed_{TARGET_YEAR}", f"building_value_{TARGET_YEAR}", f"land_value_{TARGET_YEAR}"}
        test = h.where(F.col("split") == "test")
        write_csv(test.select("account", *[c for c in hist_cols if c not in drop]), f"{out_dir}/test")
        write_csv(test.select("account", "target"), f"{out_dir}/answer_key")
        write_csv(out.where(F.col("split") == "test").select("account", "example_prediction"),
                  f"{out_dir}/example_submission")
    return out


# --------------------------------------------------------- neighbourhoods
def current_2019(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_rows(spark, base_dir, [TARGET_YEAR]).where(F.col("assessed_val").isNotNull())


def relative_neighborhood_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbourhood mean, variance, maximum and size beside every 2019
    single-family assessment, and its ratio to the neighbourhood mean.

    Aggregated per neighbourhood first (combined map side) and joined back,
    rather than a window that would sort a large neighbourhood in one task.
    """
    rows = current_2019(spark, base_dir).withColumn("neighborhood_code", F.trim("neighborhood_code"))
    stats = rows.groupBy("neighborhood_code").agg(
        F.count(F.lit(1)).alias("nbhd_rows"),
        F.avg("assessed_val").alias("nbhd_mean"),
        F.var_samp("assessed_val").alias("nbhd_var"),
        F.max("assessed_val").alias("nbhd_max"),
    )
    return rows.join(stats, "neighborhood_code").select(
        "acct",
        "neighborhood_code",
        "assessed_val",
        "nbhd_rows",
        "nbhd_mean",
        "nbhd_var",
        "nbhd_max",
        F.when(F.col("nbhd_mean") != 0, F.col("assessed_val") / F.col("nbhd_mean")).alias("ratio"),
    )


RELATIVE_NEIGHBORHOOD_VALUE_SQL = (
    "WITH " + CURRENT_SQL + """,
r AS (SELECT acct_t AS acct, trim(neighborhood_code) AS neighborhood_code, assessed_val FROM cur
      WHERE yr = 2019 AND assessed_val IS NOT NULL)
SELECT acct, neighborhood_code, assessed_val,
       count(*) OVER w AS nbhd_rows, avg(assessed_val) OVER w AS nbhd_mean,
       var_samp(assessed_val) OVER w AS nbhd_var, max(assessed_val) OVER w AS nbhd_max,
       CASE WHEN avg(assessed_val) OVER w <> 0 THEN assessed_val / avg(assessed_val) OVER w END AS ratio
FROM r WINDOW w AS (PARTITION BY neighborhood_code)
"""
)


def top_values_per_neighborhood(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The n most highly assessed 2019 accounts of each neighbourhood, ties at
    the cut kept.  Spark applies the rank limit map side (a per-group top-n
    before the shuffle), so a large neighbourhood ships only its leaders."""
    rows = current_2019(spark, base_dir).withColumn("neighborhood_code", F.trim("neighborhood_code"))
    w = Window.partitionBy("neighborhood_code").orderBy(F.desc("assessed_val"))
    return (
        rows.select("neighborhood_code", "acct", "assessed_val", F.rank().over(w).alias("rank"))
        .where(F.col("rank") <= n)
        .withColumn("rank", F.col("rank").cast("int"))
    )


TOP_VALUES_PER_NEIGHBORHOOD_SQL = (
    "WITH " + CURRENT_SQL + """,
r AS (SELECT trim(neighborhood_code) AS neighborhood_code, acct_t AS acct, assessed_val,
             CAST(rank() OVER (PARTITION BY trim(neighborhood_code) ORDER BY assessed_val DESC) AS INTEGER) AS rank
      FROM cur WHERE yr = 2019 AND assessed_val IS NOT NULL)
SELECT * FROM r WHERE rank <= 3
"""
)


def top_with_ties(df: DataFrame, value: str, n: int) -> DataFrame:
    """Rows whose value ranks in the top n (descending), ties at the cut kept,
    with ``rank`` = 1 + number of rows with a larger value.

    A distributed top-n finds the cut value; the ranks come from counts per
    distinct kept value, so no window ever spans the whole table.
    """
    top = df.select(value).orderBy(F.desc(value)).limit(n)
    cut = top.agg(F.min(value)).first()[0]
    if cut is None:
        return df.limit(0).withColumn("rank", F.lit(None).cast("int"))
    kept = df.where(F.col(value) >= F.lit(cut))
    counts = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    ranks = counts.select(
        value, (F.sum("_c").over(Window.orderBy(F.desc(value))) - F.col("_c") + 1).cast("int").alias("rank")
    )
    return kept.join(ranks, value)


def largest_value_jumps(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The n accounts whose assessment rose most from 2018 to 2019, ties kept."""
    cur = current_rows(spark, base_dir, [2018, 2019]).where(F.col("assessed_val").isNotNull())
    wide = cur.groupBy("acct").agg(
        F.max(F.when(F.col("yr") == 2018, F.col("assessed_val"))).alias("assessed_2018"),
        F.max(F.when(F.col("yr") == 2019, F.col("assessed_val"))).alias("assessed_2019"),
    ).where(F.col("assessed_2018").isNotNull() & F.col("assessed_2019").isNotNull())
    wide = wide.withColumn("jump", F.col("assessed_2019") - F.col("assessed_2018"))
    return top_with_ties(wide, "jump", n).select("acct", "assessed_2018", "assessed_2019", "jump", "rank")


LARGEST_VALUE_JUMPS_SQL = (
    "WITH " + CURRENT_SQL + """,
w AS (SELECT acct_t AS acct, max(CASE WHEN yr = 2018 THEN assessed_val END) AS assessed_2018,
             max(CASE WHEN yr = 2019 THEN assessed_val END) AS assessed_2019
      FROM cur WHERE assessed_val IS NOT NULL GROUP BY 1),
j AS (SELECT *, assessed_2019 - assessed_2018 AS jump FROM w
      WHERE assessed_2018 IS NOT NULL AND assessed_2019 IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY jump DESC) AS INTEGER) AS rank FROM j)
SELECT * FROM r WHERE rank <= 100
"""
)


# ------------------------------------------------------------------ profiles
def _distinct_values(df: DataFrame) -> DataFrame:
    """One row with the number of distinct values of each column (``d0``, ``d1``...)."""
    def text(name: str, kind: str) -> Column:
        c = F.col(f"`{name}`")
        if kind in ("double", "float"):
            c = c + F.lit(0).cast(kind)  # -0.0 equals 0.0
        return (F.unix_micros(c) if kind == "timestamp" else c).cast("string")

    cells = [F.struct(F.lit(i).alias("i"), text(f.name, f.dataType.simpleString()).alias("value")) for i, f in enumerate(df.schema.fields)]
    values = df.select(F.inline(F.array(*cells))).where("value is not null").distinct()
    return values.agg(*[F.count(F.when(F.col("i") == i, 1)).alias(f"d{i}") for i in range(len(cells))])


def profile(df: DataFrame, approx: bool = False, rsd: float = 0.02, accuracy: int = 10000,
            blanks: bool = True) -> DataFrame:
    """Per column: type, rows, nulls, blank strings, distinct values and for
    numeric columns mean, sd, min, max and quartiles -- in one wide
    aggregate, then unpivoted to one row per column.  Exact distinct values are
    counted over rows of a column's number and a value.

    Exact quartiles interpolate at position (n - 1) q; ``approx=True`` uses
    bounded-error sketches (HyperLogLog distinct counts, Greenwald-Khanna
    quantiles) that keep memory per column constant.
    """
    numeric = {"int", "bigint", "double", "float", "smallint"}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    fields = df.schema.fields
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        t = f.dataType.simpleString()
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
        if blanks:
            aggs.append(
                (F.count(F.when(F.trim(c) == "", 1)) if t == "string" else F.lit(None).cast("long")).alias(f"b{i}")
            )
        if approx:
            aggs.append(F.approx_count_distinct(c, rsd).alias(f"d{i}"))
        if t in numeric:
            x = c.cast("double")
            aggs += [F.avg(x).alias(f"mean{i}"), F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
            if not approx:
                aggs.append(F.stddev_samp(x).alias(f"sd{i}"))
                aggs.append(F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}"))
            else:
                aggs.append(
                    F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias(f"q{i}")
                )
    wide = df.agg(*aggs)
    if not approx:
        wide = wide.crossJoin(_distinct_values(df))
    cells = []
    for i, f in enumerate(fields):
        t = f.dataType.simpleString()
        num = t in numeric
        null_d = F.lit(None).cast("double")
        cell = [
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.typeName() if t not in ("bigint", "int") else {"bigint": "long", "int": "integer"}[t])
            .alias("type"),
            F.col("_rows").alias("rows"),
            F.col(f"n{i}").alias("nulls"),
        ]
        if blanks:
            cell.append(F.col(f"b{i}").alias("blanks"))
        cell.append(F.col(f"d{i}").cast("long").alias("distinct_values"))
        cell.append((F.col(f"mean{i}") if num else null_d).alias("mean"))
        if not approx:
            cell.append((F.col(f"sd{i}") if num else null_d).alias("sd"))
        cell += [
            (F.col(f"min{i}") if num else null_d).alias("min"),
            (F.col(f"max{i}") if num else null_d).alias("max"),
            (F.col(f"q{i}")[0] if num else null_d).alias("p25"),
            (F.col(f"q{i}")[1] if num else null_d).alias("p50"),
            (F.col(f"q{i}")[2] if num else null_d).alias("p75"),
        ]
        cells.append(F.struct(*cell))
    out = wide.select(F.inline(F.array(*cells)))
    if approx:
        out = out.withColumn("p25", F.col("p25").cast("double")).withColumn("p50", F.col("p50").cast("double")) \
            .withColumn("p75", F.col("p75").cast("double"))
    return out


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact profile of every column of the account extract."""
    return profile(load(spark, base_dir, "appraisal_accounts"))


def approx_table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-pass bounded-error profile of the largest extract."""
    return profile(load(spark, base_dir, "structural_elements"), approx=True, blanks=False)


def csv_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write building records as header CSV folders, one per tax year, and
    read them back with the declared schema and the NA null token.

    Without ``out_dir`` the folders go to a fresh folder under the session's
    checkpoint folder, which a cluster shares."""
    import uuid

    from ..session import checkpoint_dir
    from ..sources.csv_folders import read_year_folders, write_year_folders
    from ..sources.tables import SCHEMAS

    target = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/csv-roundtrip-{uuid.uuid4().hex}"
    records = load(spark, base_dir, "building_records")
    write_year_folders(records, target)
    cols = [f.name for f in SCHEMAS["building_records"].fields]
    return read_year_folders(spark, target, SCHEMAS["building_records"]).select(*cols)


def zip_extract_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the account extract as one ZIP archive per tax year and scan all
    archives back, one task each, with the declared schema.

    Empty strings come back as null; everything else is equal, repeated rows
    included.  Without ``out_dir`` the archives go to a fresh folder under the
    session's checkpoint folder, which a cluster shares."""
    import uuid

    from ..session import checkpoint_dir
    from ..sources.tables import SCHEMAS
    from ..sources.zip_tables import ZipTables, write_archives

    target = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/zip-extracts-{uuid.uuid4().hex}"
    accounts = load(spark, base_dir, "appraisal_accounts")
    write_archives(accounts, target, "yr", "real_acct.txt").collect()  # one row per year
    spark.dataSource.register(ZipTables)
    return (spark.read.format("zip_tables").schema(SCHEMAS["appraisal_accounts"])
            .option("member", "real_acct.txt").load(target))
