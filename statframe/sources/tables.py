"""Declared schemas of the source tables and a reader that applies them.

Reading with a declared schema (rather than trusting whatever the files
carry) keeps every job's types fixed and lets Parquet prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, D, L, B = T.StringType(), T.IntegerType(), T.DoubleType(), T.LongType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "appraisal_accounts": _schema(
        ("acct", S), ("yr", I), ("state_class", S), ("site_addr_1", S), ("site_addr_2", S),
        ("site_addr_3", S), ("school_dist", S), ("map_facet", S), ("key_map", S),
        ("neighborhood_code", S), ("neighborhood_grp", S), ("market_area_1", S),
        ("yr_impr", I), ("bld_ar", D), ("land_ar", D), ("bld_area", D), ("land_area", D),
        ("bld_val", D), ("land_val", D), ("assessed_val", D), ("protested", S),
        ("extract_ts", TS),
    ),
    "structural_elements": _schema(
        ("acct", S), ("bld_num", I), ("type", S), ("category_dscr", S), ("code", I), ("yr", I)
    ),
    "exterior_areas": _schema(
        ("acct", S), ("bld_num", I), ("sar_cd", S), ("sar_dscr", S), ("area", D), ("yr", I)
    ),
    "fixture_counts": _schema(
        ("acct", S), ("bld_num", I), ("type", S), ("type_dscr", S), ("units", D), ("yr", I)
    ),
    "building_records": _schema(
        ("acct", S), ("bld_num", I), ("qa_cd", S), ("dscr", S), ("date_erected", I),
        ("yr_remodel", S), ("yr", I),
    ),
    "school_profiles": _schema(
        ("school", S), ("district", S), ("county", S), ("district_type", S), ("region", S),
        ("n_pupils", I), ("pre_k", I), ("grade_k", I), ("percent_female", D),
        ("percent_econ_disadv", D), ("percent_ell", D), ("percent_swd", D),
        ("percent_white", D), ("percent_black", D), ("percent_hispanic", D),
        ("percent_asian", D), ("attendance_rate", D), ("number_of_teachers", D),
        ("teacher_turnover_rate", D), ("ela_average_class_size", D),
        ("math_average_class_size", D), ("federal_funding_per_pupil", D),
        ("state_local_funding_per_pupil", D),
    ),
    "proficiency_train": _schema(
        ("assessment_id", S), ("school", S), ("subgroup_name", S), ("assessment_name", S),
        ("n_students", I), ("percent_proficient", D),
    ),
    "proficiency_test": _schema(
        ("assessment_id", S), ("school", S), ("subgroup_name", S), ("assessment_name", S),
        ("n_students", I),
    ),
    "proficiency_key": _schema(("assessment_id", S), ("percent_proficient", D), ("board", S)),
    "submissions": _schema(
        ("team", S), ("entry", I), ("submitted_at", TS), ("selected", B),
        ("assessment_id", S), ("percent_proficient", D),
    ),
    "weather_sites": _schema(
        ("site_id", L), ("site_name", S), ("lat", D), ("lon", D), ("elevation_m", D)
    ),
    "weather_payloads": _schema(("payload_id", L), ("requested_at", TS), ("body", S)),
    "embeddings": _schema(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I)),
    "documents": _schema(
        ("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)
    ),
    "labels": _schema(("doc_id", L), ("quality", I), ("toxic", I)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
