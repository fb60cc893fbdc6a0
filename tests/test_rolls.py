"""Changes of the appraisal roll against SQL, and the laws they keep."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from statframe.operators.ordering import group_medians
from statframe.plans import appraisal as A
from statframe.plans import rolls as R
from statframe.streaming import feeds

from .conftest import assert_frames_match, check_sql, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", [
    (R.account_versions, R.ACCOUNT_VERSIONS_SQL, ["acct", "yr", "version"]),
    (R.roll_value_bridge, R.ROLL_VALUE_BRIDGE_SQL, ["yr", "market_area", "change"]),
    (R.alteration_value_shift, R.ALTERATION_VALUE_SHIFT_SQL, ["yr", "alteration"]),
    (R.pseudonym_map, R.PSEUDONYM_MAP_SQL, ["field", "original"]),
], ids=["versions", "bridge", "alterations", "pseudonyms"])
def test_matches_sql(spark, scale, job, sql, key):
    check_sql(job(spark, data_dir(scale)), sql, data_dir(scale), key)


def test_last_version_is_the_current_one(spark):
    base = data_dir("odd")
    columns = ["acct", "yr", "state_class", "building_area", "land_area", "bld_val", "land_val", "assessed_val", "protested"]
    last = R.account_versions(spark, base).where("valid_to is null").select(columns)
    current = duck(base).sql(feeds.ACCOUNT_EXTRACT_UPSERT_SQL).df()[columns]
    assert_frames_match(last, current, ["acct", "yr"])


def test_saved_map_resolves_published_places(spark, scratch_dir):
    base = data_dir("odd")
    found = {(r["field"], r["pseudonym"]): r["original"] for r in R.pseudonym_map(spark, base, "pepper", scratch_dir).collect()}
    originals = {r["acct"]: r for r in spark.read.parquet(os.path.join(scratch_dir, "history")).collect()}
    history = A.appraisal_history(spark, base, "pepper").collect()
    assert len(history) == len(originals)
    for row in history:
        for place in ("zone", "subneighborhood", "neighborhood", "region"):
            assert originals[row["acct"]][place] == (row[place] and found[place, row[place]])
        assert found["account", hashlib.sha1(("pepper" + row["acct"]).encode()).hexdigest()] == row["acct"]


def test_group_medians(spark):
    rows = [("a", float(v), i) for i, v in enumerate([5, 1, 1, 9])] + [("b", 2.0, 10)] + [("c", 3.0, 11), ("c", 3.0, 12), ("c", 8.0, 13)]
    table = spark.createDataFrame(rows, "g string, v double, id int")
    got = {tuple(r) for r in group_medians(table, ["g"], "v", "id", F.count("v").alias("n")).select("g", "n", "median").collect()}
    assert got == {("a", 4, 3.0), ("b", 1, 2.0), ("c", 3, 3.0)}
