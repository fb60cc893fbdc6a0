"""Values that cannot be read become null and do not end the job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from statframe.operators.tidy import whole_number
from statframe.plans import contest


def test_whole_number_reads_too_long_digits_as_null(spark):
    rows = spark.createDataFrame([(" 1998 ",), ("9" * 20,), ("x",), (None,)], "t string")
    assert [r.n for r in rows.select(whole_number(F.col("t")).alias("n")).collect()] == [1998, None, None, None]


def test_fairness_gaps_are_null_without_a_group(spark, scratch_dir):
    # made-up uploads: the first has no row of the second group, the second no row of either
    at = datetime(2025, 5, 1)
    spark.createDataFrame([("t", 1, at, True, "1", 60.0), ("t", 2, at, True, "3", 60.0)],
                          "team string, entry int, submitted_at timestamp_ntz, selected boolean, assessment_id string,"
                          "percent_proficient double").write.parquet(f"{scratch_dir}/submissions.parquet")
    spark.createDataFrame([("1", 70.0, "public"), ("2", 70.0, "public")],
                          "assessment_id string, percent_proficient double, board string").write.parquet(
        f"{scratch_dir}/proficiency_key.parquet")
    spark.createDataFrame([("1", "s", "Economically Disadvantaged", "a", 9), ("2", "s", "Not Economically Disadvantaged", "a", 9)],
                          "assessment_id string, school string, subgroup_name string, assessment_name string,"
                          "n_students int").write.parquet(f"{scratch_dir}/proficiency_test.parquet")
    rows = {r.entry: r for r in contest.fairness_gaps(spark, scratch_dir).collect()}
    assert rows[1].positive_rate_a == 1.0 and rows[1].positive_rate_b is None and rows[1].parity_gap is None
    assert rows[2].positive_rate_a is None
