"""Group gaps against SQL, and value added against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from statframe.plans import school_effects as E

from .conftest import assert_frames_match, check_sql, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_achievement_gaps(spark, scale):
    check_sql(E.achievement_gaps(spark, data_dir(scale)), E.ACHIEVEMENT_GAPS_SQL, data_dir(scale), ["subgroup_name"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_school_value_added(spark, scale):
    base = data_dir(scale)
    want = duck(base).sql("""
        WITH p AS (SELECT DISTINCT school, percent_econ_disadv AS a, percent_ell AS b, percent_swd AS c FROM school_profiles
                   WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL),
        r AS (SELECT DISTINCT t.*, a, b, c FROM proficiency_train t JOIN p USING (school) WHERE percent_proficient IS NOT NULL),
        d AS (SELECT *, percent_proficient - avg(percent_proficient) OVER (PARTITION BY subgroup_name, assessment_name) AS e FROM r)
        SELECT school, count(*) AS scores, avg(e) AS observed, any_value(a) AS a, any_value(b) AS b, any_value(c) AS c
        FROM d GROUP BY school""").df()
    x = np.column_stack([np.ones(len(want)), want[["a", "b", "c"]]])
    root = np.sqrt(want["scores"])
    want["expected"] = x @ np.linalg.lstsq(x * root.to_numpy()[:, None], want["observed"] * root, rcond=None)[0]
    want["value_added"] = want["observed"] - want["expected"]
    assert len(want) > 3
    assert abs((want["scores"] * want["value_added"]).sum()) < 1e-6
    assert_frames_match(E.school_value_added(spark, base), want[["school", "scores", "observed", "expected", "value_added"]], ["school"])
