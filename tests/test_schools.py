"""School covariate models against NumPy brute force and DuckDB."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from statframe.plans import schools as S

from .conftest import check_sql, data_dir, duck

SCALES = ["sf0.01", "odd"]

ROWS_SQL = """
WITH tr AS (SELECT DISTINCT * FROM proficiency_train WHERE percent_proficient IS NOT NULL)
SELECT t.assessment_id, t.percent_proficient AS y, p.percent_econ_disadv AS x1, p.attendance_rate AS x2,
       p.percent_ell AS x3
FROM tr t JOIN school_profiles p ON p.school = t.school
WHERE p.percent_econ_disadv IS NOT NULL AND p.attendance_rate IS NOT NULL AND p.percent_ell IS NOT NULL
ORDER BY t.assessment_id
"""


def rows(base):
    return duck(base).sql(ROWS_SQL).df()


def design(df):
    return np.column_stack([np.ones(len(df)), df.x1, df.x2, df.x3]), df.y.to_numpy()


@pytest.mark.parametrize("scale", SCALES)
def test_ols_matches_numpy(spark, scale):
    base = data_dir(scale)
    x, y = design(rows(base))
    b, *_ = np.linalg.lstsq(x, y, rcond=None)
    rss = ((y - x @ b) ** 2).sum()
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (len(y) - 4))
    got = S.proficiency_ols(spark, base).toPandas().set_index("term")
    assert np.allclose(got.loc[S.TERMS, "estimate"], b, rtol=1e-6, atol=1e-8)
    assert np.allclose(got.loc[S.TERMS, "std_error"], se, rtol=1e-6)
    assert abs(got["r2"].iloc[0] - (1 - rss / ((y - y.mean()) ** 2).sum())) < 1e-9


def test_diagnostics_laws(spark):
    d = S.ols_diagnostics(spark, data_dir("sf0.01")).toPandas()
    assert abs(d.residual.sum()) < 1e-6 * len(d)
    assert d.leverage.between(-1e-12, 1 + 1e-12).all()
    assert abs(d.leverage.sum() - 4) < 1e-6


def test_ridge_path_and_cv(spark):
    base = data_dir("sf0.01")
    df = rows(base)
    x, y = design(df)
    path = S.ridge_path(spark, base).toPandas()
    b0, *_ = np.linalg.lstsq(x, y, rcond=None)
    at0 = path[path["lambda"] == 0].set_index("term").loc[S.TERMS, "estimate"].to_numpy()
    assert np.allclose(at0, b0, rtol=1e-6)
    norms = [np.linalg.norm(path[path["lambda"] == lam].set_index("term").loc[["x1", "x2", "x3"], "estimate"])
             for lam in S.RIDGE_GRID]
    assert all(a >= b - 1e-9 for a, b in zip(norms, norms[1:]))

    def ridge(xs, ys, lam):
        mx, my = xs[:, 1:].mean(0), ys.mean()
        xc, yc = xs[:, 1:] - mx, ys - my
        bb = np.linalg.solve(xc.T @ xc + lam * np.eye(3), xc.T @ yc) if lam else np.linalg.lstsq(xc, yc, rcond=None)[0]
        return np.concatenate([[my - mx @ bb], bb])

    fold = np.arange(len(y)) % 5
    cv = S.cross_validated_ridge(spark, base).toPandas().set_index("lambda")
    for lam in S.RIDGE_GRID:
        errs = []
        for f in range(5):
            bb = ridge(x[fold != f], y[fold != f], lam)
            errs.append(((y[fold == f] - x[fold == f] @ bb) ** 2).mean())
        assert abs(cv.loc[lam, "cv_mse"] - np.mean(errs)) <= 1e-6 * np.mean(errs)
    assert cv["best"].sum() == 1 and cv["test_mse"].notna().sum() == 1


def test_stepwise_matches_brute_force(spark):
    base = data_dir("sf0.01")
    cand = S.STEPWISE_CANDIDATES
    df = duck(base).sql(
        "WITH tr AS (SELECT DISTINCT * FROM proficiency_train WHERE percent_proficient IS NOT NULL) "
        "SELECT t.percent_proficient AS y, " + ", ".join(f"CAST(p.{c} AS DOUBLE) AS {c}" for c in cand)
        + " FROM tr t JOIN school_profiles p ON p.school = t.school WHERE "
        + " AND ".join(f"p.{c} IS NOT NULL" for c in cand)
    ).df()
    y = df.y.to_numpy()

    def rss(sub):
        x = np.column_stack([np.ones(len(y))] + [df[cand[j]] for j in sub])
        b, *_ = np.linalg.lstsq(x, y, rcond=None)
        return ((y - x @ b) ** 2).sum()

    got = S.stepwise_selection(spark, base).toPandas()
    for k in range(1, 7):
        best = min(itertools.combinations(range(6), k), key=rss)
        row = got[(got.method == "best") & (got.k == k)].iloc[0]
        assert list(row.features) == [cand[j] for j in best]
        assert abs(row.rss - rss(best)) <= 1e-6 * rss(best)


def brute_stump(x, y):
    best = None
    for fi in range(x.shape[1]):
        vals = np.unique(x[:, fi])
        for c in vals[:-1]:
            left = x[:, fi] <= c
            sse = ((y[left] - y[left].mean()) ** 2).sum() + ((y[~left] - y[~left].mean()) ** 2).sum()
            if best is None or sse < best[2] - 1e-9 * abs(best[2]):
                best = (fi, c, sse, y[left].mean(), y[~left].mean())
    return best


def test_stump_and_boosting(spark):
    base = data_dir("sf0.01")
    df = rows(base)
    x, y = df[["x1", "x2", "x3"]].to_numpy(), df.y.to_numpy()
    fi, c, sse, lm, rm = brute_stump(x, y)
    got = S.best_stump(spark, base).toPandas().iloc[0]
    assert got.feature == f"x{fi + 1}" and got.cut == c
    assert abs(got.sse - sse) <= 1e-6 * sse
    boost = S.value_boosting(spark, base, rounds=5).toPandas()
    f = np.zeros(len(y))
    for _, r in boost.iterrows():
        bfi, bc, _, blv, brv = brute_stump(x, y - f)
        assert r.feature == f"x{bfi + 1}" and r.cut == bc
        f += 0.1 * np.where(x[:, bfi] <= bc, blv, brv)
        assert abs(r.train_mse - ((y - f) ** 2).mean()) <= 1e-6 * r.train_mse
    assert (np.diff(boost.train_mse) <= 1e-9).all()


def test_permutation_importance(spark):
    base = data_dir("sf0.01")
    df = rows(base)
    x, y = design(df)
    b, *_ = np.linalg.lstsq(x, y, rcond=None)
    mse0 = ((y - x @ b) ** 2).mean()
    got = S.feature_importance(spark, base).toPandas().set_index("feature")
    for j, name in enumerate(["x1", "x2", "x3"]):
        xs = x.copy()
        xs[:, j + 1] = np.roll(x[:, j + 1], -1)
        assert abs(got.loc[name, "importance"] - (((y - xs @ b) ** 2).mean() - mse0)) < 1e-6


SQL_CASES = [
    (S.covariate_gram, S.COVARIATE_GRAM_SQL, ["subgroup_name", "term_a", "term_b"]),
    (S.covariate_correlations, S.COVARIATE_CORRELATIONS_SQL, ["col_a", "col_b"]),
    (S.complete_school_profiles, S.COMPLETE_SCHOOL_PROFILES_SQL, ["school"]),
    (S.standardized_covariates, S.STANDARDIZED_COVARIATES_SQL, ["school"]),
    (S.polynomial_features, S.POLYNOMIAL_FEATURES_SQL, ["school"]),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, scale, job, sql, key):
    base = data_dir(scale)
    check_sql(job(spark, base), sql, base, key)


def standardized_matrix(base):
    cols = S.COVARIATES
    df = duck(base).sql("SELECT school, " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
                        + " FROM school_profiles WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in cols)).df()
    x = df[cols].to_numpy()
    return df.school.to_numpy(), (x - x.mean(0)) / x.std(0, ddof=1)


def test_svd_family(spark):
    base = data_dir("sf0.1")
    schools, z = standardized_matrix(base)
    u, d, vt = np.linalg.svd(z, full_matrices=False)
    got = S.top_svd(spark, base).toPandas()
    sing = got[got.kind == "singular"].sort_values("component").value.to_numpy()
    assert np.allclose(sing, d[:3], rtol=1e-8)
    for comp in range(3):
        v = vt[comp] * np.sign(vt[comp][np.flatnonzero(np.abs(vt[comp]) > 1e-12)[0]])
        lo = got[(got.kind == "loading") & (got.component == comp + 1)].set_index("feature").loc[S.COVARIATES, "value"]
        assert np.allclose(lo, v, atol=1e-8)
    ve = S.variance_explained(spark, base).toPandas()
    assert np.allclose(ve.sort_values("component").d, d, rtol=1e-8)
    pp = S.pca_projection(spark, base).toPandas()
    lhs = pp.residual_norm ** 2 + pp.score_1 ** 2 + pp.score_2 ** 2
    norms = dict(zip(schools, (z ** 2).sum(1)))
    assert np.allclose(lhs, [norms[s] for s in pp.school], rtol=1e-8)


def test_sparse_pca_matches_numpy(spark):
    base = data_dir("sf0.1")
    _, z = standardized_matrix(base)
    c = z.T @ z / (len(z) - 1)
    v = np.full(6, 1 / np.sqrt(6))
    for steps in range(1, 1001):
        w = c @ v
        w = np.sign(w) * np.maximum(np.abs(w) - 0.3, 0)
        new = w / np.linalg.norm(w)
        ch = np.abs(new - v).sum()
        v = new
        if ch < 1e-8:
            break
    got = S.sparse_pca(spark, base).toPandas().set_index("feature").loc[S.COVARIATES]
    assert np.allclose(got.loading, v * np.sign(v[np.flatnonzero(v)[0]]), atol=1e-7)
    assert (got.steps == steps).all()


def test_knn_regression_brute_force(spark):
    base = data_dir("sf0.01")
    con = duck(base)
    tr = con.sql("WITH tr AS (SELECT DISTINCT * FROM proficiency_train WHERE percent_proficient IS NOT NULL) "
                 "SELECT t.percent_proficient y, p.percent_econ_disadv a, p.attendance_rate b FROM tr t "
                 "JOIN school_profiles p ON p.school = t.school WHERE a IS NOT NULL AND b IS NOT NULL "
                 "AND p.percent_ell IS NOT NULL").df()
    te = con.sql("SELECT t.assessment_id, p.percent_econ_disadv a, p.attendance_rate b FROM proficiency_test t "
                 "JOIN school_profiles p ON p.school = t.school WHERE a IS NOT NULL AND b IS NOT NULL").df()
    ma, sa, mb, sb = tr.a.mean(), tr.a.std(ddof=1), tr.b.mean(), tr.b.std(ddof=1)
    xt = np.column_stack([(tr.a - ma) / sa, (tr.b - mb) / sb])
    got = S.knn_value_regression(spark, base).toPandas().set_index("assessment_id")
    for _, r in te.iterrows():
        q = np.array([(r.a - ma) / sa, (r.b - mb) / sb])
        d = np.sqrt(((xt - q) ** 2).sum(1))
        dk = np.sort(d)[9]
        sel = d <= dk + 1e-12
        assert got.loc[r.assessment_id, "neighbours"] == sel.sum()
        assert abs(got.loc[r.assessment_id, "prediction"] - tr.y[sel].mean()) < 1e-9


def test_neighbours_are_points_not_rows(spark):
    # made-up schools: 500 rows share each of three points
    train = spark.createDataFrame([([float(i % 3), 0.0], float(i)) for i in range(1500)], "v array<double>, y double")
    places = spark.createDataFrame([([0.1, 0.0],)] * 40 + [([5.0, 0.0],)], "v array<double>")
    got = {(r.v[0], r.n, r.y, r["rank"]) for r in S._nearest_points(places, train, 501).collect()}
    total = {p: float(sum(range(p, 1500, 3))) for p in range(3)}
    assert got == {(0.1, 500, total[0], 1), (0.1, 500, total[1], 501), (5.0, 500, total[2], 1), (5.0, 500, total[1], 501)}
    assert S._nearest_points(places, train, 501).count() == 4


def test_spline_basis_is_natural(spark):
    base = data_dir("sf0.1")
    got = S.spline_basis(spark, base).toPandas()
    x = got.n1.to_numpy()
    k = np.quantile(x, [0, 0.25, 0.5, 0.75, 1])

    def d(j):
        return (np.maximum(x - k[j], 0) ** 3 - np.maximum(x - k[4], 0) ** 3) / (k[4] - k[j])

    assert np.allclose(got.n2, d(0) - d(3)) and np.allclose(got.n4, d(2) - d(3))


def test_low_rank_impute_matches_numpy(spark):
    base = data_dir("sf0.01")
    cols = S.COVARIATES
    df = duck(base).sql("SELECT school, " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
                        + " FROM school_profiles").df()
    x = df[cols].to_numpy(dtype=float)
    miss = np.isnan(x)
    mean, sd = np.nanmean(x, 0), np.nanstd(x, 0, ddof=1)
    z = np.where(miss, 0.0, (x - mean) / sd)
    for _ in range(20):
        u, dd, vt = np.linalg.svd(z, full_matrices=False)
        zz = (u[:, :2] * dd[:2]) @ vt[:2]
        z = np.where(miss, zz, z)
    got = S.low_rank_impute(spark, base).toPandas()
    assert len(got) == miss.sum()
    for _, r in got.iterrows():
        i = list(df.school).index(r.school)
        j = cols.index(r.feature)
        assert abs(r.value - (mean[j] + sd[j] * z[i, j])) < 1e-6 * max(1, abs(r.value))
