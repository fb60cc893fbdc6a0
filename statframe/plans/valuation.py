"""Models of 2019 assessed value, and of which assessments were protested.

*Value rows*: current 2019 single-family rows (see :mod:`.appraisal`) with
building and land area present, a known build year and a positive
assessment; ``y`` = assessed value in thousands, ``x1`` = building area and
``x2`` = land area in thousands of square feet, ``x3`` = build year - 2000.

*Protest rows* for year Y: accounts whose current Y row says protested
``Y`` (label 1) or ``N`` (0) and whose building and land values exist in
both Y - 1 and Y with a positive Y - 1 market value; ``g`` = market growth
into Y and ``v`` = market value in millions.

Quadratic losses are solved from one Gram pass; logistic, probit, cauchit,
Huber and smoothed-hinge losses by Newton steps of one aggregate each.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.glm import (binary_link_loss, linear_predictor, logistic_loss, newton_fit,
                             squared_hinge_smooth)
from ..operators.linear import elastic_net_cd, gradient_descent_trace, group_lasso_rows, huber_fit
from ..operators.moments import gram, ols_from_gram
from ..operators.ordering import prefix_sums, with_positions
from .appraisal import current_rows
from .schools import linear_expr, natural_spline_basis

TERMS = ["intercept", "x1", "x2", "x3"]
X = ["x1", "x2", "x3"]


def _lit(v) -> Column:
    return F.lit(float(v))


# ------------------------------------------------------------------ value rows
def value_rows(spark: SparkSession, base_dir: str, year: int = 2019) -> DataFrame:
    cur = current_rows(spark, base_dir, [year])
    rows = cur.where(
        F.col("building_area").isNotNull() & F.col("land_area").isNotNull() & (F.col("yr_impr") > 0)
        & (F.col("assessed_val") > 0)
    ).select(
        "acct",
        (F.col("assessed_val") / 1000).alias("y"),
        (F.col("building_area") / 1000).alias("x1"),
        (F.col("land_area") / 1000).alias("x2"),
        (F.col("yr_impr") - 2000).cast("double").alias("x3"),
    )
    return rows.where(F.abs("y") > 1e-6)


def _gram(df: DataFrame, ys=("y",), weight=None):
    terms = {"one": F.lit(1.0), **{x: F.col(x) for x in X}, **{y: F.col(y) for y in ys}}
    return gram(df, terms, weight=weight)[()]


def _centred(m: np.ndarray, q: int = 1):
    n = m[0, 0]
    mean = m[0, 1:] / n
    c = m[1:, 1:] - n * np.outer(mean, mean)
    p = c.shape[0] - q
    return c[:p, :p], c[:p, p:], mean[:p], mean[p:], n


def _terms_frame(spark, rows, schema="term string, estimate double"):
    return spark.createDataFrame(rows, schema)


def percent_error_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimise the squared percentage error sum ((y - x'b)/y)^2: weighted
    least squares with w = 1/y^2 from one weighted Gram."""
    rows = value_rows(spark, base_dir)
    _, m, n = _gram(rows, weight=F.lit(1.0) / (F.col("y") * F.col("y")))
    fit = ols_from_gram(m, n)
    mspe = fit["rss"] / n
    return _terms_frame(spark, [(t, float(fit["b"][i]), n, float(mspe)) for i, t in enumerate(TERMS)],
                        "term string, estimate double, n long, mspe double")


def value_gradient_descent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-batch gradient descent on the mean squared loss; one row per step
    with the loss and coefficients (the loss never rises)."""
    _, m, n = _gram(value_rows(spark, base_dir))
    trace = gradient_descent_trace(m, n)
    return spark.createDataFrame([(t, loss, [float(v) for v in b]) for t, loss, b in trace],
                                 "step int, loss double, coefficients array<double>")


def _enet(m, l1, l2):
    cxx, cxy, mx, my, n = _centred(m)
    b = elastic_net_cd(cxx, cxy[:, 0], l1, l2)
    b = np.where(np.abs(b) < 1e-13, 0.0, b)
    return np.concatenate([[my[0] - mx @ b], b]), n


def value_lasso(spark: SparkSession, base_dir: str, lambdas=(0.1, 1.0, 10.0, 100.0)) -> DataFrame:
    """Lasso paths minimising RSS/(2n) + lambda |b|_1 (intercept free), by
    coordinate descent on the centred Gram."""
    _, m, n = _gram(value_rows(spark, base_dir))
    out = []
    for lam in lambdas:
        b, _ = _enet(m, lam * n, 0.0)
        out += [(float(lam), t, float(b[i])) for i, t in enumerate(TERMS)]
    return spark.createDataFrame(out, "lambda double, term string, estimate double")


def value_elastic_net(spark: SparkSession, base_dir: str,
                      settings=((1000.0, 0.0), (1000.0, 1000.0), (0.0, 1000.0), (10000.0, 10000.0))) -> DataFrame:
    """Elastic net minimising RSS/2 + l1 |b|_1 + l2/2 |b|^2."""
    _, m, _ = _gram(value_rows(spark, base_dir))
    out = []
    for l1, l2 in settings:
        b, _ = _enet(m, l1, l2)
        out += [(float(l1), float(l2), t, float(b[i])) for i, t in enumerate(TERMS)]
    return spark.createDataFrame(out, "l1 double, l2 double, term string, estimate double")


def multiyear_value_fit(spark: SparkSession, base_dir: str, lambdas=(0.0, 1000.0, 100000.0)) -> DataFrame:
    """2018 and 2019 values fitted jointly with a row-wise group penalty so
    both years keep or drop each feature together (block coordinate descent
    on one Gram of [1, x, y2018, y2019])."""
    rows = value_rows(spark, base_dir)
    prev = current_rows(spark, base_dir, [2018]).where(F.col("assessed_val") > 0).select(
        "acct", (F.col("assessed_val") / 1000).alias("y2018"))
    j = rows.join(prev, "acct").withColumnRenamed("y", "y2019")
    _, m, _ = _gram(j, ys=("y2018", "y2019"))
    cxx, cxy, mx, my, _ = _centred(m, q=2)
    out = []
    for lam in lambdas:
        if lam == 0:
            bmat = np.linalg.pinv(cxx, hermitian=True) @ cxy
        else:
            bmat = group_lasso_rows(cxx, cxy, lam)
        bmat = np.where(np.abs(bmat) < 1e-13, 0.0, bmat)
        for k, year in enumerate([2018, 2019]):
            b = bmat[:, k]
            coef = np.concatenate([[my[k] - mx @ b], b])
            out += [(float(lam), year, t, float(coef[i])) for i, t in enumerate(TERMS)]
    return spark.createDataFrame(out, "lambda double, year int, term string, estimate double")


def robust_value_fit(spark: SparkSession, base_dir: str, delta: float = 20.0) -> DataFrame:
    """Huber regression (no scale estimate), by Newton passes; the extra row
    'outliers' counts residuals beyond delta."""
    rows = value_rows(spark, base_dir).cache()
    b, outliers = huber_fit(rows, [F.lit(1.0)] + [F.col(x) for x in X], F.col("y"), delta)
    rows.unpersist()
    data = [(t, float(b[i])) for i, t in enumerate(TERMS)] + [("outliers", float(outliers))]
    return _terms_frame(spark, data)


def piecewise_area_fit(spark: SparkSession, base_dir: str, buckets: int = 4) -> DataFrame:
    """Separate least-squares lines of y on x1 within equal-count ranges of
    x1 (positions from a range-partitioned global order, ties by acct)."""
    rows = value_rows(spark, base_dir)
    n = rows.count()
    pos = with_positions(rows, ["x1", "acct"], "r")
    b = F.floor(F.lit(buckets) * (F.col("r") - 1) / F.lit(n)).cast("int")
    return pos.groupBy(b.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.min("x1").alias("x_min"), F.max("x1").alias("x_max"),
        F.regr_intercept("y", "x1").alias("intercept"), F.regr_slope("y", "x1").alias("slope"),
    )


def local_value_curve(spark: SparkSession, base_dir: str, span: float = 0.3) -> DataFrame:
    """Local linear regression of y on x1 with tricube weights at the
    5%..95% quantiles of x1.

    The nearest ``ceil(span n)`` rows to a grid point form a run of the sorted
    x1 values, so the neighbourhood radius is the smallest endpoint distance
    over all runs of that length: one equi-join of each position with the
    position ``m - 1`` later, never a pairwise comparison."""
    rows = value_rows(spark, base_dir).select("acct", "x1", "y")
    n = rows.count()
    m = math.ceil(span * n)
    qs = [round(0.05 * i, 2) for i in range(1, 20)]
    grid = rows.agg(F.percentile("x1", F.array(*[F.lit(q) for q in qs]))).first()[0]
    pts = F.array(*[F.struct(F.lit(q).alias("q"), F.lit(float(g)).alias("g")) for q, g in zip(qs, grid)])
    pos = with_positions(rows, ["x1", "acct"], "r").select("r", "x1")
    run = pos.alias("a").join(pos.alias("b"), F.col("b.r") == F.col("a.r") + F.lit(m - 1)).select(
        F.col("a.x1").alias("lo"), F.col("b.x1").alias("hi"))
    radius = run.select(F.inline(pts), "lo", "hi").groupBy("q", "g").agg(
        F.min(F.greatest(F.abs(F.col("g") - F.col("lo")), F.abs(F.col("hi") - F.col("g")))).alias("radius"))
    radius = radius.collect()
    dmap = F.create_map(*[x for r in radius for x in (F.lit(r["q"]), F.lit(float(r["radius"])))])
    near = rows.select("x1", "y", F.inline(pts)).withColumn("radius", F.element_at(dmap, F.col("q"))) \
        .withColumn("dist", F.abs(F.col("x1") - F.col("g"))).where(F.col("dist") <= F.col("radius"))
    # the largest distance inside the neighbourhood is the radius itself
    w = F.when(F.col("radius") == 0, F.lit(1.0)).otherwise(
        F.pow(F.lit(1.0) - F.pow(F.try_divide(F.col("dist"), F.col("radius")), 3), 3))
    agg = near.withColumn("w", w).groupBy("q", "g").agg(
        F.count(F.lit(1)).alias("neighbours"), F.sum("w").alias("sw"), F.sum(F.col("w") * F.col("x1")).alias("sx"),
        F.sum(F.col("w") * F.col("y")).alias("sy"), F.sum(F.col("w") * F.col("x1") ** 2).alias("sxx"),
        F.sum(F.col("w") * F.col("x1") * F.col("y")).alias("sxy"))
    mx, my = F.try_divide(F.col("sx"), F.col("sw")), F.try_divide(F.col("sy"), F.col("sw"))
    vx = F.try_divide(F.col("sxx"), F.col("sw")) - mx * mx
    slope = F.try_divide(F.try_divide(F.col("sxy"), F.col("sw")) - mx * my, vx)
    fit = F.when(vx > 1e-12 * F.try_divide(F.col("sxx"), F.col("sw")), my + slope * (F.col("g") - mx))
    return agg.select("q", "g", "neighbours", fit.alias("fit"))


def additive_value_model(spark: SparkSession, base_dir: str, knots: int = 6,
                         lambdas=(0.01, 0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0)) -> DataFrame:
    """Additive model y = c + f1(x1) + f3(x3) + b2 x2 with natural cubic
    spline smooths (knots at quantiles) whose nonlinear coefficients carry a
    ridge penalty; the penalty is chosen by generalized cross-validation
    GCV = n RSS / (n - edf)^2, all from one Gram of the basis."""
    rows = value_rows(spark, base_dir)
    qs = [i / (knots - 1) for i in range(knots)]
    kq = rows.agg(F.percentile("x1", F.array(*[F.lit(q) for q in qs])).alias("k1"),
                  F.percentile("x3", F.array(*[F.lit(q) for q in qs])).alias("k3")).first()
    b1 = natural_spline_basis(F.col("x1"), sorted(set(kq["k1"])))
    b3 = natural_spline_basis(F.col("x3"), sorted(set(kq["k3"])))
    terms = {"one": F.lit(1.0), "x1": b1[0], "x2": F.col("x2"), "x3": b3[0]}
    terms.update({f"s1_{i}": t for i, t in enumerate(b1[1:])})
    terms.update({f"s3_{i}": t for i, t in enumerate(b3[1:])})
    names = list(terms)
    terms["y"] = F.col("y")
    _, m, n = gram(rows, terms)[()]
    p = len(names)
    g, xy, yy = m[:p, :p], m[:p, p], m[p, p]
    # scale the spline columns so one penalty suits both smooths
    d = np.sqrt(np.maximum(np.diag(g), 1e-300))
    pen = np.array([nm.startswith("s") for nm in names], dtype=float)
    out = []
    best = None
    for lam in lambdas:
        a = g + lam * np.diag(pen * d * d)
        beta = np.linalg.lstsq(a, xy, rcond=None)[0]
        rss = float(yy - 2 * beta @ xy + beta @ g @ beta)
        edf = float(np.trace(np.linalg.lstsq(a, g, rcond=None)[0]))
        gcv = n * rss / (n - edf) ** 2
        out.append([float(lam), edf, rss, gcv, False])
        if best is None or gcv < out[best][3]:
            best = len(out) - 1
    out[best][4] = True
    return spark.createDataFrame([tuple(r) for r in out], "lambda double, edf double, rss double, gcv double, best boolean")


def _tree_frame(spark, base_dir):
    cur = current_rows(spark, base_dir, [2019]).where(F.col("assessed_val") > 0)
    return cur.select(
        "acct",
        (F.col("assessed_val") / 1000).alias("label"),
        (F.col("building_area") / 1000).alias("area"),
        (F.col("land_area") / 1000).alias("land"),
        F.when(F.col("yr_impr") > 0, F.col("yr_impr").cast("double")).alias("built"),
        F.coalesce(F.trim("school_dist"), F.lit("")).alias("school_dist"),
        F.coalesce(F.trim("neighborhood_grp"), F.lit("")).alias("neighborhood_grp"),
    )


def _tree_pipeline(df, estimator):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler

    nums = ["area", "land", "built"]
    miss = [F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in nums]
    df = df.select("*", *miss)
    imp = Imputer(inputCols=nums, outputCols=[f"{c}_f" for c in nums], strategy="median")
    idx = StringIndexer(inputCols=["school_dist", "neighborhood_grp"], outputCols=["sd_i", "ng_i"],
                        handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_f" for c in nums] + [f"{c}_missing" for c in nums] + ["sd_i", "ng_i"],
                          outputCol="features")
    card = max(32, df.select(F.count_distinct("neighborhood_grp")).first()[0] + 2,
               df.select(F.count_distinct("school_dist")).first()[0] + 2)
    estimator.setMaxBins(card)
    model = Pipeline(stages=[imp, idx, asm, estimator]).fit(df)
    return model, model.transform(df)


def value_tree(spark: SparkSession, base_dir: str, depth: int = 5) -> DataFrame:
    """Regression tree (MLlib CART) of assessed value with categorical
    school-district and neighbourhood-group splits; missing numbers get an
    indicator and the median.  One row per account: truth and leaf mean."""
    from pyspark.ml.regression import DecisionTreeRegressor

    _, scored = _tree_pipeline(_tree_frame(spark, base_dir), DecisionTreeRegressor(maxDepth=depth, seed=42))
    return scored.select("acct", F.col("label").alias("assessed"), F.col("prediction"))


def value_forest(spark: SparkSession, base_dir: str, trees: int = 50, depth: int = 6) -> DataFrame:
    """Random forest (bagged trees with features sampled at each split) of
    assessed value; one row per account with its prediction."""
    from pyspark.ml.regression import RandomForestRegressor

    est = RandomForestRegressor(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=42)
    _, scored = _tree_pipeline(_tree_frame(spark, base_dir), est)
    return scored.select("acct", F.col("label").alias("assessed"), F.col("prediction"))


# ---------------------------------------------------------------- protests
def protest_rows(spark: SparkSession, base_dir: str, year: int = 2019) -> DataFrame:
    cur = current_rows(spark, base_dir, [year - 1, year])
    w = cur.groupBy("acct").agg(
        F.max(F.when(F.col("yr") == year - 1, F.struct("bld_val", "land_val"))).alias("p"),
        F.max(F.when(F.col("yr") == year, F.struct("bld_val", "land_val", "protested", "school_dist"))).alias("c"),
    )
    m_prev = F.col("p.bld_val") + F.col("p.land_val")
    m_cur = F.col("c.bld_val") + F.col("c.land_val")
    ok = (F.col("c.protested").isin("Y", "N") & F.col("p.bld_val").isNotNull() & F.col("p.land_val").isNotNull()
          & F.col("c.bld_val").isNotNull() & F.col("c.land_val").isNotNull() & (m_prev > 0))
    return w.where(ok).select(
        "acct",
        (F.col("c.protested") == "Y").cast("double").alias("y"),
        (m_cur / m_prev - 1).alias("g"),
        (m_cur / 1e6).alias("v"),
        F.col("c.school_dist").alias("school_dist"),
    )


PROTEST_TERMS = ["intercept", "g", "v"]


def _pxs():
    return [F.lit(1.0), F.col("g"), F.col("v")]


def _separates(rows: DataFrame, beta: np.ndarray) -> bool:
    """Whether a fit puts every row on the side of its own class, so that larger coefficients always fit better."""
    lowest = rows.agg(F.min((2 * F.col("y") - 1) * linear_predictor(beta, _pxs()))).first()[0]
    return lowest is None or lowest > 0


def protest_logistic(spark: SparkSession, base_dir: str, settings=((0.0, 0.0), (0.0, 10.0), (10.0, 0.0))) -> DataFrame:
    """Penalised logistic regressions of the protest flag on growth and
    value (intercept unpenalised), by (proximal) Newton passes; estimates are
    null for the unpenalised fit when the classes separate."""
    rows = protest_rows(spark, base_dir).cache()
    out = []
    for l1, l2 in settings:
        b, _, ok = newton_fit(rows, _pxs(), F.col("y"), logistic_loss, l1=l1, l2=l2)
        ok = ok and (l1 > 0 or l2 > 0 or not _separates(rows, b))
        for i, t in enumerate(PROTEST_TERMS):
            out.append((float(l1), float(l2), t, float(b[i]) if ok else None))
    rows.unpersist()
    return spark.createDataFrame(out, "l1 double, l2 double, term string, estimate double")


def protest_glm_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximum-likelihood binary regressions under logit, probit and cauchit
    links with their deviances (Fisher-scoring Newton passes)."""
    rows = protest_rows(spark, base_dir).cache()
    out = []
    for link in ["logit", "probit", "cauchit"]:
        start = None
        if link != "logit":
            start, _, _ = newton_fit(rows, _pxs(), F.col("y"), logistic_loss)
            start = start * (0.6 if link == "probit" else 1.0)
        b, nll, ok = newton_fit(rows, _pxs(), F.col("y"), binary_link_loss(link), beta0=start, max_iter=200)
        ok = ok and not _separates(rows, b)
        for i, t in enumerate(PROTEST_TERMS):
            out.append((link, t, float(b[i]) if ok else None, float(2 * nll) if ok else None))
    rows.unpersist()
    return spark.createDataFrame(out, "link string, term string, estimate double, deviance double")


def protest_linear_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least squares on the 0/1 label; probabilities clamped to [0, 1]."""
    rows = protest_rows(spark, base_dir)
    _, m, n = gram(rows, {"one": F.lit(1.0), "g": F.col("g"), "v": F.col("v"), "y": F.col("y")})[()]
    b = ols_from_gram(m, n)["b"]
    score = linear_predictor(b, _pxs())
    prob = F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0))
    return rows.select("acct", score.alias("score"), prob.alias("probability"),
                       (prob >= 0.5).cast("int").alias("predicted"))


def protest_svm(spark: SparkSession, base_dir: str, lam: float = 1.0) -> DataFrame:
    """Linear SVM: sum of hinge losses + lam |b|^2 (intercept free).

    The hinge is smoothed quadratically over a band of width h that shrinks
    from 1 to 1e-6, each level a warm-started Newton solve; the smoothed
    objective is within h/2 per margin row of the exact one, so the last
    level leaves the exact objective within about 1e-6 of its minimum."""
    rows = protest_rows(spark, base_dir).withColumn("s", F.col("y") * 2 - 1).cache()
    b = np.zeros(3)
    for h in [1.0, 1e-1, 1e-2, 1e-3, 1e-4, 1e-5, 1e-6]:
        b, _, _ = newton_fit(rows, _pxs(), F.col("s"), squared_hinge_smooth(h), l2=2 * lam, beta0=b, max_iter=40)
    rows.unpersist()
    return _terms_frame(spark, [(t, float(b[i])) for i, t in enumerate(PROTEST_TERMS)])


def platt_fit(spark: SparkSession, base_dir: str, year: int = 2018) -> np.ndarray:
    rows = protest_rows(spark, base_dir, year)
    b, _, _ = newton_fit(rows, [F.lit(1.0), F.col("g")], F.col("y"), logistic_loss)
    return b


def protest_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Platt scaling of growth into probabilities: fitted on 2018 protests,
    applied to 2019 rows."""
    a, c = platt_fit(spark, base_dir, 2018)
    rows = protest_rows(spark, base_dir, 2019)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-(_lit(a) + _lit(c) * F.col("g"))))
    return rows.select("acct", "g", p.alias("probability"), F.col("y").cast("int").alias("label"))


def probability_scores(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Brier score, log loss, hinge and 0/1 loss of the calibrated
    probabilities, and a ten-bin calibration table."""
    cal = protest_calibration(spark, base_dir)
    p, y = F.col("probability"), F.col("label").cast("double")
    q = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
    s = 2 * y - 1
    summary = cal.agg(
        F.count(F.lit(1)).alias("n"), F.avg((p - y) ** 2).alias("brier"),
        F.avg(-(y * F.log(q) + (1 - y) * F.log(1 - q))).alias("log_loss"),
        F.avg(F.greatest(F.lit(0.0), 1 - s * (2 * p - 1))).alias("hinge"),
        F.avg(((p >= 0.5).cast("double") != y).cast("double")).alias("zero_one"),
    ).select(F.lit("summary").alias("kind"), F.lit(None).cast("int").alias("bin"), "n", "brier", "log_loss",
             "hinge", "zero_one", F.lit(None).cast("double").alias("mean_p"),
             F.lit(None).cast("double").alias("observed"))
    b = F.least(F.floor(p * bins).cast("int"), F.lit(bins - 1))
    nd = F.lit(None).cast("double")
    table = cal.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.avg(p).alias("mean_p"),
                                            F.avg(y).alias("observed")).select(
        F.lit("bin").alias("kind"), "bin", "n", nd.alias("brier"), nd.alias("log_loss"), nd.alias("hinge"),
        nd.alias("zero_one"), "mean_p", "observed")
    return summary.unionByName(table)


def _score_counts(rows: DataFrame) -> DataFrame:
    """Positives and negatives per distinct growth value, with running totals
    from the highest value down (distributed prefix sums)."""
    per = rows.groupBy("g").agg(F.sum("y").cast("long").alias("pos"), F.sum(1 - F.col("y")).cast("long").alias("neg"))
    return prefix_sums(per, [F.desc("g")], ["pos", "neg"])


def cost_threshold(spark: SparkSession, base_dir: str, fp_cost: float = 10.0, fn_cost: float = 2.0) -> DataFrame:
    """The growth cut-off (flag g >= t) with the lowest total cost; +infinity
    (flag none) is a candidate and reported as a null threshold."""
    rows = protest_rows(spark, base_dir)
    tot = rows.agg(F.sum("y").alias("P"), F.count(F.lit(1)).alias("n")).first()
    P, N = int(tot["P"] or 0), int(tot["n"] - (tot["P"] or 0))
    c = _score_counts(rows)
    tp, fp = F.col("pos_cum"), F.col("neg_cum")
    cand = c.select(F.col("g").alias("threshold"), tp.alias("tp"), fp.alias("fp"), (F.lit(P) - tp).alias("fn"),
                    (F.lit(N) - fp).alias("tn"))
    none = spark.createDataFrame([(None, 0, 0, P, N)], "threshold double, tp long, fp long, fn long, tn long")
    allc = cand.unionByName(none).withColumn("cost", F.lit(fp_cost) * F.col("fp") + F.lit(fn_cost) * F.col("fn"))
    return allc.orderBy("cost", F.desc_nulls_first("threshold")).limit(1)


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensitivity and specificity at every distinct growth cut-off and at
    +infinity, and the area under the ROC curve (ties count one half)."""
    rows = protest_rows(spark, base_dir)
    tot = rows.agg(F.sum("y").alias("P"), F.count(F.lit(1)).alias("n")).first()
    P, N = int(tot["P"] or 0), int(tot["n"] - (tot["P"] or 0))
    c = _score_counts(rows)
    # pairs (positive above negative) + half the ties, per distinct value
    auc = None
    if P and N:
        r = c.agg(F.sum(F.col("neg") * (F.col("pos_cum") - F.col("pos") + 0.5 * F.col("pos")))).first()[0]
        auc = float(r) / (P * N)
    sens = F.col("pos_cum") / F.lit(P) if P else F.lit(None).cast("double")
    spec = (F.lit(N) - F.col("neg_cum")) / F.lit(N) if N else F.lit(None).cast("double")
    pts = c.select(F.col("g").alias("threshold"), sens.alias("sensitivity"), spec.alias("specificity"))
    inf = spark.createDataFrame([(None, 0.0 if P else None, 1.0 if N else None)],
                                "threshold double, sensitivity double, specificity double")
    out = pts.unionByName(inf).withColumn("auc", F.lit(auc).cast("double"))
    if not (P and N):
        out = out.withColumn("sensitivity", F.lit(None).cast("double")).withColumn(
            "specificity", F.lit(None).cast("double"))
    return out


def confusion_report(spark: SparkSession, base_dir: str, cut: float = 0.10) -> DataFrame:
    """Confusion counts and rates of the rule g >= cut, overall and per
    school district of the 2019 row."""
    rows = protest_rows(spark, base_dir)
    sd = F.trim("school_dist")
    grp = F.when(sd.isNull() | (sd == ""), F.lit("unknown")).otherwise(sd)
    longr = rows.select(F.explode(F.array(F.lit("all"), grp)).alias("grp"), "y", (F.col("g") >= cut).alias("pred"))
    pos = F.col("y") == 1
    agg = longr.groupBy("grp").agg(
        F.count(F.when(pos & F.col("pred"), 1)).alias("tp"), F.count(F.when(~pos & F.col("pred"), 1)).alias("fp"),
        F.count(F.when(pos & ~F.col("pred"), 1)).alias("fn"), F.count(F.when(~pos & ~F.col("pred"), 1)).alias("tn"))

    def div(a, b):
        return F.when(b > 0, a / b)

    tp, fp, fn, tn = (F.col(c).cast("double") for c in ["tp", "fp", "fn", "tn"])
    tpr, tnr, prec = div(tp, tp + fn), div(tn, tn + fp), div(tp, tp + fp)
    return agg.select(
        "grp", "tp", "fp", "fn", "tn", tpr.alias("tpr"), div(fn, tp + fn).alias("fnr"), tnr.alias("tnr"),
        div(fp, tn + fp).alias("fpr"), div(fp, tp + fp).alias("fdr"), prec.alias("precision"),
        div(tp + tn, tp + fp + fn + tn).alias("accuracy"), ((tpr + tnr) / 2).alias("balanced_accuracy"),
        div(2 * prec * tpr, prec + tpr).alias("f1"), F.sqrt(prec * tpr).alias("fowlkes_mallows"))


PROTEST_ROWS_SQL = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT trim(acct) AS acct_t, *, row_number() OVER (PARTITION BY trim(acct), yr
                              ORDER BY extract_ts DESC, assessed_val DESC NULLS LAST) AS rn
    FROM appraisal_accounts WHERE trim(state_class) = 'A1' AND yr IN (2018, 2019)) WHERE rn = 1),
pr AS (
  SELECT c.acct_t AS acct, CASE WHEN c.protested = 'Y' THEN 1.0 ELSE 0.0 END AS y,
         (c.bld_val + c.land_val) / (p.bld_val + p.land_val) - 1 AS g, c.school_dist
  FROM cur c JOIN cur p ON p.acct_t = c.acct_t AND p.yr = 2018
  WHERE c.yr = 2019 AND c.protested IN ('Y', 'N') AND c.bld_val IS NOT NULL AND c.land_val IS NOT NULL
    AND p.bld_val IS NOT NULL AND p.land_val IS NOT NULL AND p.bld_val + p.land_val > 0)
"""

CONFUSION_REPORT_SQL = "WITH " + PROTEST_ROWS_SQL + """,
l AS (SELECT 'all' AS grp, y, g >= 0.10 AS pred FROM pr
      UNION ALL SELECT coalesce(nullif(trim(school_dist), ''), 'unknown'), y, g >= 0.10 FROM pr),
c AS (SELECT grp, count(*) FILTER (WHERE y = 1 AND pred) AS tp, count(*) FILTER (WHERE y = 0 AND pred) AS fp,
             count(*) FILTER (WHERE y = 1 AND NOT pred) AS fn, count(*) FILTER (WHERE y = 0 AND NOT pred) AS tn
      FROM l GROUP BY grp),
r AS (SELECT *, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS tpr, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS tnr,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS prec FROM c)
SELECT grp, tp, fp, fn, tn, tpr, CASE WHEN tp + fn > 0 THEN fn / (tp + fn) END AS fnr, tnr,
       CASE WHEN tn + fp > 0 THEN fp / (tn + fp) END AS fpr, CASE WHEN tp + fp > 0 THEN fp / (tp + fp) END AS fdr,
       prec AS precision, (tp + tn) / (tp + fp + fn + tn) AS accuracy, (tpr + tnr) / 2 AS balanced_accuracy,
       CASE WHEN prec + tpr > 0 THEN 2 * prec * tpr / (prec + tpr) END AS f1, sqrt(prec * tpr) AS fowlkes_mallows
FROM r
"""

ROC_AUC_SQL = "WITH " + PROTEST_ROWS_SQL + """,
t AS (SELECT DISTINCT g AS threshold FROM pr UNION ALL SELECT NULL),
tot AS (SELECT sum(y) AS P, count(*) - sum(y) AS N FROM pr),
auc AS (SELECT (SELECT sum(CASE WHEN a.g > b.g THEN 1.0 WHEN a.g = b.g THEN 0.5 ELSE 0 END)
                FROM pr a, pr b WHERE a.y = 1 AND b.y = 0) / (P * N) AS auc FROM tot WHERE P > 0 AND N > 0)
SELECT t.threshold,
       CASE WHEN tot.P > 0 AND tot.N > 0 THEN (SELECT count(*) FROM pr WHERE y = 1 AND t.threshold IS NOT NULL
                                               AND g >= t.threshold) / tot.P END AS sensitivity,
       CASE WHEN tot.P > 0 AND tot.N > 0 THEN (SELECT count(*) FROM pr WHERE y = 0 AND (t.threshold IS NULL
                                               OR g < t.threshold)) / tot.N END AS specificity,
       (SELECT auc FROM auc) AS auc
FROM t CROSS JOIN tot
"""

COST_THRESHOLD_SQL = "WITH " + PROTEST_ROWS_SQL + """,
t AS (SELECT DISTINCT g AS threshold FROM pr UNION ALL SELECT NULL),
c AS (SELECT t.threshold,
             (SELECT count(*) FROM pr WHERE y = 1 AND t.threshold IS NOT NULL AND g >= t.threshold) AS tp,
             (SELECT count(*) FROM pr WHERE y = 0 AND t.threshold IS NOT NULL AND g >= t.threshold) AS fp,
             (SELECT count(*) FROM pr WHERE y = 1 AND (t.threshold IS NULL OR g < t.threshold)) AS fn,
             (SELECT count(*) FROM pr WHERE y = 0 AND (t.threshold IS NULL OR g < t.threshold)) AS tn
      FROM t)
SELECT *, 10.0 * fp + 2.0 * fn AS cost FROM c ORDER BY cost, threshold DESC NULLS FIRST LIMIT 1
"""
