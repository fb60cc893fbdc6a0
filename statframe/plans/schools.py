"""Models of proficiency on school covariates, and the school covariate
matrix itself (correlations, SVD, PCA, sparse PCA, imputation, splines).

*School rows*: labelled training assessments (exact repeats once) joined to
their school's profile, keeping rows with ``x1 = percent_econ_disadv``,
``x2 = attendance_rate`` and ``x3 = percent_ell`` present.  Every fit starts
from one Gram pass over these rows; the p x p solve happens on the Spark
driver and scoring is a projection with the coefficients as literals.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import hash64, poisson1, uniform
from ..operators.linear import ridge_centered
from ..operators.moments import gram, ols_from_gram
from ..operators.ordering import with_positions
from ..sources.tables import load
from .contest import training_rows

FEATURES = {"x1": "percent_econ_disadv", "x2": "attendance_rate", "x3": "percent_ell"}
TERMS = ["intercept", "x1", "x2", "x3"]
RIDGE_GRID = [0.0, 0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0, 100000.0]
COVARIATES = ["percent_econ_disadv", "percent_ell", "percent_swd", "attendance_rate",
              "teacher_turnover_rate", "n_pupils"]
STEPWISE_CANDIDATES = ["percent_econ_disadv", "attendance_rate", "percent_ell", "percent_swd",
                       "teacher_turnover_rate", "n_pupils"]


def _lit(v) -> Column:
    return F.lit(float(v))


def linear_expr(b, xs: list[Column], intercept: bool = True) -> Column:
    """b0 + sum b_j x_j as a Spark expression with literal coefficients."""
    terms = [_lit(b[0])] if intercept else []
    off = 1 if intercept else 0
    terms += [_lit(b[i + off]) * xs[i] for i in range(len(xs))]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


# ---------------------------------------------------------------- school rows
def school_rows(spark: SparkSession, base_dir: str, features: dict[str, str] | None = None) -> DataFrame:
    """Training rows with their school's covariates, y and named features."""
    feats = features or FEATURES
    tr = training_rows(spark, base_dir)
    prof = load(spark, base_dir, "school_profiles")
    j = tr.join(prof, "school")
    sel = [F.col("assessment_id"), F.col("school"), F.col("subgroup_name"),
           F.col("percent_proficient").alias("y")]
    sel += [F.col(c).cast("double").alias(n) for n, c in feats.items()]
    out = j.select(*sel)
    for n in feats:
        out = out.where(F.col(n).isNotNull())
    return out


def _xs(names=("x1", "x2", "x3")) -> list[Column]:
    return [F.col(n) for n in names]


def _gram_xy(df: DataFrame, names=("x1", "x2", "x3"), weight: Column | None = None, by=None):
    terms = {"one": F.lit(1.0), **{n: F.col(n) for n in names}, "y": F.col("y")}
    return gram(df, terms, weight=weight, by=by)


def ols_fit(spark: SparkSession, base_dir: str) -> dict:
    rows = school_rows(spark, base_dir)
    names, m, n = _gram_xy(rows)[()]
    fit = ols_from_gram(m, n)
    fit["n"] = n
    fit["m"] = m
    yty, sy = m[-1, -1], m[0, -1]
    tss = yty - sy * sy / n if n else 0.0
    fit["r2"] = float(1 - fit["rss"] / tss) if tss > 0 else None
    return fit


def proficiency_ols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least squares of proficiency on the three covariates with an
    intercept: estimates, standard errors, n and R-squared."""
    fit = ols_fit(spark, base_dir)
    se = fit["se"]
    rows = [
        (t, float(fit["b"][i]), None if se is None else float(se[i]), int(fit["n"]), fit["r2"])
        for i, t in enumerate(TERMS)
    ]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, n long, r2 double")


def ols_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted value, residual and leverage x'(X'X)^+ x of every school row;
    the pseudo-inverse enters as literals, so scoring needs no shuffle."""
    fit = ols_fit(spark, base_dir)
    b, pinv = fit["b"], fit["pinv"]
    xs = [F.lit(1.0)] + _xs()
    fitted = linear_expr(b, _xs())
    lev = None
    for i in range(4):
        for j in range(4):
            t = _lit(pinv[i, j]) * xs[i] * xs[j]
            lev = t if lev is None else lev + t
    rows = school_rows(spark, base_dir)
    return rows.select(
        "assessment_id", fitted.alias("fitted"), (F.col("y") - fitted).alias("residual"), lev.alias("leverage")
    )


# --------------------------------------------------------------------- ridge
def ridge_from_gram(m: np.ndarray, lam: float) -> np.ndarray:
    """Ridge with a free intercept from the Gram of [1, x..., y]."""
    n = m[0, 0]
    mean = m[0, 1:] / n
    c = m[1:, 1:] - n * np.outer(mean, mean)
    p = c.shape[0] - 1
    b = ridge_centered(c[:p, :p], c[:p, p], lam)
    return np.concatenate([[mean[p] - mean[:p] @ b], b])


def ridge_path(spark: SparkSession, base_dir: str, grid: list[float] = RIDGE_GRID) -> DataFrame:
    """Ridge coefficients over a penalty grid from one moments pass."""
    _, m, _ = _gram_xy(school_rows(spark, base_dir))[()]
    rows = []
    for lam in grid:
        b = ridge_from_gram(m, lam)
        rows += [(float(lam), t, float(b[i])) for i, t in enumerate(TERMS)]
    return spark.createDataFrame(rows, "lambda double, term string, estimate double")


def _key_rows(spark: SparkSession, base_dir: str, board: str | None, features=None) -> DataFrame:
    """Answer-key rows with their test row's covariates and non-null features."""
    feats = features or FEATURES
    key = load(spark, base_dir, "proficiency_key")
    if board:
        key = key.where(F.col("board") == board)
    test = load(spark, base_dir, "proficiency_test").select("assessment_id", "school", "subgroup_name")
    prof = load(spark, base_dir, "school_profiles")
    j = key.join(test, "assessment_id").join(prof, "school")
    out = j.select("assessment_id", F.col("percent_proficient").alias("y"),
                   *[F.col(c).cast("double").alias(n) for n, c in feats.items()])
    for n in feats:
        out = out.where(F.col(n).isNotNull())
    return out


def _mse_many(df: DataFrame, coefs: list[np.ndarray]) -> list[tuple[float, int]]:
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, b in enumerate(coefs):
        e = F.col("y") - linear_expr(b, _xs())
        aggs.append(F.avg(e * e).alias(f"m{i}"))
    r = df.agg(*aggs).first()
    return [(r[f"m{i}"], r["n"]) for i in range(len(coefs))]


def holdout_tuning(spark: SparkSession, base_dir: str, grid: list[float] = RIDGE_GRID) -> DataFrame:
    """Validation MSE of every ridge penalty on the public board, all scored
    in one pass; the best is the lowest error (ties: largest penalty)."""
    _, m, _ = _gram_xy(school_rows(spark, base_dir))[()]
    coefs = [ridge_from_gram(m, lam) for lam in grid]
    res = _mse_many(_key_rows(spark, base_dir, "public"), coefs)
    best = min(range(len(grid)), key=lambda i: (res[i][0] if res[i][0] is not None else math.inf, -grid[i]))
    rows = [(float(lam), res[i][1], res[i][0], i == best) for i, lam in enumerate(grid)]
    return spark.createDataFrame(rows, "lambda double, n long, validation_mse double, best boolean")


def cross_validated_ridge(spark: SparkSession, base_dir: str, grid: list[float] = RIDGE_GRID, k: int = 5) -> DataFrame:
    """Five-fold CV of the ridge penalty: fold = position mod k in id order.

    One pass gives a Gram per fold; each training Gram is the total minus
    the fold, and each fold's error follows from its own Gram, so the whole
    grid costs no further scans."""
    rows = with_positions(school_rows(spark, base_dir), ["assessment_id"], "pos")
    rows = rows.withColumn("fold", ((F.col("pos") - 1) % k).cast("int"))
    per = _gram_xy(rows, by=["fold"])
    total = sum(v[1] for v in per.values())
    cv = []
    for lam in grid:
        errs = []
        for (fold,), (_, mf, nf) in per.items():
            b = ridge_from_gram(total - mf, lam)
            p = len(b)
            xtx, xty, yty = mf[:p, :p], mf[:p, p], mf[p, p]
            errs.append((yty - 2 * b @ xty + b @ xtx @ b) / nf)
        cv.append(float(np.mean(errs)))
    best = min(range(len(grid)), key=lambda i: (cv[i], -grid[i]))
    b = ridge_from_gram(total, grid[best])
    test_mse = _mse_many(_key_rows(spark, base_dir, "private"), [b])[0][0]
    out = [(float(lam), cv[i], i == best, test_mse if i == best else None) for i, lam in enumerate(grid)]
    return spark.createDataFrame(out, "lambda double, cv_mse double, best boolean, test_mse double")


# --------------------------------------------------------- subset selection
def stepwise_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exhaustive best subsets and forward stepwise selection over six
    covariates, every candidate scored from one Gram."""
    feats = {f"c{i}": c for i, c in enumerate(STEPWISE_CANDIDATES)}
    rows = school_rows(spark, base_dir, feats)
    names = list(feats)
    _, m, n = _gram_xy(rows, names)[()]
    p = len(names)
    tss = m[-1, -1] - m[0, -1] ** 2 / n

    def rss(subset):
        idx = [0] + [1 + j for j in subset] + [p + 1]
        return ols_from_gram(m[np.ix_(idx, idx)], n)["rss"]

    out = []
    for size in range(1, p + 1):
        best = None
        for sub in itertools.combinations(range(p), size):
            r = rss(sub)
            if best is None or r < best[1] - 1e-9 * max(1.0, abs(best[1])):
                best = (sub, r)
        out.append(("best", size, [STEPWISE_CANDIDATES[j] for j in best[0]], best[1]))
    chosen: list[int] = []
    for size in range(1, p + 1):
        best = None
        for j in range(p):
            if j in chosen:
                continue
            r = rss(sorted(chosen + [j]))
            if best is None or r < best[1] - 1e-9 * max(1.0, abs(best[1])):
                best = (j, r)
        chosen.append(best[0])
        out.append(("forward", size, [STEPWISE_CANDIDATES[j] for j in sorted(chosen)], best[1]))
    data = [(meth, k, f, float(r), float(1 - r / tss) if tss > 0 else None) for meth, k, f, r in out]
    return spark.createDataFrame(data, "method string, k int, features array<string>, rss double, r2 double")


# ----------------------------------------------------------- trees on stumps
def _split_candidates(df: DataFrame, target: Column, names=("x1", "x2", "x3")) -> DataFrame:
    """Every (feature, cut) with left/right counts, sums and SSE.

    Rows are first summed per (feature, value); the running sums over the
    distinct values of each feature (a school-level covariate, so bounded by
    the number of schools) give both sides of every cut."""
    long = df.select(
        target.alias("r"),
        F.explode(F.array(*[F.struct(F.lit(i).alias("fi"), F.col(nm).alias("v")) for i, nm in enumerate(names)])).alias("s"),
    ).select(F.col("s.fi").alias("fi"), F.col("s.v").alias("v"), "r")
    per = long.groupBy("fi", "v").agg(F.count(F.lit(1)).alias("c"), F.sum("r").alias("s"), F.sum(F.col("r") ** 2).alias("q"))
    w = Window.partitionBy("fi").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy("fi")
    cand = per.select(
        "fi", "v",
        F.sum("c").over(w).alias("ln"), F.sum("s").over(w).alias("ls"),
        F.sum("c").over(wall).alias("tn"), F.sum("s").over(wall).alias("ts"), F.sum("q").over(wall).alias("tq"),
        F.max("v").over(wall).alias("vmax"),
    ).where(F.col("v") < F.col("vmax"))
    rn, rs = F.col("tn") - F.col("ln"), F.col("ts") - F.col("ls")
    sse = F.col("tq") - F.col("ls") ** 2 / F.col("ln") - rs ** 2 / rn
    return cand.select("fi", F.col("v").alias("cut"), F.col("ln").alias("left_n"), rn.alias("right_n"),
                       (F.col("ls") / F.col("ln")).alias("left_mean"), (rs / rn).alias("right_mean"), sse.alias("sse"))


def best_split(df: DataFrame, target: Column, names=("x1", "x2", "x3")):
    """The split with the lowest SSE (ties: earlier feature, smaller cut)."""
    return _split_candidates(df, target, names).orderBy("sse", "fi", "cut").limit(1).collect()


def best_stump(spark: SparkSession, base_dir: str) -> DataFrame:
    """The depth-one regression tree of proficiency on x1, x2, x3."""
    rows = school_rows(spark, base_dir)
    top = best_split(rows, F.col("y"))
    data = [(list(FEATURES)[r["fi"]], r["cut"], r["left_n"], r["right_n"], r["left_mean"], r["right_mean"], r["sse"])
            for r in top]
    return spark.createDataFrame(
        data, "feature string, cut double, left_n long, right_n long, left_mean double, right_mean double, sse double"
    )


def value_boosting(spark: SparkSession, base_dir: str, rounds: int = 100, rate: float = 0.1) -> DataFrame:
    """Gradient boosting of depth-one trees on residuals from F = 0.

    Rows with equal (x1, x2, x3) are indistinguishable to every stump, so
    they are first collapsed to one weighted row per distinct feature tuple
    (at most one per school) and checkpointed; each round is then one
    aggregate over that table."""
    rows = school_rows(spark, base_dir)
    base = rows.groupBy("x1", "x2", "x3").agg(
        F.count(F.lit(1)).alias("w"), F.sum("y").alias("sy"), F.sum(F.col("y") ** 2).alias("syy")
    ).checkpoint(eager=True).cache()
    tot = base.agg(F.sum("w"), F.sum("syy")).first()
    n, sse = tot[0], tot[1]
    names = list(FEATURES)
    splits: list[tuple[int, float, float, float]] = []
    out = []
    for rnd in range(1, rounds + 1):
        # F(x) = rate * sum of the leaf values of the splits so far
        fpred = F.lit(0.0)
        for fi, c, lv, rv in splits:
            fpred = fpred + F.lit(rate) * F.when(F.col(names[fi]) <= F.lit(c), F.lit(lv)).otherwise(F.lit(rv))
        long = base.select(
            "w", (F.col("sy") - F.col("w") * fpred).alias("sr"),
            F.explode(F.array(*[F.struct(F.lit(i).alias("fi"), F.col(nm).alias("v")) for i, nm in enumerate(names)])).alias("s"),
        )
        per = long.groupBy(F.col("s.fi").alias("fi"), F.col("s.v").alias("v")).agg(
            F.sum("w").alias("c"), F.sum("sr").alias("s")
        )
        w = Window.partitionBy("fi").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
        wall = Window.partitionBy("fi")
        cand = per.select(
            "fi", "v", F.sum("c").over(w).alias("ln"), F.sum("s").over(w).alias("ls"),
            F.sum("c").over(wall).alias("tn"), F.sum("s").over(wall).alias("ts"), F.max("v").over(wall).alias("vmax"),
        ).where(F.col("v") < F.col("vmax"))
        rn, rs = F.col("tn") - F.col("ln"), F.col("ts") - F.col("ls")
        # residual SSE of a split = const - (ls^2/ln + rs^2/rn): maximise the bracket
        gain = F.col("ls") ** 2 / F.col("ln") + rs ** 2 / rn
        best = cand.select("fi", "v", F.col("ln"), F.col("ls"), rn.alias("rn"), rs.alias("rs"), (-gain).alias("g")) \
            .orderBy("g", "fi", "v").limit(1).collect()
        if not best:
            break
        b = best[0]
        lv, rv = b["ls"] / b["ln"], b["rs"] / b["rn"]
        splits.append((int(b["fi"]), float(b["v"]), float(lv), float(rv)))
        # sum (r - rate*leaf)^2 = sum r^2 - (2 rate - rate^2)(ls^2/ln + rs^2/rn)
        sse -= (2 * rate - rate * rate) * (b["ls"] ** 2 / b["ln"] + b["rs"] ** 2 / b["rn"])
        out.append((rnd, names[b["fi"]], float(b["v"]), float(lv), float(rv), float(sse / n)))
    base.unpersist()
    return spark.createDataFrame(
        out, "round int, feature string, cut double, left_value double, right_value double, train_mse double"
    )


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Permutation importance: each feature takes the next row's value in
    id order (the last row the first) and the rise in MSE is reported.

    Rows are numbered by a range-partitioned global position and joined to
    their successor; one aggregate scores all three scrambles."""
    fit = ols_fit(spark, base_dir)
    b = fit["b"]
    rows = with_positions(school_rows(spark, base_dir), ["assessment_id"], "pos")
    n = fit["n"]
    # the row at position p hands its values to position p - 1 (the first to the last)
    nxt = rows.select((((F.col("pos") + F.lit(n - 2)) % F.lit(n)) + 1).alias("pos"),
                      *[F.col(c).alias(f"n_{c}") for c in FEATURES])
    j = rows.join(nxt, "pos")
    base_mse = fit["rss"] / n
    aggs = []
    for c in FEATURES:
        xs = [F.col(f"n_{x}") if x == c else F.col(x) for x in FEATURES]
        e = F.col("y") - linear_expr(b, xs)
        aggs.append(F.avg(e * e).alias(c))
    r = j.agg(*aggs).first()
    imp = [(c, float(r[c] - base_mse)) for c in FEATURES]
    order = sorted(imp, key=lambda t: -t[1])
    rank = {}
    for i, (c, v) in enumerate(order):
        rank[c] = 1 + sum(1 for _, w in order if w > v)
    return spark.createDataFrame([(c, v, rank[c]) for c, v in imp], "feature string, importance double, rank int")


# ------------------------------------------------------------ bootstrap fits
def _bootstrap_coefs(spark, base_dir, replicates: int, seed: int):
    rows = school_rows(spark, base_dir)
    rep = rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"))
    rep = rep.withColumn("w", poisson1(uniform(seed, "assessment_id", "replicate")).cast("double"))
    per = _gram_xy(rep.where(F.col("w") > 0), weight=F.col("w"), by=["replicate"])
    coefs = {}
    for (r,), (_, m, _) in per.items():
        coefs[r] = ols_from_gram(m, int(m[0, 0]))["b"]
    return rows, rep, coefs


def bagged_ols_oob(spark: SparkSession, base_dir: str, replicates: int = 100, seed: int = 42) -> DataFrame:
    """Bagged least squares over Poisson bootstrap replicates (all replicate
    Grams in one grouped pass) with the out-of-bag error: each row is scored
    by the replicates that left it out."""
    rows, rep, coefs = _bootstrap_coefs(spark, base_dir, replicates, seed)
    bag = np.mean(np.vstack(list(coefs.values())), axis=0)
    reps = sorted(coefs)
    arr = F.array(*[F.array(*[_lit(v) for v in coefs[r]]) for r in reps])
    idx = F.array_position(F.array(*[F.lit(r) for r in reps]), F.col("replicate"))
    cf = F.element_at(arr, idx.cast("int"))
    pred = cf[0] + cf[1] * F.col("x1") + cf[2] * F.col("x2") + cf[3] * F.col("x3")
    oob = rep.where(F.col("w") == 0).where(idx > 0).groupBy("assessment_id").agg(
        F.avg(pred).alias("p"), F.first("y").alias("y")
    )
    s = oob.agg(F.avg((F.col("y") - F.col("p")) ** 2).alias("mse"), F.count(F.lit(1)).alias("n")).first()
    data = [(t, float(bag[i]), s["mse"], s["n"], len(coefs)) for i, t in enumerate(TERMS)]
    return spark.createDataFrame(data, "term string, estimate double, oob_mse double, oob_rows long, replicates int")


def bootstrap_bias_variance(spark: SparkSession, base_dir: str, replicates: int = 100, seed: int = 42) -> DataFrame:
    """Per test row: variance of the bootstrap predictions and squared bias of
    their mean against the answer.  For a linear model both follow from the
    mean and covariance of the replicate coefficients, so test rows are
    scored with literals and never replicated."""
    _, _, coefs = _bootstrap_coefs(spark, base_dir, replicates, seed)
    mat = np.vstack(list(coefs.values()))
    mean = mat.mean(axis=0)
    cov = np.cov(mat.T, bias=True)
    xs = [F.lit(1.0)] + _xs()
    var = None
    for i in range(4):
        for j in range(4):
            t = _lit(cov[i, j]) * xs[i] * xs[j]
            var = t if var is None else var + t
    mp = linear_expr(mean, _xs())
    rows = _key_rows(spark, base_dir, None)
    return rows.select("assessment_id", mp.alias("mean_prediction"), var.alias("variance"),
                       ((mp - F.col("y")) ** 2).alias("squared_bias"), F.col("y").alias("truth"))


# ------------------------------------------------------------ neighbours
def _standardised_school_knn(spark, base_dir):
    """School rows (all three covariates present) in standardised
    (econ, attendance) space, with the standardising expressions."""
    feats = {"a": "percent_econ_disadv", "b": "attendance_rate"}
    rows = school_rows(spark, base_dir).withColumnRenamed("x1", "a").withColumnRenamed("x2", "b")
    st = rows.agg(F.avg("a"), F.stddev_samp("a"), F.avg("b"), F.stddev_samp("b")).first()
    za = (F.col("a") - _lit(st[0])) / _lit(st[1])
    zb = (F.col("b") - _lit(st[2])) / _lit(st[3])
    train = rows.select("assessment_id", "y", F.array(za, zb).alias("v"))
    return train, feats, (za, zb)


def _nearest_points(places: DataFrame, train: DataFrame, k: int) -> DataFrame:
    """Training rows within the k-th smallest distance of each different ``v`` of ``places``.

    Rows of a school share their covariates, so neighbours are sought between
    different points, not rows.  Returns one row per place and point: ``v`` (the
    place), ``n`` and ``y`` (number of the point's rows and sum of their ``y``)
    and ``rank`` (1 + number of strictly closer training rows).
    """
    from ..operators.neighbors import knn_join

    points = train.groupBy(F.col("v").alias("point")).agg(F.count("y").alias("n"), F.sum("y").alias("y"))
    near = knn_join(places.select(F.col("v").alias("place"), "v").distinct(), points.select("point", F.col("point").alias("v")),
                    "place", "point", "v", k).drop("rank")
    counted = near.join(points, "point")
    so_far = F.sum("n").over(Window.partitionBy("place").orderBy("distance").rangeBetween(Window.unboundedPreceding, 0))
    tied = F.sum("n").over(Window.partitionBy("place", "distance"))
    return counted.select(F.col("place").alias("v"), "n", "y", (so_far - tied + 1).alias("rank")).where(F.col("rank") <= k)


def knn_value_regression(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Mean proficiency of the k nearest training rows (ties at the k-th
    distance included) in standardised (econ, attendance) space."""
    train, feats, (za, zb) = _standardised_school_knn(spark, base_dir)
    test = load(spark, base_dir, "proficiency_test").join(load(spark, base_dir, "school_profiles"), "school")
    test = test.select("assessment_id", *[F.col(c).cast("double").alias(n) for n, c in feats.items()]) \
        .where(F.col("a").isNotNull() & F.col("b").isNotNull()).select("assessment_id", F.array(za, zb).alias("v"))
    means = _nearest_points(test, train, k).groupBy("v").agg(
        (F.sum("y") / F.sum("n")).alias("prediction"), F.sum("n").alias("neighbours"))
    return test.join(means, "v").select("assessment_id", "prediction", "neighbours")


def knn_generalization_curve(spark: SparkSession, base_dir: str, ks=(1, 2, 5, 10, 20, 50)) -> DataFrame:
    """Training and test MSE of k-nearest-neighbour regression for several k.

    One neighbour search at the largest k serves every smaller k: a row's
    neighbours at k are those ranked within its k-th distance."""
    train, feats, (za, zb) = _standardised_school_knn(spark, base_dir)
    key = _key_rows(spark, base_dir, None, feats).select("assessment_id", "y", F.array(za, zb).alias("v"))
    out = []
    res = {}
    for name, q in [("train", train), ("test", key)]:
        # ranks are 1 + strictly closer rows, so rank <= k keeps ties at the k-th distance
        within = {k: F.col("rank") <= k for k in ks}
        preds = _nearest_points(q, train, max(ks)).groupBy("v").agg(
            *[(F.sum(F.when(near, F.col("y"))) / F.sum(F.when(near, F.col("n")))).alias(f"p{k}") for k, near in within.items()])
        r = q.select("v", "y").join(preds, "v").agg(*[F.avg((F.col("y") - F.col(f"p{k}")) ** 2).alias(f"m{k}") for k in ks]).first()
        res[name] = {k: r[f"m{k}"] for k in ks}
    for k in ks:
        tr, te = res["train"][k], res["test"][k]
        out.append((k, tr, te, None if tr is None or te is None else te - tr))
    return spark.createDataFrame(out, "k int, train_mse double, test_mse double, gap double")


# ---------------------------------------------------------- covariate matrix
def covariate_gram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted (w = n_students) cross-products of [one, econ, attendance,
    ell, y] per student group: the sufficient statistics of linear fits."""
    tr = training_rows(spark, base_dir).join(load(spark, base_dir, "school_profiles"), "school")
    names = {"one": F.lit(1.0), "econ": F.col("percent_econ_disadv"), "attendance": F.col("attendance_rate"),
             "ell": F.col("percent_ell"), "y": F.col("percent_proficient")}
    rows = tr.where(F.col("percent_econ_disadv").isNotNull() & F.col("attendance_rate").isNotNull()
                    & F.col("percent_ell").isNotNull() & (F.col("n_students") > 0))
    res = gram(rows, names, weight=F.col("n_students").cast("double"), by=["subgroup_name"])
    data = []
    for (g,), (nm, m, cnt) in res.items():
        for i, a in enumerate(nm):
            for j, b in enumerate(nm):
                data.append((g, a, b, float(m[i, j]), cnt))
    return spark.createDataFrame(data, "subgroup_name string, term_a string, term_b string, value double, rows long")


_GRAM_TERMS = {"one": "1.0", "econ": "econ", "attendance": "attendance", "ell": "ell", "y": "y"}
COVARIATE_GRAM_SQL = """
WITH tr AS (SELECT DISTINCT * FROM proficiency_train WHERE percent_proficient IS NOT NULL),
r AS (SELECT t.subgroup_name, CAST(t.n_students AS DOUBLE) AS w, p.percent_econ_disadv AS econ,
             p.attendance_rate AS attendance, p.percent_ell AS ell, t.percent_proficient AS y
      FROM tr t JOIN school_profiles p ON p.school = t.school
      WHERE p.percent_econ_disadv IS NOT NULL AND p.attendance_rate IS NOT NULL AND p.percent_ell IS NOT NULL
        AND t.n_students > 0)
""" + " UNION ALL ".join(
    f"SELECT subgroup_name, '{a}' AS term_a, '{b}' AS term_b, sum(w * {ea} * {eb}) AS value, count(*) AS rows "
    f"FROM r GROUP BY subgroup_name"
    for a, ea in _GRAM_TERMS.items() for b, eb in _GRAM_TERMS.items()
)


def covariate_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise sample covariance and Pearson correlation over schools where
    both columns are present, all pairs in one aggregate."""
    prof = load(spark, base_dir, "school_profiles")
    cols = COVARIATES
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            ca, cb = F.col(a).cast("double"), F.col(b).cast("double")
            both = ca.isNotNull() & cb.isNotNull()
            aggs += [
                F.count(F.when(both, 1)).alias(f"n{i}_{j}"),
                F.covar_samp(F.when(both, ca), F.when(both, cb)).alias(f"c{i}_{j}"),
                F.corr(F.when(both, ca), F.when(both, cb)).alias(f"r{i}_{j}"),
            ]
    wide = prof.agg(*aggs)
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            r, n = F.col(f"r{i}_{j}"), F.col(f"n{i}_{j}")
            cells.append(F.struct(
                F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), n.alias("n"),
                F.when(n >= 2, F.col(f"c{i}_{j}")).alias("covariance"),
                F.when((n >= 2) & ~F.isnan(r), r).alias("correlation"),
            ))
    return wide.select(F.inline(F.array(*cells)))


COVARIATE_CORRELATIONS_SQL = "WITH s AS (SELECT " + ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" for c in COVARIATES
) + " FROM school_profiles) " + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 THEN covar_samp({a}, {b}) END AS covariance, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 AND NOT isnan(corr({a}, {b})) "
    f"THEN corr({a}, {b}) END AS correlation FROM s"
    for a in COVARIATES for b in COVARIATES
)


def complete_school_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles with no null field (NaN counts as present)."""
    prof = load(spark, base_dir, "school_profiles")
    cond = None
    for c in prof.columns:
        t = F.col(c).isNotNull()
        cond = t if cond is None else cond & t
    return prof.where(cond)


COMPLETE_SCHOOL_PROFILES_SQL = "SELECT * FROM school_profiles WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in ["school", "district", "county", "district_type", "region", "n_pupils", "pre_k",
                                 "grade_k", "percent_female", "percent_econ_disadv", "percent_ell", "percent_swd",
                                 "percent_white", "percent_black", "percent_hispanic", "percent_asian",
                                 "attendance_rate", "number_of_teachers", "teacher_turnover_rate",
                                 "ela_average_class_size", "math_average_class_size", "federal_funding_per_pupil",
                                 "state_local_funding_per_pupil"]
)

STANDARDIZED = ["percent_econ_disadv", "percent_ell", "percent_swd", "attendance_rate", "teacher_turnover_rate"]


def standardized_covariates(spark: SparkSession, base_dir: str) -> DataFrame:
    """z-scores of five covariates by mean and sample sd (one aggregate)."""
    prof = load(spark, base_dir, "school_profiles")
    st = prof.agg(*[F.avg(c).alias(f"m_{c}") for c in STANDARDIZED],
                  *[F.stddev_samp(c).alias(f"s_{c}") for c in STANDARDIZED]).first()
    cols = []
    for c in STANDARDIZED:
        m, s = st[f"m_{c}"], st[f"s_{c}"]
        z = F.lit(None).cast("double") if not s else (F.col(c) - _lit(m)) / _lit(s)
        cols.append(z.alias(f"z_{c}"))
    return prof.select("school", *cols)


STANDARDIZED_COVARIATES_SQL = "SELECT school, " + ", ".join(
    f"CASE WHEN stddev_samp({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_samp({c}) OVER () END AS z_{c}"
    for c in STANDARDIZED
) + " FROM school_profiles"


def polynomial_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw cubic terms with cross terms of a = econ/100 and b = attendance/100."""
    prof = load(spark, base_dir, "school_profiles")
    a, b = F.col("percent_econ_disadv") / 100, F.col("attendance_rate") / 100
    return prof.select("school", a.alias("a"), b.alias("b"), (a * a).alias("a2"), (a * b).alias("ab"),
                       (b * b).alias("b2"), (a * a * a).alias("a3"), (a * a * b).alias("a2b"),
                       (a * b * b).alias("ab2"), (b * b * b).alias("b3"))


POLYNOMIAL_FEATURES_SQL = """
SELECT school, a, b, a * a AS a2, a * b AS ab, b * b AS b2, a * a * a AS a3, a * a * b AS a2b, a * b * b AS ab2,
       b * b * b AS b3
FROM (SELECT school, percent_econ_disadv / 100 AS a, attendance_rate / 100 AS b FROM school_profiles)
"""


def natural_spline_basis(x: Column, knots: list[float]) -> list[Column]:
    """Natural cubic spline basis (truncated power form): x and
    d_j - d_{K-1}, with d_j = ((x - k_j)+^3 - (x - k_K)+^3)/(k_K - k_j)."""
    kk = knots[-1]

    def pos3(t):
        return F.pow(F.greatest(t, F.lit(0.0)), 3)

    def d(j):
        return (pos3(x - _lit(knots[j])) - pos3(x - _lit(kk))) / _lit(kk - knots[j])

    last = d(len(knots) - 2)
    return [x] + [d(j) - last for j in range(len(knots) - 2)]


def spline_basis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Natural cubic spline basis of econ with knots at its quartiles."""
    prof = load(spark, base_dir, "school_profiles").where(F.col("percent_econ_disadv").isNotNull())
    qs = [0.0, 0.25, 0.5, 0.75, 1.0]
    knots = prof.agg(F.percentile("percent_econ_disadv", F.array(*[F.lit(q) for q in qs]))).first()[0]
    x = F.col("percent_econ_disadv")
    if knots is None or len(set(knots)) < 5:
        basis = [F.lit(None).cast("double")] * 4
    else:
        basis = natural_spline_basis(x, list(knots))
    return prof.select("school", *[b.alias(f"n{i + 1}") for i, b in enumerate(basis)])


def design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature vectors for test rows: [1, econ, attendance, indicators of
    subgroup and district type], levels learned from training rows (sorted,
    first dropped; unseen or null levels give zeros)."""
    prof = load(spark, base_dir, "school_profiles")
    tr = training_rows(spark, base_dir).join(prof, "school")
    lv_sub = sorted(r[0] for r in tr.select("subgroup_name").distinct().collect() if r[0] is not None)[1:]
    lv_dt = sorted(r[0] for r in tr.select("district_type").distinct().collect() if r[0] is not None)[1:]
    test = load(spark, base_dir, "proficiency_test").join(prof, "school")
    feats = [F.lit(1.0), F.col("percent_econ_disadv").cast("double"), F.col("attendance_rate").cast("double")]
    feats += [F.coalesce((F.col("subgroup_name") == F.lit(v)).cast("double"), F.lit(0.0)) for v in lv_sub]
    feats += [F.coalesce((F.col("district_type") == F.lit(v)).cast("double"), F.lit(0.0)) for v in lv_dt]
    names = ["intercept", "percent_econ_disadv", "attendance_rate"]
    names += [f"subgroup_name={v}" for v in lv_sub] + [f"district_type={v}" for v in lv_dt]
    return test.select("assessment_id", F.array(*feats).alias("features"),
                       F.array(*[F.lit(n) for n in names]).alias("names"))


# ------------------------------------------------------------------ SVD/PCA
def _standardised_matrix(spark, base_dir, complete: bool = True):
    prof = load(spark, base_dir, "school_profiles")
    rows = prof.select("school", *[F.col(c).cast("double").alias(c) for c in COVARIATES])
    if complete:
        for c in COVARIATES:
            rows = rows.where(F.col(c).isNotNull())
    return rows


def _svd(spark, base_dir):
    """Standardised Gram -> eigenpairs (descending), sign rule applied."""
    rows = _standardised_matrix(spark, base_dir)
    terms = {"one": F.lit(1.0), **{c: F.col(c) for c in COVARIATES}}
    _, m, n = gram(rows, terms)[()]
    mean = m[0, 1:] / n
    cov = (m[1:, 1:] - n * np.outer(mean, mean))
    sd = np.sqrt(np.diag(cov) / (n - 1))
    c = cov / np.outer(sd, sd)
    vals, vecs = np.linalg.eigh(c)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0, None), vecs[:, order]
    for k in range(vecs.shape[1]):
        nz = np.flatnonzero(np.abs(vecs[:, k]) > 1e-12)
        if len(nz) and vecs[nz[0], k] < 0:
            vecs[:, k] = -vecs[:, k]
    z = [(F.col(cn) - _lit(mean[i])) / _lit(sd[i]) for i, cn in enumerate(COVARIATES)]
    # c is the scatter matrix of the standardised columns (X'X), so its
    # eigenvalues are the squared singular values of X
    return rows, np.sqrt(vals), vecs, z, n, c


def _dot(v, z):
    out = None
    for i in range(len(z)):
        t = _lit(v[i]) * z[i]
        out = t if out is None else out + t
    return out


def top_svd(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Top singular values, loadings and per-school scores u = Xv/d of the
    standardised covariates; the decomposition comes from the 6 x 6 Gram."""
    rows, d, v, z, _, _ = _svd(spark, base_dir)
    head = [("singular", i + 1, None, None, float(d[i])) for i in range(k)]
    head += [("loading", i + 1, COVARIATES[j], None, float(v[j, i])) for i in range(k) for j in range(len(COVARIATES))]
    meta = spark.createDataFrame(head, "kind string, component int, feature string, school string, value double")
    scores = rows.select(
        "school",
        F.inline(F.array(*[F.struct(F.lit(i + 1).alias("component"), (_dot(v[:, i], z) / _lit(d[i])).alias("value"))
                           for i in range(k)])),
    ).select(F.lit("score").alias("kind"), "component", F.lit(None).cast("string").alias("feature"), "school", "value")
    return meta.unionByName(scores)


def pca_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores on the first two loadings and the norm of what rank two leaves."""
    rows, _, v, z, _, _ = _svd(spark, base_dir)
    s1, s2 = _dot(v[:, 0], z), _dot(v[:, 1], z)
    resid = [z[j] - s1 * _lit(v[j, 0]) - s2 * _lit(v[j, 1]) for j in range(len(z))]
    norm = F.sqrt(sum((r * r for r in resid), F.lit(0.0)))
    return rows.select("school", s1.alias("score_1"), s2.alias("score_2"), norm.alias("residual_norm"))


def variance_explained(spark: SparkSession, base_dir: str, target: float = 0.9) -> DataFrame:
    """Share and cumulative share of variance per component, numerical rank
    and the rank reaching ``target``."""
    _, d, _, _, n, _ = _svd(spark, base_dir)
    share = d ** 2 / (d ** 2).sum()
    cum = np.cumsum(share)
    rank = int((d > 1e-10 * d[0]).sum())
    r90 = int(np.argmax(cum >= target - 1e-12) + 1)
    data = [(i + 1, float(d[i]), float(share[i]), float(cum[i]), rank, r90) for i in range(len(d))]
    return spark.createDataFrame(
        data, "component int, d double, share double, cumulative double, numerical_rank int, rank_90 int"
    )


def sparse_pca(spark: SparkSession, base_dir: str, threshold: float = 0.3, tol: float = 1e-8,
               max_steps: int = 1000) -> DataFrame:
    """Leading sparse loading by power steps on C = X'X/(n-1) with
    soft-thresholding of each step."""
    _, _, _, _, n, xtx = _svd(spark, base_dir)
    c = xtx / (n - 1)
    p = c.shape[0]
    v = np.full(p, 1 / math.sqrt(p))
    steps = 0
    for steps in range(1, max_steps + 1):
        w = c @ v
        w = np.sign(w) * np.maximum(np.abs(w) - threshold, 0)
        nw = np.linalg.norm(w)
        if nw == 0:
            v = np.zeros(p)
            break
        new = w / nw
        change = np.abs(new - v).sum()
        v = new
        if change < tol:
            break
    nz = np.flatnonzero(v != 0)
    if len(nz) and v[nz[0]] < 0:
        v = -v
    data = [(COVARIATES[j], float(v[j]) if v[j] != 0 else 0.0, steps) for j in range(p)]
    return spark.createDataFrame(data, "feature string, loading double, steps int")


def low_rank_impute(spark: SparkSession, base_dir: str, rank: int = 2, iters: int = 20) -> DataFrame:
    """Fill missing standardised covariates by repeated rank-two fits that
    overwrite only the missing cells.  Each round is one Gram pass over the
    current filled rows; the filled table is checkpointed between rounds so
    the plan does not grow with the round count."""
    prof = _standardised_matrix(spark, base_dir, complete=False)
    st = prof.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(COVARIATES)],
                  *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(COVARIATES)]).first()
    mean = [st[f"m{i}"] or 0.0 for i in range(len(COVARIATES))]
    sd = [st[f"s{i}"] or 1.0 for i in range(len(COVARIATES))]
    p = len(COVARIATES)
    cur = prof.select(
        "school",
        F.array(*[F.col(c).isNull() for c in COVARIATES]).alias("miss"),
        F.array(*[F.coalesce((F.col(c) - _lit(mean[i])) / _lit(sd[i]), F.lit(0.0))
                  for i, c in enumerate(COVARIATES)]).alias("x"),
    ).checkpoint(eager=True)
    for _ in range(iters):
        _, g, _ = gram(cur, {f"x{j}": F.col("x")[j] for j in range(p)})[()]
        vals, vecs = np.linalg.eigh(g)
        top = vecs[:, np.argsort(vals)[::-1][:rank]]
        proj = top @ top.T
        new = [sum((F.col("x")[k] * _lit(proj[k, j]) for k in range(p)), F.lit(0.0)) for j in range(p)]
        cur = cur.select(
            "school", "miss",
            F.array(*[F.when(F.col("miss")[j], new[j]).otherwise(F.col("x")[j]) for j in range(p)]).alias("x"),
        ).checkpoint(eager=True)
    cells = cur.select("school", F.posexplode("miss").alias("j", "m"), "x").where("m")
    arr_m = F.array(*[_lit(v) for v in mean])
    arr_s = F.array(*[_lit(v) for v in sd])
    names = F.array(*[F.lit(c) for c in COVARIATES])
    return cells.select("school", F.element_at(names, F.col("j") + 1).alias("feature"),
                        (F.element_at(arr_m, F.col("j") + 1) + F.element_at(arr_s, F.col("j") + 1)
                         * F.element_at(F.col("x"), F.col("j") + 1)).alias("value"))


# --------------------------------------------------------------- kernels
def kernel_ridge_value(spark: SparkSession, base_dir: str, landmarks: int = 32, gamma: float = 0.5,
                       lam: float = 1.0, seed: int = 42) -> DataFrame:
    """Kernel ridge regression with an RBF kernel exp(-gamma d^2) on
    standardised (x1, x2, x3), approximated through m landmark rows
    (Nystrom features K(x, L) K_LL^{-1/2}), then ridge on those features
    from one Gram pass.  Returns predictions for answer-key rows beside the
    truth and the training error."""
    rows = school_rows(spark, base_dir)
    st = rows.agg(*[F.avg(c).alias(f"m{c}") for c in FEATURES], *[F.stddev_samp(c).alias(f"s{c}") for c in FEATURES]).first()
    z = {c: (F.col(c) - _lit(st[f"m{c}"])) / _lit(st[f"s{c}"] or 1.0) for c in FEATURES}
    lm = rows.select(*[z[c].alias(c) for c in FEATURES]).distinct() \
        .orderBy(hash64(seed, *[F.col(c) for c in FEATURES]), *FEATURES).limit(landmarks).collect()
    L = np.array([[r[c] for c in FEATURES] for r in lm])
    kll = np.exp(-gamma * ((L[:, None, :] - L[None, :, :]) ** 2).sum(-1))
    vals, vecs = np.linalg.eigh(kll)
    keep = vals > 1e-10 * vals.max()
    whiten = vecs[:, keep] / np.sqrt(vals[keep])
    land = F.array(*[F.array(*[_lit(v) for v in row]) for row in L])
    wcols = F.array(*[F.array(*[_lit(v) for v in whiten[:, q]]) for q in range(whiten.shape[1])])

    def feats(zs):
        zv = F.array(*[zs[c] for c in FEATURES])
        kern = F.transform(land, lambda l: F.exp(_lit(-gamma) * F.aggregate(
            F.zip_with(zv, l, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)))
        return F.transform(wcols, lambda wc: F.aggregate(
            F.zip_with(kern, wc, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v))

    from ..operators.moments import array_moments

    phi = feats(z)
    aug = rows.select(F.concat(F.array(F.lit(1.0)), phi, F.array(F.col("y"))).alias("v"))
    n, _, g = array_moments(aug, "v")[None]
    b = ridge_from_gram(g, lam)
    coef = F.array(*[_lit(v) for v in b[1:]])
    pred = _lit(b[0]) + F.aggregate(F.zip_with(phi, coef, lambda a, c: a * c), F.lit(0.0), lambda acc, v: acc + v)
    key = _key_rows(spark, base_dir, None)
    train_mse = rows.agg(F.avg((F.col("y") - pred) ** 2)).first()[0]
    return key.select("assessment_id", pred.alias("prediction"), F.col("y").alias("truth"),
                      F.lit(train_mse).alias("train_mse"))
