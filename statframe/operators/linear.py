"""Linear models solved on the Spark driver from Spark-computed statistics.

Quadratic losses need only the Gram matrix of ``[1, x..., y]`` (one scan; see
:mod:`statframe.operators.moments`), after which ridge paths, lasso and
elastic-net coordinate descent, group penalties and full-batch gradient
descent run on p x p matrices.  Losses that are not quadratic (Huber) take
one Spark pass per Newton step, each pass returning only a gradient and a
p x p Hessian.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .moments import gram


def centered(m: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, float, int]:
    """From the Gram of ``[1, x_1..x_p, y_1..y_q]`` return the centred
    X'X, X'Y, Y'Y, the means of x and y, and n."""
    n = m[0, 0]
    means = m[0, 1:] / n
    c = m[1:, 1:] - n * np.outer(means, means)
    return c, means, n


def fit_ols_gram(m: np.ndarray, n: int) -> dict:
    from .moments import ols_from_gram

    return ols_from_gram(m, n)


def ridge_centered(cxx: np.ndarray, cxy: np.ndarray, lam: float) -> np.ndarray:
    """(X'X + lam I)^-1 X'y on centred data; minimum norm at lam = 0."""
    p = cxx.shape[0]
    if lam == 0:
        return np.linalg.pinv(cxx, rcond=1e-12, hermitian=True) @ cxy
    return np.linalg.solve(cxx + lam * np.eye(p), cxy)


def elastic_net_cd(
    cxx: np.ndarray, cxy: np.ndarray, l1: float, l2: float = 0.0, tol: float = 1e-15, max_iter: int = 200000
) -> np.ndarray:
    """Minimise 1/2 b'Cb - c'b + l1 |b|_1 + l2/2 |b|^2 by cyclic coordinate
    descent (C, c are centred X'X and X'y, so the intercept is free)."""
    p = len(cxy)
    b = np.zeros(p)
    for _ in range(max_iter):
        delta = 0.0
        for j in range(p):
            if cxx[j, j] + l2 <= 0:
                continue
            rho = cxy[j] - cxx[j] @ b + cxx[j, j] * b[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (cxx[j, j] + l2)
            delta = max(delta, abs(new - b[j]))
            b[j] = new
        if delta <= tol * max(1.0, np.abs(b).max()):
            break
    return b


def group_lasso_rows(cxx: np.ndarray, cxy: np.ndarray, lam: float, tol: float = 1e-14,
                     max_iter: int = 100000) -> np.ndarray:
    """Multi-response least squares with a row-wise group penalty:
    minimise 1/2 sum ||Y - X B||^2 + lam sum_j ||B_j||_2 (centred data), by
    block coordinate descent over feature rows."""
    p, q = cxy.shape
    b = np.zeros((p, q))
    for _ in range(max_iter):
        delta = 0.0
        for j in range(p):
            g = cxx[j, j]
            if g <= 0:
                continue
            z = cxy[j] - cxx[j] @ b + g * b[j]
            nz = np.linalg.norm(z)
            new = np.zeros(q) if nz <= lam else (1 - lam / nz) * z / g
            delta = max(delta, np.abs(new - b[j]).max())
            b[j] = new
        if delta <= tol * max(1.0, np.abs(b).max()):
            break
    return b


def gradient_descent_trace(m: np.ndarray, n: int, tol: float = 1e-6, max_steps: int = 5000) -> list:
    """Full-batch gradient descent on L(b) = 1/(2n) ||y - Xb||^2 from b = 0
    with step 1/(1.03 lambda_max(X'X/n)); the gradient (X'Xb - X'y)/n comes
    from the Gram, which equals a pass over all rows per step.

    Returns ``[(step, loss, b), ...]`` up to the first step whose l1 change is
    below ``tol``.
    """
    p = m.shape[0] - 1
    xtx, xty, yty = m[:p, :p] / n, m[:p, p] / n, m[p, p] / n
    step = 1.0 / (1.03 * np.linalg.eigvalsh(xtx).max())
    b = np.zeros(p)
    out = []
    for t in range(1, max_steps + 1):
        new = b - step * (xtx @ b - xty)
        loss = 0.5 * (yty - 2 * new @ xty + new @ xtx @ new)
        change = np.abs(new - b).sum()
        b = new
        out.append((t, float(loss), b.copy()))
        if change < tol:
            break
    return out


def huber_fit(df: DataFrame, terms: list[Column], y: Column, delta: float, max_iter: int = 100,
              tol: float = 1e-12) -> tuple[np.ndarray, int]:
    """Minimise sum h_delta(y - x'b) by Newton steps with backtracking.

    Each step is one Spark aggregate returning the objective, gradient and
    Hessian (the Gram of rows inside the quadratic zone)."""
    p = len(terms)
    start = gram(df, {**{f"t{i}": t for i, t in enumerate(terms)}, "y": y})[()]
    b = np.linalg.pinv(start[1][:p, :p], hermitian=True) @ start[1][:p, p]

    def stats(beta):
        e = y - sum((F.lit(float(beta[i])) * terms[i] for i in range(p)), F.lit(0.0))
        ae = F.abs(e)
        inner = ae <= F.lit(delta)
        psi = F.when(inner, e).otherwise(F.lit(delta) * F.signum(e))
        aggs = [F.sum(F.when(inner, e * e / 2).otherwise(delta * (ae - delta / 2))).alias("obj"),
                F.count(F.when(~inner, 1)).alias("out")]
        aggs += [F.sum(psi * terms[i]).alias(f"g{i}") for i in range(p)]
        aggs += [F.sum(F.when(inner, terms[i] * terms[j])).alias(f"h{i}_{j}") for i in range(p) for j in range(i, p)]
        r = df.agg(*aggs).first()
        g = np.array([r[f"g{i}"] or 0.0 for i in range(p)])
        h = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                h[i, j] = h[j, i] = r[f"h{i}_{j}"] or 0.0
        return float(r["obj"]), g, h, int(r["out"])

    obj, g, h, out = stats(b)
    for _ in range(max_iter):
        step = np.linalg.pinv(h, hermitian=True) @ g if np.abs(h).sum() > 0 else g
        t = 1.0
        while True:
            cand = b + t * step
            cobj, cg, ch, cout = stats(cand)
            if cobj <= obj + 1e-15 * abs(obj) or t < 1e-10:
                break
            t /= 2
        improved = obj - cobj
        b, obj, g, h, out = cand, cobj, cg, ch, cout
        if improved <= tol * max(1.0, abs(obj)):
            break
    return b, out
