"""The moments pass: sufficient statistics of linear models in one scan.

Each task adds up weighted cross-products of its rows; Spark combines the
partial sums map-side and only the p x p result per group reaches the Spark
driver.  Every least-squares style fit in the library (OLS, WLS, ridge,
lasso by coordinate descent, LDA/QDA, PCA) starts from these matrices, so a
fit costs one scan however many penalties or subsets are tried afterwards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def gram(
    df: DataFrame,
    terms: dict[str, Column],
    weight: Column | None = None,
    by: list[str] | None = None,
) -> dict[tuple, tuple[list[str], np.ndarray, int]]:
    """Weighted cross-product matrix of ``terms`` per group.

    Returns ``{group_key: (names, M, rows)}`` with ``M[i, j] = sum w t_i t_j``.
    Include a constant term (``F.lit(1.0)``) to get counts and sums.
    """
    names = list(terms)
    by = by or []
    w = weight if weight is not None else F.lit(1.0)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i in range(len(names)):
        for j in range(i, len(names)):
            aggs.append(
                F.sum(w * terms[names[i]].cast("double") * terms[names[j]].cast("double")).alias(
                    f"m_{i}_{j}"
                )
            )
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    out = {}
    p = len(names)
    for r in grouped.collect():
        m = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                v = r[f"m_{i}_{j}"]
                m[i, j] = m[j, i] = 0.0 if v is None else float(v)
        out[tuple(r[b] for b in by)] = (names, m, int(r["_rows"]))
    return out


def array_moments(
    df: DataFrame, vec: str, by: str | None = None
) -> dict[object, tuple[int, np.ndarray, np.ndarray]]:
    """Count, sum vector and X'X of an array<double> column, per group.

    Each task folds its rows into NumPy partials (one Arrow batch at a time);
    Spark then adds the partials by ``(group, i, j)``.  Result per group:
    ``(n, s, G)`` with ``s`` of length p and ``G`` of shape p x p.
    """
    src = df.select(
        (F.col(by) if by else F.lit(0)).alias("_g"), F.col(vec).cast("array<double>").alias("_v")
    )

    def partial(batches):
        acc: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for g, sub in pdf.groupby("_g", sort=False):
                x = np.vstack(sub["_v"].to_numpy())
                n0, s0, g0 = acc.get(g, (0, 0.0, 0.0))
                acc[g] = (n0 + len(x), s0 + x.sum(axis=0), g0 + x.T @ x)
        for g, (n, s, gm) in acc.items():
            p = len(s)
            rows = [(g, -1, -1, float(n))]
            rows += [(g, -1, j, float(s[j])) for j in range(p)]
            iu, ju = np.triu_indices(p)
            rows += list(zip([g] * len(iu), iu.tolist(), ju.tolist(), gm[iu, ju].tolist()))
            yield pd.DataFrame(rows, columns=["_g", "i", "j", "v"])

    schema = T.StructType(
        [
            T.StructField("_g", src.schema["_g"].dataType),
            T.StructField("i", T.IntegerType()),
            T.StructField("j", T.IntegerType()),
            T.StructField("v", T.DoubleType()),
        ]
    )
    summed = src.mapInPandas(partial, schema).groupBy("_g", "i", "j").agg(F.sum("v").alias("v"))
    out: dict = {}
    cells: dict = {}
    for r in summed.collect():
        cells.setdefault(r["_g"], []).append((r["i"], r["j"], r["v"]))
    for g, items in cells.items():
        p = 1 + max(j for _, j, _ in items)
        n = 0
        s = np.zeros(p)
        gm = np.zeros((p, p))
        for i, j, v in items:
            if i == -1 and j == -1:
                n = int(round(v))
            elif i == -1:
                s[j] = v
            else:
                gm[i, j] = gm[j, i] = v
        out[g if by else None] = (n, s, gm)
    return out


def solve_min_norm(a: np.ndarray, b: np.ndarray, rcond: float = 1e-12) -> np.ndarray:
    """Minimum-norm solution of ``a x = b`` for symmetric positive semidefinite ``a``."""
    return np.linalg.pinv(a, rcond=rcond, hermitian=True) @ b


def ols_from_gram(m: np.ndarray, n: int, rcond: float = 1e-12) -> dict:
    """Least squares from the Gram of ``[terms..., y]`` (y last).

    Returns coefficients (minimum norm), RSS, TSS, rank, standard errors
    (None when rank deficient or n <= p) and the pseudo-inverse of X'X.
    """
    p = m.shape[0] - 1
    xtx, xty, yty = m[:p, :p], m[:p, p], m[p, p]
    pinv = np.linalg.pinv(xtx, rcond=rcond, hermitian=True)
    b = pinv @ xty
    rss = float(yty - 2 * b @ xty + b @ xtx @ b)
    rss = max(rss, 0.0)
    rank = int(np.linalg.matrix_rank(xtx, tol=None, hermitian=True))
    se = None
    if rank == p and n > p:
        s2 = rss / (n - p)
        se = np.sqrt(np.maximum(np.diag(pinv) * s2, 0.0))
    return {"b": b, "rss": rss, "rank": rank, "se": se, "pinv": pinv}
