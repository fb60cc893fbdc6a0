"""Seeded, partition-independent randomness and salted pseudonyms.

All random choices in the library are functions of ``(seed, row key)``, so a
job gives the same answer however its input is partitioned or ordered, and a
re-run task after an executor loss recomputes exactly the same draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO53 = float(2**53)


def hash64(seed, *cols) -> Column:
    """A 64-bit hash of the seed and the given columns (xxHash64, JVM-side)."""
    return F.xxhash64(F.lit(str(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def uniform(seed, *cols) -> Column:
    """A uniform draw in [0, 1) determined by the seed and the given columns."""
    h = hash64(seed, *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO53)


def poisson1(u: Column, max_k: int = 20) -> Column:
    """Poisson(1) draw from a uniform ``u`` by inverting the CDF.

    The CDF of Poisson(1) is accumulated as literals; beyond ``max_k`` the
    remaining mass is below 1e-19, far under the resolution of ``u``.
    """
    import math

    cdf, term, expr = 0.0, math.exp(-1.0), None
    cuts = []
    for k in range(max_k + 1):
        cdf += term
        cuts.append((k, cdf))
        term /= k + 1
    expr = F.lit(max_k + 1)
    for k, c in reversed(cuts):
        expr = F.when(u < F.lit(c), F.lit(k)).otherwise(expr)
    return expr.cast("int")


def pseudonym(salt: str, col: Column) -> Column:
    """Lower-case hex SHA-1 of the UTF-8 bytes of ``salt`` followed by ``col``.

    Null stays null, so missing identifiers never share one pseudonym.
    """
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.sha1(F.concat(F.lit(salt), col).cast("binary"))
    )
