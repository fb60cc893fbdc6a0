"""Table verbs for cleaning and reshaping: latest version per key, stacking
periods, recoding, roll-ups of categories, collapsing strings and pivots.

All are single Spark plans.  Where a verb picks one row per key it uses an
aggregate (``max`` of a struct) rather than a window, so Spark combines map
side and a key holding a large share of the rows never lands whole in one
task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column) -> Column:
    """Trimmed text, with empty or all-blank text as null."""
    t = F.trim(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def latest_per_key(
    df: DataFrame, keys: list[str], order: list[Column], fields: list[str], prefix: str = ""
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` (compared as a
    tuple; nulls lowest).  Remaining fields break exact ties, so the result
    does not depend on partitioning.  Output columns are ``keys + fields``."""
    rest = [f for f in fields if f not in keys]
    s = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(f) for f in rest])
    agg = df.groupBy(*keys).agg(F.max(s).alias("_m"))
    return agg.select(*keys, *[F.col(f"_m.{f}").alias(prefix + f) for f in rest])


def stack_periods(frames: Mapping[object, DataFrame], aliases: Mapping[str, str] | None = None,
                  period_col: str = "period") -> DataFrame:
    """Union yearly (or other period) extracts whose column names drift.

    ``aliases`` renames old names to the current one; columns missing from a
    period come back null.
    """
    out = None
    for period, df in frames.items():
        renames = {k: v for k, v in (aliases or {}).items() if k in df.columns}
        d = df.withColumnsRenamed(renames) if renames else df
        d = d.withColumn(period_col, F.lit(period))
        out = d if out is None else out.unionByName(d, allowMissingColumns=True)
    return out


def recode(c: Column, rules: Iterable[tuple[Column, object]], default=None) -> Column:
    """First matching rule wins; no match gives ``default`` (null by default)."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def first_substring_match(c: Column, mapping: list[tuple[str, str]], default=None) -> Column:
    """Map text by the first case-sensitive substring match."""
    return recode(c, [(c.contains(sub), out) for sub, out in mapping], default)


def rollup_categories(
    df: DataFrame,
    keys: list[str],
    category: Column,
    value: Column,
    groups: Mapping[str, Column | list[str]],
) -> DataFrame:
    """Sum ``value`` (null as 0) over named sets of categories, one column per
    set, in one grouped pass (no pivot).  A set may be a list of labels or a
    condition on ``category``."""
    aggs = []
    v = F.coalesce(value.cast("double"), F.lit(0.0))
    for name, members in groups.items():
        cond = members if isinstance(members, Column) else category.isin(list(members))
        aggs.append(F.coalesce(F.sum(F.when(cond, v)), F.lit(0.0)).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def collapse_distinct(c: Column, sep: str = " and ") -> Column:
    """Aggregate: distinct non-null values in code point order joined by
    ``sep``; null when there are none."""
    s = F.array_sort(F.collect_set(c))
    return F.when(F.size(s) > 0, F.array_join(s, sep))


def pivot_wider(
    df: DataFrame, ids: list[str], names: str, values: str, levels: list, agg: str = "sum", fill=None
) -> DataFrame:
    """Long to wide over the given levels (no extra pass to find them)."""
    fn = {"sum": F.sum, "first": F.first, "max": F.max, "avg": F.avg}[agg]
    wide = df.groupBy(*ids).pivot(names, levels).agg(fn(values))
    if fill is not None:
        wide = wide.fillna(fill, subset=[str(x) for x in levels])
    return wide


def pivot_longer(df: DataFrame, ids: list[str], cols: list[str], names_to: str, values_to: str) -> DataFrame:
    """Wide to long, keeping nulls."""
    return df.unpivot(ids, cols, names_to, values_to)


def whole_number(c: Column) -> Column:
    """Trimmed text read as a non-negative whole number; anything else null."""
    t = F.trim(c)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))
