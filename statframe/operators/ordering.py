"""Global order without a single partition.

Spark has no cheap global ``row_number``: a window without ``partitionBy``
moves every row into one task.  These helpers give the same answers with
bounded driver traffic:

* :func:`hash_rank_cuts` finds the rows at given ranks of a 64-bit hash order
  by radix selection -- four aggregation passes of 16 bits each, so the Spark
  driver sees at most 65,536 counts per target and pass, whatever the size of
  the table.
* :func:`with_positions` numbers rows 1..n in any total order by range
  partitioning, counting rows per range partition (a handful of numbers) and
  adding each partition's offset to a per-partition ``row_number``.  The
  range-partitioned rows are checkpointed first so that both passes see the
  same partitioning even if a task is re-run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

_LEVELS = 4
_BITS = 16
_MASK = (1 << _BITS) - 1


def _digit(h: Column, level: int) -> Column:
    shift = 64 - _BITS * (level + 1)
    if level == 0:
        return F.shiftright(h, shift)
    return F.shiftright(h, shift).bitwiseAND(F.lit(_MASK)) if shift else h.bitwiseAND(F.lit(_MASK))


def _prefix(h: Column, level: int) -> Column:
    return F.shiftright(h, 64 - _BITS * level)


def hash_rank_cuts(df: DataFrame, h: str, key: str, ranks: list[int]) -> list[tuple[int, object]]:
    """Return, for each 1-based rank m, the ``(h, key)`` of the m-th row in
    ``(h, key)`` order.  ``key`` must be unique across ``df``."""
    targets = [{"rank": int(m), "resid": int(m), "prefix": 0} for m in ranks]
    if not targets:
        return []
    hc = F.col(h)
    for level in range(_LEVELS):
        d = _digit(hc, level)
        if level == 0:
            rows = df.groupBy(d.alias("d")).count().collect()
            by_prefix = {0: sorted((r["d"], r["count"]) for r in rows)}
        else:
            prefixes = sorted({t["prefix"] for t in targets})
            pc = _prefix(hc, level)
            rows = (
                df.where(pc.isin(prefixes))
                .groupBy(pc.alias("p"), d.alias("d"))
                .count()
                .collect()
            )
            by_prefix = {}
            for r in rows:
                by_prefix.setdefault(r["p"], []).append((r["d"], r["count"]))
            for p in by_prefix:
                by_prefix[p].sort()
        for t in targets:
            cum = 0
            for digit, cnt in by_prefix[t["prefix"] if level else 0]:
                if cum + cnt >= t["resid"]:
                    t["resid"] -= cum
                    if level == 0:
                        t["prefix"] = digit
                    else:
                        t["prefix"] = (t["prefix"] << _BITS) | digit
                    break
                cum += cnt
            else:
                raise ValueError(f"rank {t['rank']} exceeds the row count")
    full = sorted({t["prefix"] for t in targets})
    ties = df.where(hc.isin(full)).select(h, key).collect()
    tie_keys: dict[int, list] = {}
    for r in ties:
        tie_keys.setdefault(r[h], []).append(r[key])
    out = []
    for t in targets:
        keys = sorted(tie_keys[t["prefix"]])
        out.append((t["prefix"], keys[t["resid"] - 1]))
    return out


def after_cut(h: str, key: str, cut: tuple[int, object]) -> Column:
    """True for rows that come after ``cut`` in ``(h, key)`` order."""
    ch, ck = cut
    return (F.col(h) > F.lit(ch)) | ((F.col(h) == F.lit(ch)) & (F.col(key) > F.lit(ck)))


def with_positions(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total order ``order``.

    ``order`` must break every tie (end it with a unique key).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (
        df.repartitionByRange(parts, *order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = sorted((r["_pid"], r["count"]) for r in ranged.groupBy("_pid").count().collect())
    offsets, run = [], 0
    for pid, cnt in counts:
        offsets.append((pid, run))
        run += cnt
    off = spark.createDataFrame(offsets, "_pid int, _off long")
    w = Window.partitionBy("_pid").orderBy(*order_cols)
    return (
        ranged.join(F.broadcast(off), "_pid")
        .withColumn(name, F.col("_off") + F.row_number().over(w))
        .drop("_pid", "_off")
    )


def prefix_sums(df: DataFrame, order: list[Column | str], sums: list[str], suffix: str = "_cum") -> DataFrame:
    """Running totals of ``sums`` in the total order ``order`` (inclusive),
    computed without a single-partition window: rows are range partitioned
    and checkpointed, each partition's totals (a handful of numbers) are
    turned into offsets on the Spark driver, and a window within each
    partition adds its own running sum."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (
        df.repartitionByRange(parts, *order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = sorted(
        ranged.groupBy("_pid").agg(*[F.sum(s).alias(s) for s in sums]).collect(), key=lambda r: r["_pid"]
    )
    run = {s: 0.0 if df.schema[s].dataType.simpleString() in ("float", "double") else 0 for s in sums}
    offsets = []
    for r in totals:
        offsets.append((r["_pid"], *[run[s] for s in sums]))
        for s in sums:
            run[s] += r[s] or 0
    schema = "_pid int, " + ", ".join(f"_off_{s} {df.schema[s].dataType.simpleString()}" for s in sums)
    off = spark.createDataFrame(offsets, schema)
    w = Window.partitionBy("_pid").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(off), "_pid")
    for s in sums:
        out = out.withColumn(s + suffix, F.col(f"_off_{s}") + F.sum(s).over(w))
    return out.drop("_pid", *[f"_off_{s}" for s in sums])


def group_medians(df: DataFrame, by: list[str], value: str, key: str, *measures: Column) -> DataFrame:
    """Exact ``median`` of ``value`` per group, with further aggregate ``measures``.

    ``by`` and ``value`` hold no nulls and ``key`` is unique in a group.  Groups
    are ranges of the global order, so even one that holds most rows is spread
    over many tasks and no task keeps its values.
    """
    placed = with_positions(df.select(*by, value, key), [*by, value, key], "_at")
    groups = placed.groupBy(*by).agg(((F.min("_at") + F.max("_at")) / 2).alias("_middle"), *measures)
    middle = placed.join(groups, by).where(F.abs(F.col("_at") - F.col("_middle")) < 1)
    return groups.drop("_middle").join(middle.groupBy(*by).agg(F.avg(value).alias("median")), by)
