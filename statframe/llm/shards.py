"""Shards of equal size by k-d tree partitioning.

The tree is split level by level.  Every node is cut at the weighted median of
its widest metadata dimension until its leaves reach the target size.  Medians
come from running totals over range-partitioned rows, so no task sees a whole
node, and the driver sees a few numbers per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import prefix_sums, with_positions
from ..session import checkpoint_dir
from ..sources.tables import load


def kd_leaves(points: DataFrame, dimensions: list[str], weight: str, key: str, target: float) -> DataFrame:
    """Give every point a ``leaf`` (from 0) so that leaves weigh about ``target``.

    ``dimensions`` are numeric columns; nulls sort first.  Points with equal
    values are told apart by ``key``, which must be unique.  A node for n
    leaves is cut where its first n // 2 leaves are full.  A single point above
    the target still gets a whole leaf.
    """
    spark = points.sparkSession
    points = points.withColumn("_node", F.lit(0)).checkpoint()
    total = points.agg(F.sum(weight)).first()[0] or 0
    leaves = {0: max(1, round(total / target))} if total else {0: 1}  # node, numbered by its first leaf
    ranges = points.agg(*[(F.max(d) - F.min(d)).cast("double").alias(d) for d in dimensions]).first()
    while max(leaves.values()) > 1:
        spread = [((F.max(d) - F.min(d)) / F.lit(ranges[d] or 1.0)).cast("double").alias(d) for d in dimensions]
        stats = points.groupBy("_node").agg(F.sum(weight).alias("_total"), *spread).orderBy("_node").collect()
        before, plan = 0, []
        for r in stats:
            n = leaves[r["_node"]]
            widest = max(range(len(dimensions)), key=lambda k: r[dimensions[k]] or 0.0)
            plan.append((r["_node"], widest, before + r["_total"] * (n // 2) / n, n // 2))
            before += r["_total"]
        cuts = spark.createDataFrame(plan, "_node int, _axis int, _cut double, _left int")
        value = F.element_at(F.array(*[F.col(d).cast("double") for d in dimensions]), F.col("_axis") + 1)
        placed = prefix_sums(points.join(F.broadcast(cuts), "_node").withColumn("_value", value),
                             ["_node", "_value", key], [weight])
        # a point goes to the side that holds its middle
        right = (F.col("_left") > 0) & (F.col(f"{weight}_cum") - F.col(weight) / 2 > F.col("_cut"))
        points = placed.withColumn("_node", F.when(right, F.col("_node") + F.col("_left")).otherwise(F.col("_node"))).select(
            points.columns).checkpoint()
        leaves = {k: v for node, n in leaves.items()
                  for k, v in (((node, n // 2), (node + n // 2, n - n // 2)) if n > 1 else ((node, 1),))}
    return points.withColumnRenamed("_node", "leaf")


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                    metadata: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """Put documents into ``shards`` shards of near-equal bytes.

    Documents with equal texts share a shard.  Returns the id column, ``size``
    (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard`` and ``slot``,
    the document's place in its shard from 0.  The tree splits along text size,
    smallest id and the ``metadata`` columns.  A null text has no bytes and is a
    group of its own.  Rows with null or repeated ids are placed like any other.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.col(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.struct(F.xxhash64(text), F.hash(text), text.isNull()).alias("copy"),
        *[F.crc32(F.coalesce(F.col(m).cast("string"), F.lit("")).cast("binary")).alias(f"m_{m}") for m in metadata],
    ).checkpoint()
    texts = rows.groupBy("copy").agg(
        F.sum("size").alias("weight"), F.log2(F.first("size")).alias("length"), F.min("id").alias("first_id"),
        *[F.min(f"m_{m}").alias(f"m_{m}") for m in metadata])
    total = rows.agg(F.sum("size")).first()[0] or 0
    leaves = kd_leaves(texts, ["length", "first_id", *[f"m_{m}" for m in metadata]], "weight", "copy", max(total, 1) / shards)
    placed = rows.join(leaves.select("copy", F.col("leaf").alias("shard")), "copy").select(
        "id", "size", "text_crc32", "shard", F.monotonically_increasing_id().alias("_row"))
    numbered = with_positions(placed, ["shard", "id", "_row"])
    starts = numbered.groupBy("shard").agg((F.min("position")).alias("start"))
    return numbered.join(F.broadcast(starts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("position") - F.col("start")).alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` in eight shards of near-equal bytes."""
    return shard_documents(load(spark, base_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
