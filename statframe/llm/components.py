"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (``a`` long, ``b`` long) with their component.

    Returns ``node`` and ``component``, one of the component's nodes.  In each
    round every node joins its smallest neighbour, and links are rewritten
    between the joined nodes.  Nodes should be hashes: with random order the
    number of links left falls geometrically, whatever the shape of the graph.
    Links, labels and components stay distributed.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    labels = None
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = both.groupBy("a").agg(F.min("b").alias("b"))
        parent = parent.select(F.col("a").alias("node"), F.least("a", "b").alias("parent")).checkpoint()
        if labels is None:
            labels = parent.withColumnRenamed("parent", "component")
        else:
            labels = (
                labels.join(parent.withColumnRenamed("node", "component"), "component", "left")
                .select("node", F.coalesce("parent", "component").alias("component"))
                .checkpoint()
            )
        left, right = (parent.toDF(side, f"to_{side}") for side in "ab")
        links = (
            links.join(left, "a").join(right, "b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .where("a <> b").distinct().checkpoint()
        )
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
