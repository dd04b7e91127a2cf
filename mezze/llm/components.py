"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mezze.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``links`` has two comparable columns, ``a`` and ``b``. Returns ``node`` and ``root``, the smallest node
    that it reaches, for every linked node that isn't itself a root.

    Each step hangs nodes below the smallest node next to them, so the links stay as many as the nodes and
    a long chain shrinks by half or more. The smallest neighbours are stored before they are joined, which
    lets adaptive execution split the links of a node that very many others hang from.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct(), "links"
    )
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.select(F.col("child").alias("node"), F.col("parent").alias("near")).unionByName(
            edges.select(F.col("parent").alias("node"), F.col("child").alias("near"))
        )
        lowest = stored(both.groupBy("node").agg(F.min("near").alias("low")).withColumn("low", F.least("node", "low")), "lowest")
        large = stored(
            both.where("near > node").join(lowest, "node").select(F.col("near").alias("child"), F.col("low").alias("parent")).distinct(),
            "links",
        )
        lowest = stored(large.groupBy("child").agg(F.min("parent").alias("low")), "lowest")
        edges = stored(
            large.join(lowest, "child")
            .select(F.col("parent").alias("child"), F.col("low").alias("parent"))
            .where("child <> parent")
            .unionByName(lowest.select("child", F.col("low").alias("parent")))
            .distinct(),
            "links",
        )
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("root"))


def _digest(edges: DataFrame) -> tuple:
    """The number of links and two sums over their hashes; equal for equal sets of links."""
    h = F.xxhash64("child", "parent")
    return tuple(edges.agg(F.count("*"), F.sum(h.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned(h, 32))).first())
