"""Connected components of a link table by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import cut_lineage


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Re-attach the neighbours of every node ``a`` to the least node among them and ``a``.

    ``larger_only`` re-attaches only neighbours above ``a`` (the large star); otherwise ``a`` is
    attached too (the small star). Both keep the components as they are.
    """
    least = links.groupBy("a").agg(F.min("b").alias("root")).withColumn("root", F.least("a", "root"))
    moved = links.join(least, "a")
    if larger_only:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least.select("a", "root"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots; the root is the least node.

    Every round cuts the lineage to the shared checkpoint folder. Rounds end when the links no longer change,
    after a number that grows with the logarithm of the longest chain.
    """
    links = links.select("a", "b").where(F.col("a") != F.col("b"))
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def signature(table: DataFrame):
        return table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).collect()[0]

    before, now = None, signature(links)
    while before != now:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_least(both, larger_only=True)
        links = cut_lineage(_towards_least(large, larger_only=False))
        before, now = now, signature(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
