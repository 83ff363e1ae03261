"""Connected components of a graph given as links, by alternating star operations.

Each round hangs every node's neighbours on the smallest node it knows: first the larger
neighbours, then the smaller ones.  Links thus turn into stars around the smallest node
of each component in a number of rounds that grows with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearscore.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for each end of the links ``a, b`` (long, never null).

    ``component_id`` is the smallest id that can be reached, the id itself included.
    Repeated links and links from a node to itself do no harm.
    """
    links = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        hung = larger.join(smallest, "a")
        links = stored(
            hung.select("a", F.col("root").alias("b"))
            .union(hung.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b")))
            .distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots.select("id", "id"))
