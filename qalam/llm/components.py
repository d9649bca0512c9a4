"""Connected components of a link table, entirely in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalam.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``) can reach.

    Returns ``node`` and ``component`` for every node that has a link to a
    smaller one; any other node is its own component. Alternates two steps that
    hang the neighbours of a node under the smallest of them: first the larger
    neighbours, then the smaller ones. Both aggregate before they join, so a
    node with very many links is no single task's work, and the number of
    passes grows with the logarithm of the longest chain.
    """
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stored(links.where("a != b").select(a, b).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        larger = stored(larger, "links")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
