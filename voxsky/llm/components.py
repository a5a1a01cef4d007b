"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxsky.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has columns ``a`` and ``b``; the result has ``id`` and
    ``component``, one row per id that is not the smallest of its component.

    Alternates two rewrites until nothing changes: every larger neighbour of
    a node is linked to the smallest one (large star), then every smaller
    neighbour is (small star).  Each is a ``min`` aggregate with map-side
    combine and an equi-join, so a node with very many links is spread over
    tasks, and the number of passes grows with the logarithm of the longest
    chain.  Only two numbers a pass reach the driver.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    links = saved(links.select(low, high).filter("low < high").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("high").alias("id"), F.col("low").alias("component"))
        seen = state
        both = links.select(F.col("low").alias("a"), F.col("high").alias("b")).union(links.select("high", "low"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a"), F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("m").alias("low"), F.col("b").alias("high"))
        large = large.filter("low < high").distinct()
        root = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(root, "high").select(F.col("m").alias("low"), F.explode(F.array("low", "high")).alias("high"))
        links = saved(small.filter("low < high").distinct(), "links")
