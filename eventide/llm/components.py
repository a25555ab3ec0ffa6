"""Connected components of a graph of links, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b), its root being the smallest node it reaches.

    Each round moves the links of a node to the smallest of its neighbours, first those to larger
    neighbours, then those to smaller ones, until each component is a star around its root. The
    number of rounds grows with the logarithm of the longest chain, and no component is gathered
    in one place. Roots themselves are left out.
    """
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = checkpointed(small.union(least).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
