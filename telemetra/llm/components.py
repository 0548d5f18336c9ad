"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """For each end of a link (columns `a`, `b`) its `id` and `class`: the smallest id it is connected to.

    Rounds of two steps hang every node under a smaller one: first each node's larger neighbours go
    under its smallest neighbour, then its smaller neighbours and the node itself do.  Links end as stars
    around the smallest node of each component, after a number of rounds that grows with the logarithm of
    the longest path.  Only minima are gathered per node, so a node with very many links is no hot spot.
    """
    edges = _ordered(links)
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _ordered(both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")))
        # Here `a` is the larger end.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = _ordered(small.select("b", F.col("m").alias("a")).union(least.select("m", F.col("a").alias("b"))))
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("class"))
    return stars.union(stars.select(F.col("class").alias("id"), "class")).distinct()


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, the larger end as `a`; links of a node to itself go."""
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return saved(ends.where(F.col("a") != F.col("b")).distinct())
