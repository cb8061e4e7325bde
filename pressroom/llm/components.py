"""Connected components of a graph given as links, by alternating star contractions.

Each round links every node to the smallest node it can see, first for larger
and then for smaller neighbours, so the number of rounds grows with the logarithm
of the longest path. No node's links are gathered in one place: minima are
aggregated before the shuffle and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.session import cut_lineage


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; root is the smallest node it reaches.

    Links from a node to itself and links with a null end are left out, and so are
    nodes that have no others. Repeated links count once.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b")
    links = cut_lineage(links.distinct())
    before = _state(links)
    while before[0]:
        seen = links.union(links.select("b", "a"))
        least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        links = (seen.filter("b > a").join(least, "a")
                     .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        links = (links.join(least, "a").filter("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                      .union(least.select("a", "root")).distinct())
        links = cut_lineage(links)
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b"), F.col("b")).distinct())
