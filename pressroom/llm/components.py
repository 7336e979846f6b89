"""Connected components of a graph given as links, for graphs of any size.

Alternates two steps until nothing changes.  The first links every larger
neighbour of a node to the node's smallest neighbour; the second does the same
with the node's smaller neighbours and the node itself.  Both keep components
whole and turn each into a star around its smallest node, in a number of steps
that grows with the logarithm of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.session import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links (node, other) with the smallest of each node's neighbours and itself as ``low``."""
    low = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(low.withColumn("low", F.least("node", "low")), "node")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link.

    Links have no direction; repeated links and links of a node to itself do no
    harm.  Nodes without links to others are not returned.
    """
    x, y = F.col(a), F.col(b)
    links = links.where(x != y).select(F.greatest(x, y).alias("node"), F.least(x, y).alias("other")).distinct()
    links, seen = stored(links, "components"), None
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        small = _to_smallest(large.distinct())
        small = small.select(F.col("other").alias("node"), F.col("low").alias("other")).union(small.select("node", F.col("low").alias("other")))
        links = stored(small.where("node != other").distinct(), "components")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select("node", F.col("other").alias("component"))
        seen = now
