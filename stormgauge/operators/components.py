"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgauge.session import stored_step


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two long columns ``a, b``); the component is
    its smallest node. An empty table gives an empty one; null ends are ignored.

    Each round lets every node and its neighbours hook onto the smallest node around it. A
    neighbour of a node with many edges then holds one edge to the smallest, so stars shrink instead
    of growing, and long chains halve. Each round is written to the shared folder.
    """
    pair = lambda a, b: F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
    links = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored_step(links, "components")
    while True:
        # Every larger neighbour of a node moves to the smallest one around the node.
        both = links.select(F.inline(F.array(pair("a", "b"), pair("b", "a"))))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Then the smaller neighbours of a node, and the node, move to the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a")
                 .select(F.inline(F.array(pair("b", "m"), pair("a", "m")))).filter("a != b").distinct())
        after = stored_step(small, "components")
        roots = after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
        changed = after.join(roots, F.col("a") == F.col("node"), "left_semi").limit(1).count()
        split = after.groupBy("a").count().filter("count > 1").limit(1).count()
        if not changed and not split:
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        links = after
