"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sway.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every node of ``links`` (``a``, ``b``).

    Each round hangs the larger neighbours of every node on its smallest one, then the smaller neighbours, until
    only stars are left.  Rounds grow with the logarithm of a component's size, and no neighbour list is gathered.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        edges = written(edges, "links")
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = found
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("_least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("_least"))
        small = large.join(least, "a")
        edges = small.select(F.col("b").alias("a"), F.col("_least").alias("b")).union(small.select("a", "_least")).where("a != b").distinct()
