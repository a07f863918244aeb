"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)``; the root is the component's smallest node.

    Alternates two steps until nothing changes: every node ties its larger neighbours to its smallest
    one, then its smaller neighbours. The number of edges never grows, a hub's edges are joined and not
    gathered, and the rounds grow with the logarithm of the graph's width. Every round is checkpointed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    # Read more than once: written down, the edges are worked out only once.
    ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).checkpoint()
    nodes = ends.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("root"))
    tied, before = ends.where("a > b").distinct().checkpoint(), None
    while True:
        both = tied.unionByName(tied.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        tied = small.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = tied.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    rooted = tied.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return rooted.unionByName(tied.select(F.col("b").alias("node"), F.col("b").alias("root"))).unionByName(nodes).groupBy("node").agg(F.min("root").alias("root"))
