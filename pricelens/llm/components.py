"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_least(edges: DataFrame) -> DataFrame:
    """Add to each edge (``a``, ``b``) the least node among ``a`` and all its neighbours, as ``m``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(least, "a").withColumn("m", F.least("a", "m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node that each node with an edge can reach: columns ``node`` and ``component``.

    ``edges`` has two columns of node ids.  Each round ties every node to the least one in its neighbourhood, first looking at
    larger neighbours and then at smaller ones, until all nodes of a component hang on its least node.  The number of rounds
    grows with the logarithm of the longest path, and no node's neighbours are ever gathered in one row.
    """
    first, second = (F.col(c) for c in edges.columns)
    tied = (
        edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .where("a != b")
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        now = tied.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return tied.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                tied.select("b", "b").distinct()
            )
        state = now
        both = tied.union(tied.select("b", "a"))
        large = with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = with_least(large)
        tied = small.select("b", "m").union(small.select("a", "m")).toDF("a", "b").where("a != b").distinct().checkpoint()
