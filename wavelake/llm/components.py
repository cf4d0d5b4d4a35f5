"""Connected components of a graph stored as rows, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelake.llm.rows import stored


def _near(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or itself."""
    both = edges.union(edges.select("b", "a"))
    least = _near(both).select("a", F.least("a", "least").alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_near(edges), "a")
    links = joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return links.union(joined.select("a", F.col("least").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(a, b) for every node a that isn't the smallest of its component, with b the smallest.

    edges has the columns a and b of one ordered type; loops are ignored. Each
    round is written to the shared folder, so a lost executor costs one round.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        edges = stored(_small_star(_large_star(edges)), "links")
