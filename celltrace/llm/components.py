"""Connected components of a graph given as an edge table.

Alternates two steps until nothing changes: every node links its larger
neighbours to its smallest one, then its smaller neighbours to the smallest.
Each step is an aggregation and a join on the node, so a node with very many
neighbours is pre-aggregated before the shuffle and split by the skew join. The
number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.session import SavedTables


def connected_components(edges: DataFrame, tables: SavedTables, name: str) -> DataFrame:
    """(node, component) for every node with an edge; component is its smallest reachable node.

    `edges` has the columns a and b. Loops and repeated edges do not matter.
    The smallest node of a component has no row of its own.
    """
    now = tables.save(_oriented(edges), f"{name}-0")
    seen = _mark(now)
    step = 0
    while True:
        after = tables.save(_small_star(_large_star(now)), f"{name}-{step + 1}")
        tables.drop(f"{name}-{step}")
        now, step = after, step + 1
        mark = _mark(now)
        if mark == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = mark


def _oriented(edges: DataFrame) -> DataFrame:
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .filter("a > b").distinct())


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return _oriented(edges.join(least, "a").select(
        F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
        .alias("e")).select("e.*"))
