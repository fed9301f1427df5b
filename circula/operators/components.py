"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circula.session import shared_dir


# The smallest neighbours are checkpointed before they are joined: read from
# files, both sides of the join come straight from a shuffle, and adaptive
# execution can divide the links of a hub among tasks.

def _large_star(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.select(F.col("high").alias("node"), F.col("low").alias("other"))
    smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root")).checkpoint()
    return (both.where("other > node").join(smallest, "node")
            .select(F.col("other").alias("high"), F.col("root").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its neighbours below it to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("root")).checkpoint()
    moved = links.join(smallest, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.unionByName(smallest.withColumnRenamed("root", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """One row `(node, root)` per linked node; `root` is the smallest node of its component.

    `links` has two columns of node ids; self-links and NULLs are ignored. Two
    alternating steps re-hang nodes on smaller neighbours until only stars are
    left, in a number of rounds that grows with the logarithm of the longest
    chain. A step moves one row per link, never a component as a whole, and its
    result is checkpointed, so a lost executor costs one round at most.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    links = (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint())
    state = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
        state = seen
