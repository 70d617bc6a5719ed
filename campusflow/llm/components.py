"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.session import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest member around that node."""
    around = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return (around.where("b > a").join(smallest, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _from_below(links: DataFrame) -> DataFrame:
    """Link a node and its neighbours below it to the smallest of them. Links point down (a > b)."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = (links.join(smallest, "a").where("b > m")
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    ``links`` has two columns of one integer type; direction, repeats, loops and
    nulls don't matter. Nodes without a link to another node are not returned.
    Each round is written to the shared folder, and their number grows with the
    logarithm of the longest chain, not with the size of a component.
    """
    a, b = links.columns
    current = stored(links.where(F.col(a) != F.col(b))
                     .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        current = stored(_from_below(_to_smallest(current)), "links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct())
