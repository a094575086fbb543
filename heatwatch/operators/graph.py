"""Connected components of large graphs, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.sources.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, component), component being its smallest node.

    links has two columns of one orderable type; direction, repeats and self-links don't matter
    and a link with a null end counts for nothing. Each pass hangs every node's larger neighbours,
    then its smaller ones, on the smallest node it sees. The number of passes grows with the
    logarithm of a component's size, and it ends when a pass changes nothing. A pass is two keyed
    minimums, combined before the shuffle, and joins that adaptive execution can split, so no
    component is ever gathered in one task.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    stars, before = stored(stars, "stars"), None
    while (now := _signature(stars)) != before:
        before = now
        stars = stored(_hang_smaller(_hang_larger(stars)), "stars")
    found = stars.select("node", F.col("root").alias("component"))
    return found.unionByName(stars.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct())


def _signature(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())


def _hang_larger(stars: DataFrame) -> DataFrame:
    """Every neighbour above a node is linked to the smallest node next to it (or to itself)."""
    both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    above = both.where(F.col("root") > F.col("node"))
    return above.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()


def _hang_smaller(stars: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the smallest of them."""
    least = stars.groupBy("node").agg(F.min("root").alias("least"))
    moved = stars.join(least, "node").where(F.col("root") != F.col("least")).select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.unionByName(least.select("node", F.col("least").alias("root"))).distinct()
