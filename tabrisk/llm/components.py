"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """Checkpoint `df` in the shared folder, so that later steps and retries start from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them.

    With `larger`, only neighbours above the node move; without, those below it and itself.
    The smallest neighbour comes from an aggregate, so a node with very many neighbours is
    reduced within each task first, and its links are never gathered in one place.
    """
    if larger:
        near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    low = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    if larger:
        moved = near.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.union(low.select("a", F.col("low").alias("b")))
    return moved.where("a > b")


def _are_stars(links: DataFrame) -> bool:
    """Whether each node has either one smaller neighbour or only larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    counts = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return counts.where("down > 1 or (down = 1 and up = 1)").isEmpty()


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest member reachable from each linked node: columns node, root.

    `links` has two columns a and b of one orderable type; their order within a row, repeats
    and links to itself make no difference. Every node of a link between different nodes is
    returned once, the roots themselves included. No links give no rows.
    """
    links = saved(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    )
    while not _are_stars(links):
        links = saved(_star(_star(links, larger=True), larger=False).distinct())
    members = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
