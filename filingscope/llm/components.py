"""Connected components by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """The smallest member of the component of each linked node: node, component.

    ``links`` has two columns of one type, in either order and with repeats; a
    link to null or to itself says nothing, and a node with no other link is not
    returned. Each round first links a node's larger neighbours to its smallest
    one, then its smaller neighbours; all nodes of a component end linked to its
    smallest, after a number of rounds that grows with the logarithm of its size.
    The links never outnumber the given ones much, and minima combine before the
    shuffle, so a node with very many links is no burden to one task.
    """
    x, y = (F.col(c) for c in links.columns)
    links = checkpointed(links.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct())
    while True:
        # A link (a, b) has a > b, so after a step each node knows a smaller one.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest(both).select("a", F.least("a", "low").alias("low"))
        links = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _lowest(links)
        links = checkpointed(
            links.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        # Done when every node has one link and no link leads on.
        onward = links.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
        if links.groupBy("a").count().where("count > 1").isEmpty() and onward.isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
