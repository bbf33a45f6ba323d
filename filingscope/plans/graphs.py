"""Graph jobs: client identity groups, lobbyist co-working components, lobbyist PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import name_key
from ..operators import graph, history
from ..operators.flatten import resolved_client_id
from ..session import checkpointed
from .context import landed


def client_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Client ids grouped into organizations through shared name keys or filer relationships."""
    arrivals = landed(spark, folder).arrivals
    c, r = F.col("client"), F.col("registrant")
    seen = arrivals.filter(c.isNotNull()).select(
        resolved_client_id(c["id"], c["name"]).alias("node"), name_key(c["name"]).alias("name_key"),
        r["id"].alias("registrant_id"), c["client_id"].alias("seq")).filter(F.col("node").isNotNull())
    seen = checkpointed(seen.distinct())
    by_name = graph.star_edges(seen.filter(F.col("name_key") != "").select("name_key", "node"), ["name_key"])
    by_seat = graph.star_edges(
        seen.filter(F.col("registrant_id").isNotNull() & F.col("seq").isNotNull()).select("registrant_id", "seq", "node"),
        ["registrant_id", "seq"])
    comps = graph.connected_components(seen.select("node"), by_name.unionByName(by_seat))
    return comps.select(F.col("node").alias("client_id"), "component", "size")


def _memberships(spark: SparkSession, folder: str) -> DataFrame:
    bridge = landed(spark, folder).store.activity_lobbyists
    return bridge.select(F.col("activity_id").alias("group"), F.col("lobbyist_id").alias("node")).distinct()


def lobbyist_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Lobbyists connected through shared activities, with component, size and degree.

    The degree is the number of distinct co-workers, which needs the
    co-working pairs themselves: they are formed per activity (a filing's
    short lobbyist list) and reduced to distinct pairs map-side.
    """
    m = checkpointed(_memberships(spark, folder))
    comps = graph.connected_components(m.select("node"), graph.star_edges(m, ["group"]))
    pairs = m.alias("a").join(m.alias("b"), "group").filter(F.col("a.node") != F.col("b.node")).select(
        F.col("a.node").alias("node"), F.col("b.node").alias("other")).distinct()
    degree = pairs.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    return comps.join(degree, "node", "left").select(
        F.col("node").alias("lobbyist_id"), "component", "size", F.coalesce("degree", F.lit(0)).alias("degree"))


def lobbyist_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of lobbyists in the co-working network, weights = shared activities."""
    m = checkpointed(_memberships(spark, folder))
    scores = graph.weighted_pagerank_bipartite(m, m.select("node"))
    return scores.select(F.col("node").alias("lobbyist_id"), "score")


def client_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-to-arrival changes of each client's attributes."""
    return history.client_change_history(landed(spark, folder).arrivals)


def registrant_house_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Filers whose House id varies across arrivals."""
    ctx = landed(spark, folder)
    return history.registrant_house_id_conflicts(ctx.arrivals, ctx.store.registrants)


def stale_client_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Name-based client ids superseded by real ids, and filings still pointing at them."""
    store = landed(spark, folder).store
    return history.stale_client_surrogates(store.clients, store.filings)
