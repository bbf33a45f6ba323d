"""Graph jobs on DataFrames: connected components and weighted PageRank.

Edges are never formed as all pairs within a group: a group (a name key, a
filer relationship, an activity) is linked as a star around its smallest
member, which keeps the edge count linear in the members and the
components unchanged. PageRank over the lobbyist co-working graph runs on
the bipartite activity-lobbyist table, so shared-activity weights are
never materialized as pairs either.

Iterations cut their lineage with ``checkpoint()`` into the session's
checkpoint folder, so a lost executor recomputes one step, not the chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


def star_edges(members: DataFrame, group_cols: list[str], node: str = "node") -> DataFrame:
    """Edges from each group's smallest member to its other members (src < dst)."""
    hub = members.groupBy(*group_cols).agg(F.min(node).alias("hub"))
    return members.join(hub, group_cols).select(F.col("hub").alias("src"), F.col(node).alias("dst")).filter(
        F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """Smallest reachable node of every node (``component``), by min-label propagation with pointer jumping.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` (either direction).
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.filter(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select(F.col(node).alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        offers = both.join(labels.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "label")
        stepped = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        # Pointer jumping: a node may also take its label's label.
        jumped = stepped.join(stepped.select(F.col("node").alias("label"), F.col("label").alias("label2")), "label", "left")
        new = jumped.select("node", F.least("label", F.coalesce("label2", "label")).alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").filter(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias(node), F.col("label").alias("component"), "size")


def weighted_pagerank_bipartite(memberships: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank over the graph in which two nodes are linked once per group they share.

    ``memberships`` holds distinct (group, node) rows. The weight of (u, v)
    is the number of shared groups, so u's out-weight w(u) is the sum over
    its groups of (group size - 1). With s(u) = rank(u) / w(u), v receives the
    sum of s over the other members of each of its groups.

    Nodes in no group of two or more are dangling; they receive nothing, so
    they all hold the same rank, which follows from the totals alone.

    Weights are the same in both directions, so the ranks solve a symmetric system,
    w s - damping * W s = base. Conjugate gradients need a fraction of the passes over
    the memberships that repeated spreading takes. What is left of the system is
    how much one more spreading would change each rank: that has to fall below ``tol``.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    all_nodes = nodes.select("node").distinct().checkpoint()
    n = all_nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node long, score double")
    # Groups are numbered anew: small numbers take less room in every shuffle.
    sizes = memberships.groupBy("group").agg(F.count(F.lit(1)).alias("k")).filter(F.col("k") >= 2).withColumn(
        "g", F.monotonically_increasing_id()).checkpoint()
    member = memberships.join(sizes, "group").select("g", "node", "k").checkpoint()
    linked = member.groupBy("node").agg(F.sum(F.col("k") - 1).cast("double").alias("w")).checkpoint()
    n_linked, total_weight = linked.agg(F.count(F.lit(1)), F.sum("w")).collect()[0]
    base = (1.0 - damping) / n / (1.0 - damping * (n - n_linked) / n)

    # Ranks in proportion to the weights are a near first guess, and their rest is known without a pass.
    guess = base * n_linked / ((1.0 - damping) * total_weight) if n_linked else 0.0
    state = linked.select("node", "w", F.lit(guess).alias("s"), (F.lit(base) - (1.0 - damping) * guess * F.col("w")).alias("rest"))
    state = state.withColumn("step", F.col("rest") / F.col("w"))
    measures = F.sum(F.col("rest") * F.col("rest") / F.col("w")), F.max(F.abs("rest"))
    square, change = state.agg(*measures).collect()[0]
    while n_linked and change >= tol:
        others = F.sum("step").over(Window.partitionBy("g")) - F.col("step")
        received = member.select("g", "node").join(state.select("node", "step"), "node").select("node", others.alias("x")).groupBy("node").agg(F.sum("x").alias("x"))
        # Read by both aggregates and by the next pass.
        spread = state.join(received, "node").withColumn("spread", F.col("w") * F.col("step") - damping * F.col("x")).drop("x").checkpoint()
        length = square / spread.agg(F.sum(F.col("step") * F.col("spread"))).collect()[0][0]
        moved = spread.select("node", "w", (F.col("s") + length * F.col("step")).alias("s"), (F.col("rest") - length * F.col("spread")).alias("rest"), "step")
        before = square
        square, change = moved.agg(*measures).collect()[0]
        state = moved.withColumn("step", F.col("rest") / F.col("w") + square / before * F.col("step"))
    scores = state.select("node", (F.col("w") * F.col("s")).alias("score"))
    return scores.unionByName(all_nodes.join(linked, "node", "left_anti").select("node", F.lit(base).alias("score")))
