"""The prefix trie of conversations: which turns they share from the start, and what sharing them saves.

A node is a distinct sequence of first turns. It is named by the smallest
conversation that starts with it and its depth, so its ancestors are found by
looking that conversation up at smaller depths.

Sums over subtrees come from a centroid decomposition. In each round every
component of the tree loses its centroid, the deepest node with at least half of
the component's weight below it; the sum below the centroid is added to the nodes on
the path from there to the component's top; and what is left falls apart into components of at
most half the weight. So the number of rounds grows with the logarithm of the
number of turns, however deep or lopsided the tree is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .running import in_stretches, running_totals

LOW_HALF = 0xFFFFFFFF
PREFIX = ["a", "b", "c", "d"]


def halves(seed: int, *parts: Column) -> list[Column]:
    """A 64-bit hash as two numbers of 32 bits, which can be added up without overflow."""
    value = F.xxhash64(F.lit(seed), *parts)
    return [value.bitwiseAND(F.lit(LOW_HALF)), F.shiftrightunsigned(value, 32)]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """For each turn what tells its conversation up to there from others: conv_id, depth, prefix, n_bytes.

    A prefix is told by sums over its turns of 128-bit hashes of place, role and text.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    short = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    order = [F.asc_nulls_first("turn"), "digest"]
    placed = running_totals(in_stretches(short, "conv_id", *order), "conv_id", order, {"depth": F.lit(1)})
    hashes = [*halves(1, F.col("depth"), F.col("digest")), *halves(2, F.col("depth"), F.col("digest"))]
    summed = running_totals(checkpointed(placed), "conv_id", ["depth"], dict(zip(PREFIX, hashes)))
    return summed.select("conv_id", "depth", F.struct(*[F.col(c).bitwiseAND(F.lit(LOW_HALF)).alias(c) for c in PREFIX]).alias("prefix"), "n_bytes")


def ids_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``end`` ids, ascending and comma-joined. The ids stream by: none are held."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, sha = None, None
        for batch in batches:
            done = []
            for node, ids in batch.groupby(["node", "depth"], sort=False)["end"]:
                text = ",".join(map(str, ids)).encode()
                if node == at:
                    sha.update(b"," + text)
                    continue
                if sha:
                    done.append((*at, sha.hexdigest()))
                at, sha = node, hashlib.sha256(text)
            yield pd.DataFrame(done, columns=["node", "depth", "ends_sha256"])
        if sha:
            yield pd.DataFrame([(*at, sha.hexdigest())], columns=["node", "depth", "ends_sha256"])

    return ends.repartition("node", "depth").sortWithinPartitions("node", "depth", "end").mapInPandas(digest, "node long, depth long, ends_sha256 string")


def subtree_sums(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """Each node with the sums of ``values`` over its subtree, itself left out.

    ``nodes`` has node, depth, weight (positive, summed over the subtree) and the values;
    ``paths`` has the node and its parent at each depth of the conversations that name nodes.
    """
    root = nodes.where("depth = 0").select(F.col("node").alias("top"), F.lit(0).cast("long").alias("top_depth"))
    component, columns = ["top", "top_depth"], ["node", "depth", "weight", *values]
    open_ = checkpointed(nodes.select(*columns).join(F.broadcast(root)))
    steps = paths.select(F.col("conv_id").alias("of"), F.col("depth").alias("at"), F.col("node").alias("child"), "parent")
    added = nodes.select("node", "depth", *[F.lit(0).cast("long").alias(v) for v in values])
    while not open_.isEmpty():
        wholes = open_.where("node = top AND depth = top_depth").select(*component, F.col("weight").alias("whole"))
        # Two subtrees can't both hold half of the weight, so the nodes that do are a path from the top down.
        # They are few; dealing them anew lets Spark split the join where a component is large.
        centres = open_.join(wholes, component).where("2 * weight >= whole").repartition("node", "depth").groupBy(*component).agg(
            F.max(F.struct("depth", "node", "weight")).alias("centre"), F.max("whole").alias("whole"))
        placed = checkpointed(
            open_.join(centres, component)
            .join(steps, (F.col("node") == F.col("of")) & (F.col("centre.depth") + 1 == F.col("at")), "left")
            .withColumn("is_centre", (F.col("node") == F.col("centre.node")) & (F.col("depth") == F.col("centre.depth")))
            .withColumn("below", (F.col("depth") > F.col("centre.depth")) & F.coalesce(F.col("parent") == F.col("centre.node"), F.lit(False)))
            .withColumn("on_path", 2 * F.col("weight") >= F.col("whole")))
        sums = placed.where("below OR is_centre").groupBy(*component).agg(*[F.sum(v).alias(f"all_{v}") for v in values])
        added = added.unionByName(placed.where("on_path").join(sums, component).select(
            "node", "depth", *[(F.col(f"all_{v}") - F.when(F.col("is_centre"), F.col(v)).otherwise(0)).alias(v) for v in values]))
        open_ = placed.where("NOT is_centre").select(
            "node", "depth", (F.col("weight") - F.when(F.col("on_path"), F.col("centre.weight")).otherwise(0)).alias("weight"), *values,
            F.when(F.col("below"), F.col("child")).otherwise(F.col("top")).alias("top"),
            F.when(F.col("below"), F.col("centre.depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"))
    return added.groupBy("node", "depth").agg(*[F.sum(v).alias(v) for v in values])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix trie of ``turns`` (conv_id, turn, role, text), from the root without a text at depth 0.

    Returns for each node conv_id (the smallest member), depth, parent_conv_id (null for the root),
    n_convs (members), n_children, n_leaves (childless nodes of its subtree), saved_tokens (over its
    subtree, the UTF-8 bytes of a node's last text for every member but one) and ends_sha256
    (over the ids of members that end there).

    ``conversations`` may name more conv_ids, whose conversations have no turns. Turns
    go by their number, null first; those with the same number by a digest of role and text. A
    null role or text is an empty one, and turns without a conv_id belong to no
    conversation. Without any conversation there are no nodes.
    """
    prefixes = checkpointed(turn_prefixes(turns))
    ids = prefixes.select("conv_id", "depth")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(0).cast("long").alias("depth")))
    lengths = checkpointed(ids.groupBy("conv_id").agg(F.max("depth").alias("turns")))
    no_turns = F.struct(*[F.lit(0).cast("long").alias(c) for c in PREFIX])
    roots = lengths.select("conv_id", F.lit(0).cast("long").alias("depth"), no_turns.alias("prefix"), F.lit(0).cast("long").alias("n_bytes"), "turns")
    members = checkpointed(prefixes.join(lengths, "conv_id").unionByName(roots))
    nodes = checkpointed(members.groupBy("depth", "prefix").agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.min("n_bytes").alias("n_bytes"), F.sum(F.col("turns") - F.col("depth") + 1).alias("weight")))

    named = nodes.select("depth", "prefix", "node")
    known = checkpointed(members.join(nodes.select(F.col("node").alias("conv_id")).distinct(), "conv_id", "left_semi").join(
        named, ["depth", "prefix"]).select("conv_id", "depth", "node"))
    above = known.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    paths = checkpointed(known.join(above, ["conv_id", "depth"], "left"))
    nodes = nodes.join(paths.where("conv_id = node").select("node", "depth", "parent"), ["node", "depth"])
    children = nodes.groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = checkpointed(nodes.join(children, ["node", "depth"], "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "leaves": F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("n_bytes")}))

    below = subtree_sums(nodes, paths, ["leaves", "saved"]).withColumnsRenamed({"leaves": "leaves_below", "saved": "saved_below"})
    ends = members.where("depth = turns").join(named, ["depth", "prefix"]).select("node", "depth", F.col("conv_id").alias("end"))
    return nodes.join(below, ["node", "depth"]).join(ids_digests(ends), ["node", "depth"], "left").select(
        F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        (F.col("leaves") + F.col("leaves_below")).alias("n_leaves"), (F.col("saved") + F.col("saved_below")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
