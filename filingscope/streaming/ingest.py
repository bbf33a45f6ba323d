"""Streaming ingest: land filings into the normalized store as they arrive.

Arrivals are read with Structured Streaming from a folder of landed Parquet
files. Each micro-batch (``foreachBatch``) flattens only its own rows into
the seven tables plus tags and writes them as a delta, so a batch costs
time in proportion to the batch, not to the store. The current store is
resolved on read: per key the latest arrival by (run, page, position) wins,
and children follow the winning version of their filing, taken from one
delta only. That resolution is order-independent, so any split into
batches, a replayed batch or a restart (the checkpoint replays the
uncommitted batch) gives the same tables. Every ``compact_every`` batches
the deltas are folded into a snapshot by the same rule, so reads stay short. No watermark is used: a late,
older filing is merged like any other, and a backfilled year can still move
an organization's debut earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from .. import schemas
from ..operators.flatten import TABLE_NAMES, Store, build_store, extract_registrants
from ..operators.latest import latest_per_key
from ..operators.topics import TopicDictionary, tag_topics
from ..sources.landed import stream_files
from ..sources.store import write_store, write_table
from .versioned import (commit, committed_batches, delta_path, latest_snapshot, record_snapshot,
                        snapshot_path)


def write_delta(spark: SparkSession, root: str, batch: DataFrame, batch_id: int,
                dictionary: TopicDictionary | None, compact_every: int = 0) -> None:
    """Flatten one micro-batch into a delta of the seven tables (and tags), then commit it.

    Every ``compact_every`` batches the deltas so far are folded into a snapshot.
    """
    # Written once and read back: each table then reads only its own columns, and the whole rows needn't fit in memory.
    write_table(batch, f"{delta_path(root, batch_id)}/arrivals")
    batch = spark.read.schema(batch.schema).parquet(f"{delta_path(root, batch_id)}/arrivals")
    store = build_store(batch)._replace(registrants=extract_registrants(batch))
    stamp = F.lit(batch_id).cast("bigint")
    stamped = Store(*[df.withColumn("_batch", stamp) for df in store])
    tags = None if dictionary is None else tag_topics(store.activities, dictionary).withColumn("_batch", stamp)
    write_store(stamped, delta_path(root, batch_id), tags)
    commit(spark, root, batch_id)
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact(spark, root)


def _sources(spark: SparkSession, root: str) -> list[str]:
    """Folders to resolve: the newest snapshot, then the committed deltas after it."""
    through = latest_snapshot(spark, root)
    batches = [b for b in committed_batches(spark, root) if through is None or b > through]
    folders = [] if through is None else [snapshot_path(root, through)]
    folders += [delta_path(root, b) for b in batches]
    if not folders:
        raise RuntimeError("the stream committed no batch")
    return folders


def _union(spark: SparkSession, folders: list[str], table: str) -> DataFrame:
    return spark.read.parquet(*[f"{f}/{table}" for f in folders])


def _winning_children(children: DataFrame, winners: DataFrame) -> DataFrame:
    return children.join(winners, ["filing_uuid", "_version", "_batch"], "left_semi")


def _resolve(spark: SparkSession, folders: list[str]) -> tuple[Store, DataFrame | None]:
    """Resolve deltas by arrival order, keeping ``_batch`` so the result can be folded again."""
    t = {name: _union(spark, folders, name) for name in TABLE_NAMES}
    # Ties on the version (one arrival landed in two batches) go to the earlier batch.
    order = ("_version", -F.col("_batch"))
    filings = latest_per_key(t["filings"], ["filing_uuid"], order=order)
    winners = filings.select("filing_uuid", "_version", "_batch")
    store = Store(
        registrants=latest_per_key(t["registrants"], ["registrant_id"], order=order),
        clients=latest_per_key(t["clients"], ["client_id"], order=order),
        filings=filings,
        activities=_winning_children(t["lobbying_activities"], winners),
        entities=_winning_children(t["activity_government_entities"], winners),
        lobbyists=latest_per_key(t["lobbyists"], ["lobbyist_id"], order=order),
        activity_lobbyists=_winning_children(t["activity_lobbyists"], winners),
    )
    try:
        all_tags = _union(spark, folders, "activity_topics")
    except AnalysisException:
        # Deltas written without a dictionary carry no tag table.
        return store, None
    return store, _winning_children(all_tags, winners)


def compact(spark: SparkSession, root: str) -> None:
    """Fold the newest snapshot and every committed delta into a new snapshot.

    The snapshot keeps each row's version and batch, so later deltas resolve
    against it exactly as against the deltas it replaces; it is written to a
    new folder and recorded only once complete.
    """
    through = max(committed_batches(spark, root))
    store, tags = _resolve(spark, _sources(spark, root))
    write_store(store, snapshot_path(root, through), tags)
    record_snapshot(spark, root, through)


def current_store(spark: SparkSession, root: str) -> tuple[Store, DataFrame | None]:
    """The store (and tags, when tagged) resolved from the newest snapshot and later deltas."""
    store, tags = _resolve(spark, _sources(spark, root))
    return Store(*[df.drop("_batch") for df in store]), None if tags is None else tags.drop("_batch")


def stream_store(spark: SparkSession, source: str, root: str, dictionary: TopicDictionary | None = None,
                 files_per_batch: int | None = None, compact_every: int = 20) -> str:
    """Run the ingest stream over everything landed in ``source``; returns ``root``.

    ``root`` holds the checkpoint and the deltas; calling again with the same
    root resumes where the previous run stopped. Read the result with
    ``current_store(spark, root)``.
    """
    query = (stream_files(spark, schemas.ARRIVAL, source, files_per_batch).writeStream
             .foreachBatch(lambda df, bid: write_delta(spark, root, df, bid, dictionary, compact_every))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return root
