"""Alerts for organizations that take up a topic, raised while filings land.

Filings land in arrival order. Each micro-batch finds the first arrival of every
topic and organization in it and keeps those pairs that no earlier batch had. A
batch that is stopped and replayed finds the same pairs again and writes them in the
same place, so no alert is lost or raised twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.keys import name_key
from ..functions.parse import is_blank
from ..operators.topics import TopicDictionary, topics_column
from ..sources.landed import read_page_log, stream_files, stream_path, table_path
from ..sources.store import write_table
from .versioned import commit, committed_batches, delta_path, latest_snapshot, record_snapshot, snapshot_path

PAIRS = "topic_key string, name_key string, run_no long, page_no int, position int, filing_uuid string, is_alert boolean"


def first_mentions(arrivals: DataFrame, dictionary: TopicDictionary) -> DataFrame:
    """The first arrival of each topic and organization; every version of a filing counts as it landed."""
    place = [*schemas.ARRIVAL_ORDER, "filing_uuid"]
    activities = arrivals.where(~is_blank(F.col("filing_uuid"))).select(
        *place, name_key(F.col("client.name")).alias("name_key"), F.explode("lobbying_activities").alias("a")).where("name_key != ''")
    topics = topics_column(dictionary, F.col("a.description"), F.col("a.general_issue_code"))
    return activities.select(*place, "name_key", F.explode(topics).alias("topic_key")).groupBy("topic_key", "name_key").agg(
        F.min(F.struct(*place)).alias("first")).select("topic_key", "name_key", "first.*")


def known_pairs(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """All topics and organizations met so far, or before a batch, with their first arrival."""
    through = latest_snapshot(spark, root)
    folders = [] if through is None else [snapshot_path(root, through)]
    folders += [delta_path(root, b) for b in committed_batches(spark, root) if (through is None or b > through) and (before is None or b < before)]
    return spark.read.schema(PAIRS).parquet(*folders) if folders else spark.createDataFrame([], PAIRS)


def raise_alerts(batch: DataFrame, batch_id: int, folder: str, root: str, dictionary: TopicDictionary, compact_every: int) -> None:
    """Write the pairs that are new in this batch; those from a backfill run are known from now on, but no news."""
    spark = batch.sparkSession
    known = known_pairs(spark, root, before=batch_id)
    history = read_page_log(spark, folder).where("run_kind = 'backfill'").select("run_no", F.lit(False).alias("is_news")).distinct()
    new = first_mentions(batch, dictionary).join(known.select("topic_key", "name_key"), ["topic_key", "name_key"], "left_anti").join(history, "run_no", "left")
    write_table(new.withColumn("is_alert", F.coalesce("is_news", F.lit(True))).drop("is_news"), delta_path(root, batch_id))
    commit(spark, root, batch_id)
    # A replayed batch may have its snapshot already, which must not be written while it is read.
    if (batch_id + 1) % compact_every == 0 and latest_snapshot(spark, root) != batch_id:
        write_table(known_pairs(spark, root), snapshot_path(root, batch_id))
        record_snapshot(spark, root, batch_id)


def stream_alerts(spark: SparkSession, folder: str, root: str, dictionary: TopicDictionary, files_per_batch: int | None = None, compact_every: int = 20) -> DataFrame:
    """Run the stream over what landed in ``folder`` since the last call with this ``root``; returns all alerts so far."""
    arrivals = stream_files(spark, schemas.ARRIVAL, stream_path(table_path(folder, "filing_arrivals")), files_per_batch)
    query = (arrivals.writeStream
             .foreachBatch(lambda batch, batch_id: raise_alerts(batch, batch_id, folder, root, dictionary, compact_every))
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return known_pairs(spark, root).where("is_alert").drop("is_alert")
