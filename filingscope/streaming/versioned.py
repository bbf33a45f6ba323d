"""Delta folders with a commit log, for micro-batch outputs that survive restarts and replays.

Each micro-batch writes only its own delta to a folder named after its batch
id (overwritten if the batch is retried), then appends the id to a small
commit log. Readers take the deltas of committed ids only, so a crash
between writing and committing leaves no trace, and a replayed batch
rewrites the same folder. Because every consumer resolves the deltas by
arrival order (the latest arrival wins a key), the order in which deltas
were written does not matter.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def log_path(root: str) -> str:
    return f"{root}/_commits"


def delta_path(root: str, batch_id: int) -> str:
    return f"{root}/deltas/batch={batch_id}"


def snapshot_path(root: str, through: int) -> str:
    return f"{root}/snapshots/through={through}"


def latest_snapshot(spark: SparkSession, root: str) -> int | None:
    """Batch id up to which the newest completed snapshot folds all deltas, if any."""
    try:
        log = spark.read.parquet(f"{root}/_snapshots")
    except AnalysisException:
        return None
    row = log.agg(F.max("through").alias("t")).collect()[0]
    return None if row["t"] is None else int(row["t"])


def record_snapshot(spark: SparkSession, root: str, through: int) -> None:
    """Record that the snapshot folding deltas up to ``through`` is completely written."""
    spark.range(1).select(F.lit(through).cast("bigint").alias("through")).write.mode("append").parquet(
        f"{root}/_snapshots")


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Committed batch ids (a handful of numbers: one per micro-batch)."""
    try:
        log = spark.read.parquet(log_path(root))
    except AnalysisException:
        return []
    return sorted(r["batch_id"] for r in log.select("batch_id").distinct().collect())


def commit(spark: SparkSession, root: str, batch_id: int) -> None:
    """Record that the delta of ``batch_id`` is completely written."""
    spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id")).write.mode("append").parquet(log_path(root))
