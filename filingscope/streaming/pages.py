"""Streaming page monitor: per-run page counts, refetches and count mismatches as pages land.

A stateful streaming aggregation keeps, per (run, page), the number of
fetch rows and the largest reported result count; each micro-batch writes
the groups it updated as a delta. The current per-page table is the newest
delta's row for every page; the per-run report joins it with the filings
actually landed per page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.latest import latest_per_key
from ..sources.landed import stream_files
from .versioned import commit, committed_batches, delta_path


def _write_pages(spark: SparkSession, root: str, updates: DataFrame, batch_id: int) -> None:
    updates.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
        delta_path(root, batch_id))
    commit(spark, root, batch_id)


def stream_page_counts(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> str:
    """Run the page-log stream over ``source``; returns ``root`` (read it with ``current_pages``)."""
    per_page = stream_files(spark, schemas.PAGE_LOG, source, files_per_batch).groupBy("run_no", "page_no").agg(
        F.count(F.lit(1)).alias("log_rows"), F.max("n_results").alias("max_n"))
    query = (per_page.writeStream.outputMode("update")
             .foreachBatch(lambda df, bid: _write_pages(spark, root, df, bid))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return root


def current_pages(spark: SparkSession, root: str) -> DataFrame:
    """Per (run, page): the newest committed counts."""
    batches = committed_batches(spark, root)
    if not batches:
        raise RuntimeError("the page stream committed nothing")
    rows = spark.read.parquet(*[delta_path(root, b) for b in batches])
    return latest_per_key(rows, ["run_no", "page_no"], order=("_batch",)).drop("_batch")


def run_report(per_page: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per run: distinct pages, refetches, missing page numbers and pages whose counts disagree."""
    landed = arrivals.groupBy("run_no", "page_no").agg(F.count_distinct("position").alias("landed"))
    pages = per_page.join(landed, ["run_no", "page_no"], "left").withColumn(
        "landed", F.coalesce("landed", F.lit(0)))
    return pages.groupBy("run_no").agg(
        F.count_distinct("page_no").alias("pages"),
        F.sum(F.col("log_rows") - 1).cast("bigint").alias("refetches"),
        (F.max("page_no") - F.count_distinct(F.when(F.col("page_no") >= 1, F.col("page_no")))).cast("bigint").alias("missing"),
        F.count_distinct(F.when(F.col("max_n") != F.col("landed"), F.col("page_no"))).alias("mismatched"),
    )
