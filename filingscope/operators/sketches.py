"""Approximate reports for dashboards over the full history, built on mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def approx_topic_clients_by_year(activities_slice: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clients per topic and filing year (HyperLogLog++, map-side merged)."""
    rows = activities_slice.filter(F.col("filing_year").isNotNull()).select(
        "filing_year", "client_id", F.explode("topics").alias("topic_key"))
    return rows.groupBy("topic_key", "filing_year").agg(
        F.approx_count_distinct("client_id", rsd).alias("clients"))


def approx_amount_quantiles(filings_slice: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of income and expenses per filing year."""
    rows = filings_slice.filter(F.col("filing_year").isNotNull()).select(
        "filing_year",
        F.explode(F.array(F.struct(F.lit("income").alias("measure"), F.col("income").alias("value")),
                          F.struct(F.lit("expenses").alias("measure"), F.col("expenses").alias("value")))).alias("m"))
    rows = rows.select("filing_year", "m.measure", "m.value").filter(F.col("value").isNotNull())
    agg = rows.groupBy("filing_year", "measure").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("filing_year", "measure", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def description_key(text):
    """Comparison key of a description: trimmed, white space runs collapsed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def approx_top_descriptions(activities_slice: DataFrame, k: int = 50) -> DataFrame:
    """The k most repeated description texts with their counts.

    Texts (up to several kB each) are counted under a 128-bit fingerprint, so
    the shuffle moves fixed-size keys and partial counts, never the texts;
    only the k winning fingerprints are joined back to a text. A fingerprint
    collision could only raise a count.
    """
    keyed = activities_slice.filter(F.col("description").isNotNull()).select(
        description_key(F.col("description")).alias("description_key"))
    fp = F.struct(F.xxhash64("description_key").alias("h1"), F.hash("description_key").alias("h2"),
                  F.length("description_key").alias("len"))
    counts = keyed.groupBy(fp.alias("fp")).agg(F.count(F.lit(1)).alias("approx_count"))
    # The k winners are materialized once; both joins below read them.
    top = checkpointed(counts.orderBy(F.desc("approx_count"), F.asc("fp")).limit(k))
    texts = keyed.withColumn("fp", fp).join(F.broadcast(top.select("fp")), "fp").groupBy("fp").agg(
        F.min("description_key").alias("description_key"))
    return top.join(texts, "fp").select("description_key", "approx_count")
