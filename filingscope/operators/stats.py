"""Exact grouped medians that stay skew-safe, and robust outlier scores built on them.

A median per group normally needs the whole group sorted in one task. Here
each group's median is first bracketed with ``percentile_approx`` (a
mergeable sketch, combined map-side), then only the values inside the
bracket are counted exactly: a group holding a third of all rows
contributes a small slice of its values to the final, sorted step.
Groups whose bracket misses the middle ranks (never expected, given the
sketch's rank guarantee) fall back to their full value counts, so the
result is always exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

SKETCH_ACCURACY = 1000
BRACKET = 3.0 / SKETCH_ACCURACY


def grouped_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for even counts)."""
    keys = list(keys)
    rows = df.select(*keys, F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    lo_q, hi_q = max(0.0, 0.5 - BRACKET), min(1.0, 0.5 + BRACKET)
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [lo_q, hi_q], SKETCH_ACCURACY).alias("b"))
    # One row per group, written before it is used again: otherwise all steps up to the
    # result meet in the same tasks, each with buffers of its own.
    stats = checkpointed(stats.select(*keys, "n", F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi"),
                         F.floor((F.col("n") - 1) / 2).alias("k1"), F.floor(F.col("n") / 2).alias("k2")))
    tagged = rows.join(stats, keys)
    below = tagged.groupBy(*keys).agg(F.sum((F.col("v") < F.col("lo")).cast("long")).alias("below"),
                                      F.sum(((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))).cast("long")).alias("inside"))
    checked = checkpointed(stats.join(below, keys).withColumn(
        "ok", (F.col("below") <= F.col("k1")) & (F.col("below") + F.col("inside") > F.col("k2"))))
    # Value counts inside the bracket (or of the whole group when the bracket missed).
    sel = tagged.join(checked.select(*keys, "ok", "below"), keys).filter(
        ~F.col("ok") | ((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))))
    counts = sel.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c"), F.first("ok").alias("ok"),
                                         F.first("below").alias("below"))
    w = Window.partitionBy(*keys).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offset = F.when(F.col("ok"), F.col("below")).otherwise(F.lit(0))
    ranked = counts.withColumn("end", F.sum("c").over(w) + offset).withColumn("start", F.col("end") - F.col("c"))
    ranked = ranked.join(stats.select(*keys, "k1", "k2"), keys)
    pick = ranked.groupBy(*keys).agg(
        F.min(F.when((F.col("start") <= F.col("k1")) & (F.col("k1") < F.col("end")), F.col("v"))).alias("m1"),
        F.min(F.when((F.col("start") <= F.col("k2")) & (F.col("k2") < F.col("end")), F.col("v"))).alias("m2"))
    return checkpointed(pick.select(*keys, ((F.col("m1") + F.col("m2")) / 2).alias(out)))


def median_and_mad(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Exact median and median absolute deviation of ``value`` per group."""
    keys = list(keys)
    med = grouped_median(df, keys, value, "median")
    dev = df.join(med, keys).select(*keys, F.abs(F.col(value) - F.col("median")).alias("dev"))
    mad = grouped_median(dev, keys, "dev", "mad")
    return med.join(mad, keys)


def filing_amount_anomalies(filings_slice: DataFrame, min_filings: int = 8, threshold: float = 5.0) -> DataFrame:
    """Filings whose amount exceeds the filer's median by more than ``threshold`` MADs."""
    amounts = filings_slice.select(
        "filing_uuid", "registrant_id", F.coalesce("income", "expenses").alias("amount")).filter(
        F.col("amount").isNotNull() & F.col("registrant_id").isNotNull())
    counts = amounts.groupBy("registrant_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_filings)
    # Materialized once: the median, the deviations and the final filter all read it.
    eligible = checkpointed(amounts.join(counts.select("registrant_id"), "registrant_id"))
    robust = median_and_mad(eligible, ["registrant_id"], "amount")
    flagged = eligible.join(robust, "registrant_id").filter(
        (F.col("mad") > 0) & (F.col("amount") > F.col("median") + threshold * F.col("mad")))
    return flagged.select("filing_uuid", "registrant_id", "amount", "median",
                          ((F.col("amount") - F.col("median")) / F.col("mad")).alias("score"))
