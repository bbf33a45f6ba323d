"""Amended reports: which filing an amendment amends, and totals that count each report once.

A report is what one filer files for one organization (by the client's name key),
filing year and period. Its filings follow each other in order of posting, an
original before an amendment of the same moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .reports import with_client_key

REPORT_KEY = ["registrant_id", "name_key", "filing_year", "filing_period"]


def report_versions(filings_slice: DataFrame) -> tuple[DataFrame, DataFrame, Window]:
    """The filings that belong to a report, all others, and the window over a report's versions in order.

    Registrations, and filings without filer, organization, year, period or
    posting time, belong to none.
    """
    kind = F.coalesce("filing_type", F.lit(""))
    rows = with_client_key(filings_slice).withColumn("is_amendment", F.substring(kind, 2, 1) == "A")
    known = ~kind.startswith("R") & (F.coalesce("name_key", F.lit("")) != "") & F.col("dt_posted").isNotNull()
    for column in ("registrant_id", "filing_year", "filing_period"):
        known = known & F.col(column).isNotNull()
    return rows.filter(known), rows.filter(~known), Window.partitionBy(*REPORT_KEY).orderBy("dt_posted", "is_amendment", "filing_uuid")


def amendment_matching(filings_slice: DataFrame) -> DataFrame:
    """One row per amendment: the latest original posted before it, if any, and whether it is its report's latest version."""
    reports, others, order = report_versions(filings_slice)
    original = F.when(~F.col("is_amendment"), F.col("filing_uuid"))
    linked = reports.withColumns({
        "original_uuid": F.last(original, ignorenulls=True).over(order),
        "is_latest_version": F.lead("filing_uuid").over(order).isNull()})
    alone = others.withColumns({"original_uuid": F.lit(None).cast("string"), "is_latest_version": F.lit(True)})
    return linked.unionByName(alone).filter("is_amendment").select(
        F.col("filing_uuid").alias("amendment_uuid"), "original_uuid", *REPORT_KEY, "filing_type", "dt_posted", "is_latest_version")


def amendment_totals(filings_slice: DataFrame) -> DataFrame:
    """Income and expenses per organization and filing year, each report counted once, at its latest version.

    A filing directly followed by an amendment is superseded. An amended amount
    that is missing isn't made up for by the earlier one.
    """
    reports, others, order = report_versions(filings_slice)
    rows = reports.withColumn("old", F.coalesce(F.lead("is_amendment").over(order), F.lit(False))).unionByName(
        others.withColumn("old", F.lit(False))).filter("name_key != '' and filing_year is not null")
    total = lambda amount: F.sum(F.when(~F.col("old"), F.col(amount).cast("decimal(28,2)"))).cast("decimal(38,2)").alias(amount)
    return rows.groupBy("name_key", "filing_year").agg(
        F.count_if(~F.col("old")).alias("reports"), F.count_if("old").alias("superseded"), total("income"), total("expenses"))
