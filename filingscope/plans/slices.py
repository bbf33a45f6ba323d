"""Jobs that write the first-seen table and the published slices, and jobs that return per-filing lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import slices
from ..session import new_work_dir
from ..sources.store import write_table
from .context import landed
from .publish import SLICE_FILES, write_slice


def _written_slice(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = f"{new_work_dir(spark, 'slice')}/{SLICE_FILES[name]}"
    write_slice(df, path)
    return spark.read.schema(df.schema).parquet(path)


def org_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Each organization's first appearance, written as a new first-seen table."""
    path = f"{new_work_dir(spark, 'first-seen')}/org_first_seen"
    write_table(landed(spark, folder).first_seen, path)
    return spark.read.parquet(path)


def flag_first_time(spark: SparkSession, folder: str) -> DataFrame:
    """Debut flag of every stored filing."""
    ctx = landed(spark, folder)
    return slices.flag_first_time(ctx.store.filings, ctx.store.clients, ctx.first_seen)


def filing_issue_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct issue codes per filing."""
    return slices.filing_issue_codes(landed(spark, folder).store.activities)


def filing_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct government bodies per filing."""
    return slices.filing_entities(landed(spark, folder).store.entities)


def filings_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The filings slice, written newest first."""
    return _written_slice(landed(spark, folder).filings_slice, "filings")


def activities_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The activities slice, written newest first."""
    return _written_slice(landed(spark, folder).activities_slice, "activities")
