"""Reading and writing the normalized store as a folder of Parquet tables.

A store version is written to a new folder and never over its own input;
readers open a folder only after all of its tables are written (the
``_STORE_COMPLETE`` marker table is written last).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.flatten import TABLE_NAMES, Store

MARKER = "_STORE_COMPLETE"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).option("compression", "zstd").parquet(path)


def write_store(store: Store, folder: str, tags: DataFrame | None = None) -> None:
    """Write the seven tables (and optionally the tag table), then the completion marker."""
    for name, df in zip(TABLE_NAMES, store):
        write_table(df, f"{folder}/{name}")
    if tags is not None:
        write_table(tags, f"{folder}/activity_topics")
    spark = store.filings.sparkSession
    spark.range(1).write.mode("overwrite").parquet(f"{folder}/{MARKER}")


def read_store(spark: SparkSession, folder: str) -> Store:
    spark.read.parquet(f"{folder}/{MARKER}")  # fails when the version is incomplete
    return Store(*[spark.read.parquet(f"{folder}/{name}") for name in TABLE_NAMES])


def read_tags(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/activity_topics")
