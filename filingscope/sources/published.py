"""Reading a published dataset: the slices its manifest names, without the store or the landed tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from ..operators.topics import TopicDictionary, load_dictionary
from ..schemas import PROGRESS
from .landed import read_topic_dictionary

# What a reader needs of the manifest; a null posting time is left out of the file.
MANIFEST = ("files struct<filings string, activities string, org_first_seen string>, "
            "row_counts struct<filings bigint, activities bigint, org_first_seen bigint>, min_dt_posted string, max_dt_posted string, "
            "years_covered array<int>, first_time_reliable boolean")


@dataclass
class Published:
    """A published folder; offers its slices under the names that a landed folder has for them."""

    spark: SparkSession
    folder: str
    manifest: Row

    def slice(self, name: str) -> DataFrame:
        """The slice that the manifest lists as ``name``."""
        return self.spark.read.parquet(f"{self.folder}/{self.manifest['files'][name]}")

    @cached_property
    def filings_slice(self) -> DataFrame:
        return self.slice("filings")

    @cached_property
    def activities_slice(self) -> DataFrame:
        return self.slice("activities")

    @cached_property
    def first_seen(self) -> DataFrame:
        return self.slice("org_first_seen")

    @cached_property
    def progress(self) -> DataFrame:
        """The finished years as the loader state that says so."""
        return self.spark.createDataFrame([(f"backfill_done_{year}", "1") for year in self.manifest["years_covered"] or []], PROGRESS)

    @cached_property
    def dictionary_table(self) -> DataFrame:
        return read_topic_dictionary(self.spark, self.folder)

    @cached_property
    def dictionary(self) -> TopicDictionary:
        return load_dictionary(self.dictionary_table)


def open_published(spark: SparkSession, folder: str) -> Published | None:
    """The dataset published in ``folder``, or None if it holds no manifest."""
    try:
        return Published(spark, folder, spark.read.schema(MANIFEST).json(f"{folder}/manifest.json").first())
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
