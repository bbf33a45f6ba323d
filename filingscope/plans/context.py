"""Lazy building blocks shared by the jobs: the store, tags, first-seen and slices of a landed folder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.flatten import Store, build_store
from ..operators.slices import activities_slice, filings_slice, org_first_seen
from ..operators.topics import TopicDictionary, load_dictionary, tag_topics, with_topics
from ..sources.landed import read_arrivals, read_page_log, read_progress, read_topic_dictionary
from ..sources.published import Published, open_published


@dataclass
class Landed:
    """Landed tables of one folder and everything derived from them, built on first use."""

    spark: SparkSession
    folder: str

    @cached_property
    def arrivals(self) -> DataFrame:
        return read_arrivals(self.spark, self.folder)

    @cached_property
    def page_log(self) -> DataFrame:
        return read_page_log(self.spark, self.folder)

    @cached_property
    def progress(self) -> DataFrame:
        return read_progress(self.spark, self.folder)

    @cached_property
    def dictionary_table(self) -> DataFrame:
        return read_topic_dictionary(self.spark, self.folder)

    @cached_property
    def dictionary(self) -> TopicDictionary:
        return load_dictionary(self.dictionary_table)

    @cached_property
    def store(self) -> Store:
        """The store as lazy DataFrames: a job computes only the tables and columns it uses."""
        return build_store(self.arrivals)

    @cached_property
    def tagged_activities(self) -> DataFrame:
        """Stored activities with their sorted topic list as a column."""
        return with_topics(self.store.activities, self.dictionary)

    @cached_property
    def tags(self) -> DataFrame:
        """The activity_topics table: one row per (activity, topic), with filing_uuid."""
        return tag_topics(self.store.activities, self.dictionary)

    @cached_property
    def first_seen(self) -> DataFrame:
        return org_first_seen(self.store.filings, self.store.clients)

    @cached_property
    def filings_slice(self) -> DataFrame:
        return filings_slice(self.store, self.first_seen)

    @cached_property
    def activities_slice(self) -> DataFrame:
        return activities_slice(self.store, self.tagged_activities)


def landed(spark: SparkSession, folder: str) -> Landed:
    return Landed(spark, folder)


def opened(spark: SparkSession, folder: str) -> Landed | Published:
    """The slices of a folder: those published there or, where there are none, those of its landed tables."""
    return open_published(spark, folder) or Landed(spark, folder)


def contract(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project to the public column list (drops internal helper columns)."""
    return df.select(*[F.col(c) for c in columns])
