"""Topic jobs: keyword matching, masking, tagging and dictionary tuning over a landed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.text import code, phrase, term
from ..operators import reports, topics
from ..operators.slices import activity_topic_lists as _activity_topic_lists
from ..session import new_work_dir
from ..sources.store import write_table
from .context import landed

# Keyword search used by the keyword-matching job: steel trade remedies and R&D credits.
STEEL_KEYWORDS = ["steel", "safeguard duty", "r&d credit"]
STEEL_CODES = ["TRF", "TRA"]


def match_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Activities mentioning steel, a safeguard duty or an R&D credit under trade codes."""
    acts = landed(spark, folder).store.activities
    return topics.match_keywords(acts, STEEL_KEYWORDS, STEEL_CODES).select(
        "activity_id", "filing_uuid", "general_issue_code")


def mask_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Masked copy of each activity's text for every topic with strip patterns."""
    ctx = landed(spark, folder)
    return topics.mask_phrases(ctx.store.activities, ctx.dictionary)


def tag_topics(spark: SparkSession, folder: str) -> DataFrame:
    """The activity_topics table, rebuilt in full from the dictionary and written."""
    path = f"{new_work_dir(spark, 'tags')}/activity_topics"
    write_table(landed(spark, folder).tags, path)
    return spark.read.parquet(path).select("activity_id", "topic_key")


def topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged activities per topic and the total number of tags."""
    return topics.topic_counts(landed(spark, folder).tags)


def activity_topic_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted topic list of every tagged activity."""
    return _activity_topic_lists(landed(spark, folder).tags)


def topic_keyword_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic keyword: tagged activities it matches and those only it explains."""
    ctx = landed(spark, folder)
    return topics.keyword_hits(ctx.store.activities, ctx.dictionary)


def steel_or_forest_query():
    """(code TRF AND steel AND NOT aluminum) OR the phrase 'forest management'."""
    return (code("TRF") & term("steel") & ~term("aluminum")) | phrase("forest management")


def search_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Activities matching the boolean steel-or-forest search."""
    acts = landed(spark, folder).store.activities
    return acts.filter(steel_or_forest_query()).select("activity_id", "filing_uuid")


def topic_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of topics tagged on the same activities."""
    return reports.topic_cooccurrence(landed(spark, folder).tags)


def untagged_activity_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Issue codes and the share of their activities the dictionary leaves untagged."""
    return reports.untagged_activity_codes(landed(spark, folder).tagged_activities)


def retag_after_dictionary_change(spark: SparkSession, folder: str) -> DataFrame:
    """Tags added or removed when 'semiconductors' loses 'fab' and 'ports' loses its strip patterns."""
    ctx = landed(spark, folder)
    edited = ctx.dictionary.without_keyword("semiconductors", "fab").without_strip_patterns("ports")
    return reports.retag_diff(ctx.store.activities, ctx.dictionary, edited)
