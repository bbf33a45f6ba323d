"""Report jobs. Those that need only the slices also take a published folder, and then read nothing else."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import contacts, reports, terms
from ..operators.coverage import year_coverage as _year_coverage
from .context import landed, opened
from .topics import steel_or_forest_query

TREND_TOPIC = "semiconductors"
CLIENTS_TOPIC = "drug_costs"


def year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Fully backfilled years and whether first-time flags can be trusted."""
    return _year_coverage(opened(spark, folder).progress)


def topic_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Semiconductor lobbying per filing year and period, uncovered years as gaps."""
    ctx = opened(spark, folder)
    return reports.topic_trend(ctx.activities_slice, ctx.progress, TREND_TOPIC)


def topic_trend_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly totals for every topic of the dictionary."""
    ctx = opened(spark, folder)
    return reports.topic_trend_yearly(ctx.activities_slice, ctx.progress, ctx.dictionary_table)


def topic_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 organizations behind drug-cost lobbying."""
    return reports.topic_clients(opened(spark, folder).activities_slice, CLIENTS_TOPIC, 20)


def topic_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Everything the top drug-cost organization filed on the topic, newest first."""
    sl = opened(spark, folder).activities_slice
    top = reports.topic_clients(sl, CLIENTS_TOPIC, 1).select("name_key")
    return reports.topic_drilldown(sl, CLIENTS_TOPIC, top)


def browse_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Trade filings of 2015-2024 reporting at least 50,000, newest 100 first."""
    ctx = opened(spark, folder)
    predicate = (F.col("filing_year").between(2015, 2024)
                 & F.coalesce(F.array_contains("issue_codes", "TRF"), F.lit(False))
                 & ((F.col("income") >= 50000) | (F.col("expenses") >= 50000)))
    return reports.browse_filings(ctx.filings_slice, _year_coverage(ctx.progress), predicate, 100)


def search_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly trend of the steel-or-forest search."""
    ctx = landed(spark, folder)
    matches = ctx.store.activities.filter(steel_or_forest_query())
    return reports.search_trend(matches, ctx.store.filings, ctx.progress)


def new_orgs_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Organizations debuting per year and first-time filings."""
    ctx = opened(spark, folder)
    return reports.new_orgs_by_year(ctx.first_seen, ctx.filings_slice)


def reported_amounts_by_client_year(spark: SparkSession, folder: str) -> DataFrame:
    """Income and expenses per organization and year."""
    return reports.reported_amounts_by_client_year(opened(spark, folder).filings_slice)


def registrant_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Per filing firm: clients, filings, years and topic activity."""
    ctx = opened(spark, folder)
    return reports.registrant_portfolio(ctx.filings_slice, ctx.activities_slice)


def orgs_with_several_firms(spark: SparkSession, folder: str) -> DataFrame:
    """Organizations using two or more filing firms in one year."""
    return reports.orgs_with_several_firms(opened(spark, folder).filings_slice)


def topic_lobbyists(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 lobbyists per topic."""
    ctx = landed(spark, folder)
    return reports.topic_lobbyists(ctx.tags, ctx.store.activity_lobbyists, ctx.store.lobbyists, 10)


def entity_topic_year(spark: SparkSession, folder: str) -> DataFrame:
    """Government bodies contacted per topic and year."""
    ctx = landed(spark, folder)
    return reports.entity_topic_year(ctx.tags, ctx.store.entities, ctx.activities_slice)


def issue_code_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Activities per cleaned issue code and year."""
    return reports.issue_code_trend(opened(spark, folder).activities_slice)


def topic_trend_by_client_state(spark: SparkSession, folder: str) -> DataFrame:
    """Topic activity per filing year and client state, uncovered years as gaps."""
    ctx = opened(spark, folder)
    return reports.topic_trend_by_client_state(ctx.activities_slice, ctx.filings_slice, ctx.progress, ctx.dictionary_table)


def topic_client_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Organizations that take a topic up, stay with it or drop it from one year to the next."""
    ctx = opened(spark, folder)
    return reports.topic_client_turnover(ctx.activities_slice, ctx.progress, ctx.dictionary_table)


def bill_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Bills cited in activity texts, per Congress, with the filings and organizations behind them."""
    return contacts.bill_mentions(opened(spark, folder).activities_slice)


def former_official_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Government bodies and how much of their lobbying former officials do."""
    store = landed(spark, folder).store
    return contacts.former_official_contacts(store.entities, store.activity_lobbyists)


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Quarters without a report between two reports of the same filer and client."""
    ctx = landed(spark, folder)
    return contacts.reporting_gaps(ctx.store.filings, _year_coverage(ctx.progress))


def emerging_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pairs that organizations take up most from one year to the next."""
    ctx = opened(spark, folder)
    return terms.emerging_terms(ctx.activities_slice, ctx.progress, ctx.dictionary_table)


def clients_following_lobbyists(spark: SparkSession, folder: str) -> DataFrame:
    """Organizations that follow a lobbyist to another filing firm."""
    ctx = landed(spark, folder)
    return contacts.clients_following_lobbyists(ctx.activities_slice, ctx.store.activity_lobbyists)
