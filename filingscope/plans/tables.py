"""Jobs that derive the normalized tables and arrival-level reports from a landed folder.

Each job takes a SparkSession and the folder holding the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import flatten
from ..schemas import (ACTIVITIES_COLUMNS, ACTIVITY_LOBBYISTS_COLUMNS, CLIENTS_COLUMNS, ENTITIES_COLUMNS,
                       FILINGS_COLUMNS, LOBBYISTS_COLUMNS, REGISTRANTS_COLUMNS)
from ..sources.landed import landed_filings
from .context import contract, landed


def read_landed_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed arrivals: one row per distinct landed row, in arrival order."""
    return landed_filings(landed(spark, folder).arrivals)


def extract_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every filing as the typed filings table."""
    return contract(landed(spark, folder).store.filings, FILINGS_COLUMNS)


def extract_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Activities of each filing's latest version with repeatable ids."""
    return contract(landed(spark, folder).store.activities, ACTIVITIES_COLUMNS)


def extract_activity_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Government bodies listed under each activity (a multiset)."""
    return contract(landed(spark, folder).store.entities, ENTITIES_COLUMNS)


def extract_activity_lobbyists(spark: SparkSession, folder: str) -> DataFrame:
    """Activity-to-lobbyist bridge of the latest filing versions (a multiset)."""
    return contract(landed(spark, folder).store.activity_lobbyists, ACTIVITY_LOBBYISTS_COLUMNS)


def extract_lobbyists(spark: SparkSession, folder: str) -> DataFrame:
    """Person dimension with a name key, latest occurrence winning."""
    return contract(landed(spark, folder).store.lobbyists, LOBBYISTS_COLUMNS)


def extract_registrants(spark: SparkSession, folder: str) -> DataFrame:
    """Filer dimension from one batch of all arrivals, latest arrival winning on every column."""
    return contract(flatten.extract_registrants(landed(spark, folder).arrivals), REGISTRANTS_COLUMNS)


def extract_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Client dimension keyed by the resolved global id."""
    return contract(landed(spark, folder).store.clients, CLIENTS_COLUMNS)


def client_name_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Identity key of every distinct client name."""
    return flatten.client_name_keys(landed(spark, folder).arrivals)


def resolve_client_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stored client key of every distinct (raw id, raw name) pair."""
    return flatten.resolve_client_ids(landed(spark, folder).arrivals)


def latest_filing_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival and version counts per filing, with its latest arrival."""
    return flatten.latest_filing_versions(landed(spark, folder).arrivals)
