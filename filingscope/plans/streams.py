"""Streaming jobs over a landed folder: each runs its stream to completion and returns the final table.

``root`` is the folder of a stream's progress and tables. A later call with the same one
goes on where the last stopped and reads only what landed since; without it a new stream starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.slices import org_first_seen
from ..operators.topics import topic_counts
from ..schemas import FILINGS_COLUMNS
from ..session import new_work_dir
from ..sources.landed import stream_path, table_path
from ..streaming.alerts import stream_alerts
from ..streaming.ingest import current_store, stream_store
from ..streaming.pages import current_pages, run_report, stream_page_counts
from .context import contract, landed


def stream_ingest_filings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream-merge all landed filings; the final filings table."""
    root = root or new_work_dir(spark, "stream-ingest")
    stream_store(spark, stream_path(table_path(folder, "filing_arrivals")), root)
    filings = contract(current_store(spark, root)[0].filings, FILINGS_COLUMNS)
    return filings.select("filing_uuid", "dt_posted", "income", "expenses", "registrant_id", "client_id")


def stream_topic_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Topic counts kept current while filings land, each filing at its latest version."""
    root = root or new_work_dir(spark, "stream-topics")
    stream_store(spark, stream_path(table_path(folder, "filing_arrivals")), root, landed(spark, folder).dictionary)
    return topic_counts(current_store(spark, root)[1])


def stream_first_seen(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """First appearance of each organization, maintained while filings land."""
    root = root or new_work_dir(spark, "stream-first-seen")
    stream_store(spark, stream_path(table_path(folder, "filing_arrivals")), root)
    store = current_store(spark, root)[0]
    return org_first_seen(store.filings, store.clients)


def stream_page_monitor(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per-run page monitor over the streamed page log."""
    root = root or new_work_dir(spark, "stream-pages")
    stream_page_counts(spark, stream_path(table_path(folder, "page_log")), root)
    per_page = current_pages(spark, root)
    return run_report(per_page, landed(spark, folder).arrivals)


def stream_topic_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One alert for each organization that first lobbies on a topic while filings land."""
    alerts = stream_alerts(spark, folder, root or new_work_dir(spark, "stream-alerts"), landed(spark, folder).dictionary)
    return alerts.select("topic_key", "name_key", "run_no", "page_no", "position", "filing_uuid")
