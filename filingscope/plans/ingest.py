"""Loading jobs: backfill, incremental merges, quarantine and loader bookkeeping.

Jobs that write take their output folder under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), a new folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import is_blank
from ..operators import coverage, flatten, merge
from ..operators.flatten import Store, build_store
from ..operators.topics import tag_topics
from ..schemas import CLIENTS_COLUMNS, FILINGS_COLUMNS, LOBBYISTS_COLUMNS
from ..session import new_work_dir
from ..sources.landed import arrivals_of_kind, posted_since
from ..sources.store import read_store, write_store, write_table
from .context import contract, landed

DEFAULT_SINCE = "2026-12-01 00:00:00"


def validate_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Load-rule violations; rows lacking a filing id are quarantined and all others loaded into a new store."""
    arrivals = landed(spark, folder).arrivals
    work = new_work_dir(spark, "validated")
    load_batch(spark, arrivals, f"{work}/store", f"{work}/quarantine")
    return flatten.validate_arrivals(arrivals)


def page_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lost, refetched, miscounted and early-stopped pages of every run."""
    ctx = landed(spark, folder)
    return coverage.page_log_audit(ctx.page_log, ctx.arrivals)


def resume_backfill_plan(spark: SparkSession, folder: str, start_year: int = 1999, end_year: int = 2026) -> DataFrame:
    """Backfill years still to fetch and their resume page."""
    ctx = landed(spark, folder)
    return coverage.resume_backfill_plan(ctx.progress, ctx.page_log, start_year, end_year)


def record_backfill_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Loader state after the logged backfill runs."""
    ctx = landed(spark, folder)
    return coverage.record_backfill_progress(ctx.progress, ctx.page_log)


def backfill_runs(page_log: DataFrame, progress: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Backfill runs (run_no) for years in range that are not yet marked done, whether they landed filings or not."""
    runs = page_log.filter((F.col("run_kind") == "backfill") & F.col("filing_year").between(start_year, end_year))
    runs = runs.select("run_no", "filing_year").distinct()
    done = coverage.done_years(progress).withColumnRenamed("year", "filing_year")
    return runs.join(done, "filing_year", "left_anti").select("run_no").distinct()


def quarantined(arrivals: DataFrame, quarantine_dir: str) -> DataFrame:
    """Write the rows without a filing id to the quarantine and return the others."""
    unnamed = is_blank(F.col("filing_uuid"))
    write_table(arrivals.filter(unnamed).dropDuplicates(), quarantine_dir, mode="append")
    return arrivals.filter(~unnamed)


def load_batch(spark: SparkSession, arrivals: DataFrame, store_dir: str, quarantine_dir: str,
               current: str | Store | None = None) -> Store:
    """Quarantine rows without a filing id, merge the rest into the store and write the new version.

    ``current`` is a stored version's folder, a store not yet written, or None for an empty store.
    """
    batch = build_store(quarantined(arrivals, quarantine_dir), materialize=True)
    if current is None:
        store = batch
    else:
        base = read_store(spark, current) if isinstance(current, str) else current
        store = merge.merge_store(base, batch)
    write_store(store, store_dir)
    return read_store(spark, store_dir)


def ingest_backfill(spark: SparkSession, folder: str, start_year: int = 1999, end_year: int = 2026) -> DataFrame:
    """Load the not-yet-done backfill years of a range into a new store; returns its filings table.

    The run also writes the quarantine and the next loader state. Merging
    the same selection into the result again changes nothing.
    """
    ctx = landed(spark, folder)
    work = new_work_dir(spark, "backfill")
    runs = backfill_runs(ctx.page_log, ctx.progress, start_year, end_year)
    selected = ctx.arrivals.join(runs, "run_no", "left_semi")
    store = load_batch(spark, selected, f"{work}/store-1", f"{work}/quarantine")
    logged = ctx.page_log.join(runs, "run_no", "left_semi")
    write_table(coverage.record_backfill_progress(ctx.progress, logged), f"{work}/ingest_progress")
    return contract(store.filings, FILINGS_COLUMNS)


def _store_and_batch(ctx, since: str | None = None):
    stored = arrivals_of_kind(ctx.arrivals, ctx.page_log, "backfill")
    batch = arrivals_of_kind(ctx.arrivals, ctx.page_log, "incremental")
    if since is not None:
        batch = posted_since(batch, since)
    return stored, batch


def ingest_since(spark: SparkSession, folder: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Write incremental arrivals posted at or after ``since`` over the backfilled store and its tags."""
    ctx = landed(spark, folder)
    work = new_work_dir(spark, "since")
    stored, batch = _store_and_batch(ctx, since)
    # The backfilled store is the state before the merge; only the merged version is written.
    base = build_store(stored, materialize=True)
    loadable = build_store(quarantined(batch, f"{work}/quarantine"), materialize=True)
    merged, tags = merge.apply_batch(base, tag_topics(base.activities, ctx.dictionary), loadable)
    write_store(merged, f"{work}/store", tags)
    return read_store(spark, f"{work}/store").filings.select("filing_uuid", "filing_type", "filing_year", "filing_period", "dt_posted",
                                 "income", "expenses", "registrant_id", "client_id")


def _backfill_and_incremental_stores(ctx, materialize: bool = False) -> tuple[Store, Store]:
    stored, batch = _store_and_batch(ctx)
    return build_store(stored, materialize), build_store(batch, materialize)


def upsert_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Backfilled filings with incremental filings merged in whole."""
    cur, new = _backfill_and_incremental_stores(landed(spark, folder))
    out = merge.upsert(contract(cur.filings, FILINGS_COLUMNS), contract(new.filings, FILINGS_COLUMNS), ["filing_uuid"])
    return out.select("filing_uuid", "filing_type", "filing_year", "filing_period", "dt_posted", "termination_date",
                      "income", "expenses", "registrant_id", "client_id")


def upsert_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Backfilled clients with incremental clients merged in whole."""
    cur, new = _backfill_and_incremental_stores(landed(spark, folder))
    out = merge.upsert(contract(cur.clients, CLIENTS_COLUMNS), contract(new.clients, CLIENTS_COLUMNS), ["client_id"])
    return out.select("client_id", "name", "name_norm", "state", "country", "client_government_entity", "effective_date")


def upsert_lobbyists(spark: SparkSession, folder: str) -> DataFrame:
    """Backfilled lobbyists with incremental ones merged in whole."""
    cur, new = _backfill_and_incremental_stores(landed(spark, folder))
    out = merge.upsert(contract(cur.lobbyists, LOBBYISTS_COLUMNS), contract(new.lobbyists, LOBBYISTS_COLUMNS),
                       ["lobbyist_id"])
    return out.select("lobbyist_id", "first_name", "last_name", "name_norm")


def upsert_registrants(spark: SparkSession, folder: str) -> DataFrame:
    """Filers loaded page by page: latest values, House id kept from the first page."""
    regs = landed(spark, folder).store.registrants
    return regs.select("registrant_id", "house_registrant_id", "name", "name_norm", "city", "state", "dt_updated")


def replace_activity_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Per activity after merging incremental filings: entity, lobbyist and topic row counts."""
    ctx = landed(spark, folder)
    cur, new = _backfill_and_incremental_stores(ctx, materialize=True)
    tags = tag_topics(cur.activities, ctx.dictionary)
    acts, ents, bridge, tags = merge.replace_activity_tree(cur, tags, merge.resent_filings(new.filings), new.activities, new.entities,
                                                           new.activity_lobbyists)
    return merge.tree_counts(acts, ents, bridge, tags)
