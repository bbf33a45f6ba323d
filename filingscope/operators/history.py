"""Histories behind the last-arrival-wins dimensions: client changes, House id conflicts, stale surrogates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import integer_id
from ..schemas import ARRIVAL_ORDER
from .flatten import resolved_client_id

TRACKED_CLIENT_COLUMNS = ["client_government_entity", "country", "general_description", "name", "state"]


def client_change_history(arrivals: DataFrame) -> DataFrame:
    """A client's first arrival and every later arrival changing a tracked attribute.

    The previous arrival of a client is found without sorting all of a
    client's arrivals in one task: arrivals are ordered within each
    (client, load run) — a run is bounded by its pages — and the first
    arrival of a run takes the last arrival of the client's previous run
    from a per-(client, run) summary, which holds one row per run.
    """
    c = F.col("client")
    rows = arrivals.filter(c.isNotNull()).select(
        resolved_client_id(c["id"], c["name"]).alias("client_id"), *ARRIVAL_ORDER,
        *[c[k].alias(k) for k in TRACKED_CLIENT_COLUMNS]).filter(F.col("client_id").isNotNull())
    # Copies of one arrival with identical tracked values count once.
    rows = rows.dropDuplicates(["client_id", *ARRIVAL_ORDER, *TRACKED_CLIENT_COLUMNS])
    tracked = F.struct(*[F.col(k) for k in TRACKED_CLIENT_COLUMNS])
    in_run = Window.partitionBy("client_id", "run_no").orderBy("page_no", "position")
    rows = rows.withColumn("_t", tracked).withColumn("_prev", F.lag("_t").over(in_run))
    run_last = rows.groupBy("client_id", "run_no").agg(
        F.max_by("_t", F.struct("page_no", "position")).alias("_last"))
    by_run = Window.partitionBy("client_id").orderBy("run_no")
    run_prev = run_last.select("client_id", "run_no", F.lag("_last").over(by_run).alias("_run_prev"),
                               (F.row_number().over(by_run) == 1).alias("_first_run"))
    rows = rows.join(run_prev, ["client_id", "run_no"])
    first_in_run = F.col("_prev").isNull() & F.col("_t").isNotNull()
    prev = F.when(F.col("_prev").isNull(), F.col("_run_prev")).otherwise(F.col("_prev"))
    is_first = first_in_run & F.col("_first_run")
    diffs = [F.when(~prev[k].eqNullSafe(F.col(k)), F.lit(k)) for k in TRACKED_CLIENT_COLUMNS]
    out = rows.select("client_id", *ARRIVAL_ORDER, "name", "state", "country", is_first.alias("is_first"),
                      F.array_compact(F.array(*diffs)).alias("diffs"))
    out = out.filter(F.col("is_first") | (F.size("diffs") > 0))
    return out.select("client_id", *ARRIVAL_ORDER, "name", "state", "country",
                      F.when(F.col("is_first"), F.array().cast("array<string>")).otherwise(F.col("diffs")).alias("changed"))


def registrant_house_id_conflicts(arrivals: DataFrame, registrants: DataFrame) -> DataFrame:
    """Filers whose arrivals carry two or more House ids, with the value kept by the store."""
    r = F.col("registrant")
    rows = arrivals.filter(r["id"].isNotNull()).select(
        r["id"].alias("registrant_id"), integer_id(r["house_registrant_id"]).alias("house_id"), *ARRIVAL_ORDER)
    per = rows.groupBy("registrant_id").agg(
        F.sort_array(F.collect_set("house_id")).alias("house_ids"),
        F.count_distinct(F.struct(*ARRIVAL_ORDER)).alias("arrivals"))
    conflicts = per.filter(F.size("house_ids") >= 2)
    kept = registrants.select("registrant_id", F.col("house_registrant_id").alias("kept_house_id"))
    return conflicts.join(kept, "registrant_id", "left").select("registrant_id", "kept_house_id", "house_ids", "arrivals")


def stale_client_surrogates(clients: DataFrame, filings: DataFrame) -> DataFrame:
    """Negative name-based client ids whose name key also belongs to real (positive) ids."""
    real = clients.filter((F.col("client_id") > 0) & (F.col("name_norm") != "")).groupBy("name_norm").agg(
        F.sort_array(F.collect_set("client_id")).alias("real_ids"))
    surrogates = clients.filter((F.col("client_id") < 0) & (F.col("name_norm") != "")).select(
        F.col("client_id").alias("surrogate_id"), "name_norm")
    pointing = filings.filter(F.col("client_id") < 0).groupBy(F.col("client_id").alias("surrogate_id")).agg(
        F.count(F.lit(1)).alias("filings_pointing"))
    return surrogates.join(real, "name_norm").join(pointing, "surrogate_id", "left").select(
        "surrogate_id", "name_norm", "real_ids", F.coalesce("filings_pointing", F.lit(0)).alias("filings_pointing"))
