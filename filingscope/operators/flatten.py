"""Flatten nested filing arrivals into the seven normalized tables.

The store's filing-level tables (filings, activities, entities, lobbyist
bridge) come from each filing's latest arrival. Dimensions (registrants,
clients, lobbyists) take every arrival into account, the latest winning.

Child tables are produced from the latest-filing frame by ``posexplode``
without another shuffle: that frame is hash-partitioned by ``filing_uuid``,
so every per-filing aggregate or join downstream reuses the partitioning.
Entity and lobbyist bridge rows also carry ``filing_uuid`` so that a
replaced filing's children are found without a join.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import activity_key, client_name_surrogate, name_key
from ..functions.parse import integer_id, is_blank, is_wall_clock, iso_date, number, wall_clock
from ..schemas import (ACTIVITIES_COLUMNS, ACTIVITY_LOBBYISTS_COLUMNS, ARRIVAL_ORDER, CLIENTS_COLUMNS,
                       ENTITIES_COLUMNS, FILINGS_COLUMNS, LOBBYISTS_COLUMNS, REGISTRANTS_COLUMNS)
from ..session import checkpointed
from .latest import distinct_rows, latest_per_key


def version():
    """The arrival that produced a stored row, as one orderable struct column."""
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER]).alias("_version")


class Store(NamedTuple):
    """The seven normalized tables. Bridge tables carry an extra ``filing_uuid``."""

    registrants: DataFrame
    clients: DataFrame
    filings: DataFrame
    activities: DataFrame
    entities: DataFrame
    lobbyists: DataFrame
    activity_lobbyists: DataFrame


TABLE_NAMES = ("registrants", "clients", "filings", "lobbying_activities",
               "activity_government_entities", "lobbyists", "activity_lobbyists")


def public_columns(table: str) -> list[str]:
    """Contract columns of a stored table (without internal helper columns)."""
    return {
        "registrants": REGISTRANTS_COLUMNS, "clients": CLIENTS_COLUMNS, "filings": FILINGS_COLUMNS,
        "lobbying_activities": ACTIVITIES_COLUMNS, "activity_government_entities": ENTITIES_COLUMNS,
        "lobbyists": LOBBYISTS_COLUMNS, "activity_lobbyists": ACTIVITY_LOBBYISTS_COLUMNS,
    }[table]


# ---------------------------------------------------------------- clients

def resolved_client_id(client_id_text, client_name):
    """Global id when usable, else minus the name surrogate when a name exists, else NULL."""
    parsed = integer_id(client_id_text)
    has_name = client_name.isNotNull() & (client_name != "")
    return F.coalesce(parsed, F.when(has_name, client_name_surrogate(client_name)))


def resolve_client_ids(arrivals: DataFrame) -> DataFrame:
    """Each distinct (raw id, raw name) pair with its parsed and resolved id and the source used."""
    pairs = (arrivals.filter(F.col("client").isNotNull())
             .select(F.col("client.id").alias("raw_id"), F.col("client.name").alias("raw_name"))
             .distinct())
    parsed = integer_id(F.col("raw_id"))
    resolved = resolved_client_id(F.col("raw_id"), F.col("raw_name"))
    return pairs.select(
        "raw_id", "raw_name", parsed.alias("parsed_id"), resolved.alias("resolved_id"),
        F.when(parsed.isNotNull(), "id").when(resolved.isNotNull(), "name").otherwise("none").alias("source"),
    )


def client_name_keys(arrivals: DataFrame) -> DataFrame:
    """Each distinct client name with its name key and its key without suffix dropping."""
    names = arrivals.select(F.col("client.name").alias("name")).filter(F.col("name").isNotNull()).distinct()
    return names.select("name", name_key(F.col("name")).alias("name_key"),
                        name_key(F.col("name"), strip_suffixes=False).alias("name_key_full"))


def extract_clients(arrivals: DataFrame) -> DataFrame:
    """Client dimension keyed by resolved id, latest arrival winning."""
    c = F.col("client")
    rows = arrivals.filter(c.isNotNull()).select(
        *ARRIVAL_ORDER,
        resolved_client_id(c["id"], c["name"]).alias("client_id"),
        c["name"].alias("name"), c["general_description"].alias("general_description"),
        c["client_government_entity"].alias("client_government_entity"),
        c["client_self_select"].cast("string").alias("client_self_select"),
        c["state"].alias("state"), c["country"].alias("country"), c["ppb_state"].alias("ppb_state"),
        c["ppb_country"].alias("ppb_country"), iso_date(c["effective_date"]).alias("effective_date"),
    ).filter(F.col("client_id").isNotNull())
    latest = latest_per_key(rows, ["client_id"])
    return latest.select(
        "client_id", "name", name_key(F.col("name")).alias("name_norm"), *CLIENTS_COLUMNS[3:], version())


# ------------------------------------------------------------ registrants

def registrant_rows(arrivals: DataFrame) -> DataFrame:
    """Typed registrant columns of every arrival naming a registrant."""
    r = F.col("registrant")
    return arrivals.filter(r["id"].isNotNull()).select(
        *ARRIVAL_ORDER,
        r["id"].alias("registrant_id"), integer_id(r["house_registrant_id"]).alias("house_registrant_id"),
        r["name"].alias("name"), r["description"].alias("description"), r["address_1"].alias("address_1"),
        r["address_2"].alias("address_2"), r["city"].alias("city"), r["state"].alias("state"),
        r["zip"].alias("zip"), r["country"].alias("country"), r["ppb_country"].alias("ppb_country"),
        r["contact_name"].alias("contact_name"), wall_clock(r["dt_updated"]).alias("dt_updated"),
    )


def extract_registrants(arrivals: DataFrame) -> DataFrame:
    """Filer dimension: one row per registrant id, latest arrival winning on every column."""
    latest = latest_per_key(registrant_rows(arrivals), ["registrant_id"])
    return latest.select("registrant_id", "house_registrant_id", "name",
                         name_key(F.col("name")).alias("name_norm"), *REGISTRANTS_COLUMNS[4:], version())


def load_registrants(arrivals: DataFrame) -> DataFrame:
    """Filer dimension loaded page by page, the House id insert-only.

    Every column but ``house_registrant_id`` comes from the latest arrival;
    the House id comes from the first page naming the filer (its row with the
    greatest position) and is never updated afterwards, even when NULL.
    """
    rows = registrant_rows(arrivals).withColumn("_house_order", house_order())
    return merge_registrant_rows(rows.withColumn("_version", version()).drop(*ARRIVAL_ORDER))


# Order in which the insert-only House id is chosen: first page first, then the
# page's last row (greatest position) first.
def house_order():
    return F.struct(F.col("run_no").alias("run_no"), F.col("page_no").alias("page_no"),
                    (-F.col("position")).alias("neg_position"))


def merge_registrant_rows(rows: DataFrame) -> DataFrame:
    """Collapse registrant rows: latest version wins except the House id, which the first page keeps.

    Both choices are aggregates (max and min by an order), so merging stored
    rows with new ones in any grouping or repetition gives the same table.
    """
    payload = [c for c in rows.columns if c not in ("registrant_id", "house_registrant_id", "_house_order", "_version")]
    agg = rows.groupBy("registrant_id").agg(
        F.max_by(F.struct(*payload, "_version"), F.col("_version")).alias("w"),
        F.min_by(F.struct("house_registrant_id", "_house_order"), F.col("_house_order")).alias("h"))
    return agg.select("registrant_id", F.col("h.house_registrant_id").alias("house_registrant_id"),
                      "w.name", name_key(F.col("w.name")).alias("name_norm"),
                      *[F.col(f"w.{c}").alias(c) for c in REGISTRANTS_COLUMNS[4:]],
                      F.col("w._version").alias("_version"), F.col("h._house_order").alias("_house_order"))


# ---------------------------------------------------------------- filings

def latest_filings_raw(arrivals: DataFrame) -> DataFrame:
    """Latest arrival of every non-blank filing_uuid, all raw columns kept."""
    keyed = arrivals.filter(~is_blank(F.col("filing_uuid")))
    return latest_per_key(keyed, ["filing_uuid"])


def filings_from_raw(latest_raw: DataFrame, *more: Column | str) -> DataFrame:
    """Typed filings table from latest raw arrivals (arrival order kept for merges), with ``more`` columns of these."""
    c = F.col("client")
    return latest_raw.select(
        "filing_uuid", "filing_type", "filing_type_display", "filing_year", "filing_period",
        "filing_period_display", "filing_document_url",
        wall_clock(F.col("dt_posted")).alias("dt_posted"),
        iso_date(F.col("termination_date")).alias("termination_date"),
        number(F.col("income")).alias("income"), number(F.col("expenses")).alias("expenses"),
        "expenses_method", "posted_by_name",
        F.col("registrant.id").alias("registrant_id"),
        F.when(c.isNotNull(), resolved_client_id(c["id"], c["name"])).alias("client_id"),
        version(), *more,
    )


def with_tree_digest(filings: DataFrame) -> DataFrame:
    """``filings``, which still have their nested ``lobbying_activities``, with a digest of each filing's rows in all tables.

    Two arrivals have the same digest exactly when the store would hold the same rows
    for both: repeated bodies and people count, their order doesn't, and an
    empty list is as good as none.
    """
    def text(*columns: Column) -> Column:
        return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})

    def rows(entries: Column, row) -> Column:
        return F.array_sort(F.transform(F.coalesce(entries, F.array()), row))

    def activity(a: Column) -> Column:
        people = F.filter(a["lobbyists"], lambda x: x["lobbyist"]["id"].isNotNull())
        return text(a["general_issue_code"].alias("code"), a["general_issue_code_display"].alias("display"), a["description"].alias("text"),
                    a["foreign_entity_issues"].alias("foreign"), rows(a["government_entities"], lambda e: text(e["id"].alias("id"), e["name"].alias("name"))).alias("bodies"),
                    rows(people, lambda x: text(x["lobbyist"]["id"].alias("id"), x["covered_position"].alias("position"), x["new"].alias("new"))).alias("people"))

    activities = F.transform(F.coalesce("lobbying_activities", F.array()), activity)
    own = [F.col(c) for c in FILINGS_COLUMNS]
    return filings.withColumn("_tree", F.sha2(text(*own, activities.alias("activities")), 256))


def activity_tree(latest_raw: DataFrame, *more: str) -> DataFrame:
    """One row per activity of the latest filing versions, nested lists still attached, with ``more`` columns of its filing."""
    exploded = latest_raw.select("filing_uuid", version(), *more, F.posexplode("lobbying_activities").alias("position", "a"))
    return exploded.select(
        activity_key(F.col("filing_uuid"), F.col("position")).alias("activity_id"),
        "filing_uuid", "position",
        F.col("a.general_issue_code").alias("general_issue_code"),
        F.col("a.general_issue_code_display").alias("general_issue_code_display"),
        F.col("a.description").alias("description"),
        F.col("a.foreign_entity_issues").alias("foreign_entity_issues"),
        F.col("a.government_entities").alias("government_entities"),
        F.col("a.lobbyists").alias("lobbyists"),
        "_version", *more,
    )


def activities_from_tree(tree: DataFrame, *more: str) -> DataFrame:
    return tree.select(*ACTIVITIES_COLUMNS, "_version", *more)


def entities_from_tree(tree: DataFrame, *more: str) -> DataFrame:
    """One row per listed government body; repeats and NULL ids kept."""
    return tree.select("activity_id", "filing_uuid", "_version", *more, F.explode("government_entities").alias("e")).select(
        "activity_id", F.col("e.id").alias("entity_id"), F.col("e.name").alias("entity_name"), "filing_uuid", "_version", *more)


def activity_lobbyists_from_tree(tree: DataFrame, *more: str) -> DataFrame:
    """Activity-to-person bridge; elements without a person id give nothing."""
    rows = tree.select("activity_id", "filing_uuid", "_version", *more, F.explode("lobbyists").alias("l"))
    return rows.filter(F.col("l.lobbyist.id").isNotNull()).select(
        "activity_id", F.col("l.lobbyist.id").alias("lobbyist_id"),
        F.col("l.covered_position").alias("covered_position"), F.col("l.new").alias("is_new"), "filing_uuid",
        "_version", *more)


def extract_lobbyists(arrivals: DataFrame) -> DataFrame:
    """Person dimension over every arrival: the last occurrence of an id gives all fields."""
    acts = arrivals.select(*ARRIVAL_ORDER, F.posexplode("lobbying_activities").alias("apos", "a"))
    people = acts.select(*ARRIVAL_ORDER, "apos", F.posexplode("a.lobbyists").alias("lpos", "l"))
    rows = people.filter(F.col("l.lobbyist.id").isNotNull()).select(
        *ARRIVAL_ORDER, "apos", "lpos",
        F.col("l.lobbyist.id").alias("lobbyist_id"),
        *[F.col(f"l.lobbyist.{f}").alias(f) for f in ("prefix", "first_name", "middle_name", "last_name", "suffix")],
    )
    latest = latest_per_key(rows, ["lobbyist_id"], order=(*ARRIVAL_ORDER, "apos", "lpos"))
    full_name = F.concat_ws(" ", F.when(F.col("first_name") != "", F.col("first_name")),
                            F.when(F.col("last_name") != "", F.col("last_name")))
    return latest.select("lobbyist_id", "prefix", "first_name", "middle_name", "last_name", "suffix",
                         name_key(full_name).alias("name_norm"),
                         F.struct(*ARRIVAL_ORDER, "apos", "lpos").alias("_version"))


def build_store(arrivals: DataFrame, materialize: bool = False) -> Store:
    """All seven normalized tables from a batch of arrivals, as lazy DataFrames.

    With ``materialize`` the latest version of every filing (the one wide
    shuffle the four filing-level tables share) is checkpointed once, so
    writing the tables one after another does not recompute it.
    """
    latest_raw = latest_filings_raw(arrivals)
    if materialize:
        latest_raw = checkpointed(latest_raw)
    tree = activity_tree(latest_raw)
    return Store(
        registrants=load_registrants(arrivals),
        clients=extract_clients(arrivals),
        filings=filings_from_raw(latest_raw),
        activities=activities_from_tree(tree),
        entities=entities_from_tree(tree),
        lobbyists=extract_lobbyists(arrivals),
        activity_lobbyists=activity_lobbyists_from_tree(tree),
    )


# ------------------------------------------------------ arrival-level reports

def latest_filing_versions(arrivals: DataFrame) -> DataFrame:
    """Per filing: number of arrivals, distinct contents, the latest arrival and whether it changed."""
    keyed = arrivals.filter(~is_blank(F.col("filing_uuid")))
    content_cols = [c for c in keyed.columns if c not in ARRIVAL_ORDER]
    # The SHA-1 of the content rendered as JSON (NULL fields written out) stands in for it.
    content = F.sha1(F.to_json(F.struct(*content_cols), {"ignoreNullFields": "false"}))
    places = keyed.select("filing_uuid", *ARRIVAL_ORDER, content.alias("content")).dropDuplicates(
        ["filing_uuid", *ARRIVAL_ORDER, "content"])
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    stats = places.groupBy("filing_uuid").agg(
        F.count_distinct(order).alias("arrivals"),
        F.count_distinct("content").alias("versions"),
        F.max_by(F.struct("content", *ARRIVAL_ORDER), order).alias("last"),
    )
    # The arrival just before the latest: the greatest place below it.
    prev = (places.join(stats.select("filing_uuid", F.col("last")), "filing_uuid")
            .filter(order < F.struct(*[F.col("last")[c] for c in ARRIVAL_ORDER]))
            .groupBy("filing_uuid").agg(F.max_by("content", order).alias("prev_content")))
    out = stats.join(prev, "filing_uuid", "left")
    return out.select(
        "filing_uuid", "arrivals", "versions",
        F.col("last.run_no").alias("latest_run_no"), F.col("last.page_no").alias("latest_page_no"),
        F.col("last.position").alias("latest_position"),
        F.coalesce(F.col("prev_content") != F.col("last.content"), F.lit(False)).alias("latest_changed"),
    )


def validate_arrivals(arrivals: DataFrame) -> DataFrame:
    """One row per (distinct arrival, load rule it breaks)."""
    c = F.col("client")
    raw_id = c["id"]
    parsed = integer_id(raw_id)
    name_missing = c["name"].isNull() | (c["name"] == "")
    checks = F.array(
        F.when(is_blank(F.col("filing_uuid")), F.lit("missing_uuid")),
        F.when(~is_wall_clock(F.col("dt_posted")) | wall_clock(F.col("dt_posted")).isNull(), F.lit("bad_posted_at")),
        F.when(c.isNotNull() & raw_id.isNotNull() & parsed.isNull(), F.lit("bad_client_id")),
        F.when(c.isNull() | (parsed.isNull() & name_missing), F.lit("no_client_identity")),
    )
    rows = distinct_rows(arrivals, *ARRIVAL_ORDER, "filing_uuid", F.array_compact(checks).alias("rules"))
    return rows.select(*ARRIVAL_ORDER, "filing_uuid", F.explode("rules").alias("rule"))
