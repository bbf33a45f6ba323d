"""Who lobbies whom and for what: former officials, cited bills, clients that follow a lobbyist, and relationships that fall silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import name_key
from .coverage import with_scalar_row
from .reports import QUARTER_PERIODS, QUARTERS_FROM

# "H.R.", "HR" or "S." and a number, neither of them part of a longer word: "U.S. 50" and "HR 12b" cite no bill.
CITATION = r"(?<![\p{L}\p{Nd}_.'])(?:H\.R\.|HR|S\.)[ \t\r\n]*[0-9]{1,5}(?![\p{L}\p{Nd}_])"
FIRST_CONGRESS_YEAR = 1787  # two years before the first one met, so that it gets number 1


def is_former_official(position: str) -> Column:
    """True when a covered position is stated; filers also write blanks and "N/A"."""
    stated = F.trim(position)
    return F.coalesce((stated != "") & (F.upper(stated) != "N/A"), F.lit(False))


def former_official_contacts(entities: DataFrame, activity_lobbyists: DataFrame) -> DataFrame:
    """Per government body: activities naming it, those with a former official, those people, and the share.

    A position is stated once, not on every filing, so it holds for all activities of its lobbyist.
    """
    bodies = entities.where("entity_name IS NOT NULL").select("activity_id", "entity_name").distinct()
    officials = activity_lobbyists.where(is_former_official("covered_position")).select("lobbyist_id").distinct()
    present = activity_lobbyists.select("activity_id", "lobbyist_id").join(officials, "lobbyist_id").distinct()
    # One row per activity and official on it, or one without an official: each activity counts once, by its first.
    first = F.row_number().over(Window.partitionBy("activity_id").orderBy("lobbyist_id")) == 1
    met = bodies.join(present.withColumn("first", first), "activity_id", "left")
    per_person = met.groupBy("entity_name", "lobbyist_id").agg(
        F.count_if(F.coalesce("first", F.lit(True))).alias("activities"), F.count_if("first").alias("official_activities"))
    return per_person.groupBy("entity_name").agg(
        F.sum("activities").alias("activities"), F.sum("official_activities").alias("official_activities"), F.count("lobbyist_id").alias("officials"),
        (F.sum("official_activities") / F.sum("activities")).alias("share"))


def bill_mentions(activities_slice: DataFrame) -> DataFrame:
    """Per Congress and bill: activities citing it, their filings and organizations.

    Bill numbers start anew with each two-year Congress, which the filing year tells.
    """
    cited = F.transform(F.regexp_extract_all("description", F.lit(CITATION), F.lit(0)), lambda c: F.concat(
        F.when(c.startswith("H"), "H.R. ").otherwise("S. "), F.regexp_extract(c, "[0-9]+$", 0).cast("int").cast("string")))
    key = name_key(F.col("client_name"))
    rows = activities_slice.where("description IS NOT NULL AND filing_year IS NOT NULL").select(
        F.floor((F.col("filing_year") - FIRST_CONGRESS_YEAR) / 2).cast("int").alias("congress"), F.explode(F.array_distinct(cited)).alias("bill"),
        "filing_uuid", F.when(key != "", key).alias("name_key"))
    return rows.groupBy("congress", "bill").agg(
        F.count("*").alias("activities"), F.count_distinct("filing_uuid").alias("filings"), F.count_distinct("name_key").alias("organizations"))


def reporting_gaps(filings: DataFrame, coverage: DataFrame) -> DataFrame:
    """Runs of quarters without a report between two reports of the same filer and client.

    Registrations are no reports, and nothing is missing after a termination.
    ``covered`` says that all years of the gap are loaded, so it isn't just theirs.
    """
    quarter = F.array_position(F.array(*map(F.lit, QUARTER_PERIODS)), F.col("filing_period"))
    is_report = ~F.coalesce(F.col("filing_type").startswith("R"), F.lit(False))
    reports = filings.where(F.col("registrant_id").isNotNull() & F.col("client_id").isNotNull() & (F.col("filing_year") >= QUARTERS_FROM)
                            & (quarter > 0) & is_report)
    # Quarters in a row have numbers in a row, also across years; a relationship has one row for each.
    quarters = reports.groupBy("registrant_id", "client_id", (F.col("filing_year") * 4 + quarter - 1).cast("int").alias("at")).agg(
        F.bool_or(F.col("termination_date").isNotNull()).alias("ended"))
    following = F.lead("at").over(Window.partitionBy("registrant_id", "client_id").orderBy("at"))
    gaps = quarters.withColumn("next", following).where("NOT ended AND next > at + 1").select(
        "registrant_id", "client_id", (F.col("at") + 1).alias("first"), (F.col("next") - 1).alias("last"))
    named = gaps.select("registrant_id", "client_id", *[c for side, of in (("from", "first"), ("to", "last")) for c in (
        F.floor(F.col(of) / 4).cast("int").alias(f"{side}_year"), (F.col(of) % 4 + 1).alias(f"{side}_quarter"))],
        (F.col("last") - F.col("first") + 1).cast("long").alias("missing"))
    loaded = F.forall(F.sequence("from_year", "to_year"), lambda year: F.array_contains("years_covered", year))
    return with_scalar_row(named, coverage.select("years_covered")).withColumn("covered", loaded).drop("years_covered")


def clients_following_lobbyists(activities_slice: DataFrame, activity_lobbyists: DataFrame) -> DataFrame:
    """Organizations that hired a filing firm together with a lobbyist who had served them at another one.

    One row per lobbyist, organization and newly hired firm, with the firm where the
    lobbyist served the organization last before, and the last year that one served it.
    """
    served = activities_slice.select("activity_id", name_key(F.col("client_name")).alias("name_key"), "registrant_id", "filing_year").where(
        "name_key != '' AND registrant_id IS NOT NULL AND filing_year IS NOT NULL")
    firms = served.groupBy("name_key", "registrant_id").agg(F.min("filing_year").alias("hired_year"), F.max("filing_year").alias("last_year"))
    people = served.join(activity_lobbyists.where("lobbyist_id IS NOT NULL").select("activity_id", "lobbyist_id"), "activity_id").select(
        "lobbyist_id", "name_key", "registrant_id", "filing_year").distinct()
    # Nobody served the organization for a firm before it was hired, so whatever a lobbyist did in earlier years was for others.
    earlier = Window.partitionBy("lobbyist_id", "name_key").orderBy("filing_year").rangeBetween(Window.unboundedPreceding, -1)
    last_before = F.max(F.struct("filing_year", (-F.col("registrant_id")).alias("smallest_first"))).over(earlier)
    moved = people.withColumn("previous_registrant_id", -last_before["smallest_first"]).where("previous_registrant_id IS NOT NULL")
    hired = firms.select("name_key", "registrant_id", F.col("hired_year").alias("filing_year"))
    left = firms.select("name_key", F.col("registrant_id").alias("previous_registrant_id"), F.col("last_year").alias("previous_last_year"))
    return moved.join(hired, ["name_key", "registrant_id", "filing_year"]).join(left, ["name_key", "previous_registrant_id"]).select(
        "lobbyist_id", "name_key", "registrant_id", F.col("filing_year").alias("hired_year"), "previous_registrant_id", "previous_last_year")
