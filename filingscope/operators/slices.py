"""First-seen organizations and the denormalized published slices.

Per-filing lists are aggregated before they are joined to filings, so a
join never fans out; joins to the registrant and client dimensions are left
to Spark's size-checked broadcast or a sort-merge join, and adaptive
execution splits a hot filer's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .flatten import Store

FILINGS_SLICE_COLUMNS = [
    "filing_uuid", "filing_type", "filing_type_display", "filing_year", "filing_period",
    "filing_period_display", "dt_posted", "termination_date", "income", "expenses",
    "registrant_name", "registrant_id", "client_name", "client_id", "client_state", "client_country",
    "issue_codes", "government_entities", "is_first_time_org",
]

ACTIVITIES_SLICE_COLUMNS = [
    "activity_id", "filing_uuid", "general_issue_code", "general_issue_code_display", "description",
    "topics", "filing_year", "filing_period", "filing_period_display", "dt_posted", "client_id",
    "client_name", "registrant_id", "registrant_name",
]

FIRST_SEEN_COLUMNS = ["name_norm", "first_date", "display_name", "first_client_id"]


def org_first_seen(filings: DataFrame, clients: DataFrame) -> DataFrame:
    """Per non-empty organization key: first posting date and the client of that first filing.

    Ties on posting time go to the smaller client id; NULL posting times are
    ignored, and a group with only NULL times keeps a row of NULLs.
    """
    joined = filings.select("client_id", "dt_posted").join(
        clients.select("client_id", "name", "name_norm").filter(F.col("name_norm") != ""), "client_id")
    first = F.min_by(F.struct(F.col("name"), F.col("client_id")),
                     F.when(F.col("dt_posted").isNotNull(), F.struct("dt_posted", "client_id")))
    agg = joined.groupBy("name_norm").agg(F.min("dt_posted").alias("first_posted"), first.alias("first"))
    return agg.select("name_norm", F.to_date("first_posted").alias("first_date"),
                      F.col("first.name").alias("display_name"), F.col("first.client_id").alias("first_client_id"))


def flag_first_time(filings: DataFrame, clients: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Per filing: true when its posting date is its organization's first date; never NULL."""
    org = clients.select("client_id", "name_norm")
    firsts = first_seen.select("name_norm", "first_date")
    joined = (filings.select("filing_uuid", "client_id", "dt_posted")
              .join(org, "client_id", "left").join(firsts, "name_norm", "left"))
    flag = F.coalesce(F.col("first_date") == F.to_date("dt_posted"), F.lit(False))
    return joined.select("filing_uuid", flag.alias("is_first_time_org"))


def filing_issue_codes(activities: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL issue codes per filing that has activities."""
    return activities.groupBy("filing_uuid").agg(
        F.sort_array(F.collect_set("general_issue_code")).alias("issue_codes"))


def filing_entities(entities: DataFrame, activities: DataFrame | None = None) -> DataFrame:
    """Sorted distinct government body names per filing with entity rows.

    Entity rows carry ``filing_uuid``; when they do not, ``activities``
    supplies it through a join on ``activity_id``.
    """
    if "filing_uuid" not in entities.columns:
        entities = entities.join(activities.select("activity_id", "filing_uuid"), "activity_id")
    return entities.groupBy("filing_uuid").agg(
        F.sort_array(F.collect_set("entity_name")).alias("government_entities"))


def activity_topic_lists(tags: DataFrame) -> DataFrame:
    """Sorted topic list per tagged activity."""
    return tags.groupBy("activity_id").agg(F.sort_array(F.collect_set("topic_key")).alias("topics"))


def filings_slice(store: Store, first_seen: DataFrame) -> DataFrame:
    """Every stored filing with names, client location, issue codes, bodies contacted and the debut flag."""
    f = store.filings
    reg = store.registrants.select("registrant_id", F.col("name").alias("registrant_name"))
    cli = store.clients.select("client_id", F.col("name").alias("client_name"), "name_norm",
                               F.col("state").alias("client_state"), F.col("country").alias("client_country"))
    codes = filing_issue_codes(store.activities)
    ents = filing_entities(store.entities, store.activities)
    firsts = first_seen.select("name_norm", "first_date")
    joined = (f.join(codes, "filing_uuid", "left").join(ents, "filing_uuid", "left")
              .join(reg, "registrant_id", "left").join(cli, "client_id", "left")
              .join(firsts, "name_norm", "left"))
    return joined.select(
        *FILINGS_SLICE_COLUMNS[:10], "registrant_name", "registrant_id", "client_name", "client_id",
        "client_state", "client_country", "issue_codes",
        F.coalesce("government_entities", F.array().cast("array<string>")).alias("government_entities"),
        F.coalesce(F.col("first_date") == F.to_date("dt_posted"), F.lit(False)).alias("is_first_time_org"),
    )


def activities_slice(store: Store, topics: DataFrame) -> DataFrame:
    """Each stored activity with its topics, its filing's period and time, and names; no money.

    ``topics`` is either the activities frame with a ``topics`` array column
    (tagged in the same projection) or a tag table of (activity_id, topic_key).
    """
    if "topics" in topics.columns:
        acts = topics.select("activity_id", "filing_uuid", "general_issue_code", "general_issue_code_display",
                             "description", "topics")
    else:
        acts = store.activities.join(activity_topic_lists(topics), "activity_id", "left").select(
            "activity_id", "filing_uuid", "general_issue_code", "general_issue_code_display", "description",
            F.coalesce("topics", F.array().cast("array<string>")).alias("topics"))
    f = store.filings.select("filing_uuid", "filing_year", "filing_period", "filing_period_display", "dt_posted",
                             "client_id", "registrant_id")
    reg = store.registrants.select("registrant_id", F.col("name").alias("registrant_name"))
    cli = store.clients.select("client_id", F.col("name").alias("client_name"))
    joined = acts.join(f, "filing_uuid").join(cli, "client_id", "left").join(reg, "registrant_id", "left")
    return joined.select(*ACTIVITIES_SLICE_COLUMNS)
