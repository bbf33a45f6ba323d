"""Analytical reports over the published slices: trends, top clients, drill-down, browsing, search.

Counts, never money, are attributed to topics: money belongs to a filing,
not to the activities or topics it mentions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import name_key
from .coverage import done_years, with_scalar_row

# Reporting periods of a filing year: two half-years before 2008, four quarters from 2008.
HALF_YEAR_PERIODS = ["mid_year", "year_end"]
QUARTER_PERIODS = ["first_quarter", "second_quarter", "third_quarter", "fourth_quarter"]
QUARTERS_FROM = 2008


def period_calendar(spark, start_year: int = 1999, end_year: int = 2026) -> DataFrame:
    """Every (filing_year, filing_period) of a year range, by the period rule."""
    years = spark.range(start_year, end_year + 1).select(F.col("id").cast("int").alias("filing_year"))
    periods = F.when(F.col("filing_year") < QUARTERS_FROM, F.array(*[F.lit(p) for p in HALF_YEAR_PERIODS])) \
        .otherwise(F.array(*[F.lit(p) for p in QUARTER_PERIODS]))
    return years.select("filing_year", F.explode(periods).alias("filing_period"))


def _counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("activities"),
        F.count_distinct("filing_uuid").alias("filings"),
        F.count_distinct("client_id").alias("clients"))


def _gap_or_zero(df: DataFrame, covered: Column, names: Sequence[str] = ("activities", "filings", "clients")) -> list[Column]:
    return [F.when(covered, F.coalesce(F.col(n), F.lit(0))).cast("bigint").alias(n) for n in names]


def topic_rows(activities_slice: DataFrame, topic: str) -> DataFrame:
    return activities_slice.filter(F.array_contains("topics", topic))


def topic_trend(activities_slice: DataFrame, progress: DataFrame, topic: str, start_year: int = 1999,
                end_year: int = 2026, by_period: bool = True) -> DataFrame:
    """Activities, filings and clients mentioning a topic per year and period.

    Years not fully backfilled are gaps (NULL), covered periods without
    matches are 0. ``by_period=False`` gives one row per year.
    """
    spark = activities_slice.sparkSession
    rows = topic_rows(activities_slice, topic).filter(F.col("filing_year").isNotNull())
    keys = ["filing_year", "filing_period"] if by_period else ["filing_year"]
    if by_period:
        rows = rows.filter(F.col("filing_period").isNotNull())
        calendar = period_calendar(spark, start_year, end_year).unionByName(rows.select(*keys)).distinct()
    else:
        calendar = spark.range(start_year, end_year + 1).select(F.col("id").cast("int").alias("filing_year"))
    counts = _counts(rows, keys)
    covered = done_years(progress).select(F.col("year").alias("filing_year"), F.lit(True).alias("covered"))
    out = calendar.join(counts, keys, "left").join(covered, "filing_year", "left")
    return out.select(*keys, *_gap_or_zero(out, F.coalesce("covered", F.lit(False))))


def topic_trend_yearly(activities_slice: DataFrame, progress: DataFrame, topic_keys: DataFrame,
                       start_year: int = 1999, end_year: int = 2026) -> DataFrame:
    """Per topic and year: activities, filings, clients and the share of that year's activities."""
    tagged = activities_slice.filter(F.col("filing_year").between(start_year, end_year)).select(
        "filing_year", "filing_uuid", "client_id", F.explode("topics").alias("topic_key"))
    counts = _counts(tagged, ["topic_key", "filing_year"])
    totals = activities_slice.groupBy("filing_year").agg(F.count(F.lit(1)).alias("year_activities"))
    covered = done_years(progress).select(F.col("year").alias("filing_year"), F.lit(True).alias("covered"))
    grid = topic_keys.select("topic_key").distinct().select(
        "topic_key", F.explode(F.sequence(F.lit(start_year), F.lit(end_year))).alias("filing_year"))
    out = (grid.join(counts, ["topic_key", "filing_year"], "left").join(totals, "filing_year", "left")
           .join(covered, "filing_year", "left"))
    is_cov = F.coalesce("covered", F.lit(False))
    share = F.when(is_cov & (F.col("year_activities") > 0),
                   F.coalesce("activities", F.lit(0)) / F.col("year_activities"))
    return out.select("topic_key", "filing_year", *_gap_or_zero(out, is_cov), share.cast("double").alias("share"))


def topic_clients(activities_slice: DataFrame, topic: str, k: int = 20) -> DataFrame:
    """Top-k organizations (by name key of the client name) by distinct filings mentioning a topic."""
    rows = topic_rows(activities_slice, topic).withColumn("name_key", name_key(F.col("client_name")))
    rows = rows.filter(F.col("client_name").isNotNull() & (F.col("name_key") != ""))
    grouped = rows.groupBy("name_key").agg(
        F.count_distinct("filing_uuid").alias("filings"), F.count(F.lit(1)).alias("activities"),
        F.count_distinct("client_id").alias("client_ids"))
    top = grouped.orderBy(F.desc("filings"), F.asc("name_key")).limit(k)
    # At most k rows remain, so a global ranking window is cheap here.
    rank = F.row_number().over(Window.orderBy(F.desc("filings"), F.asc("name_key"))).cast("int")
    return top.select(rank.alias("rank"), "name_key", "filings", "activities", "client_ids")


def topic_drilldown(activities_slice: DataFrame, topic: str, org_key: DataFrame | str) -> DataFrame:
    """The exact text one organization filed on a topic, newest first.

    ``org_key`` is a name key or a frame of at most one row with column ``name_key``.
    """
    rows = topic_rows(activities_slice, topic).withColumn("name_key", name_key(F.col("client_name")))
    if isinstance(org_key, str):
        rows = rows.filter(F.col("name_key") == org_key)
    else:
        rows = rows.join(F.broadcast(org_key.select("name_key")), "name_key")
    return rows.select("activity_id", "filing_uuid", "filing_year", "filing_period", "dt_posted", "client_name",
                       "general_issue_code", "description").orderBy(F.desc_nulls_last("dt_posted"), "activity_id")


def browse_filings(filings_slice: DataFrame, coverage: DataFrame, predicate: Column, limit: int = 100) -> DataFrame:
    """Filtered filings, newest first, the first-time badge shown only under reliable coverage."""
    top = filings_slice.filter(predicate).orderBy(F.desc_nulls_last("dt_posted"), F.asc("filing_uuid")).limit(limit)
    with_cov = with_scalar_row(top, coverage.select("first_time_reliable"))
    badge = F.coalesce(F.col("is_first_time_org") & F.col("first_time_reliable"), F.lit(False))
    return with_cov.select("filing_uuid", "dt_posted", "filing_year", "filing_period", "registrant_name",
                           "client_name", "income", "expenses", badge.alias("first_time_badge")) \
        .orderBy(F.desc_nulls_last("dt_posted"), F.asc("filing_uuid"))


def search_trend(matches: DataFrame, filings: DataFrame, progress: DataFrame, start_year: int = 1999,
                 end_year: int = 2026) -> DataFrame:
    """Per year: activities matched by a search, their distinct filings and clients; gaps when uncovered."""
    spark = matches.sparkSession
    rows = matches.select("activity_id", "filing_uuid").join(
        filings.select("filing_uuid", "filing_year", "client_id"), "filing_uuid")
    counts = _counts(rows.filter(F.col("filing_year").isNotNull()), ["filing_year"])
    years = spark.range(start_year, end_year + 1).select(F.col("id").cast("int").alias("filing_year"))
    covered = done_years(progress).select(F.col("year").alias("filing_year"), F.lit(True).alias("covered"))
    out = years.join(counts, "filing_year", "left").join(covered, "filing_year", "left")
    return out.select("filing_year", *_gap_or_zero(out, F.coalesce("covered", F.lit(False))))


def new_orgs_by_year(first_seen: DataFrame, filings_slice: DataFrame) -> DataFrame:
    """Organizations debuting per year and filings carrying the first-time flag that year."""
    orgs = first_seen.filter(F.col("first_date").isNotNull()).groupBy(F.year("first_date").alias("year")).agg(
        F.count(F.lit(1)).alias("new_orgs"))
    flagged = filings_slice.filter(F.col("is_first_time_org")).groupBy(F.year("dt_posted").alias("year")).agg(
        F.count(F.lit(1)).alias("first_time_filings"))
    return orgs.join(flagged, "year", "left").select(
        F.col("year").cast("int"), "new_orgs", F.coalesce("first_time_filings", F.lit(0)).alias("first_time_filings"))


def with_client_key(df: DataFrame) -> DataFrame:
    return df.withColumn("name_key", name_key(F.col("client_name")))


def reported_amounts_by_client_year(filings_slice: DataFrame) -> DataFrame:
    """Income and expenses per organization and filing year, exact to the cent."""
    rows = with_client_key(filings_slice).filter(
        F.col("client_name").isNotNull() & (F.col("name_key") != "") & F.col("filing_year").isNotNull())
    cents = "decimal(28,2)"
    return rows.groupBy("name_key", "filing_year").agg(
        F.count(F.lit(1)).alias("filings"),
        F.sum(F.col("income").cast(cents)).cast("decimal(20,2)").alias("income"),
        F.sum(F.col("expenses").cast(cents)).cast("decimal(20,2)").alias("expenses"))


def registrant_portfolio(filings_slice: DataFrame, activities_slice: DataFrame) -> DataFrame:
    """Per filing firm: filings, organizations, active years and topic-tagged activities."""
    rows = with_client_key(filings_slice).filter(F.col("registrant_id").isNotNull())
    org = F.when(F.col("client_name").isNotNull() & (F.col("name_key") != ""), F.col("name_key"))
    base = rows.groupBy("registrant_id").agg(
        F.count(F.lit(1)).alias("filings"), F.count_distinct(org).alias("organizations"),
        F.min("filing_year").alias("first_year"), F.max("filing_year").alias("last_year"))
    tagged = activities_slice.filter(F.size("topics") > 0).groupBy("registrant_id").agg(
        F.count(F.lit(1)).alias("topic_activities"))
    return base.join(tagged, "registrant_id", "left").select(
        "registrant_id", "filings", "organizations", "first_year", "last_year",
        F.coalesce("topic_activities", F.lit(0)).alias("topic_activities"))


def orgs_with_several_firms(filings_slice: DataFrame) -> DataFrame:
    """Organization-years represented by two or more filing firms."""
    rows = with_client_key(filings_slice).filter(
        F.col("registrant_id").isNotNull() & F.col("filing_year").isNotNull()
        & F.col("client_name").isNotNull() & (F.col("name_key") != ""))
    firms = rows.groupBy("name_key", "filing_year").agg(
        F.count_distinct("registrant_id").alias("firms"),
        F.sort_array(F.collect_set("registrant_id")).alias("registrant_ids"),
        F.count(F.lit(1)).alias("filings"))
    return firms.filter(F.col("firms") >= 2)


def topic_lobbyists(tags: DataFrame, activity_lobbyists: DataFrame, lobbyists: DataFrame, k: int = 10) -> DataFrame:
    """Per topic: the k lobbyists on most tagged activities, with a former-official flag."""
    pos = F.trim("covered_position")
    official = pos.isNotNull() & (pos != "") & (F.upper(pos) != "N/A")
    joined = tags.select("activity_id", "topic_key").join(
        activity_lobbyists.select("activity_id", "lobbyist_id", "covered_position"), "activity_id")
    per = joined.groupBy("topic_key", "lobbyist_id").agg(
        F.count_distinct("activity_id").alias("activities"), F.bool_or(official).alias("former_official"))
    rank = F.row_number().over(Window.partitionBy("topic_key").orderBy(F.desc("activities"), F.asc("lobbyist_id")))
    top = per.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)
    names = lobbyists.select("lobbyist_id", "last_name", "first_name")
    return top.join(names, "lobbyist_id", "left").select(
        "topic_key", "rank", "lobbyist_id", "last_name", "first_name", "activities",
        F.coalesce("former_official", F.lit(False)).alias("former_official"))


def entity_topic_year(tags: DataFrame, entities: DataFrame, activities_slice: DataFrame) -> DataFrame:
    """Per topic, government body and filing year: distinct activities and filings."""
    ents = entities.filter(F.col("entity_name").isNotNull()).select("activity_id", "entity_name").distinct()
    years = activities_slice.filter(F.col("filing_year").isNotNull()).select("activity_id", "filing_uuid", "filing_year")
    joined = tags.select("activity_id", "topic_key").join(ents, "activity_id").join(years, "activity_id")
    return joined.groupBy("topic_key", "entity_name", "filing_year").agg(
        F.count_distinct("activity_id").alias("activities"), F.count_distinct("filing_uuid").alias("filings"))


def issue_code_trend(activities_slice: DataFrame) -> DataFrame:
    """Activities, filings and clients per cleaned issue code and filing year."""
    cleaned = F.upper(F.trim("general_issue_code"))
    rows = activities_slice.filter(F.col("filing_year").isNotNull()).withColumn(
        "code", F.when(cleaned != "", cleaned))
    return _counts(rows, ["code", "filing_year"])


def topic_cooccurrence(tags: DataFrame) -> DataFrame:
    """Per unordered topic pair: shared activities, their filings and the Jaccard index.

    Pairs are formed within one activity's topic list, whose length is
    bounded by the dictionary size, never across activities.
    """
    per_activity = tags.groupBy("activity_id", "filing_uuid").agg(F.sort_array(F.collect_set("topic_key")).alias("ts"))
    pairs = per_activity.select(
        "activity_id", "filing_uuid",
        F.explode(F.flatten(F.transform(
            "ts", lambda a, i: F.transform(F.slice("ts", i + 2, F.size("ts")), lambda b: F.struct(a.alias("topic_a"), b.alias("topic_b"))))
        )).alias("p"))
    pairs = pairs.filter(F.col("p").isNotNull())
    shared = pairs.groupBy(F.col("p.topic_a").alias("topic_a"), F.col("p.topic_b").alias("topic_b")).agg(
        F.count_distinct("activity_id").alias("activities"), F.count_distinct("filing_uuid").alias("filings"))
    sizes = tags.groupBy("topic_key").agg(F.count_distinct("activity_id").alias("n"))
    a = sizes.select(F.col("topic_key").alias("topic_a"), F.col("n").alias("n_a"))
    b = sizes.select(F.col("topic_key").alias("topic_b"), F.col("n").alias("n_b"))
    out = shared.join(F.broadcast(a), "topic_a").join(F.broadcast(b), "topic_b")
    return out.select("topic_a", "topic_b", "activities", "filings",
                      (F.col("activities") / (F.col("n_a") + F.col("n_b") - F.col("activities"))).alias("jaccard"))


def untagged_activity_codes(tagged_activities: DataFrame) -> DataFrame:
    """Per stored issue code (NULL is a group): activities, tagged, untagged and the untagged share.

    ``tagged_activities`` are activities with their array of ``topics``.
    """
    agg = tagged_activities.groupBy("general_issue_code").agg(
        F.count(F.lit(1)).alias("activities"), F.count_if(F.size("topics") > 0).alias("tagged"))
    return agg.select("general_issue_code", "activities", "tagged",
                      (F.col("activities") - F.col("tagged")).alias("untagged"),
                      ((F.col("activities") - F.col("tagged")) / F.col("activities")).alias("untagged_share"))


def retag_diff(activities: DataFrame, before, after) -> DataFrame:
    """Tags that a dictionary edit adds or removes, computed in one scan of the activities."""
    from .topics import topics_column
    both = activities.select("activity_id", topics_column(before).alias("old"), topics_column(after).alias("new"))
    changes = both.select("activity_id", F.array_union(
        F.transform(F.array_except("new", "old"), lambda t: F.struct(t.alias("topic_key"), F.lit("added").alias("change"))),
        F.transform(F.array_except("old", "new"), lambda t: F.struct(t.alias("topic_key"), F.lit("removed").alias("change"))),
    ).alias("c"))
    return changes.select("activity_id", F.explode("c").alias("x")).select("activity_id", "x.topic_key", "x.change")


def topic_overview(activities_slice: DataFrame, topics: DataFrame, years_covered: Sequence[int]) -> DataFrame:
    """Per topic: filings, organizations, filings of the latest covered year and the one before, and the top organization.

    An organization is a non-empty name key; the one with most filings leads, ties to the smaller key.
    """
    latest = max(years_covered, default=None)
    before = latest - 1 if latest is not None and latest - 1 in years_covered else None
    rows = activities_slice.select("filing_uuid", "filing_year", name_key(F.col("client_name")).alias("name_key"), F.explode("topics").alias("topic_key"))
    # A filing has one year and one client, so it counts once for each topic.
    per_org = rows.distinct().groupBy("topic_key", "name_key").agg(
        F.count("*").alias("filings"), *[F.count_if(F.col("filing_year") == F.lit(year)).alias(name) for year, name in ((latest, "latest"), (before, "previous"))])
    named = F.col("name_key") != ""
    per_topic = per_org.groupBy("topic_key").agg(
        F.sum("filings").alias("filings"), F.count_if(named).alias("organizations"), F.sum("latest").alias("latest"), F.sum("previous").alias("previous"),
        F.min(F.when(named, F.struct((-F.col("filings")).alias("order"), "name_key"))).alias("top"))
    none = F.lit(None).cast("bigint")
    return topics.select("topic_key").join(per_topic, "topic_key", "left").select(
        "topic_key", F.coalesce("filings", F.lit(0)).alias("filings"), F.coalesce("organizations", F.lit(0)).alias("organizations"),
        F.lit(latest).cast("int").alias("latest_year"),
        (none if latest is None else F.coalesce("latest", F.lit(0))).alias("latest_filings"),
        (none if before is None else F.coalesce("previous", F.lit(0))).alias("previous_filings"),
        F.col("top.name_key").alias("top_name_key"), (-F.col("top.order")).alias("top_filings"))


def topic_client_turnover(activities_slice: DataFrame, progress: DataFrame, topics: DataFrame) -> DataFrame:
    """Per topic and covered year: organizations active, and those that stayed, came or left since the year before.

    Each organization's year counts for itself and, as the year before, for the next
    one, so neighbouring years are compared in one pass. Without a covered year
    before there is nothing to compare with.
    """
    active = activities_slice.select("filing_year", name_key(F.col("client_name")).alias("name_key"), F.explode("topics").alias("topic_key")).where(
        (F.col("name_key") != "") & F.col("filing_year").isNotNull()).distinct()
    sides = F.explode(F.array(F.struct(F.col("filing_year").alias("year"), F.lit(True).alias("now")), F.struct((F.col("filing_year") + 1).alias("year"), F.lit(False).alias("now"))))
    years = active.select("topic_key", "name_key", sides.alias("s")).groupBy("topic_key", F.col("s.year").alias("filing_year"), "name_key").agg(
        F.bool_or("s.now").alias("now"), F.bool_or(~F.col("s.now")).alias("before"))
    counts = years.groupBy("topic_key", "filing_year").agg(
        F.count_if("now").alias("organizations"), F.count_if(F.col("now") & F.col("before")).alias("stayed"),
        F.count_if(F.col("now") & ~F.col("before")).alias("gained"), F.count_if(~F.col("now")).alias("dropped"))
    covered = done_years(progress).agg(F.collect_list("year").alias("covered"))
    grid = with_scalar_row(topics.select("topic_key"), covered).select("topic_key", F.explode("covered").alias("filing_year"), "covered")
    out = grid.withColumn("comparable", F.array_contains("covered", F.col("filing_year") - 1)).join(counts, ["topic_key", "filing_year"], "left")
    return out.select("topic_key", "filing_year", F.coalesce("organizations", F.lit(0)).alias("organizations"),
                      *_gap_or_zero(out, F.col("comparable"), ("stayed", "gained", "dropped")))


def topic_trend_by_client_state(activities_slice: DataFrame, filings_slice: DataFrame, progress: DataFrame, topics: DataFrame,
                                start_year: int = 1999, end_year: int = 2026) -> DataFrame:
    """Per topic, year and client state: activities, filings and clients; gaps when uncovered. A missing state is a state of its own."""
    of_filing = filings_slice.select("filing_uuid", "client_state")
    tagged = activities_slice.where(F.col("filing_year").between(start_year, end_year) & (F.size("topics") > 0)).select(
        "filing_year", "filing_uuid", "client_id", "topics").join(of_filing, "filing_uuid")
    counts = _counts(tagged.withColumn("topic_key", F.explode("topics")), ["topic_key", "filing_year", "client_state"]).withColumnsRenamed(
        {"topic_key": "of_topic", "filing_year": "of_year", "client_state": "of_state"})
    # Every state with every topic and year, as the dictionary and the range have them.
    keys = topics.agg(F.collect_set("topic_key").alias("keys"))
    covered = done_years(progress).agg(F.collect_list("year").alias("covered"))
    states = with_scalar_row(with_scalar_row(of_filing.select("client_state").distinct(), keys), covered)
    grid = states.select("client_state", "covered", F.explode("keys").alias("topic_key")).select(
        "*", F.explode(F.sequence(F.lit(start_year), F.lit(end_year))).alias("filing_year"))
    out = grid.join(counts, (F.col("topic_key") == F.col("of_topic")) & (F.col("filing_year") == F.col("of_year"))
                    & F.col("client_state").eqNullSafe(F.col("of_state")), "left")
    return out.select("topic_key", "filing_year", "client_state", *_gap_or_zero(out, F.array_contains("covered", F.col("filing_year"))))
