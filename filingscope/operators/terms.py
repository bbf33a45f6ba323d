"""Words and word pairs whose use among organizations grows from year to year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import name_key
from .coverage import done_years


def terms(text: Column) -> Column:
    """The distinct words of a text, and pairs of words that follow each other, in lower case; single letters are skipped."""
    words = F.filter(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), F.lit(1)), lambda w: F.length(w) > 1)
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    # The last word has none after it, and joining it with null gives null.
    pairs = F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.array_compact(F.concat(words, pairs)))


def with_year_before(counts: DataFrame, keys: list[str], now: str, before: str) -> DataFrame:
    """Per key and year the ``n`` of that year and of the year before, 0 where there is none."""
    sides = F.explode(F.array(
        F.struct(F.col("filing_year").alias("year"), F.col("n").alias(now), F.lit(0).cast("long").alias(before)),
        F.struct((F.col("filing_year") + 1).alias("year"), F.lit(0).cast("long").alias(now), F.col("n").alias(before))))
    return counts.select(*keys, sides.alias("s")).groupBy(*keys, F.col("s.year").alias("filing_year")).agg(
        F.sum(f"s.{now}").alias(now), F.sum(f"s.{before}").alias(before))


def emerging_terms(activities_slice: DataFrame, progress: DataFrame, topics: DataFrame, per_year: int = 50) -> DataFrame:
    """The terms that gained most among organizations in each covered year, and the topics that have them as a keyword.

    The score is the difference between the shares of organizations that use a term
    in the year and in the year before, in standard errors. An organization counts
    once a year, however often it repeats itself.
    """
    texts = activities_slice.select("filing_year", name_key(F.col("client_name")).alias("name_key"), "description").where(
        "filing_year IS NOT NULL AND name_key != '' AND description IS NOT NULL")
    organizations = with_year_before(texts.groupBy("filing_year").agg(F.count_distinct("name_key").alias("n")), [], "all_now", "all_before")
    compared = organizations.join(done_years(progress).withColumnRenamed("year", "filing_year"), "filing_year").where("all_now > 0 AND all_before > 0")
    # Filers hand in the same text quarter after quarter: equal ones are dropped before they are taken apart.
    # All texts of an organization and year are in one partition, so that neither they nor their many terms are shuffled to tell them apart.
    used = texts.repartition("filing_year", "name_key").distinct().select("filing_year", "name_key", F.explode(terms(F.col("description"))).alias("term")).distinct()
    counts = with_year_before(used.groupBy("filing_year", "term").agg(F.count("*").alias("n")), ["term"], "organizations", "previous")

    a, c, n, m = (F.col(name) for name in ("organizations", "previous", "all_now", "all_before"))
    p = (a + c) / (n + m)
    # A term that everyone uses in both years has no spread, and no score.
    score = F.try_divide(a / n - c / m, F.sqrt(p * (1 - p) * (1 / n + 1 / m)))
    scored = counts.join(compared, "filing_year").withColumn("score", F.round(score, 6)).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("filing_year").orderBy(F.desc("score"), "term"))
    best = scored.withColumn("rank", rank).where(F.col("rank") <= per_year)
    known = topics.select("topic_key", F.explode("keywords").alias("keyword")).groupBy(F.lower(F.trim("keyword")).alias("term")).agg(
        F.sort_array(F.collect_set("topic_key")).alias("topics"))
    return best.join(known, "term", "left").select(
        "filing_year", "rank", "term", "organizations", "previous", "score", F.coalesce("topics", F.array().cast("array<string>")).alias("topics"))
