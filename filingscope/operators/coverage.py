"""Loader progress and page-log bookkeeping as table jobs.

The progress table is a small key/value table that does not grow with the
filings; the page log grows with the number of fetched pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DONE_PREFIX = "backfill_done_"
PAGE_PREFIX = "backfill_page_"


def done_years(progress: DataFrame) -> DataFrame:
    """Years (one row each) marked fully backfilled: key 'backfill_done_<year>' with value '1'."""
    year = F.substring_index("key", "_", -1).try_cast("int")
    return (progress.filter(F.col("key").startswith(DONE_PREFIX) & (F.col("value") == "1"))
            .select(year.alias("year")).filter(F.col("year").isNotNull()).distinct())


def year_coverage(progress: DataFrame, earliest: int = 2013) -> DataFrame:
    """One row: ascending finished years and whether first-time flags can be trusted."""
    years = done_years(progress).agg(F.sort_array(F.collect_list("year")).alias("years_covered"))
    y = F.col("years_covered")
    reliable = ((F.size(y) > 0)
                & (F.array_max(y) - F.array_min(y) + 1 == F.size(y))
                & (F.array_min(y) <= earliest))
    return years.select(F.coalesce(y, F.array().cast("array<int>")).alias("years_covered"),
                        F.coalesce(reliable, F.lit(False)).alias("first_time_reliable"))


def with_scalar_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row.

    An equi-join on a constant key: the one-row side is broadcast.
    """
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def page_log_audit(page_log: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per run and page: 'missing', 'refetched', 'count_mismatch' and 'stopped_early' issues."""
    per_page = page_log.groupBy("run_no", "page_no").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.min("n_results").alias("min_n"), F.max("n_results").alias("max_n"),
        F.max(F.col("next_url").isNotNull().cast("int")).alias("has_next"))
    landed = arrivals.groupBy("run_no", "page_no").agg(F.count_distinct("position").alias("landed_rows"))
    bounds = page_log.groupBy("run_no").agg(F.min("page_no").alias("lo"), F.max("page_no").alias("hi"))
    # Every page number of a run's range: one row per page, generated per run.
    expected = bounds.select("run_no", "hi", F.explode(F.sequence("lo", "hi")).alias("page_no"))
    pages = (expected.join(per_page, ["run_no", "page_no"], "left")
             .join(landed, ["run_no", "page_no"], "left")
             .select("run_no", "page_no", "hi", F.coalesce("log_rows", F.lit(0)).alias("log_rows"),
                     F.coalesce("landed_rows", F.lit(0)).alias("landed_rows"), "min_n", "max_n", "has_next"))
    issues = F.array(
        F.when(F.col("log_rows") == 0, F.lit("missing")),
        F.when(F.col("log_rows") >= 2, F.lit("refetched")),
        F.when((F.col("log_rows") > 0) & ((F.col("min_n") != F.col("landed_rows")) | (F.col("max_n") != F.col("landed_rows"))),
               F.lit("count_mismatch")),
        F.when((F.col("page_no") == F.col("hi")) & (F.col("has_next") == 1), F.lit("stopped_early")),
    )
    return pages.select("run_no", "page_no", F.explode(F.array_compact(issues)).alias("issue"),
                        F.col("log_rows").cast("bigint").alias("log_rows"),
                        F.col("landed_rows").cast("bigint").alias("landed_rows"))


def backfill_pages(page_log: DataFrame) -> DataFrame:
    """Per backfill year: largest page logged, distinct pages landed and whether a run reached the end."""
    rows = page_log.filter((F.col("run_kind") == "backfill") & F.col("filing_year").isNotNull())
    return rows.groupBy("filing_year").agg(
        F.max("page_no").alias("max_page"), F.count_distinct("page_no").alias("pages_landed"),
        F.max(F.col("next_url").isNull().cast("int")).alias("reached_end"))


def loaded_pages(progress: DataFrame) -> DataFrame:
    """The last loaded page of each year that has a usable one: filing_year, saved_page."""
    saved = progress.filter(F.col("key").startswith(PAGE_PREFIX)).select(
        F.substring_index("key", "_", -1).try_cast("int").alias("filing_year"),
        F.trim("value").try_cast("int").alias("saved_page")).filter(F.col("filing_year").isNotNull())
    return saved.groupBy("filing_year").agg(F.max("saved_page").alias("saved_page"))


def with_pages_loaded(progress: DataFrame, years: DataFrame) -> DataFrame:
    """The next loader state after pages of ``years`` (filing_year, last_page, done) were loaded."""
    year = F.col("filing_year").cast("string")
    pages = years.select(F.concat(F.lit(PAGE_PREFIX), year).alias("key"), F.col("last_page").cast("string").alias("value"))
    finished = years.where("done").select(F.concat(F.lit(DONE_PREFIX), year).alias("key"), F.lit("1").alias("value"))
    updates = pages.unionByName(finished)
    return progress.join(updates.select("key"), "key", "left_anti").unionByName(updates)


def resume_backfill_plan(progress: DataFrame, page_log: DataFrame, start_year: int = 1999,
                         end_year: int = 2026) -> DataFrame:
    """Years of a range still to fetch, with the page to resume at."""
    spark = progress.sparkSession
    years = spark.range(start_year, end_year + 1).select(F.col("id").cast("int").alias("filing_year"))
    done = done_years(progress).withColumnRenamed("year", "filing_year")
    saved = loaded_pages(progress)
    logged = backfill_pages(page_log)
    todo = years.join(done, "filing_year", "left_anti").join(saved, "filing_year", "left").join(logged, "filing_year", "left")
    last = F.coalesce(F.greatest("saved_page", "max_page"), F.lit(0))
    return todo.select("filing_year", last.alias("last_page"), (last + 1).alias("start_page"),
                       F.coalesce("pages_landed", F.lit(0)).cast("bigint").alias("pages_landed"))


def record_backfill_progress(progress: DataFrame, page_log: DataFrame) -> DataFrame:
    """Next loader state: last page per backfilled year, done flags for finished years, other keys kept."""
    years = backfill_pages(page_log).select("filing_year", F.col("max_page").alias("last_page"), (F.col("reached_end") == 1).alias("done"))
    return with_pages_loaded(progress, years)
