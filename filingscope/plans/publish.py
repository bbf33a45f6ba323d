"""Publishing: retag, rebuild first-seen, write three slices newest first, then the manifest."""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import timestamp_text
from ..operators import reports
from ..operators.coverage import with_scalar_row, year_coverage
from ..operators.flatten import Store, build_store
from ..operators.slices import activities_slice, filings_slice, org_first_seen
from ..operators.topics import TopicDictionary, with_topics
from ..schemas import TOPIC_DICTIONARY
from ..session import new_work_dir
from ..sources.landed import table_path
from ..sources.published import open_published
from ..sources.store import read_store, write_store, write_table
from .context import landed

SLICE_FILES = {"filings": "filings.parquet", "activities": "activities.parquet",
               "org_first_seen": "org_first_seen.parquet"}
# Rows per Parquet row group of the large slices: few, large groups suit range reads.
ROW_GROUP_ROWS = 500_000


def write_slice(df: DataFrame, path: str, sort_col: str | None = "dt_posted") -> None:
    """Write a slice as ZSTD Parquet, newest first (a range shuffle on the sort column)."""
    if sort_col is not None:
        df = df.orderBy(F.desc_nulls_last(sort_col))
    (df.write.mode("overwrite").option("compression", "zstd")
     .option("parquet.block.row.count.limit", str(ROW_GROUP_ROWS)).parquet(path))


def manifest_frame(spark: SparkSession, out_dir: str, progress: DataFrame, built_at: datetime) -> DataFrame:
    """One-row manifest computed from the written slices."""
    f = spark.read.parquet(f"{out_dir}/{SLICE_FILES['filings']}")
    a = spark.read.parquet(f"{out_dir}/{SLICE_FILES['activities']}")
    o = spark.read.parquet(f"{out_dir}/{SLICE_FILES['org_first_seen']}")
    fstats = f.agg(F.count(F.lit(1)).alias("n_filings"), F.min("dt_posted").alias("lo"), F.max("dt_posted").alias("hi"))
    counts = with_scalar_row(with_scalar_row(fstats, a.agg(F.count(F.lit(1)).alias("n_activities"))),
                             o.agg(F.count(F.lit(1)).alias("n_orgs")))
    built = built_at.astimezone(timezone.utc)
    files = F.struct(*[F.lit(v).alias(k) for k, v in SLICE_FILES.items()])
    rows = F.struct(F.col("n_filings").alias("filings"), F.col("n_activities").alias("activities"),
                    F.col("n_orgs").alias("org_first_seen"))
    out = with_scalar_row(counts, year_coverage(progress))
    return out.select(
        F.lit(int(built.timestamp())).cast("bigint").alias("version"),
        F.lit(built.strftime("%Y-%m-%dT%H:%M:%SZ")).alias("built_at"),
        files.alias("files"), rows.alias("row_counts"),
        timestamp_text(F.col("lo")).alias("min_dt_posted"), timestamp_text(F.col("hi")).alias("max_dt_posted"),
        "years_covered", "first_time_reliable")


def publish(store: Store, dictionary: TopicDictionary, progress: DataFrame, out_dir: str,
            built_at: datetime | None = None) -> DataFrame:
    """Retag, recompute first-seen, write the slices and the topics they use, then the manifest; returns the manifest row."""
    spark = store.filings.sparkSession
    built_at = built_at or datetime.fromtimestamp(int(time.time()), tz=timezone.utc)
    tagged = with_topics(store.activities, dictionary)
    first = org_first_seen(store.filings, store.clients)
    # Written first (newest debut first) and read back, so both slices below reuse it.
    write_slice(first, f"{out_dir}/{SLICE_FILES['org_first_seen']}", sort_col="first_date")
    first = spark.read.parquet(f"{out_dir}/{SLICE_FILES['org_first_seen']}")
    write_slice(filings_slice(store, first), f"{out_dir}/{SLICE_FILES['filings']}")
    write_slice(activities_slice(store, tagged), f"{out_dir}/{SLICE_FILES['activities']}")
    topics = [(t.key, t.label, list(t.keywords), list(t.codes), list(t.strip_patterns)) for t in dictionary.topics]
    write_table(spark.createDataFrame(topics, TOPIC_DICTIONARY), table_path(out_dir, "topic_dictionary"))
    manifest = manifest_frame(spark, out_dir, progress, built_at)
    manifest.coalesce(1).write.mode("overwrite").json(f"{out_dir}/manifest.json")
    return spark.read.schema(manifest.schema).json(f"{out_dir}/manifest.json")


def _publish_landed(spark: SparkSession, folder: str, built_at: datetime | None = None) -> tuple[str, DataFrame]:
    """Load the landed folder into a stored version, then publish from that version."""
    ctx = landed(spark, folder)
    out = new_work_dir(spark, "published")
    write_store(build_store(ctx.arrivals, materialize=True), f"{out}/_store")
    manifest = publish(read_store(spark, f"{out}/_store"), ctx.dictionary, ctx.progress, out, built_at)
    return out, manifest


def publish_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the store of a landed folder; one row per written slice with its count and time range."""
    out, _ = _publish_landed(spark, folder)
    f = spark.read.parquet(f"{out}/{SLICE_FILES['filings']}")
    rng = f.agg(F.min("dt_posted").alias("min_posted"), F.max("dt_posted").alias("max_posted"))
    counts = None
    for name, file in SLICE_FILES.items():
        c = spark.read.parquet(f"{out}/{file}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("slice"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return with_scalar_row(counts, rng).select("slice", "row_count", "min_posted", "max_posted")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of a fresh publish of a landed folder."""
    _, manifest = _publish_landed(spark, folder)
    return manifest


def read_published_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, then reopen every slice the manifest names and check it against the manifest."""
    out, _ = _publish_landed(spark, folder)
    return check_published(spark, out)


def check_published(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per slice named in the manifest: rows read back, manifest rows and whether they agree."""
    published = open_published(spark, out_dir)
    if published is None:
        raise FileNotFoundError(f"no manifest in {out_dir}")
    m = published.manifest
    rows = []
    for name in ("filings", "activities", "org_first_seen"):
        df = published.slice(name)  # a missing file raises here
        stats = df.agg(F.count(F.lit(1)).alias("rows"),
                       *([F.min("dt_posted").alias("lo"), F.max("dt_posted").alias("hi")] if name == "filings" else []))
        manifest_rows = int(m["row_counts"][name])
        ok = F.col("rows") == F.lit(manifest_rows)
        if name == "filings":
            lo, hi = m["min_dt_posted"], m["max_dt_posted"]
            ok = ok & F.coalesce(timestamp_text(F.col("lo")) == F.lit(lo), F.lit(lo is None) & F.col("lo").isNull()) \
                & F.coalesce(timestamp_text(F.col("hi")) == F.lit(hi), F.lit(hi is None) & F.col("hi").isNull())
        rows.append(stats.select(F.lit(name).alias("slice"), "rows", F.lit(manifest_rows).cast("bigint").alias("manifest_rows"),
                                 ok.alias("matches")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def published_topic_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, then answer a dashboard's opening view from the published files alone."""
    out, _ = _publish_landed(spark, folder)
    return topic_overview(spark, out)


def topic_overview(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each topic's size, latest year and leading organization in the dataset published in ``out_dir``."""
    published = open_published(spark, out_dir)
    if published is None:
        raise FileNotFoundError(f"no manifest in {out_dir}")
    return reports.topic_overview(published.activities_slice, published.dictionary_table, published.manifest["years_covered"] or [])
