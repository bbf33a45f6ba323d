"""Readers for landed inputs: filing arrivals, the page log, loader progress and the topic dictionary.

All readers take a folder (or file) path and declare the schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.parse import amount_decimal, wall_clock
from ..operators.latest import distinct_rows


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of landed tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A file-stream source path for a table that may be one file or a folder.

    Spark's file stream source needs a folder unless the path is a glob; the
    glob that matches exactly the given path (its last character as a class)
    lets one landed file, or a folder of files, be streamed the same way.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


# Bytes of landed files in one micro-batch. Each batch costs some fixed work, so their number must follow the size of what landed, not its number of files.
BATCH_BYTES = 1 << 30


def stream_files(spark: SparkSession, schema: T.StructType, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The landed files of ``path`` as a stream in batches of about ``BATCH_BYTES``, or of a number of files if one is given."""
    size = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*size).parquet(path)


# Page envelope of the filings service: total count, next link and the filings of the page.
def _page_schema() -> T.StructType:
    filing = T.StructType([f for f in schemas.ARRIVAL.fields if f.name not in schemas.ARRIVAL_ORDER])
    return T.StructType([T.StructField("count", T.LongType()), T.StructField("next", T.StringType()),
                         T.StructField("results", T.ArrayType(filing))])


# Landed page files are named run=<run>/page-<page>.json.
PAGE_FILE_PATTERN = r"run=(\d+)/page-(\d+)\.json$"


def read_filing_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON page envelopes to one row per filing, in the arrival schema.

    Run and page numbers come from each file's path, the position from the
    filing's place in the page's ``results`` list, so arrival order survives
    the read. Every nested field is declared; unknown keys are ignored and
    absent ones become NULL.
    """
    pages = spark.read.schema(_page_schema()).option("multiLine", "true").json(path)
    file_path = F.col("_metadata.file_path")
    rows = pages.select(
        F.regexp_extract(file_path, PAGE_FILE_PATTERN, 1).cast("bigint").alias("run_no"),
        F.regexp_extract(file_path, PAGE_FILE_PATTERN, 2).cast("int").alias("page_no"),
        F.posexplode("results").alias("position", "f"))
    return rows.select("run_no", "page_no", F.col("position").cast("int").alias("position"), "f.*")


def posted_since(arrivals: DataFrame, since: str) -> DataFrame:
    """Arrivals whose written posting time is at or after ``since`` (no zone); NULL times excluded."""
    return arrivals.filter(wall_clock(F.col("dt_posted")) >= F.lit(since).cast("timestamp_ntz"))


def read_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Landed filings, one row per arrival, under the declared nested schema."""
    return spark.read.schema(schemas.ARRIVAL).parquet(table_path(folder, "filing_arrivals"))


def read_amendment_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Landed amendments, which came in runs of their own, under the same schema."""
    return spark.read.schema(schemas.ARRIVAL).parquet(table_path(folder, "amendment_arrivals"))


def read_page_log(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.PAGE_LOG).parquet(table_path(folder, "page_log"))


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.PROGRESS).parquet(table_path(folder, "ingest_progress"))


def read_topic_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.TOPIC_DICTIONARY).parquet(table_path(folder, "topic_dictionary"))


def landed_filings(arrivals: DataFrame) -> DataFrame:
    """Typed view of arrivals: one row per distinct landed row, arrival order kept.

    A page that landed twice yields identical rows, which count once. Posting
    time keeps the written wall clock; money becomes an exact decimal.
    """
    acts = F.col("lobbying_activities")
    return distinct_rows(
        arrivals,
        "run_no", "page_no", "position", "filing_uuid", "filing_year",
        wall_clock(F.col("dt_posted")).alias("posted_at"),
        amount_decimal(F.col("income")).alias("income_amount"),
        amount_decimal(F.col("expenses")).alias("expenses_amount"),
        F.when(acts.isNull(), F.lit(0)).otherwise(F.size(acts)).cast("int").alias("n_activities"),
    )


def runs_of_kind(page_log: DataFrame, kind: str) -> DataFrame:
    """Distinct run numbers whose page-log rows have the given run kind."""
    return page_log.filter(F.col("run_kind") == kind).select("run_no").distinct()


def arrivals_of_kind(arrivals: DataFrame, page_log: DataFrame, kind: str) -> DataFrame:
    """Arrivals of runs of one kind ('backfill' or 'incremental').

    The run list is one row per run, so the semi join is broadcast when
    Spark's size estimate allows it and shuffled otherwise.
    """
    return arrivals.join(runs_of_kind(page_log, kind), "run_no", "left_semi")
