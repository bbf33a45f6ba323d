"""Web archive captures whose server said "not modified": the page they stand for.

Such a revisit record has headers but no content. It stands for the latest
earlier full response of the same URL, if the two agree on a validator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Header fields that a "not modified" answer may update in the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: str) -> F.Column:
    """A URL without scheme, ``www.``, default port, fragment and final slash, its host in lower case."""
    bare = F.regexp_replace(F.regexp_replace(url, r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://(?i:www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_replace(bare, r"^[^/?]*", ""), r"/$", ""))


def opaque(etag: F.Column) -> F.Column:
    """An ETag without its mark for weak ones: "not modified" is said by weak comparison."""
    return F.regexp_replace(F.trim(etag), "^W/", "")


def resolved_revisits(records: DataFrame) -> DataFrame:
    """Each revisit with the content it stands for.

    ``records`` has record_id, url, captured_at (timestamp), kind (``response`` or
    ``revisit``), status, headers (map with lower-case names) and payload. Returns
    record_id, url, captured_at, original_id, state, status, headers, payload.

    A revisit can stand for a full response only, one with status 200, so pages that
    report an error in between are passed over. ``state`` is ``resolved``, ``changed`` if the latest earlier response has
    another ETag (or, where one lacks it, another Last-Modified), ``unverified`` if
    they share no validator, or ``missing`` if there is no earlier response; only
    resolved revisits get content. Of responses at the same moment the one with
    the largest record_id counts. Revisits without URL or time are missing. Every revisit gives
    one row, also if it is repeated or has no record_id, and repeated responses count once.

    Captures are searched by URL and hour, and each hour starts with the last
    response before it, so a URL captured very often is spread over many tasks.
    """
    is_revisit, is_full = F.col("kind") == "revisit", (F.col("kind") == "response") & (F.col("status") == 200)
    page, at = canonical_url("url"), F.unix_micros("captured_at")
    slim = records.where(is_revisit | is_full).select(
        page.alias("page"), F.date_trunc("hour", "captured_at").alias("hour"), at.alias("at"),
        opaque(F.col("headers")["etag"]).alias("etag"), F.col("headers")["last-modified"].alias("modified"),
        F.when(is_full, F.col("record_id")).alias("response_id"), is_full.alias("full"),
        F.when(is_revisit, F.struct("record_id", "url", "captured_at", "headers")).alias("revisit"))
    response = F.when(F.col("full"), F.struct("at", F.col("response_id").alias("original_id"), "etag", "modified"))
    by_hour = slim.groupBy(F.col("page").alias("h_page"), F.col("hour").alias("h_hour")).agg(F.max(response).alias("last"))
    before = Window.partitionBy("h_page").orderBy("h_hour").rowsBetween(Window.unboundedPreceding, -1)
    by_hour = by_hour.withColumn("carried", F.max("last").over(before))
    earlier = Window.partitionBy("page", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = slim.withColumn("inside", F.max(response).over(earlier)).where("revisit IS NOT NULL").join(
        by_hour, (F.col("page") == F.col("h_page")) & (F.col("hour") == F.col("h_hour")), "left").select(
        "revisit.*", "page", "etag", "modified", F.coalesce("inside", "carried").alias("original"))
    same = F.coalesce(F.col("etag") == F.col("original.etag"), F.col("modified") == F.col("original.modified"))
    state = F.when(F.col("original").isNull(), "missing").when(same.isNull(), "unverified").when(same, "resolved").otherwise("changed")

    content = records.where(is_full).select(
        page.alias("content_page"), at.alias("content_at"), F.col("record_id").alias("content_id"), F.col("status").alias("content_status"),
        F.col("headers").alias("stored"), F.col("payload").alias("content")).dropDuplicates(["content_page", "content_at", "content_id"])
    resolved = F.col("state") == "resolved"
    updates = F.map_filter("headers", lambda name, _: name.isin(*UPDATED_HEADERS))
    kept = F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(updates), name))
    return (
        found.withColumn("state", state)
        .join(content, resolved & (F.col("page") == F.col("content_page")) & (F.col("original.at") == F.col("content_at"))
              & F.col("original.original_id").eqNullSafe(F.col("content_id")), "left")
        .select("record_id", "url", "captured_at", "original.original_id", "state", F.col("content_status").alias("status"),
                F.when(resolved, F.map_concat(kept, updates)).alias("headers"), F.col("content").alias("payload")))
