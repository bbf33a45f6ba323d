"""Allow and block rules for URLs, carried over to their aliases.

Redirects and canonical links say that two URLs are the same page. All URLs that
such links connect share a verdict: a URL without a rule of its own is allowed if
any alias is explicitly allowed, else blocked if any alias is blocked.
"""

from __future__ import annotations

import re
import string
from html import unescape
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components

ABSOLUTE = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*://")


def url_part(url: str, part: int) -> F.Column:
    """The host (1) or path (2) of an absolute URL; empty for any other text and for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))


def with_host_and_path(urls: DataFrame) -> DataFrame:
    return urls.withColumn("host", F.translate(url_part("url", 1), string.ascii_uppercase, string.ascii_lowercase)).withColumn("path", url_part("url", 2))


def absolute_link(target: str, base: str, url: str) -> str | None:
    """A link target as seen from the page ``url``, whose ``base`` tag may name another start; null if it is malformed."""
    try:
        return target if ABSOLUTE.match(target) else urljoin(urljoin(url, base), target)
    except ValueError:
        return None


def attribute(tag: F.Column, name: str) -> F.Column:
    """The value of a tag's attribute, in either kind of quotes or in none; empty if it is missing."""
    value = F.regexp_extract(tag, rf"""(?i)[\s"'/]{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", 1)
    return F.regexp_replace(value, r"""^["']|["']$""", "")


def page_links(pages: DataFrame) -> DataFrame:
    """Canonical links and refresh redirects in the pages' own HTML, as (url, target).

    Relative targets are made absolute and character references are decoded. What
    stands in comments is no link.
    """

    @F.pandas_udf("string")
    def absolute(target: pd.Series, base: pd.Series, url: pd.Series) -> pd.Series:
        return pd.Series([absolute_link(unescape(t).strip(), unescape(b).strip(), u) for t, b, u in zip(target, base, url)], dtype=object)

    html = F.regexp_replace("html", r"(?s)<!--.*?(?:-->|\z)", "")
    tags = pages.where(F.col("url").isNotNull()).select(
        "url", F.regexp_extract(html, r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0).alias("canonical"),
        F.regexp_extract(html, r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0).alias("refresh"),
        F.regexp_extract(html, r"(?i)<base\b[^>]*>", 0).alias("base"))
    redirect = F.regexp_extract(attribute(F.col("refresh"), "content"), r"""(?is)\burl\s*=\s*('[^']*|"[^"]*|[^"'].*)""", 1)
    targets = F.array(attribute(F.col("canonical"), "href"), F.regexp_replace(redirect, r"""^["']""", ""))
    found = tags.select("url", attribute(F.col("base"), "href").alias("base"), F.explode(targets).alias("target")).where("target != ''")
    return found.select("url", absolute("target", "base", "url").alias("target")).where(F.col("target").rlike(ABSOLUTE.pattern))


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each URL: url, rule, action.

    ``rules`` has host, path and action. A rule fits its host and all subdomains
    of it, and paths that start with its own. Every parent domain of a host is
    looked up, so the number of rules doesn't matter.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    wanted = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "action")
    rule = F.concat("rule_host", "rule_path")
    return (
        with_host_and_path(urls).select("url", "path", F.explode(parents).alias("parent"))
        .join(wanted, (F.col("parent") == F.col("rule_host")) & F.col("path").startswith(F.col("rule_path")))
        .groupBy("url").agg(F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), "action")).alias("best"))
        .select("url", "best.rule", "best.action"))


def url_verdicts(pages: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict on each page: page_id, host, path, rule, verdict (allow or block), aliases' own decision in ``inherited``.

    ``links`` are (url, target). A page's own rule always wins. Pages without a rule
    or a decided alias are allowed, those without a usable URL too. Rows are judged
    one by one, so repeated ones all return.
    """
    links = links.toDF("url", "target")
    linked = components(links)
    urls = pages.select("url").unionByName(linked.select(F.col("node").alias("url"))).where("url is not null").distinct()
    matched = matched_rules(urls, rules)
    decided = linked.join(matched, F.col("node") == F.col("url")).groupBy("component").agg(F.min("action").alias("inherited"))  # allow sorts before block
    aliases = linked.join(decided, "component").select(F.col("node").alias("alias"), "inherited")
    own = matched.select(F.col("url").alias("matched_url"), "rule", "action")
    return (
        with_host_and_path(pages.select("page_id", "url"))
        .join(own, F.col("url") == F.col("matched_url"), "left").join(aliases, F.col("url") == F.col("alias"), "left")
        .select("page_id", "host", "path", "rule", F.coalesce("action", "inherited", F.lit("allow")).alias("verdict"), "inherited"))
