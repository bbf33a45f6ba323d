"""Topic dictionary, keyword matching and multi-label tagging.

The dictionary is a small configuration table (a topic per row, promised
not to grow with the filings), so it is read once on the driver and turned
into Column expressions. Every topic is then tested in a single projection
over the activities: one scan, JVM-side regexes, the code gate first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_keywords, code_gate, keyword_pattern, mask_patterns


@dataclass(frozen=True)
class Topic:
    key: str
    label: str
    keywords: tuple[str, ...]
    codes: tuple[str, ...] = ()
    strip_patterns: tuple[str, ...] = ()

    @property
    def pattern(self) -> str:
        return keyword_pattern(self.keywords)


@dataclass(frozen=True)
class TopicDictionary:
    topics: tuple[Topic, ...] = field(default_factory=tuple)

    def get(self, key: str) -> Topic:
        for t in self.topics:
            if t.key == key:
                return t
        raise KeyError(key)

    def without_keyword(self, key: str, keyword: str) -> "TopicDictionary":
        """Copy with one keyword (compared trimmed, ignoring case) removed from a topic."""
        def edit(t: Topic) -> Topic:
            if t.key != key:
                return t
            return replace(t, keywords=tuple(k for k in t.keywords if k.strip().lower() != keyword.strip().lower()))
        return TopicDictionary(tuple(edit(t) for t in self.topics))

    def without_strip_patterns(self, key: str) -> "TopicDictionary":
        return TopicDictionary(tuple(replace(t, strip_patterns=()) if t.key == key else t for t in self.topics))


def load_dictionary(dictionary: DataFrame) -> TopicDictionary:
    """Read the topic dictionary table (bounded configuration) into topic definitions."""
    rows = dictionary.collect()
    topics = []
    for r in sorted(rows, key=lambda r: r["topic_key"]):
        topics.append(Topic(
            key=r["topic_key"], label=r["label"],
            keywords=tuple(clean_keywords(r["keywords"] or [])),
            codes=tuple(c for c in (r["general_issue_codes"] or []) if c is not None),
            strip_patterns=tuple(p for p in (r["strip_patterns"] or []) if p),
        ))
    return TopicDictionary(tuple(topics))


def masked_text(topic: Topic, text: Column) -> Column:
    """The copy of the text a topic matches against: its strip patterns replaced by spaces."""
    return mask_patterns(text, topic.strip_patterns)


def topic_condition(topic: Topic, text: Column, code: Column) -> Column:
    """True when the activity carries the topic: code gate (if any), then whole-word keywords."""
    hit = masked_text(topic, text).rlike(topic.pattern)
    gate = code_gate(code, topic.codes)
    cond = hit if gate is None else (gate & hit)
    return F.coalesce(cond, F.lit(False))


def topics_column(dictionary: TopicDictionary, text: Column | None = None, code: Column | None = None) -> Column:
    """Sorted array of the topic keys an activity carries (empty when none)."""
    text = F.col("description") if text is None else text
    code = F.col("general_issue_code") if code is None else code
    parts = [F.when(topic_condition(t, text, code), F.lit(t.key)) for t in dictionary.topics]
    if not parts:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*parts))


def with_topics(activities: DataFrame, dictionary: TopicDictionary, name: str = "topics") -> DataFrame:
    """Activities with their topic list added as a column (one projection, no shuffle)."""
    return activities.withColumn(name, topics_column(dictionary))


def tag_topics(activities: DataFrame, dictionary: TopicDictionary,
               keep: Sequence[str] = ("filing_uuid", "_version")) -> DataFrame:
    """One row per (activity, topic) it matches; rebuilt in full on every call.

    Columns of ``keep`` present on the activities ride along (filing id and
    version let later merges drop the tags of replaced activities).
    """
    extra = [c for c in keep if c in activities.columns]
    return activities.select("activity_id", *extra, F.explode(topics_column(dictionary)).alias("topic_key"))


def match_keywords(activities: DataFrame, keywords: Sequence[str], codes: Sequence[str] = (),
                   text: str = "description", code: str = "general_issue_code") -> DataFrame:
    """Activities whose text holds any keyword as a whole word, optionally gated by exact codes."""
    cond = F.col(text).rlike(keyword_pattern(keywords))
    gate = code_gate(F.col(code), codes)
    if gate is not None:
        cond = gate & cond
    return activities.filter(cond)


def mask_phrases(activities: DataFrame, dictionary: TopicDictionary) -> DataFrame:
    """Per activity and topic with strip patterns: the masked copy of the description."""
    with_patterns = [t for t in dictionary.topics if t.strip_patterns]
    if not with_patterns:
        return activities.select("activity_id", F.lit(None).cast("string").alias("topic_key"),
                                 F.lit(None).cast("string").alias("masked")).limit(0)
    entries = F.array(*[F.struct(F.lit(t.key).alias("topic_key"),
                                 masked_text(t, F.col("description")).alias("masked")) for t in with_patterns])
    return activities.select("activity_id", F.explode(entries).alias("m")).select("activity_id", "m.topic_key", "m.masked")


def topic_counts(tags: DataFrame) -> DataFrame:
    """Tagged activities per topic, plus a '_total' row counting all tag rows, 0 if there are none.

    A tag table holds each (activity, topic) once, so each tag counts for its
    topic and for the total, in a single pass.
    """
    counted = tags.select(F.explode(F.array("topic_key", F.lit("_total"))).alias("topic_key"), F.lit(1).alias("n"))
    none = tags.sparkSession.range(1).select(F.lit("_total").alias("topic_key"), F.lit(0).alias("n"))
    return counted.unionByName(none).groupBy("topic_key").agg(F.sum("n").alias("activities"))


def keyword_hits(activities: DataFrame, dictionary: TopicDictionary) -> DataFrame:
    """Per topic and keyword: tagged activities it matches, and those it alone explains.

    Each tagged row evaluates only its own topic's keywords (a CASE on the
    topic key), each keyword on the topic's masked text.
    """
    spark = activities.sparkSession
    words = {t.key: sorted({k.strip().lower() for k in t.keywords}) for t in dictionary.topics}
    flags = None
    for t in dictionary.topics:
        text = masked_text(t, F.col("description"))
        arr = F.array(*[F.struct(F.lit(w).alias("keyword"),
                                 F.coalesce(text.rlike(keyword_pattern([w])), F.lit(False)).alias("hit"))
                        for w in words[t.key]])
        flags = (F.when(F.col("topic_key") == t.key, arr) if flags is None
                 else flags.when(F.col("topic_key") == t.key, arr))
    if flags is None:
        raise ValueError("topic dictionary is empty")
    tagged = activities.select("description", F.explode(topics_column(dictionary)).alias("topic_key"))
    per = tagged.select("topic_key", flags.alias("flags"))
    per = per.withColumn("n_hit", F.size(F.filter("flags", lambda f: f["hit"])))
    rows = per.select("topic_key", "n_hit", F.explode("flags").alias("f"))
    counted = rows.groupBy("topic_key", F.col("f.keyword").alias("keyword")).agg(
        F.sum(F.col("f.hit").cast("long")).alias("hits"),
        F.sum((F.col("f.hit") & (F.col("n_hit") == 1)).cast("long")).alias("sole_hits"))
    every = spark.createDataFrame([(k, w) for k, ws in words.items() for w in ws], "topic_key string, keyword string")
    return every.join(counted, ["topic_key", "keyword"], "left").select(
        "topic_key", "keyword", F.coalesce("hits", F.lit(0)).alias("hits"),
        F.coalesce("sole_hits", F.lit(0)).alias("sole_hits"))
