"""Mixing the sources of a corpus to target weights, to the exact word.

Every document gets a random place in its source, by the hash of its id, or of its
text if it has no id. With
the words before each document known, a source's budget is met by taking all of
it as often as it fits, then its documents in random order up to the exact cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from .running import totals_before

SPACE = r"\x20\x09-\x0D"
WEIGHTS = (5.0, 2.0, 1.0)


def n_words(text: str) -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: list[int], weights: list[float], most_epochs: int) -> list[float]:
    """The total of ``sizes`` shared by weight, no share above ``most_epochs`` times its size; the excess is shared again."""
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most_epochs * sizes[i]}
        for i in full or open_:
            targets[i] = float(most_epochs * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        open_ -= full
        left -= sum(targets[i] for i in full)
    return targets


def place_columns() -> list[F.Column]:
    """What documents sort by within their source: key, doc_id, text_key. Only rows with the same id and text share a place."""
    text_key = F.xxhash64("text")
    return [F.when(F.col("doc_id").isNull(), text_key).otherwise(F.xxhash64("doc_id")).alias("key"), F.col("doc_id"), text_key.alias("text_key")]


def words_due(docs: DataFrame, weights: tuple[float, ...], most_epochs: int) -> DataFrame:
    """Each document's place and size, with its source's size, target and whole ``epochs``, and the words ``due`` after them from this document on."""
    spark = docs.sparkSession
    sized = checkpointed(docs.select("source", n_words("text").alias("size"), *place_columns()))
    sources = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.asc_nulls_last("source")).collect()
    sizes = [r["size"] for r in sources]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most_epochs)
    wanted = spark.createDataFrame(
        [(r["source"], r["size"], t) for r, t in zip(sources, targets)], "of_source string, source_size long, target double")
    whole = F.floor("target")
    epochs = F.floor(whole / F.greatest("source_size", F.lit(1)))
    return (
        totals_before(sized, "source", "size", "key", ["doc_id", "text_key"])
        .join(wanted, F.col("source").eqNullSafe(F.col("of_source")))
        .select("source", "size", "key", "doc_id", "text_key", "source_size", "target", epochs.alias("epochs"),
                (whole - epochs * F.col("source_size") - F.col("before")).alias("due"))
    )


def mixed_words(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_epochs: int = 3) -> DataFrame:
    """How many words the mix takes of each document: doc_id, source, size, source_size, target, taken.

    The sources in code point order, null last, weigh ``weights`` in turn. A null
    text has no words. ``taken`` counts repeats and adds up to the whole part of
    the source's target; only one document of a source is cut. Rows with equal
    ids are documents of their own. The sources' names and sizes pass through the
    driver; documents don't.
    """
    taken = F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", "due"))
    return words_due(docs, weights, most_epochs).select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_epochs: int = 3) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as it is taken, the last copy cut to the words still due.

    Columns are those of ``docs``. Documents without words are in no source's
    budget and stay out. Each source has one place where its last epoch ends, so a
    document's own place tells how often it is taken, and no text is shuffled. If
    rows with the same id and text are at that place, one stands for all of them there.
    """
    end = F.when((F.col("due") > 0) & (F.col("size") > 0), F.struct("key", "doc_id", "text_key", "due", "size"))
    ends = checkpointed(words_due(docs, weights, most_epochs).groupBy(F.col("source").alias("of_source")).agg(
        F.first("epochs").alias("epochs"), F.max(end).alias("end")))
    rows = docs.where(F.col("text").rlike(f"[^{SPACE}]")).select(F.struct("*").alias("row"), "source", F.struct(*place_columns()).alias("place")).join(
        F.broadcast(ends), F.col("source").eqNullSafe(F.col("of_source")))
    last = F.struct("end.key", "end.doc_id", "end.text_key")
    times = F.col("epochs") + F.when(F.col("end").isNotNull() & (F.col("place") < last), 1).otherwise(0)
    full = rows.withColumn("times", times).where("times > 0").select("row", F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select("row.*")

    at_end = rows.where(F.col("end").isNotNull() & (F.col("place") == last)).dropDuplicates(["of_source"])
    copies = at_end.select("row", "end", F.explode(F.expr("sequence(0L, (end.due - 1) div end.size)")).alias("copy"))
    due = F.expr("end.due - copy * end.size")
    words = F.regexp_extract_all("row.text", F.lit(f"[{SPACE}]*[^{SPACE}]+"), F.lit(0))
    text = F.when(due >= F.col("end.size"), F.col("row.text")).otherwise(F.array_join(F.slice(words, 1, due.cast("int")), ""))
    return full.unionByName(copies.select(F.col("row").withField("text", text).alias("row")).select("row.*"))


def mixed_source_words(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a 5:2:1 mix of the sources takes."""
    return mixed_words(spark.read.parquet(f"{folder}/documents.parquet")).drop("source")
