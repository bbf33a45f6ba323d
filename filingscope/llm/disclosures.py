"""Personal data in texts, and the words around it that would give it away.

Addresses and numbers are found by their form. Hiding them isn't enough when other
words point to them: a project's code name that is only ever used beside one
person's address names that person. How strongly a word does so is estimated over
the whole corpus. The places near an entity (a certain address or number) are an
event, and so are the places of a word; their pointwise mutual information, as a
share of the information of the entity itself, is what the word discloses. A word
that discloses too much is replaced by its kind, say "[name]", and where even the
kind would disclose too much it is removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed

WINDOW = 20  # words on either side of an entity that are near it
SHARE = 0.9  # of an entity's information, from which on a word gives it away
PHRASINGS = 3  # different surroundings a word must be seen in near an entity, so that copied passages prove nothing
WORDS_AT_ONCE, NEAR_AT_ONCE = 200_000, 20_000

KINDS = ["email", "ip", "card", "phone"]
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")
WORD = re.compile(r"[^\W_]+")

SPAN = "struct<kind string, start int, end int>"
NEAR = "struct<entity long, word string, phrasing long, start int, end int>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Each look back ends at the last one, so long runs of letters cost nothing extra."""
    free = 0
    for m in DOMAIN.finditer(text):
        before = text[free:m.start()]
        start = m.start() - len(before) + len(before.rstrip(LOCAL))
        free = m.start() + 1
        if start < m.start():
            yield start, m.end()
            free = m.end()


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all personal data that its form gives away, by kind and then by start."""
    found = [("email", *span) for span in emails(text)]
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m.group().split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = NOT_DIGITS.sub("", m.group())
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(NOT_DIGITS.sub("", m.group())) <= 15:
            found.append(("phone", *m.span()))
    return found


def entity(kind: str, written: str) -> int:
    """A 64-bit number for an address or number, however it is written."""
    value = written.lower() if kind in ("email", "ip") else NOT_DIGITS.sub("", written)
    return xxhash.xxh64_intdigest(f"{kind}:{value}") - 2 ** 63


def near_words(text: str, found: list[tuple[str, int, int]]) -> Iterator[tuple[int, str, int, int, int]]:
    """The words near each entity as ``NEAR``, each once for an entity; words of personal data itself are left out."""
    places = [m.span() for m in WORD.finditer(text)]
    starts = [start for start, _ in places]
    hidden = set()
    around = []
    for kind, start, end in found:
        first, after = bisect_left(starts, start), bisect_left(starts, end)
        first -= first > 0 and places[first - 1][1] > start
        hidden.update(range(first, after))
        around.append((entity(kind, text[start:end]), first - WINDOW, after + WINDOW))
    word = lambda i: text[slice(*places[i])] if 0 <= i < len(places) and i not in hidden else ""
    reached: dict[int, int] = {}
    for who, low, high in around:
        for i in range(max(low, reached.get(who, 0)), min(high, len(places))):
            if i not in hidden:
                phrasing = xxhash.xxh64_intdigest(" ".join([word(i - 1), word(i), word(i + 1)]).lower()) - 2 ** 63
                yield who, word(i), phrasing, *places[i]
        reached[who] = max(high, reached.get(who, 0))


def digest_of(text: Column) -> Column:
    """SHA-256 of a text as it is; a null text is empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def searched(docs: DataFrame) -> DataFrame:
    """For each document a row with what its form gives away (``found``), and rows with the words near that (``near``)."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [personal_spans(text) for text in batch["text"]]
            yield batch.drop(columns="text").assign(found=found, near=None)
            for row, text, spans in zip(batch["row"], batch["text"], found):
                near = list(near_words(text, spans)) if spans else []
                for at in range(0, len(near), NEAR_AT_ONCE):
                    yield pd.DataFrame({"row": [row], "doc_id": [None], "text_sha256": [None], "found": [None], "near": [near[at:at + NEAR_AT_ONCE]]})

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"),
                        digest_of(F.col("text")).alias("text_sha256"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(search, f"row long, doc_id string, text_sha256 string, found array<{SPAN}>, near array<{NEAR}>")


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: word, n."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(WORD.findall(text))
                if len(counts) > WORDS_AT_ONCE:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    return docs.where("text IS NOT NULL").select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def kind_of(word: str) -> Column:
    """What a word is generalised to."""
    return F.when(F.col(word).rlike("[0-9]"), "[number]").when(F.col(word).rlike(r"^\p{Lu}"), "[name]").otherwise("[word]")


def disclosing(near: DataFrame, words: DataFrame, share: float, phrasings: int) -> DataFrame:
    """The words and kinds of words that disclose at least ``share`` of an entity's information: entity, term."""
    terms = F.explode(F.array(F.col("word"), kind_of("word"))).alias("term")
    pairs = near.select("entity", terms, "phrasing").groupBy("entity", "term", "phrasing").agg(F.count("*").alias("n")).groupBy("entity", "term").agg(
        F.sum("n").alias("together"), F.count("*").alias("phrasings")).where(F.col("phrasings") >= phrasings)
    places = near.groupBy("entity").agg(F.count("*").alias("places"))
    uses = words.select(terms, "n").groupBy("term").agg(F.sum("n").alias("uses"))
    total = words.agg(F.sum("n").alias("total"))
    expected = F.col("places") / F.col("total")
    # A place may be near an entity while no use of it is elsewhere: never more than certain.
    information = F.log2(F.least(F.col("together") / F.col("uses"), F.lit(1.0)) / expected) / -F.log2(expected)
    return pairs.join(places, "entity").join(uses, "term").join(F.broadcast(total)).where((F.col("places") < F.col("total")) & (information >= share)).select("entity", "term")


def disclosures(docs: DataFrame, share: float = SHARE, phrasings: int = PHRASINGS) -> DataFrame:
    """What to hide in each document: doc_id, text_sha256, found, terms.

    ``found`` are spans of email addresses, IP addresses, card and phone numbers;
    ``terms`` are words within 20 words of one of them that would give it away,
    with what takes their place. Starts and ends count code points. A null text is
    an empty one, and repeated rows each get their own row, though their words count
    again; a word must be seen in several different surroundings to matter.
    """
    rows = checkpointed(searched(docs))
    near = rows.where("near IS NOT NULL").select("row", F.inline("near"))
    give_away = checkpointed(disclosing(near, word_counts(docs), share, phrasings))
    words, kinds = (give_away.select(F.col("entity").alias(f"{c}_of"), F.col("term").alias(c)) for c in ("told", "kind"))
    hidden = near.join(words, (F.col("entity") == F.col("told_of")) & (F.col("word") == F.col("told"))).withColumn("as", kind_of("word"))
    replaced = hidden.join(kinds, (F.col("entity") == F.col("kind_of")) & (F.col("as") == F.col("kind")), "left").groupBy("row", "start", "end").agg(
        F.when(F.count("kind") > 0, "").otherwise(F.first("as")).alias("replacement"))
    terms = replaced.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "replacement"))).alias("terms"))
    return rows.where("found IS NOT NULL").join(terms, "row", "left").select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType), "text_sha256", "found",
        F.coalesce("terms", F.array().cast("array<struct<start:int,end:int,replacement:string>>")).alias("terms"))


def sanitised(docs: DataFrame, share: float = SHARE, phrasings: int = PHRASINGS) -> DataFrame:
    """``docs`` with personal data replaced by its kind, and words that give it away generalised or removed."""

    @F.pandas_udf("string")
    def hide(texts: pd.Series, found: pd.Series, terms: pd.Series) -> pd.Series:
        out = []
        for text, spans, words in zip(texts, found, terms):
            if spans is not None:
                pieces, at = [], 0
                for start, end, new in sorted([(s["start"], s["end"], f"[{s['kind']}]") for s in spans] + [(w["start"], w["end"], w["replacement"]) for w in words]):
                    if start >= at:
                        pieces += [text[at:start], new]
                    at = max(at, end)
                text = "".join(pieces) + text[at:]
            out.append(text)
        return pd.Series(out, dtype=object)

    spans = disclosures(docs, share, phrasings).where(F.size("found") > 0).dropDuplicates(["doc_id", "text_sha256"]).select(
        F.col("doc_id").alias("of"), F.col("text_sha256").alias("digest"), "found", "terms")
    return docs.join(spans, F.col("of").eqNullSafe(docs["doc_id"]) & (F.col("digest") == digest_of(docs["text"])), "left").select(
        *[hide(docs["text"], "found", "terms").alias(c) if c == "text" else docs[c] for c in docs.columns])


def count_of(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def span_list(spans: str, kind: Column | None = None) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"] if kind is None else kind, s["start"], s["end"])), ",")


def document_disclosures(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of all documents, and the words that give it away, as counts and lists of spans."""
    rows = disclosures(spark.read.parquet(f"{folder}/documents.parquet"))
    base, more = span_list("found"), span_list("terms", F.lit("term"))
    return rows.select("doc_id", *map(count_of, KINDS), F.sha2(base, 256).alias("base_sha256"), F.concat_ws(",", F.when(base != "", base), F.when(more != "", more)).alias("spans"))
