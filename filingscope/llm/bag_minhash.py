"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A document is a bag: its five-word shingles with how often each occurs. Two bags
are alike by weighted Jaccard similarity, the sum of the smaller counts over the
sum of the larger ones.

Every shingle runs a Poisson process over its levels (first, second, third ...
occurrence), whose points have a time and fall to random signature slots; a slot
keeps the earliest time. Two documents share a slot's point with a probability of
exactly their similarity. The levels are taken in doubling intervals, and only
points up to the time by which all slots are taken are ever made, so a signature
costs one look at each shingle and a few hundred points.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .components import components
from .exact_copies import text_digest, without_copies
from .releasing import releasing

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
CACHED_WORDS = 150_000
SHINGLES_AT_ONCE = 200_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A well mixed 64-bit hash of each 64-bit number (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, kept for those that come again."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_bag(text: str, known: WordHashes) -> np.ndarray:
    """Sorted 32-bit hashes of the text's shingles, repeated ones repeated. Fewer words than five make one shingle."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint32)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    rolled = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        rolled = mix(rolled + ODD) ^ hashes[i:i + len(rolled)]
    return np.sort((mix(rolled) >> np.uint64(32)).astype(np.uint32))


def signatures(bags: list[np.ndarray], slots: int = BANDS * ROWS) -> np.ndarray:
    """For each bag the earliest time in each slot over the processes of its shingles, as 64 bits that tell points apart.

    The slots of an empty bag stay without a point.
    """
    sizes = np.array([len(b) for b in bags], np.int64)
    every, doc = np.concatenate(bags), np.repeat(np.arange(len(bags)), sizes)
    first = np.flatnonzero(np.r_[True, (every[1:] != every[:-1]) | (doc[1:] != doc[:-1])][:len(every)])
    counts = np.diff(np.r_[first, len(every)])
    interval = np.ceil(np.log2(counts)).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(counts)), interval)
    k = np.arange(len(owner)) - np.repeat(np.cumsum(interval) - interval, interval)
    below = np.where(k == 0, 0.0, 2.0 ** (k - 1))  # interval k holds the levels above this ...
    rate = np.maximum(below, 1.0)  # ... and as many again, the first holds one
    seeds = mix(every[first][owner].astype(np.uint64) + k.astype(np.uint64) * ODD + np.uint64(1))
    doc, most = doc[first][owner], counts[owner]

    best = np.full((len(bags), slots), np.inf)
    until = slots * (np.log(slots) + 2) / np.maximum(sizes, 1)
    open_ = sizes > 0
    while open_.any():
        on = np.flatnonzero(open_[doc])
        seed, time = seeds[on], np.zeros(len(on))
        while len(on):
            seed = mix(seed + ODD)
            time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53) / rate[on]
            early = time <= until[doc[on]]
            seed, time, on = seed[early], time[early], on[early]
            point = mix(seed ^ ODD)
            level = below[on] + rate[on] * ((point >> np.uint64(32)).astype(np.float64) + 0.5) / 2.0 ** 32
            real = np.ceil(level) <= most[on]
            slot = (point[real] & np.uint64(0xFFFFFFFF)) % np.uint64(slots)
            np.minimum.at(best.reshape(-1), doc[on[real]] * slots + slot.astype(np.int64), time[real])
        open_ &= ~np.isfinite(best).all(axis=1)
        until[open_] *= 2
    return best.view(np.uint64)


def band_hashes(bags: list[np.ndarray]) -> list[np.ndarray]:
    """The hashes of the bands of each bag's signature, none for an empty bag."""
    slots = signatures(bags).reshape(len(bags), BANDS, ROWS)
    rolled = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        rolled = mix(rolled + ODD) ^ slots[:, :, i]
    return [row if len(bag) else row[:0] for row, bag in zip(mix(rolled).view(np.int64), bags)]


def elements(bag: np.ndarray) -> np.ndarray:
    """The bag as a sorted set: each shingle with the number of its occurrence. Bags overlap as these sets do."""
    place = np.arange(len(bag))
    starts = np.r_[True, bag[1:] != bag[:-1]][:len(bag)]
    nth = place - np.maximum.accumulate(np.where(starts, place, 0))
    return bag.astype(np.uint64) << np.uint64(32) | nth.astype(np.uint64)


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle bags."""
    shared = len(np.intersect1d(elements(a), elements(b), assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def n_leading(size: float, similarity: float):
    """How many elements of a bag come first: in any order that is the same for all, bags that are alike enough have one of these in common."""
    return np.floor((1 - similarity) * size + 1e-6).astype(int) + 1


def beside_pivot(bag: np.ndarray, pivot: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The elements of a bag that ``pivot`` lacks and, if those are too few to lead, as many others as are missing."""
    own = elements(bag)
    known = np.isin(own, elements(pivot), assume_unique=True)
    lacking = own[~known]
    return lacking, own[known][:max(0, n_leading(len(own), similarity) - len(lacking))]


def sketches(docs: DataFrame) -> DataFrame:
    """A digest of each document's bag, the bag's size, and the hashes of its signature's bands: doc_id, text_sha256, digest, size, bands."""

    def rows(held: list[tuple[str, str, np.ndarray]]) -> pd.DataFrame:
        ids, texts, bags = zip(*held)
        return pd.DataFrame({"doc_id": ids, "text_sha256": texts, "digest": [hashlib.md5(b.tobytes()).hexdigest() for b in bags],
                             "size": [len(b) for b in bags], "bands": band_hashes(bags)})

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            held, n = [], 0
            for doc_id, text_sha256, text in zip(batch["doc_id"], batch["text_sha256"], batch["text"]):
                held.append((doc_id, text_sha256, shingle_bag(text, known)))
                n += len(held[-1][2])
                if n >= SHINGLES_AT_ONCE:
                    yield rows(held)
                    held, n = [], 0
            if held:
                yield rows(held)

    texts = docs.select(F.col("doc_id").cast("string"), text_digest("text").alias("text_sha256"), F.coalesce("text", F.lit("")).alias("text"))
    made = texts.mapInPandas(releasing(sketch), "doc_id string, text_sha256 string, digest string, size int, bands array<long>")
    return made.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def bags_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bags of the ``wanted`` documents (rep, first with doc_id and text_sha256): rep, bag."""

    @F.pandas_udf("binary")
    @releasing
    def bag(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordHashes()
        for batch in texts:
            yield pd.Series([shingle_bag(text, known).tobytes() for text in batch], dtype=object)

    texts = docs.select("doc_id", text_digest("text").alias("text_sha256"), F.coalesce("text", F.lit("")).alias("text")).join(
        wanted, F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_sha256") == F.col("first.text_sha256")))
    return texts.select("rep", bag("text").alias("bag")).dropDuplicates(["rep"])


def with_bags(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """``pairs`` (a, b and others) with bag_a and bag_b."""
    return pairs.join(bags.select(F.col("rep").alias("b"), F.col("bag").alias("bag_b")), "b").join(
        bags.select(F.col("rep").alias("a"), F.col("bag").alias("bag_a")), "a")


def verified(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Those ``pairs`` (a, b) whose bags overlap enough."""

    @F.pandas_udf("double")
    @releasing
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for a, b in batches:
            yield pd.Series([overlap(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) for x, y in zip(a, b)], dtype=float)

    return with_bags(pairs, bags).where(similar("bag_a", "bag_b") >= similarity).select("a", "b")


def pairs_beside_pivots(stars: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) around the same pivot that may be alike and are in different groups.

    ``stars`` has a (the pivot), b, size and group. Documents around a pivot have
    most in common with it, so what it lacks comes first among their elements, and
    there what the fewest of them hold: where the pivot alone was changed, all others
    still have the same. Only documents that share such an element, early
    enough in both to leave room for the overlap, are paired: many variants of one
    text, each with changes of its own, give hardly any pairs.
    """

    @F.pandas_udf("array<long>")
    @releasing
    def beside(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        """How many elements the pivot lacks, those, and the others."""
        for bags, pivots in batches:
            both = (beside_pivot(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32), similarity) for x, y in zip(bags, pivots))
            yield pd.Series([np.concatenate([[len(lacking)], lacking.view(np.int64), others.view(np.int64)]) for lacking, others in both], dtype=object)

    found = with_bags(stars, bags).select("a", "b", "size", "group", beside("bag_b", "bag_a").alias("found"))
    held = checkpointed(found.select("a", "b", "size", "group", F.get("found", F.lit(0)).alias("lacking"), F.posexplode("found").alias("at", "element")).where("at > 0").select(
        F.xxhash64("a", "element").alias("key"), (F.col("at") > F.col("lacking")).alias("known"), "a", "b", "size", "group"))
    holders = held.where("not known").groupBy("key").agg(F.count("*").alias("holders"))
    order = Window.partitionBy("a", "b").orderBy("known", "holders", "key")
    ordered = held.join(holders, "key", "left").withColumn("at", F.row_number().over(order) - 1)
    found = checkpointed(ordered.where(F.col("at") <= F.floor((1 - similarity) * F.col("size") + 1e-6)).select(
        "key", "b", "size", "group", (F.col("size") - F.col("at")).alias("rest")))
    # The largest partner that an element leaves room for must not be smaller than all that have the element.
    room = F.col("rest") * (1 + similarity) / similarity - F.col("size") + 1e-6
    least = found.groupBy("key").agg(F.min("size").alias("least"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    roomy = checkpointed(found.join(least.select("key", "least"), "key").where(room >= F.col("least")).drop("least"))
    mixed = roomy.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")
    x = roomy.join(mixed, "key", "left_semi")
    y = x.select("key", *[F.col(c).alias(f"{c}_y") for c in ("b", "size", "group", "rest")])
    fits = F.least("rest", "rest_y") * (1 + similarity) + 1e-6 >= similarity * (F.col("size") + F.col("size_y"))
    return x.join(y, "key").where((F.col("b") < F.col("b_y")) & (F.col("group") != F.col("group_y")) & fits).select(
        F.col("b").alias("a"), F.col("b_y").alias("b")).distinct()


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The group of near duplicates of each document: doc_id, group_id, group_size, kept, text_sha256.

    Documents are linked when their bags are at least ``similarity`` alike, and a
    group is all that links reach; its id is its smallest doc_id, which stays, or null
    if none of its rows has one. Words are split at white space, case aside. Equal
    bags are compared once, for all their documents. Texts without words, null ones
    too, are groups of their own. Different texts with the same doc_id are documents
    of their own; rows with the same doc_id and text are all kept or none.

    Documents that share a band of their signatures are first compared with the
    band's pivot, the one that shares most bands with others. Where that leaves the
    documents around a pivot in several groups, those of different groups are
    compared too, so what one pair lacks another can't hide.
    """
    all_docs = checkpointed(sketches(docs))
    words = all_docs.where("size > 0")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_sha256"))
    # Bags are numbered as they are written, so links need neither ids nor digests.
    reps = checkpointed(words.groupBy("digest").agg(
        first.alias("first"), F.count("*").alias("n_docs"), F.min("size").alias("size"), F.min("bands").alias("bands")
    ).withColumn("rep", F.monotonically_increasing_id()))
    banded = reps.select("rep", "first.doc_id", "size", F.explode("bands").alias("band"))
    shared = checkpointed(banded.join(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"))
    bags = checkpointed(bags_of(docs, reps.join(shared, "rep", "left_semi").select("rep", "first")))

    ranked = shared.join(shared.groupBy("rep").agg(F.sum("n").alias("met")), "rep")
    pivots = ranked.groupBy("band").agg(F.min(F.struct(-F.col("met"), "doc_id", "rep", "size")).alias("pivot"))
    stars = checkpointed(shared.join(pivots, "band").where("rep != pivot.rep").select(
        F.col("pivot.rep").alias("a"), F.col("pivot.size").alias("size_a"), F.col("rep").alias("b"), "size").distinct())
    close = F.least("size", "size_a") >= similarity * F.greatest("size", "size_a")
    links = checkpointed(verified(stars.where(close).select("a", "b"), bags, similarity))
    groups = components(links)

    placed = stars.join(groups, F.col("b") == F.col("node"), "left").select("a", "b", "size", F.coalesce("component", "b").alias("group"))
    split = placed.groupBy("a").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("a")
    more = pairs_beside_pivots(placed.join(split, "a", "left_semi"), bags, similarity)
    found = checkpointed(verified(more, bags, similarity))
    if not found.isEmpty():
        groups = components(links.unionByName(found))

    grouped = reps.join(groups, F.col("rep") == F.col("node"), "left").select("digest", "first", "n_docs", F.coalesce("component", "rep").alias("group"))
    whole = grouped.groupBy("group").agg(F.min("first").alias("keep"), F.sum("n_docs").alias("group_size"))
    members = words.select("doc_id", "text_sha256", "digest").join(grouped.select("digest", "group").join(whole, "group"), "digest")
    kept = F.col("doc_id").eqNullSafe(F.col("keep.doc_id")) & (F.col("text_sha256") == F.col("keep.text_sha256"))
    alone = all_docs.where("size = 0").select(
        "doc_id", F.col("doc_id").alias("group_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    return members.select("doc_id", F.col("keep.doc_id").alias("group_id"), "group_size", kept.alias("kept"), "text_sha256").unionByName(alone)


def without_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each group of near duplicates."""
    copies = near_copies(docs, similarity).where("group_size > 1").select("doc_id", "text_sha256", "kept")
    return without_copies(docs, checkpointed(copies))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of near duplicates among all documents."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet")).drop("text_sha256")
