"""Exact duplicates by an exchange of compressed fingerprints.

Each task sorts the fingerprints of its documents and sends them, Golomb-coded,
to the owners of their ranges. An owner sees every task's fingerprints of its
range and answers each block with a bitmap of those that occur elsewhere too.
Only the marked documents, the suspects, are then shuffled and grouped by the
SHA-256 of their whole text; a suspect by chance is alone there. So unique
documents cost a few bytes of shuffle each, and no text moves at all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from . import golomb
from .releasing import releasing
from .source_mix import SPACE

FINGERPRINT_BITS = 48
LARGE_GROUPS = 1_000
DOCUMENTS_A_BLOCK = 200_000
BLOCK = "block string, owner int, n int, low_bits int, high binary, low binary, repeated binary, places binary, doc_ids array<string>, digests binary"


def text_digest(text: str) -> F.Column:
    """SHA-256 of the text in UTF-8 with each run of white space as one space; a null text is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACE}]+", " "), 256)


def fingerprint_blocks(digests: DataFrame, owners: int) -> DataFrame:
    """The documents of each task as one block for each owner; ``digests`` has doc_id (string) and digest (binary)."""
    span = -(-(1 << FINGERPRINT_BITS) // owners)

    def blocks(part: str, ids: np.ndarray, raw: np.ndarray) -> Iterator[tuple]:
        prints = raw[:, :8].copy().view(">u8").ravel().astype(np.uint64) >> np.uint64(64 - FINGERPRINT_BITS)
        owner = (prints // np.uint64(span)).astype(np.int64)
        order = np.lexsort((prints, owner))
        for rows in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
            at = int(owner[rows[0]])
            distinct, place, times = np.unique(prints[rows] - np.uint64(at * span), return_inverse=True, return_counts=True)
            low_bits = max(1, int(math.log2(span / len(distinct) * math.log(2) + 1)))
            high, low = golomb.encode(distinct, low_bits)
            yield (part, at, len(distinct), low_bits, high, low, np.packbits(times > 1).tobytes(),
                   place.astype("<u4").tobytes(), ids[rows].tolist(), raw[rows].tobytes())

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, sent, held, n = TaskContext.get().partitionId(), 0, [], 0

        def flush():
            rows = pd.concat(held)
            raw = np.frombuffer(b"".join(rows["digest"]), np.uint8).reshape(len(rows), 32)
            return pd.DataFrame(blocks(f"{part}-{sent}", rows["doc_id"].to_numpy(object), raw), columns=[c.split()[0] for c in BLOCK.split(", ")])

        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= DOCUMENTS_A_BLOCK:
                yield flush()
                sent, held, n = sent + 1, [], 0
        if n:
            yield flush()

    return digests.mapInPandas(releasing(send), BLOCK)


def mark_repeated(blocks: pd.DataFrame) -> pd.DataFrame:
    """An owner's answer: for each block, a bitmap of its fingerprints that are also in another one or repeated in it."""
    seen = [golomb.decode(b.high, b.low, b.n, b.low_bits) for b in blocks.itertuples()]
    values, place, times = np.unique(np.concatenate(seen), return_inverse=True, return_counts=True)
    inside = np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8))[:n] for b, n in zip(blocks["repeated"], blocks["n"])])
    marked = (times[place] > 1) | (inside > 0)
    parts = np.split(marked, np.cumsum(blocks["n"])[:-1])
    return pd.DataFrame({"block": blocks["block"], "owner": blocks["owner"], "marks": [np.packbits(p).tobytes() for p in parts]})


def read_marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks with their bitmaps as one row for each document."""
    for batch in batches:
        for b in batch.itertuples():
            marks = np.unpackbits(np.frombuffer(b.marks, np.uint8))[np.frombuffer(b.places, "<u4")]
            digests = np.frombuffer(b.digests, np.uint8).tobytes().hex()
            yield pd.DataFrame({"doc_id": b.doc_ids, "suspect": marks > 0,
                                "text_sha256": [digests[i:i + 64] for i in range(0, len(digests), 64)]})


def exact_copies(docs: DataFrame, owners: int | None = None) -> DataFrame:
    """Which documents have the same text, white space aside, and which one of them stays.

    Returns a row for each row of ``docs``: doc_id, keep_id (the smallest doc_id
    with that text), group_size, kept, text_sha256. A null text counts as empty,
    and all empty texts are equal. Rows with the same doc_id and text are copies,
    all of them kept or none; a row without doc_id is kept only if no equal text
    has one. ``owners`` is the number of fingerprint ranges, one for each shuffle
    partition if not given.
    """
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType
    owners = owners or int(spark.conf.get("spark.sql.shuffle.partitions"))
    digests = docs.select(F.col("doc_id").cast("string"), F.unhex(text_digest("text")).alias("digest"))
    # Blocks name the task that made them, so they are written once and read from there.
    sent = checkpointed(fingerprint_blocks(digests, owners))
    answers = sent.select("block", "owner", "n", "low_bits", "high", "low", "repeated").groupBy("owner").applyInPandas(
        mark_repeated, "block string, owner int, marks binary")
    marked = checkpointed(
        sent.select("block", "owner", "places", "doc_ids", "digests").join(answers, ["block", "owner"])
        .select("places", "doc_ids", "digests", "marks")
        .mapInPandas(releasing(read_marks), "doc_id string, suspect boolean, text_sha256 string")
        .withColumn("doc_id", F.col("doc_id").cast(id_type)))
    suspects = marked.where("suspect").drop("suspect")
    groups = checkpointed(suspects.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    # A group with at least a thousandth of all suspects is looked up where its rows are, so none fills a task.
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    large = F.broadcast(groups.where(F.col("group_size") * LARGE_GROUPS >= total))
    grouped = suspects.join(large, "text_sha256").unionByName(
        suspects.join(large, "text_sha256", "left_anti").join(groups, "text_sha256"))
    alone = marked.where("not suspect").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    return grouped.select(*alone.columns).unionByName(alone).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``copies`` (doc_id, text_sha256, kept) doesn't keep, and with one of each repeated row it keeps."""
    repeated = checkpointed(copies.where("kept").groupBy("doc_id", "text_sha256").agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    dropped = copies.where("not kept").drop("kept").unionByName(repeated)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), text_digest("text").alias("row_text"))
    same = F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("row_text") == F.col("text_sha256"))
    left = rows.join(dropped, same, "left_anti")
    if not repeated.isEmpty():
        left = left.unionByName(rows.join(repeated, same, "left_semi").dropDuplicates(["row_id", "row_text"]))
    return left.select("row.*")


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text.

    That is the row with the smallest doc_id, or one of them if it is repeated. Other
    texts under the same doc_id are not touched.
    """
    return without_copies(docs, exact_copies(docs).where("group_size > 1").select("doc_id", "text_sha256", "kept"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The exact copies among all documents."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))
