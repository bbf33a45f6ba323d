"""Packing token pieces into sequences of fixed length by best fit, in bulk.

Pieces and the gaps of open sequences are both kept sorted by size. In each
sweep the longest pieces not yet placed take the smallest gaps that hold them
(their successors in the order of gaps), one piece a gap by rank; the gaps
shrink, and the next sweep begins. A new sequence opens only when no gap is
large enough.

Sizes are whole numbers up to the capacity, so the two sorted lists are runs of
equal sizes. A sweep decides for a whole run at once and needs only the runs'
counts, at most one for each size however many documents there are. Ranks
within a run are counted by Spark over all pieces, and each piece then looks up
its own place.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from .releasing import releasing
from .running import totals_before
from .tokenizing import TextEncoder

PIECES_AT_ONCE = 1000  # at most 4 KB each
PLAN = "length int, first_rank long, n long, first_sequence long, offset long"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """The tokens of each document and ``end_id``, cut into pieces of at most ``capacity``.

    Returns doc_id, piece, start (tokens of the document before the piece), length
    and ids (little-endian unsigned 32-bit). Only documents longer than
    ``capacity`` are cut, and then the first piece takes the remainder. A null
    text is an empty one, whose only token is ``end_id``. Rows with the same
    doc_id, or none, each give their own pieces.
    """
    end, columns = end_id.to_bytes(4, "little"), ["doc_id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.pop("doc_id"), batch.pop("text")):
                ids = encoder.ids(text) + end
                n = len(ids) // 4
                start, stop = 0, n % capacity or capacity
                for piece in range(-(-n // capacity)):
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start:4 * stop]))
                    start, stop = stop, stop + capacity
                    if len(rows) == PIECES_AT_ONCE:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
            yield pd.DataFrame(rows, columns=columns)

    texts = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = texts.mapInPandas(releasing(cut), "doc_id string, piece int, start long, length long, ids binary")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length, as rows of ``PLAN``.

    A row puts the n pieces of its length from first_rank on into n sequences
    from first_sequence on, one in each, at the same offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size: (first sequence, how many)
    plan, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            gap = min((g for g, runs in gaps.items() if g >= length and runs), default=None)
            if gap is None:
                opened = max(1, left // (capacity // length))
                gaps[capacity].append((sequences, opened))
                sequences += opened
                continue
            first, n = gaps[gap].pop()
            placed = min(n, left)
            if placed < n:
                gaps[gap].append((first + placed, n - placed))
            gaps[gap - length].append((first, placed))
            plan.append((length, rank, placed, first, capacity - gap))
            rank, left = rank + placed, left - placed
    return plan


def place_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with the sequence_id that holds each one and its offset there.

    Needs doc_id, piece and length (1 to ``capacity``); other columns are carried
    along, so leave out what isn't needed. Offsets leave no gap within a sequence.
    """
    spark = pieces.sparkSession
    keyed = checkpointed(pieces.select(
        F.struct("*").alias("row"), F.col("length").cast("int").alias("length"), F.lit(1).alias("one"),
        F.col("doc_id"), F.col("piece"), F.xxhash64("doc_id", "piece").alias("key")))
    counts = {r["length"]: r["count"] for r in keyed.groupBy("length").count().collect()}
    plan = spark.createDataFrame(best_fit_plan(counts, capacity), PLAN)
    ranked = totals_before(keyed, "length", "one", "key", ["doc_id", "piece"])
    at = F.col("before") - F.col("first_rank")
    return ranked.join(F.broadcast(plan), "length").where((at >= 0) & (at < F.col("n"))).select(
        "row.*", (F.col("first_sequence") + at).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1,024 tokens, with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return place_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
