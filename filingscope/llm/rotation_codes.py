"""Near-duplicate vectors by binary codes of randomly rotated vectors.

A unit vector x is rotated at random and kept as its signs, the code c, with one
correction factor f = <c, x>. For any unit vector q, <c, q> / f estimates <x, q>
without bias, and the estimate is never off by more than

    sqrt(1 - <x, q>^2) * sqrt(1 - f^2) / f

So a pair whose estimate lies further than that below the threshold can't reach
it. All other pairs are computed again, exactly, from the vectors themselves.

Vectors with one label are compared with all of that label, in blocks: each task
takes two blocks and returns counts and a few links for their vectors, not pairs.
The number of comparisons grows with the square of a label's vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from .components import components

BLOCK = 2_000
PAIRS_AT_ONCE = 100_000


def rotation(width: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]


def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Code and correction factor of each vector."""
    for batch in batches:
        codes, factors = [], []
        for vector in batch["embedding"]:
            x = np.asarray(vector, np.float64)
            x = rotation_of(len(x)) @ (x / np.linalg.norm(x / np.abs(x).max()) / np.abs(x).max())
            codes.append(np.packbits(x > 0).tobytes())
            factors.append(np.abs(x).sum() / np.sqrt(len(x)))
        yield batch.assign(code=codes, factor=factors)


ROTATIONS: dict[int, np.ndarray] = {}


def rotation_of(width: int) -> np.ndarray:
    if width not in ROTATIONS:
        ROTATIONS[width] = rotation(width)
    return ROTATIONS[width]


def close_pairs(left: pd.DataFrame, right: pd.DataFrame, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs whose cosine is at least ``threshold``, in double precision."""
    a, b = (np.array(side["embedding"].tolist(), np.float64) for side in (left, right))
    a, b = (x / np.abs(x).max(axis=1, keepdims=True) for x in (a, b))
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    width = a.shape[1]
    signs = np.unpackbits(np.frombuffer(b"".join(right["code"]), np.uint8).reshape(len(right), -1), axis=1)[:, :width]
    factor = right["factor"].to_numpy()
    estimate = (a @ rotation_of(width).T) @ ((2.0 * signs - 1) / np.sqrt(width) / factor[:, None]).T
    most_off = np.sqrt(1 - threshold**2) * np.sqrt(np.maximum(0, 1 - factor**2)) / factor
    i, j = np.nonzero(estimate >= threshold - most_off - 1e-9)
    near = [np.einsum("ij,ij->i", a[i[k:k + PAIRS_AT_ONCE]], b[j[k:k + PAIRS_AT_ONCE]]) >= threshold for k in range(0, len(i), PAIRS_AT_ONCE)]
    near = np.concatenate(near) if near else np.zeros(0, bool)
    return i[near], j[near]


def compare_blocks(threshold: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Two blocks, or one with itself: for each vector how many it is close to, and the smallest it is linked with here."""
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        rows = rows.sort_values("vec_id", ignore_index=True)
        at = [np.flatnonzero(rows["block"] == b) for b in (low, high)]
        if not len(at[0]) or not len(at[1]):
            return pd.DataFrame({"vec_id": [], "n": [], "linked": []})
        i, j = close_pairs(rows.iloc[at[0]], rows.iloc[at[1]], threshold)
        i, j = at[0][i], at[1][j]
        i, j = (i[i != j], j[i != j]) if low == high else (np.concatenate([i, j]), np.concatenate([j, i]))
        root = np.arange(len(rows))
        while True:  # the smallest vector that links within these blocks reach
            lower = root.copy()
            np.minimum.at(lower, i, root[j])
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        n = np.bincount(i, minlength=len(rows))
        ids = rows["vec_id"].to_numpy()
        return pd.DataFrame({"vec_id": ids, "n": n, "linked": ids[root]})[n > 0]

    return compare


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``threshold`` under one label: vec_id, n_links, component_id, kept.

    Needs vec_id (whole numbers, each once), label and embedding. Vectors that are
    null, zero, or hold null or non-finite numbers link with nothing, nor do those
    without a label; they are returned as their own groups. Vectors of different
    lengths aren't compared.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.col("label").cast("string").alias("label"), F.size("embedding").alias("width"), F.col("embedding").cast("array<double>"))
    blocks = usable.groupBy("label", "width").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = usable.join(blocks, ["label", "width"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    coded = dealt.mapInPandas(encode, "vec_id long, label string, width int, embedding array<double>, blocks int, block int, code binary, factor double")
    # Block b meets every block, itself included, in the task of the two.
    pairs = coded.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumn("low", F.least("block", "other")).withColumn(
        "high", F.greatest("block", "other")).drop("other", "blocks")
    links = checkpointed(pairs.groupBy("label", "width", "low", "high").applyInPandas(compare_blocks(threshold), "vec_id long, n long, linked long"))
    groups = components(links.select("vec_id", "linked"))
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    return (
        vectors.select("vec_id").join(counts, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of near duplicates among all embeddings."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
