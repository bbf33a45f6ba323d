"""Short codes for vectors: each part of a vector is named by its nearest entry in a codebook of that part.

The codebooks are learned by Lloyd's rounds with two trees. The vectors' parts are
put into trees once, block by block, and written; the entries get a small tree in
every round. A pair of nodes, parts on one side and entries on the other, is
dropped when no part of the node can have its nearest entry there. A node left
with one entry is added to it as a whole, by its kept sum and count. What stays
uncertain at the leaves is decided part by part. All of it is whole numbers, so
results don't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
BLOCK, LEAF, GROUP, STRIDE = 4096, 16, 16, 3
BLOCKS = "ids array<string>, labels array<string>, points binary, orders binary"


class Tree(NamedTuple):
    """Points in the order of a balanced tree's leaves, and for each level, widest nodes first, the nodes' first places."""

    order: np.ndarray
    levels: list[np.ndarray]


def level_starts(n: int, leaf: int) -> list[np.ndarray]:
    """The first places of the nodes of each level when ``n`` points are halved until at most ``leaf`` are left in a node."""
    levels = [np.array([0, n])]
    while np.diff(levels[-1]).max() > leaf:
        ends = levels[-1]
        levels.append(np.sort(np.r_[ends, (ends[:-1] + ends[1:]) // 2]))
    return levels


def tree_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """An order that halves the points along their widest dimension, again and again."""
    order = np.arange(len(points))
    for starts in level_starts(len(points), leaf)[:-1]:
        for a, b in zip(starts[:-1], starts[1:]):
            held = points[order[a:b]]
            widest = np.argmax(held.max(axis=0) - held.min(axis=0))
            order[a:b] = order[a:b][np.argpartition(held[:, widest], (b - a) // 2)] if b - a > 1 else order[a:b]
    return order


def spheres(points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum, centre and radius of the points of each node."""
    counts = np.diff(starts)
    sums = np.add.reduceat(points, starts[:-1])
    centres = sums / counts[:, None]
    away = np.sqrt(((points - np.repeat(centres, counts, axis=0)) ** 2).sum(axis=1))
    return sums, centres, np.maximum.reduceat(away, starts[:-1])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of all of ``a`` to all of ``b``, in doubles."""
    return np.sqrt(np.maximum((a ** 2).sum(axis=1)[:, None] - 2 * a @ b.T + (b ** 2).sum(axis=1), 0))


class Codebook:
    """The entries of one part with their tree and their distances to each other."""

    def __init__(self, entries: np.ndarray, exact_doubles: bool):
        self.whole = entries.astype(np.float64 if exact_doubles else np.int64)
        self.norms = (self.whole ** 2).sum(axis=1)
        self.near = entries.astype(np.float64)
        self.between = distances(self.near, self.near)
        self.order = tree_order(entries, GROUP)
        starts = level_starts(len(entries), GROUP)[-1]
        _, self.centres, self.radii = spheres(self.near[self.order], starts)
        self.sizes = np.diff(starts)
        # Of equal entries the first wins every tie.
        self.first = np.zeros(len(entries), bool)
        self.first[np.unique(entries, axis=0, return_index=True)[1]] = True

    def candidates(self, centres: np.ndarray, radii: np.ndarray, possible: np.ndarray) -> np.ndarray:
        """Which of the ``possible`` entries may be the nearest of some point in each sphere."""
        slack = 1e-6 * (1 + np.abs(centres).max() + np.abs(self.near).max())
        # Groups of entries that are farther from every point than the best entry of the nearest group can be.
        to_groups = distances(centres, self.centres)
        within = (to_groups + self.radii).min(axis=1) + 2 * radii + slack
        groups = to_groups - self.radii <= within[:, None]
        possible = possible.copy()
        possible[:, self.order] &= np.repeat(groups, self.sizes, axis=1)
        # Single entries: the nearest to the centre wins everywhere on its side of the plane between the two.
        d = distances(centres, self.near)
        best = np.where(possible, d, np.inf).argmin(axis=1)
        closest = d[np.arange(len(d)), best][:, None]
        between = self.between[best]
        return possible & ((d - closest) * (d + closest) <= 2 * radii[:, None] * between + slack * (d + closest + between + 1))

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest entry of each point (in tree order), and the sums and counts of the points of each entry."""
        n, k = len(points), len(self.near)
        nearest, sums, counts = np.full(n, -1), np.zeros((k, points.shape[1]), np.int64), np.zeros(k, np.int64)
        levels = level_starts(n, LEAF)[::-STRIDE][::-1]  # nodes of every third halving are enough
        nodes = np.arange(len(levels[0]) - 1)
        possible = np.tile(self.first, (len(nodes), 1))
        for depth, starts in enumerate(levels):
            node_sums, centres, radii = spheres(points, starts)
            possible = self.candidates(centres[nodes], radii[nodes], possible)
            decided = possible.sum(axis=1) == 1
            for node, entry in zip(nodes[decided], possible[decided].argmax(axis=1)):
                nearest[starts[node]:starts[node + 1]] = entry
                sums[entry] += node_sums[node]
                counts[entry] += starts[node + 1] - starts[node]
            nodes, possible = nodes[~decided], possible[~decided]
            if depth + 1 < len(levels) and len(nodes):
                first, last = (np.searchsorted(levels[depth + 1], starts[at]) for at in (nodes, nodes + 1))
                nodes, possible = np.concatenate([np.arange(a, b) for a, b in zip(first, last)]), np.repeat(possible, last - first, axis=0)
        if len(nodes):
            left = np.flatnonzero(nearest < 0)
            self.decide(points, left, levels[-1], nodes, possible, nearest)
            np.add.at(sums, nearest[left], points[left]) if self.whole.dtype != np.float64 else self.add_up(points[left], nearest[left], sums)
            counts += np.bincount(nearest[left], minlength=k)
        return nearest, sums, counts

    def decide(self, points: np.ndarray, left: np.ndarray, starts: np.ndarray, nodes: np.ndarray, possible: np.ndarray, nearest: np.ndarray) -> None:
        """Write the nearest entries of the points ``left`` in uncertain leaves, ties to the lower entry."""
        exact = points.astype(self.whole.dtype)
        if possible.mean() > 0.25:  # hardly anything was dropped: one product for all
            scores = self.norms - 2 * exact[left] @ self.whole.T
            nearest[left] = scores.argmin(axis=1)
            return
        for node, some in zip(nodes, possible):
            at, entries = slice(starts[node], starts[node + 1]), np.flatnonzero(some)
            nearest[at] = entries[(self.norms[entries] - 2 * exact[at] @ self.whole[entries].T).argmin(axis=1)]

    @staticmethod
    def add_up(points: np.ndarray, nearest: np.ndarray, sums: np.ndarray) -> None:
        chosen = np.zeros((len(points), len(sums)))
        chosen[np.arange(len(points)), nearest] = 1
        sums += (chosen.T @ points).astype(np.int64)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with usable vectors, their components as whole numbers: vec_id, label, points."""
    size = F.size("embedding")
    # Beyond this, squared distances might not fit a long.
    largest = F.sqrt(F.lit(2.0 ** 62) / size) / (2 * SCALE)
    usable = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < largest), F.lit(False)))
    return vectors.where((size > 0) & usable).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("points"))


def parts_of(points: np.ndarray) -> list[np.ndarray]:
    """The columns of each of the equal parts; zeros fill the last one if they don't come out even."""
    padded = np.pad(points, ((0, 0), (0, -points.shape[1] % PARTS)))
    return np.split(padded, PARTS, axis=1)


def blocks_of(vectors: DataFrame) -> DataFrame:
    """The vectors in blocks of up to 4,096, with the order of each part's tree."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                rows = batch[at:at + BLOCK]
                points = np.stack(rows["points"].to_numpy())
                orders = np.stack([tree_order(part, LEAF) for part in parts_of(points)])
                yield pd.DataFrame({"ids": [rows["vec_id"].tolist()], "labels": [rows["label"].tolist()],
                                    "points": [points.astype("<i4").tobytes()], "orders": [orders.astype("<u2").tobytes()]})

    return vectors.select(F.col("vec_id").cast("string"), F.col("label").cast("string"), "points").mapInPandas(build, BLOCKS)


def opened(block: pd.Series) -> tuple[list[np.ndarray], np.ndarray]:
    """The parts of a block's vectors and the order of each part's tree."""
    n = len(block["ids"])
    points = np.frombuffer(block["points"], "<i4").reshape(n, -1).astype(np.int64)
    return parts_of(points), np.frombuffer(block["orders"], "<u2").reshape(PARTS, n).astype(np.int64)


def trees_of(codebooks: list[np.ndarray], largest: int) -> list[Codebook]:
    """The codebooks ready for searching; doubles hold the whole numbers exactly while they are small enough."""
    exact_doubles = 8 * codebooks[0].shape[1] * BLOCK * largest ** 2 < 2 ** 53
    return [Codebook(entries, exact_doubles) for entries in codebooks]


def next_codebooks(blocks: DataFrame, codebooks: list[np.ndarray], largest: int) -> list[np.ndarray]:
    """Each entry moved to the mean of the parts nearest to it, rounded down; unused entries stay."""
    width = codebooks[0].shape[1]

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = trees_of(codebooks, largest)
        sums = np.zeros((PARTS, *codebooks[0].shape), np.int64)
        counts = np.zeros(sums.shape[:2], np.int64)
        for batch in batches:
            for _, block in batch.iterrows():
                for i, (part, order) in enumerate(zip(*opened(block))):
                    _, more, n = trees[i].assign(part[order])
                    sums[i] += more
                    counts[i] += n
        part, entry = np.nonzero(counts)
        yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "total": pd.Series(list(sums[part, entry]), dtype=object)})

    found = blocks.mapInPandas(totals, "part int, entry int, n long, total array<long>")
    moved = [entries.copy() for entries in codebooks]
    for row in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).alias("total")).collect():
        moved[row["part"]][row["entry"]] = [x // row["n"] for x in row["total"]]
    return moved


def coded_vectors(vectors: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """A code for each vector and how far off it is: vec_id, code, error, label_error, codebooks_sha256.

    Components are taken as floor(1024 * x). The code names, for each of four parts
    of the vector, the nearest of up to 256 entries in two hex digits; error is the
    squared distance to them, and label_error its sum over the vectors with the
    same label (null for one beyond a long). The codebooks start as the vectors with the smallest vec_ids.

    Left out are vectors that are null, empty, or hold a component that is null, not
    finite, or so large that distances don't fit a long; and those whose length
    differs from that of the vector with the smallest vec_id. Rows without an id
    come last in that order, and rows with the same id go by their components.
    """
    usable = whole_vectors(vectors)
    order = [F.asc_nulls_last("vec_id"), "points"]
    smallest = usable.orderBy(*order).limit(1).collect()
    result = "code string, error long, label_error long, codebooks_sha256 string"
    if not smallest:
        return usable.select("vec_id", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in result.split(", ")])
    usable = usable.where(F.size("points") == len(smallest[0]["points"]))
    start = np.array([row["points"] for row in usable.orderBy(*order).limit(ENTRIES).collect()], np.int64)
    codebooks = parts_of(start)
    largest = usable.agg(F.max(F.greatest(F.array_max("points"), -F.array_min("points")))).first()[0]
    blocks = checkpointed(blocks_of(usable))
    for _ in range(rounds):
        codebooks = next_codebooks(blocks, codebooks, largest)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = trees_of(codebooks, largest)
        for batch in batches:
            for _, block in batch.iterrows():
                n = len(block["ids"])
                codes, error = np.empty((n, PARTS), np.uint8), np.zeros(n, np.int64)
                for i, (part, order) in enumerate(zip(*opened(block))):
                    nearest = np.empty(n, np.int64)
                    nearest[order] = trees[i].assign(part[order])[0]
                    codes[:, i] = nearest
                    error += ((part - codebooks[i][nearest]) ** 2).sum(axis=1)
                yield pd.DataFrame({"vec_id": block["ids"], "label": block["labels"], "code": [c.tobytes().hex() for c in codes], "error": error})

    coded = checkpointed(blocks.mapInPandas(encode, "vec_id string, label string, code string, error long"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for entries in codebooks for x in entries.ravel()).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("vec_id").cast(vectors.schema["vec_id"].dataType), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors of the ``embeddings`` table."""
    return coded_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
