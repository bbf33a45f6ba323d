"""Vector codes against plain rounds of the same rule over all rows."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from filingscope.llm import vector_codes


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """The same codes by comparing every part with every entry."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    points = np.array([[math.floor(1024 * x) for x in r[1]] for r in kept])
    cut, books = np.split(points, parts, axis=1), []
    codes, error = np.zeros((len(kept), parts), int), np.zeros(len(kept), int)
    for i, part in enumerate(cut):
        book = part[:entries].copy()
        for step in range(rounds + 1):
            squares = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = squares.argmin(axis=1)
            if step < rounds:
                for e in set(nearest):
                    book[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
        codes[:, i], error = nearest, error + squares.min(axis=1)
        books.append(book)
    sums = {}
    for r, e in zip(kept, error):
        sums[r[2]] = sums.get(r[2], 0) + int(e)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    return {r[0]: ("".join(f"{c:02x}" for c in code), int(e), sums[r[2]], digest) for r, code, e in zip(kept, codes, error)}


@pytest.mark.parametrize("spread", [0.0, 0.001, 0.3])
def test_codes_equal_plain_rounds(spark, spread):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    values = np.vstack([centres[rng.integers(0, 12, 1500)] + rng.normal(size=(1500, 8)) * spread, np.tile(centres[:1], (500, 1))])
    rows = [(i, [float(x) for x in v], i % 3 if i % 7 else None) for i, v in enumerate(values)]
    rows[3] = (3, None, 1)
    rows[4] = (4, [1.0, None] + [0.0] * 6, 1)
    rows[5] = (5, [float("nan")] + [0.0] * 7, 1)
    rows[6] = (6, [float("-inf")] + [0.0] * 7, 1)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("points", F.lit("extra")).repartition(5)
    got = {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in vector_codes.coded_vectors(df).collect()}
    assert got == plain_codes(rows)


def test_large_numbers_stay_exact(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(rng.normal(size=(400, 4)) * 50_000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in vector_codes.coded_vectors(df).collect()} == plain_codes(rows)


def test_trees_drop_most_pairs_of_clustered_parts():
    rng = np.random.default_rng(7)
    book = rng.integers(-10_000, 10_000, (256, 4))
    points = book[rng.integers(0, 256, 4096)] + rng.integers(-5, 5, (4096, 4))
    points = points[vector_codes.tree_order(points, vector_codes.LEAF)]
    _, centres, radii = vector_codes.spheres(points, vector_codes.level_starts(len(points), vector_codes.LEAF)[-1])
    left = vector_codes.Codebook(book, True).candidates(centres, radii, np.ones((len(centres), 256), bool))
    assert left.mean() < 0.2


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<double>, label string"
    assert vector_codes.coded_vectors(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, [0.5, 1.0, 2.0], "a"), (1, [0.5, 1.0, 2.0], "a"), (None, [1.0, 1.0, 1.0], None), (2, [1.0], "a"), (3, [], "a"), (4, [1e300, 0.0, 0.0], "a")]
    got = vector_codes.coded_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted(str(r.vec_id) for r in got) == ["1", "1", "None"] and all(r.error == 0 for r in got)
