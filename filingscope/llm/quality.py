"""A quality classifier: gradient-boosted trees over statistics of whole documents.

The trees are grown over binned statistics (histograms) by Spark ML on a bounded
sample of labelled documents. They are then flattened into arrays, so that
scoring walks all documents of a batch and all trees down one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ..session import checkpointed
from .labelled import id_remainder, labelled_sample
from .releasing import releasing

TRAINING_DOCUMENTS = 10_000
TREES, DEPTH = 12, 4
FOLDS, HELD_OUT = 3, 1
# Classes of bytes: 1 lower case, 2 upper case, 3 digit, 4 white space, 5 sentence marks, 6 other signs, 7 beyond ASCII.
CLASSES = np.array([
    4 if b in b" \t\n\r\v\f" else 7 if b > 127 else 1 if 97 <= b <= 122 else 2 if 65 <= b <= 90 else 3 if 48 <= b <= 57
    else 5 if b in b".,;:?'-" else 6 for b in range(256)], np.uint8)


def statistics(text: str) -> list[float]:
    """Numbers that describe a text's make-up, whatever its language: shares of kinds of characters, words and lines."""
    raw = text.encode("utf-8", "replace")
    kinds = np.bincount(CLASSES[np.frombuffer(raw, np.uint8)], minlength=8)[1:8] / max(1, len(raw))
    words = text.split()
    n = max(1, len(words))
    lines = [x for x in text.split("\n") if x]
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    stops = text.count(".") + text.count("!") + text.count("?")
    return [
        *kinds, np.log1p(len(words)), lengths.mean(), lengths.std(), (lengths == 1).mean(),
        sum(map(eq, words, words[1:])) / n, len(set(words)) / n, len(set(lines)) / max(1, len(lines)),
        len(words) / max(1, len(lines)), stops / n, text.count("!!") / n, text.count("|") / n,
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def document_statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([statistics(t or "") for t in texts], dtype=object)


@dataclass
class Trees:
    """All trees' nodes in one set of arrays. A leaf leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    @classmethod
    def flatten(cls, model: GBTClassificationModel) -> Trees:
        nodes, roots = [], []

        def add(node, weight: float) -> int:
            at = len(nodes)
            nodes.append([0, 0.0, at, at, weight * node.prediction()])
            if node.subtreeDepth() > 0:
                split = node.split()
                nodes[at][:4] = [split.featureIndex(), split.threshold(), add(node.leftChild(), weight), add(node.rightChild(), weight)]
            return at

        for tree, weight in zip(model.trees, model.treeWeights):
            roots.append(add(tree._java_obj.rootNode(), weight))
        feature, threshold, left, right, value = map(np.array, zip(*nodes))
        return cls(feature, threshold, left, right, value, np.array(roots), max(t.depth for t in model.trees))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        at = np.tile(self.roots, (len(rows), 1))
        each = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[each, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-2 * self.value[at].sum(axis=1)))


def fit_quality(docs: DataFrame, labels: DataFrame, usable: F.Column | None = None, limit: int = TRAINING_DOCUMENTS) -> Trees | None:
    """Trees that tell the documents with ``labels.quality`` 1, from at most ``limit`` labelled ones; none if a label is missing.

    By default the fold that tests the classifier isn't learned from.
    """
    usable = id_remainder("doc_id", FOLDS) != HELD_OUT if usable is None else usable
    sample = labelled_sample(docs, labels, "quality", usable, limit)
    rows = checkpointed(sample.select(array_to_vector(document_statistics("text")).alias("features"), "label").coalesce(4))
    if rows.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=64, stepSize=0.3, minInstancesPerNode=5, seed=1)
    return Trees.flatten(trees.fit(rows))


def quality_score(trees: Trees | None, text: str) -> F.Column:
    """The probability that a text is of good quality. A null text is scored as an empty one; without trees all get 0.5."""

    @F.pandas_udf("double")
    @releasing
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([statistics(t or "") for t in texts]).reshape(len(texts), -1)
            yield pd.Series(trees.scores(rows) if trees and len(rows) else np.full(len(texts), 0.5))

    return score(text)


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without those that score below ``least``. Each row is judged by its own text, repeated ids too."""
    return docs.where(quality_score(fit_quality(docs, labels), "text") >= least)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it belongs to the fold that is never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    trees = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.select("doc_id", (id_remainder("doc_id", FOLDS) == HELD_OUT).alias("held_out"), quality_score(trees, "text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
