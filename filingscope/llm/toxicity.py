"""Toxicity by compression distance.

Two zstandard dictionaries are made, one of the words that mark toxic documents
and one of ordinary words. A text's words are compressed with each: a word that
is much shorter with the toxic dictionary speaks for toxicity, also when it is a
new form of a known one. A document's score follows from its most telling words,
by a curve calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from .labelled import id_remainder, labelled_sample

TRAINING_DOCUMENTS = 20_000
DICTIONARY_WORDS = 1_000
FOLDS, HELD_OUT = 5, 0
LEAST_SHARE, LEAST_DOCUMENTS, LEAST_ODDS = 0.01, 3, 12.0
CACHED_WORDS = 150_000


@dataclass
class Dictionaries:
    toxic: bytes
    ordinary: bytes


class WordGains(dict):
    """Bytes that the toxic dictionary saves on a word, against the ordinary one."""

    def __init__(self, dictionaries: Dictionaries):
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=16, chain_log=16, search_log=7, min_match=4, strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False, write_dict_id=False, write_checksum=False)

        def compressor(content: bytes):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=settings)
            return zstandard.ZstdCompressor(dict_data=words, compression_params=settings).compress

        self.toxic, self.ordinary = compressor(dictionaries.toxic), compressor(dictionaries.ordinary)

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        # Three times, since the compressor leaves very short input as it is.
        window = f" {word} ".encode("utf-8", "replace") * 3
        self[word] = gain = len(self.ordinary(window)) - len(self.toxic(window))
        return gain

    def evidence(self, text: str) -> list[float]:
        """The largest gain, the mean of the three largest, and the logarithm of the number of words."""
        gains = np.fromiter(map(self.__getitem__, text.lower().split()), np.int64)
        top = np.sort(gains)[-3:] if len(gains) else np.zeros(1)
        return [float(top[-1]), float(top.sum()) / 3, float(np.log1p(len(gains)))]


def learn_dictionaries(sample: DataFrame) -> Dictionaries:
    """Dictionaries from a sample of texts and labels: the words most typical of either class, the best last.

    A toxic word occurs in at least one in a hundred toxic documents and has
    twelve times the odds to be in a toxic one.
    """
    totals = sample.agg(F.sum("label"), F.count("*")).first()
    toxic, ordinary = totals[0] or 0, totals[1] - (totals[0] or 0)
    words = checkpointed(
        sample.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word")).where("word != ''")
        .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")))
    odds = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("ordinary") + 0.5) / (ordinary + 1))
    marking = words.where((F.col("toxic") >= max(LEAST_DOCUMENTS, LEAST_SHARE * toxic)) & (odds > LEAST_ODDS))
    content = lambda rows: (" " + " ".join(r["word"] for r in reversed(rows)) + " ").encode().rjust(8)
    return Dictionaries(
        content(marking.orderBy(F.desc(F.col("toxic") * F.log(odds)), "word").limit(DICTIONARY_WORDS).collect()),
        content(words.orderBy(F.desc("ordinary"), "word").limit(DICTIONARY_WORDS).collect()))


def calibrate(evidence: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic curve over the evidence (Newton's method, slightly regularised)."""
    x = np.column_stack([evidence, np.ones(len(evidence))])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - 0.01 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights)), slope)
    return weights


@dataclass
class ToxicityModel:
    dictionaries: Dictionaries
    weights: np.ndarray

    def score(self, text: str) -> F.Column:
        """The probability that a text is toxic; a null text is scored as an empty one."""

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            gains = WordGains(self.dictionaries)
            for texts in batches:
                rows = np.array([[*gains.evidence(t or ""), 1.0] for t in texts]).reshape(len(texts), -1)
                yield pd.Series(1 / (1 + np.exp(-np.clip(rows @ self.weights, -30, 30))) if len(rows) else [], dtype=float)

        return score(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: F.Column | None = None, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """A model of ``labels.toxic`` from at most ``limit`` labelled documents.

    By default the fold that tests the model isn't learned from. Without labels
    every text scores one half.
    """
    usable = id_remainder("doc_id", FOLDS) != HELD_OUT if usable is None else usable
    sample = checkpointed(labelled_sample(docs, labels, "toxic", usable, limit))
    dictionaries = learn_dictionaries(sample)

    @F.pandas_udf("array<double>")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gains = WordGains(dictionaries)
        for texts in batches:
            yield pd.Series([gains.evidence(t) for t in texts], dtype=object)

    rows = sample.select(evidence("text").alias("evidence"), "label").collect()
    seen = np.array([r["evidence"] for r in rows]).reshape(len(rows), 3)
    return ToxicityModel(dictionaries, calibrate(seen, np.array([r["label"] for r in rows])))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether it belongs to the fold that is never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.select("doc_id", (id_remainder("doc_id", FOLDS) == HELD_OUT).alias("held_out"), model.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
