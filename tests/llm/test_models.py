import numpy as np
import pytest
from pyspark.sql import functions as F

from filingscope.llm import quality, toxicity
from filingscope.llm.labelled import id_remainder


def held_out_accuracy(scored, labels, label, fold):
    rows = scored.join(labels, "doc_id").where(fold).select((F.round("score") == F.col(label)).cast("int").alias("right"), label).collect()
    return np.mean([r.right for r in rows]), max(np.mean([r[label] == v for r in rows]) for v in (0, 1))


@pytest.fixture(scope="module")
def learnable(spark, data_root):
    folder = f"{data_root}/sf0.01"
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_quality_on_held_out_documents(learnable, odd_documents, no_documents):
    docs, labels = learnable
    trees = quality.fit_quality(docs, labels)
    scored = docs.select("doc_id", quality.quality_score(trees, "text").alias("score"))
    right, base = held_out_accuracy(scored, labels, "quality", id_remainder("doc_id", 3) == 1)
    assert right > 0.95 > base
    scores = [r.score for r in odd_documents.select(quality.quality_score(trees, "text").alias("score")).collect()]
    assert len(scores) == 11 and all(0 <= s <= 1 for s in scores)
    assert no_documents.select(quality.quality_score(trees, "text")).count() == 0


def test_trees_walk_like_the_model_they_come_from():
    trees = quality.Trees(np.array([1, 0, 0]), np.array([0.5, 0, 0]), np.array([1, 1, 2]), np.array([2, 1, 2]), np.array([0, -1.0, 2.0]), np.array([0]), 1)
    assert trees.scores(np.array([[9, 0.5], [9, 0.6]])) == pytest.approx([1 / (1 + np.exp(2)), 1 / (1 + np.exp(-4))])


def test_toxicity_on_held_out_documents(learnable, odd_documents):
    docs, labels = learnable
    model = toxicity.fit_toxicity(docs, labels)
    scored = docs.select("doc_id", model.score("text").alias("score"))
    right, base = held_out_accuracy(scored, labels, "toxic", id_remainder("doc_id", 5) == 0)
    assert right > base + 0.03
    scores = [r.score for r in odd_documents.select(model.score("text").alias("score")).collect()]
    assert len(scores) == 11 and all(0 <= s <= 1 for s in scores)


def test_without_labels_all_scores_are_one_half(documents, learnable):
    labels = learnable[1].limit(0)
    assert quality.fit_quality(documents, labels) is None
    assert documents.where(quality.quality_score(None, "text") == 0.5).count() == documents.count()
    model = toxicity.fit_toxicity(documents, labels)
    assert documents.where(model.score("text") == 0.5).count() == documents.count()
