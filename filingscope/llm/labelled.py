"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: str, folds: int) -> F.Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``. A null id is in no fold."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: F.Column, limit: int) -> DataFrame:
    """The texts and labels (0 or 1) of at most ``limit`` labelled documents, each text once: text, label.

    ``usable`` says which rows of ``labels`` may be learned from. The sample is
    the same in every run. Its ids, ``limit`` at most, are broadcast, so only its
    own texts leave the scan of the documents.
    """
    ids = labels.where(usable & F.col(label).isin(0, 1)).select(
        F.col("doc_id"), F.col(label).cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(ids), "doc_id").select("text", "label").dropDuplicates(["text"])
