"""Documents that the tests of this folder share. All texts are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet").cache()


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls, empty and very long texts, ties, repeated rows, and extra columns named like internal ones."""
    rows = [
        (1, "one two three four five six", "b"), (2, "one  two three\nfour five six", "b"), (3, None, "a"), (4, "", None), (5, " ", "a"),
        (6, "word " * 30_000, "a"), (7, "x", "c"), (7, "x", "c"), (8, "<|endoftext|> é ß\x1cΣ ΑΣ don't", "é"), (None, "no id", "b"), (9, "\t a  b \n\n c ", None),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {c: F.lit("extra") for c in ("key", "before", "size", "bucket", "node", "group_id", "label", "lang", "length", "row")})


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
