"""Token counts of every prefix of a text that ends with a word.

For tokenizers that drop white space no token spans two words, so the count up to
a word is the count up to the one before plus the word's own. That table is built
in one pass; later questions about budgets and truncation are looked up in it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED_WORDS = 150_000
WORD = re.compile(r"[^ \t-\r]+")
# Python's split() takes these for white space, tokenizers don't.
SEPARATORS = re.compile("[\x1c-\x1f]")


class WordTokens(dict):
    """The number of tokens of each word, as the tokenizer gives it."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = n = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return n

    def prefixes(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where each word ends, in characters, and the tokens up to there."""
        words = WORD.findall(text) if SEPARATORS.search(text) else text.split()
        ends = np.cumsum(np.fromiter(map(len, words), np.int32, len(words)) + 1) - 1
        if len(words) and ends[-1] != len(text):  # not just one space between words
            found = [m.span() for m in WORD.finditer(text)]
            words, ends = [text[a:b] for a, b in found], np.array([b for _, b in found])
        return ends.astype(np.int32), np.cumsum(np.fromiter(map(self.__getitem__, words), np.int32, len(words)), dtype=np.int32)


def token_prefixes(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The table of each document: doc_id, n_bytes (UTF-8), word_ends and token_counts (both arrays, one entry for each word).

    A null text is an empty one; texts without words have empty arrays. Every row
    of ``docs`` gives one row, whatever its doc_id.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordTokens(tokenizer_file)
        for batch in batches:
            tables = [words.prefixes(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": [len(t.encode("utf-8", "replace")) for t in batch["text"]],
                                "word_ends": [t[0] for t in tables], "token_counts": [t[1] for t in tables]})

    texts = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    made = texts.mapInPandas(count, "doc_id string, n_bytes long, word_ends array<int>, token_counts array<int>")
    return made.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def n_tokens() -> F.Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at("token_counts", F.lit(-1)), F.lit(0)).cast("long")


def fitting_chars(budget: int) -> F.Column:
    """Characters of the longest prefix of whole words that has at most ``budget`` tokens."""
    fitting = F.size(F.filter("token_counts", lambda n: n <= budget))
    return F.when(fitting > 0, F.get("word_ends", fitting - 1)).otherwise(0)


def token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Tokens of every document, whether they exceed ``limit``, and where to cut the text so that they don't."""
    table = token_prefixes(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return table.select("doc_id", "n_bytes", n_tokens().alias("n_tokens"), (n_tokens() > limit).alias("over_limit"), fitting_chars(limit).alias("fitting_chars"))
