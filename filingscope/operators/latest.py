"""Last-arrival-wins collapsing of repeated keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import ARRIVAL_ORDER


def _rank_one(df: DataFrame, keys: Sequence[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def distinct_rows(df: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of every distinct row of ``df``.

    Rows are told apart by the SHA-256 of all their values, so only the digest and the
    wanted columns are shuffled, not whole nested rows.
    """
    digest = F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256).alias("_digest")
    return df.select(digest, *columns).distinct().drop("_digest")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = ARRIVAL_ORDER,
                   keep_order: bool = True) -> DataFrame:
    """One row per key: the row with the greatest ``order`` wins on every column.

    Written as a rank-one window: Spark plans it with a partial group limit
    before the shuffle, so a key holding a large share of all rows is cut to
    one row per input partition map-side, and columns unused downstream are
    pruned at the scan (the window does not wrap them in a struct).
    """
    order_cols = [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in order]
    out = _rank_one(df, keys, order_cols)
    if not keep_order:
        out = out.drop(*[c for c in order if isinstance(c, str)])
    return out


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` wins on every column."""
    return _rank_one(df, keys, [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in order])
