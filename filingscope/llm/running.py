"""Running totals within groups, without bringing any group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

BUCKET_BITS = 10


def totals_before(rows: DataFrame, group: str, value: str, key: str, ties: list[str]) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over the rows of the same group that sort earlier.

    Rows sort by ``key``, a 64-bit hash, then by ``ties``. The hash's leading
    bits deal each group into 1,024 ranges of about equal size: a window adds up
    within a range, and the ranges' own sums, at most 1,024 for a group, give
    what lies before each range. So a group with a third of all rows is spread
    like any other. ``rows`` is read twice: pass a checkpointed table.
    A null group is a group of its own.
    """
    dealt = rows.withColumn("range_no", F.shiftright(key, 64 - BUCKET_BITS))
    ranges = dealt.groupBy(F.col(group).alias("range_group"), F.col("range_no").alias("range_at")).agg(
        F.sum(value).alias("range_sum"))
    earlier = Window.partitionBy("range_group").orderBy("range_at").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("range_group", "range_at", F.coalesce(F.sum("range_sum").over(earlier), F.lit(0)).alias("range_before"))
    within = Window.partitionBy(group, "range_no").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn("before", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(ranges, F.col(group).eqNullSafe(F.col("range_group")) & (F.col("range_no") == F.col("range_at")))
        .withColumn("before", F.col("before") + F.col("range_before"))
        .select(*rows.columns, "before")
    )


def in_stretches(rows: DataFrame, *order: str | Column) -> DataFrame:
    """``rows`` sorted into ranges, written, with the number of each row's range as ``stretch``; a long group spans several."""
    return checkpointed(rows.repartitionByRange(*order).withColumn("stretch", F.spark_partition_id()))


def running_totals(rows: DataFrame, group: str, order: list[str | Column], values: dict[str, Column]) -> DataFrame:
    """``rows`` of ``in_stretches`` with running sums within ``group``, the row itself included, by name.

    A window adds up within a stretch; sums of the group's earlier stretches, at
    most one for each range, give the rest.
    """
    sums = rows.groupBy(F.col(group).alias("of"), F.col("stretch").alias("at")).agg(*[F.sum(v).alias(f"all_{c}") for c, v in values.items()])
    earlier = Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("of", "at", *[F.coalesce(F.sum(f"all_{c}").over(earlier), F.lit(0)).alias(f"all_{c}") for c in values])
    within = Window.partitionBy(group, "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumns({c: F.sum(v).over(within) for c, v in values.items()}).join(
        before, F.col(group).eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("at"))).select(
        *rows.columns, *[(F.col(c) + F.col(f"all_{c}")).alias(c) for c in values])
