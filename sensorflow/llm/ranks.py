"""Positions and running totals over tables of any size.

A window over a whole source would sort that source in one task. Here rows fall
into hash or value buckets: totals per bucket form a small table whose running
sums give each bucket's offset, and only the rows of one bucket are sorted
together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096


def hash_bucket(hashed: Column) -> Column:
    """Bucket of a 64-bit hash that keeps the order of the hashes."""
    return F.shiftright(hashed, 52) + BUCKETS // 2


def running_total(
    rows: DataFrame, name: str, *, within: list[str], bucket: Column, order: list[Column], amount: Column | None = None, total: str
) -> DataFrame:
    """Add ``name``, the sum of ``amount`` over all earlier rows, and ``total``, over all rows.

    Rows are ordered by ``bucket`` (0 up to ``BUCKETS``), then by ``order``,
    separately for each value of the ``within`` columns, which hold no NULLs.
    Without an amount, rows are counted, which gives positions from 0.
    """
    rows = rows.withColumns({"_bucket": bucket.cast("int"), "_amount": F.lit(1) if amount is None else amount})
    keys = [*within, "_bucket"]
    sums = rows.groupBy(*keys).agg(F.sum("_amount").alias("_sum"))
    everything = Window.partitionBy(*within)
    earlier = everything.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *keys,
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_sum").over(everything).alias(total),
    )
    own = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.coalesce(F.sum("_amount").over(own), F.lit(0)))
    return rows.join(offsets, keys).withColumn(name, F.col("_before") + F.col("_offset")).drop(*keys[len(within) :], "_amount", "_before", "_offset")
