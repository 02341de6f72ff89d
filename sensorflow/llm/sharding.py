"""Cutting documents into shards that all have the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. Sorted by
rank over source size, the sources interleave in proportion, so any cut of that
order holds every source in its share. Shards are cuts of equal row count.

Odd inputs: a NULL source is a source of its own. NULL texts count as empty.
Repeated rows take places of their own. With fewer rows than shards, some shards
stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.ranks import BUCKETS, hash_bucket, running_total

SHARDS = 8
SEED = 23


def interleaved(documents: DataFrame, *, shards: int = SHARDS, source: str = "source", carry: list[str] | None = None) -> DataFrame:
    """``row`` (a struct of the carried columns, all by default), ``shard`` from 0 and ``slot``, the place in the shard from 0."""
    columns = [documents[c] for c in carry or documents.columns]
    rows = documents.select(
        F.struct(*columns).alias("row"),
        F.concat(F.when(documents[source].isNull(), "1").otherwise("0"), F.coalesce(documents[source], F.lit(""))).alias("source_key"),
        F.xxhash64(F.lit(SEED), *columns).alias("shuffled"),
    )
    rows = running_total(rows, "rank", within=["source_key"], bucket=hash_bucket(F.col("shuffled")), order=[F.col("shuffled")], total="in_source")
    rows = rows.withColumn("fraction", (F.col("rank") + 0.5) / F.col("in_source"))
    rows = running_total(
        rows, "place", within=[], bucket=F.floor(F.col("fraction") * BUCKETS), total="in_all",
        order=[F.col("fraction"), F.col("source_key"), F.col("rank")],
    )
    rows = rows.withColumn("shard", F.expr(f"place * {shards} div in_all").cast("int"))
    begin = F.expr(f"(shard * in_all + {shards - 1}) div {shards}")
    return rows.select("row", "shard", (F.col("place") - begin).cast("long").alias("slot"))
