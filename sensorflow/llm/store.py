"""Intermediate tables in the shared checkpoint folder.

A stored table cuts the lineage: when an executor is lost, later steps read the
table again instead of recomputing everything before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.session import new_workspace

# Tables of up to this many rows of a few numbers are sent to every executor.
BROADCAST_ROWS = 500_000


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table``, written as Parquet and read back."""
    spark = table.sparkSession
    path = new_workspace(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def small_side(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table of narrow rows, marked for a broadcast join only if its row count allows it."""
    return F.broadcast(table) if table.count() <= rows else table
