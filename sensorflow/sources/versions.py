"""A keyed table that micro-batches keep current.

Each batch writes a whole new version: the rows of the version before it, with
the batch's rows in place of those with the same key. Two folders take turns, so
the newest complete version stays readable while the next one is written, and
the one before it is replaced. A batch that runs again starts from the same
version and writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

FOLDERS = 2


def _folder(path: str, version: int) -> str:
    return f"{path}/turn-{version % FOLDERS}"


def _complete(spark: SparkSession, folder: str) -> bool:
    """Whether Spark finished the write of a folder: it then holds the marker file of the commit."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def _rows(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema.fields, StructField("version", LongType())])).parquet(folder)


def upsert(rows: DataFrame, path: str, keys: list[str], version: int) -> None:
    """Write version ``version`` of the table at ``path``: version ``version - 1`` with ``rows`` put in by key.

    Versions count from 0, which starts from an empty table. ``rows`` has one row per
    key. It is read twice, so it should come from a stored or cached table.
    """
    spark = rows.sparkSession
    if version > 0:
        before = _rows(spark, _folder(path, version - 1), rows.schema).where(F.col("version") == version - 1).drop("version")
        same = [before[key].eqNullSafe(rows[key]) for key in keys]
        rows = before.join(rows, same, "left_anti").unionByName(rows)
    rows.withColumn("version", F.lit(version).cast("long")).write.mode("overwrite").parquet(_folder(path, version))


def newest(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest complete version of the table; no rows if there is none."""
    versions = {}
    for turn in range(FOLDERS):
        if _complete(spark, _folder(path, turn)):
            versions[_rows(spark, _folder(path, turn), schema).agg(F.max("version")).first()[0] or 0] = turn
    if not versions:
        return spark.createDataFrame([], schema)
    return _rows(spark, _folder(path, versions[max(versions)]), schema).drop("version")
