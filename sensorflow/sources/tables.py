"""Reading and writing the telemetry tables on Parquet.

Every table except the latest state is partitioned by a day column, so scans
for a date range read only those folders, and rows are sorted by device within
each file, so Parquet statistics skip row groups on device filters.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from sensorflow import schemas
from sensorflow.functions.time import date_lit, day_of, ts_lit

# Per table: its schema, the time column and the day partition derived from it.
LAYOUTS = {
    "raw": (schemas.RAW, "timestamp", "event_date"),
    "hourly": (schemas.HOURLY, "hour_timestamp", "event_date"),
    "daily": (schemas.DAILY, "date", None),
    "latest": (schemas.LATEST, None, None),
}


def read_source(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet input with an explicit schema where one is known."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# Input tables in a folder of ``<name>.parquet`` files, with their schemas.
INPUT_SCHEMAS = {
    "webhook_requests": schemas.REQUESTS,
    "queue_messages": schemas.MESSAGES,
    "sensor_raw_data": schemas.RAW,
    "sensor_raw_batch": schemas.RAW,
    "sensor_hourly_stats": schemas.HOURLY,
}


def input_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from folder ``root`` with its explicit schema."""
    return read_source(spark, input_path(root, name), INPUT_SCHEMAS.get(name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over at least the cluster's default parallelism.

    Parsing JSON costs far more per row than reading it, so a table stored in
    fewer splits than there are cores is round-robin repartitioned before
    parsing. A large table already has more splits than cores and is left
    as it is (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def with_day(df: DataFrame, time_col: str, day_col: str) -> DataFrame:
    return df.withColumn(day_col, day_of(time_col))


def _clustered(df: DataFrame, day_col: str | None, kind: str) -> DataFrame:
    """Lay rows out by day and device so Parquet statistics skip row groups.

    Aggregated tables hold at most one row per device and hour, so they are
    range-partitioned on (day, device). Raw readings are rebalanced by day:
    Spark gathers small days into few files and splits large ones over several
    tasks, however the input was cut. Devices are only sorted within a task,
    because one device may send a large share of all rows.
    """
    keys = ([day_col] if day_col else []) + ["device_mac", "device_type"]
    if kind == "raw":
        return df.hint("rebalance", day_col).sortWithinPartitions(*keys)
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_table(df: DataFrame, path: str, kind: str, mode: str = "append", load_id: str | None = None) -> None:
    """Write rows of one of the four tables.

    ``mode`` is ``append``, ``overwrite`` (whole table) or ``days`` (replace
    only the day partitions present in ``df``).

    Raw readings are partitioned by ``event_date`` and then by ``load_id``,
    the name of the load that wrote them. Landing a load writes only its own
    partitions with dynamic overwrite, so landing the same load again (a
    retried job or a replayed micro-batch) replaces its rows instead of
    adding them twice.
    """
    schema, time_col, day_col = LAYOUTS[kind]
    out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if kind == "daily":
        day_col = "date"
    elif day_col:
        out = with_day(out, time_col, day_col)
    partitions = [day_col] if day_col else []
    if kind == "raw":
        if not load_id:
            raise ValueError("name the load: two loads with the same name replace each other")
        out = out.withColumn("load_id", F.lit(load_id))
        partitions.append("load_id")
        if mode == "append":
            mode = "days"
    writer = _clustered(out, day_col, kind).write
    if partitions:
        writer = writer.partitionBy(*partitions)
    if mode == "days":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


def append_table(df: DataFrame, path: str, kind: str, load_id: str | None = None) -> None:
    write_table(df, path, kind, "append", load_id)


def replace_table(df: DataFrame, path: str, kind: str) -> None:
    write_table(df, path, kind, "overwrite")


def replace_days(df: DataFrame, path: str, kind: str, days: list[date]) -> None:
    """Overwrite the partitions of ``days`` in the hourly or daily table, for all devices.

    Spark overwrites only the partitions that get rows. The folder of a listed day
    without any is overwritten by itself, with a file that has no rows. ``df`` is
    read twice, so it should come from a stored or checkpointed table.
    """
    _, time_col, day_col = LAYOUTS[kind]
    write_table(df, path, kind, "days")
    for day in set(days) - set(days_in(df, time_col)):
        empty = df.sparkSession.createDataFrame([], StructType([f for f in table_schema(kind).fields if f.name != (day_col or "date")]))
        empty.write.mode("overwrite").parquet(f"{path}/{day_col or 'date'}={day}")


def replace_raw_days(df: DataFrame, path: str, days: list[date], staging: str, load_id: str) -> None:
    """Replace all raw readings of ``days``, whichever load wrote them, with those in ``df``.

    The rows are first written to ``staging``, so that each day is read once. Days
    without rows are left empty. A repeated run gives the same table.
    """
    write_table(df.where(day_of("timestamp").isin(days)), staging, "raw", "overwrite", load_id)
    staged = df.sparkSession.read.schema(table_schema("raw")).parquet(staging)
    for day in days:
        rows = staged.where(F.col("event_date") == F.lit(day)).drop("event_date")
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("load_id").parquet(f"{path}/event_date={day}")


def table_schema(kind: str) -> StructType:
    schema, _, day_col = LAYOUTS[kind]
    fields = list(schema.fields)
    if day_col and day_col not in schema.fieldNames():
        fields.append(StructField(day_col, DateType(), True))
    if kind == "raw":
        fields.append(StructField("load_id", StringType(), True))
    return StructType(fields)


def read_table(
    spark: SparkSession,
    path: str,
    kind: str,
    start: str | datetime | None = None,
    end: str | datetime | None = None,
    days: list[date] | None = None,
) -> DataFrame:
    """Scan one table, optionally for the half-open time range [start, end) or for some UTC days.

    The range is applied to the time column and, so that whole folders are
    skipped, to the day partition as well.
    """
    schema, time_col, day_col = LAYOUTS[kind]
    df = spark.read.schema(table_schema(kind)).parquet(path)
    cond = time_range(df, kind, start, end)
    if cond is not None:
        df = df.where(cond)
    if days is not None:
        df = df.where(F.col(day_col or "date").isin(days))
    return df.select(*schema.fieldNames())


def time_range(df: DataFrame, kind: str, start, end) -> Column | None:
    _, time_col, day_col = LAYOUTS[kind]
    time_col = time_col or "last_updated"
    cond = None
    if start is not None:
        cond = F.col(time_col) >= (date_lit(start) if kind == "daily" else ts_lit(start))
        if day_col:
            cond = cond & (F.col(day_col) >= day_of(ts_lit(start)))
    if end is not None:
        c = F.col(time_col) < (date_lit(end) if kind == "daily" else ts_lit(end))
        if day_col:
            c = c & (F.col(day_col) <= day_of(ts_lit(end)))
        cond = c if cond is None else cond & c
    return cond


def days_in(df: DataFrame, time_col: str) -> list[date]:
    """The distinct UTC dates of ``time_col``: a short list, bounded by the calendar."""
    rows = df.select(day_of(time_col).alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows if r["d"] is not None)
