"""Dashboard tiles and inspection reports over the derived tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.operators.explores import last_hours
from sensorflow.session import configure


def current_value(latest: DataFrame, measure: str) -> DataFrame:
    """One value: the mean of ``measure`` over recently updated devices (NULL if none)."""
    return latest.where(F.col("is_recent")).agg(F.avg(measure).cast("double").alias(measure))


def trend(hourly: DataFrame, as_of: datetime | str, measure: str, hours: int = 24) -> DataFrame:
    """Hourly mean of ``measure`` per MAC over the last ``hours`` buckets, in
    long form (one row per hour and MAC); the types of one MAC go together."""
    return (
        last_hours(hourly, as_of, hours)
        .groupBy("hour_timestamp", "device_mac")
        .agg(F.avg(measure).alias(measure))
    )


def battery_by_device(latest: DataFrame) -> DataFrame:
    """Mean current battery per MAC, lowest first (NULLs first), stale devices included."""
    per_mac = latest.groupBy("device_mac").agg(F.avg("current_battery").alias("current_battery"))
    return with_position(per_mac, [F.col("current_battery").asc_nulls_first(), F.col("device_mac").asc()])


def device_status(latest: DataFrame) -> DataFrame:
    """MAC, type, update time to the second and the three current measures."""
    return latest.groupBy(
        "device_mac", "device_type", F.date_trunc("second", "last_updated").alias("last_updated_time")
    ).agg(
        F.avg("current_temperature").alias("current_temperature"),
        F.avg("current_humidity").alias("current_humidity"),
        F.avg("current_battery").alias("current_battery"),
    )


def low_battery_devices(latest: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Devices whose current battery is under ``threshold`` percent, lowest
    first, with their place in that order; a maintenance alert list.

    Devices with no battery reading are left out: an unknown level is not a
    low one. Stale devices stay in, since a flat battery is a common reason
    for a device to go quiet.
    """
    low = latest.where(F.col("current_battery") < F.lit(threshold)).select(
        "device_mac", "device_type", "last_updated", "current_battery", "minutes_since_update"
    )
    return with_position(
        low, [F.col("current_battery").asc(), F.col("device_mac").asc(), F.col("device_type").asc()]
    )


def devices_by_recency(latest: DataFrame) -> DataFrame:
    """All devices, newest update first, with their place in that order."""
    return with_position(
        latest.select("device_mac", "device_type", "last_updated"),
        [F.col("last_updated").desc(), F.col("device_mac").asc(), F.col("device_type").asc()],
    )


def top_rows(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``position``.

    ``orderBy().limit()`` plans a per-partition top-n before a single merge,
    so only ``n`` rows per partition move.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def recent_readings(raw: DataFrame, n: int = 10) -> DataFrame:
    order = [
        F.col("timestamp").desc(),
        F.col("device_mac").asc(),
        F.col("device_type").asc(),
        F.col("inserted_at").desc(),
        F.col("raw_data").desc(),
    ]
    return top_rows(raw, order, n).select(
        "position", "timestamp", "device_mac", "device_type", "temperature", "humidity", "battery"
    )


def recent_hours(hourly: DataFrame, n: int = 10) -> DataFrame:
    order = [
        F.col("hour_timestamp").desc(),
        F.col("device_mac").asc(),
        F.col("device_type").asc(),
        F.col("last_updated").desc(),
    ]
    return top_rows(hourly, order, n).select("position", *hourly.columns)


def recent_days(daily: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("date").desc(), F.col("device_mac").asc(), F.col("device_type").asc()]
    return top_rows(daily, order, n).select("position", *daily.columns)


def with_position(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add a 1-based ``position`` in a total order over all rows, without
    moving every row into one task.

    Rows are range-partitioned and sorted. In the same pass each row takes
    its partition id and its number within the partition: the lower 33 bits
    of ``monotonically_increasing_id`` count rows in partition order, so the
    sorted rows need no second shuffle to be numbered. The result is
    checkpointed to the shared checkpoint folder (so the numbers stay fixed),
    and a broadcast table of per-partition offsets (one row per partition)
    turns local numbers into global ones.
    """
    configure(df.sparkSession)
    part = F.spark_partition_id().cast("bigint")
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", part)
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(part, 33) + 1)
        .checkpoint(eager=True)
    )
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn("position", (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: its row count and whether it holds rows."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("has_rows", F.col("row_count") > 0)


def arrival_delays(raw: DataFrame, late_after_minutes: int = 60) -> DataFrame:
    """Per UTC event date: readings, readings that reached the table
    ``late_after_minutes`` or more after their event time, and the longest
    delay in whole minutes. Future-dated readings have a negative delay and
    are never late. A two-phase aggregate: one partial row per task and day.
    """
    delay = F.unix_micros("inserted_at") - F.unix_micros("timestamp")
    limit = late_after_minutes * 60_000_000
    return raw.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(delay >= limit).alias("late_readings"),
        F.floor(F.max(delay) / 60_000_000).cast("bigint").alias("max_delay_minutes"),
    )
