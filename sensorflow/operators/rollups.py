"""Hourly and daily statistics per device.

A device is the exact pair (device_mac, device_type). The hourly rollup covers
readings with a temperature or a humidity; daily statistics are built from the
hourly rows as plain averages of hourly averages, least minima, greatest maxima
and summed counts.

All aggregations are two-phase hash aggregates (partial per input partition,
final after the shuffle), so a device that sends a large share of all readings
costs one partial row per partition and hour, never one oversized task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow import schemas
from sensorflow.functions.time import day_of, hour_of, minutes_between, ts_lit

DEVICE = ["device_mac", "device_type"]


def climate_readings(raw: DataFrame) -> DataFrame:
    """Readings with a temperature or a humidity; lock, motion and other events drop out."""
    return raw.where(F.col("temperature").isNotNull() | F.col("humidity").isNotNull())


def reading_stats() -> list[Column]:
    return [
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.min("humidity").alias("min_humidity"),
        F.max("humidity").alias("max_humidity"),
        F.avg("battery").alias("avg_battery"),
        F.count(F.lit(1)).alias("event_count"),
    ]


def _stats_of_stats(count_col: str, count_alias: str) -> list[Column]:
    return [
        F.avg("avg_temperature").alias("avg_temperature"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.avg("avg_humidity").alias("avg_humidity"),
        F.min("min_humidity").alias("min_humidity"),
        F.max("max_humidity").alias("max_humidity"),
        F.avg("avg_battery").alias("avg_battery"),
        F.sum(count_col).cast("bigint").alias(count_alias),
    ]


def aggregate_hours(readings: DataFrame, as_of: datetime | str) -> DataFrame:
    """One row per UTC hour and device of already selected readings."""
    return (
        readings.groupBy(hour_of("timestamp").alias("hour_timestamp"), *DEVICE)
        .agg(*reading_stats())
        .withColumn("last_updated", ts_lit(as_of))
        .select(*schemas.HOURLY_COLUMNS)
    )


def hourly_stats(raw: DataFrame, as_of: datetime | str) -> DataFrame:
    """Full rebuild of the hourly rollup from raw readings. Hours without a
    climate reading give no row; late rows count in their own hour."""
    return aggregate_hours(climate_readings(raw), as_of)


def high_water_mark(hourly: DataFrame) -> Column:
    """The newest stored hour as a scalar subquery (NULL for an empty table)."""
    return hourly.select(F.max("hour_timestamp")).scalar()


def appended_rows(raw: DataFrame, hourly: DataFrame, as_of: datetime | str) -> DataFrame:
    """The rows that the incremental run, exactly as its model is written, appends to ``hourly``.

    Its filter lacks parentheses, so it reads ``temperature IS NOT NULL OR
    (humidity IS NOT NULL AND timestamp > mark)``: every temperature reading of
    any age is aggregated again and appended next to the rows already stored.
    """
    mark = high_water_mark(hourly)
    selected = raw.where(
        F.col("temperature").isNotNull() | (F.col("humidity").isNotNull() & (F.col("timestamp") > mark))
    )
    return aggregate_hours(selected, as_of)


def daily_stats(hourly: DataFrame, as_of: datetime | str) -> DataFrame:
    """Daily statistics per device from hourly rows, every stored row counting
    (an hour appended twice weighs twice)."""
    return (
        hourly.groupBy(day_of("hour_timestamp").alias("date"), *DEVICE)
        .agg(*_stats_of_stats("event_count", "total_events"))
        .withColumn("last_updated", ts_lit(as_of))
        .select(*schemas.DAILY_COLUMNS)
    )


def late_batch_rows(batch: DataFrame, hourly: DataFrame) -> DataFrame:
    """Climate readings of a landed batch dated at or before the table's newest
    hour. ``lost`` marks those the literal incremental run never aggregates
    (no temperature, so only the ``timestamp > mark`` branch could take them)."""
    mark = high_water_mark(hourly)
    return climate_readings(batch).where(F.col("timestamp") <= mark).select(
        *DEVICE,
        "timestamp",
        "inserted_at",
        "temperature",
        "humidity",
        F.col("temperature").isNull().alias("lost"),
        minutes_between(F.col("timestamp"), F.col("inserted_at")).alias("lateness_minutes"),
    )
