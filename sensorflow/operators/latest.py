"""Each device's latest state, temperature changes and freshness.

The newest row of a device is the first by timestamp, then inserted_at, then
raw_data, all descending, so exact repeated rows tie harmlessly and the choice
is deterministic. The rank filter ``row_number() <= k`` lets Spark run a
partial per-partition group limit before the shuffle: however many readings a
device sends, only k rows per input partition and device are exchanged.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow import schemas
from sensorflow.functions.time import minutes_between, ts_lit

DEVICE = ["device_mac", "device_type"]
# Columns that order a device's readings, newest first.
NEWEST_FIRST = ["timestamp", "inserted_at", "raw_data"]
# The other columns, greater values (NULLs last) first, settle ties between
# rows that agree on the three above but are not exact copies.
TIE_BREAK = [c for c in schemas.RAW_COLUMNS if c not in NEWEST_FIRST + DEVICE]
READING_ORDER = NEWEST_FIRST + TIE_BREAK
# Groups that one device's readings are split into when they are joined.
SALTS = 32
# One hour in microseconds: the age a baseline reading must have for hour_ago.
HOUR_MICROS = 3_600_000_000


def _newest(raw: DataFrame, k: int) -> DataFrame:
    order = [F.col(c).desc_nulls_last() for c in READING_ORDER if c in raw.columns]
    by_device = Window.partitionBy(*DEVICE).orderBy(*order)
    return raw.withColumn("_rank", F.row_number().over(by_device)).where(F.col("_rank") <= k)


def latest_rows(raw: DataFrame) -> DataFrame:
    """The newest whole row per device, NULLs included (no filling from older rows)."""
    return _newest(raw, 1).drop("_rank")


def snapshot(latest: DataFrame) -> DataFrame:
    """Each device's newest row as the state columns of the latest table."""
    return latest.select(
        *DEVICE,
        F.col("timestamp").alias("last_updated"),
        F.col("temperature").alias("current_temperature"),
        F.col("humidity").alias("current_humidity"),
        F.col("battery").alias("current_battery"),
        *schemas.RAW_STATE_COLUMNS,
    )


def latest_state(raw: DataFrame) -> DataFrame:
    """The 11 state columns of the latest table, one row per device."""
    return snapshot(latest_rows(raw))


def change_literal(state: DataFrame) -> DataFrame:
    """Change as the original model computes it: the lag runs after the newest
    row is chosen and over the MAC alone, so it compares the latest rows of the
    types sharing one MAC and is NULL for a MAC with a single type."""
    by_mac = Window.partitionBy("device_mac").orderBy("last_updated", "device_type")
    return state.withColumn(
        "temperature_change", F.col("current_temperature") - F.lag("current_temperature").over(by_mac)
    )


def change_previous(raw: DataFrame) -> DataFrame:
    """Newest temperature and its change from the device's previous reading."""
    top2 = _newest(raw.select(*DEVICE, *READING_ORDER), 2)
    per_device = top2.groupBy(*DEVICE).agg(
        F.min_by(F.struct("timestamp", "temperature"), "_rank").alias("first"),
        F.max_by("temperature", "_rank").alias("previous_temperature"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_device.select(
        *DEVICE,
        F.col("first.timestamp").alias("last_updated"),
        F.col("first.temperature").alias("current_temperature"),
        F.when(F.col("rows") == 2, F.col("first.temperature") - F.col("previous_temperature")).alias(
            "temperature_change"
        ),
    )


def change_hour_ago(raw: DataFrame) -> DataFrame:
    """Newest temperature and its change from the device's newest reading at
    least one hour older than the newest one.

    The newest rows (one per device) are joined back to the readings. One hub
    may send a third of all readings, so each device's readings are dealt over
    ``SALTS`` groups by their hash, and the baseline is the newest of the groups'.
    """
    newest = latest_rows(raw).select(
        *DEVICE, F.col("timestamp").alias("last_updated"), F.col("temperature").alias("current_temperature")
    )
    cutoffs = newest.select(
        *DEVICE,
        (F.unix_micros("last_updated") - HOUR_MICROS).alias("_cutoff"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"),
    )
    salt = F.pmod(F.xxhash64(*READING_ORDER), F.lit(SALTS)).cast("int").alias("_salt")
    older = raw.select(*DEVICE, *READING_ORDER, salt).join(cutoffs, [*DEVICE, "_salt"])
    older = older.where(F.unix_micros("timestamp") <= F.col("_cutoff"))
    per_group = older.groupBy(*DEVICE, "_salt").agg(F.max(F.struct(*READING_ORDER)).alias("reading"))
    baseline = per_group.groupBy(*DEVICE).agg(F.max("reading")["temperature"].alias("baseline_temperature"))
    return newest.join(baseline, DEVICE, "left").select(
        *DEVICE,
        "last_updated",
        "current_temperature",
        (F.col("current_temperature") - F.col("baseline_temperature")).alias("temperature_change"),
    )


def with_freshness(df: DataFrame, as_of: datetime | str, time_col: str = "last_updated") -> DataFrame:
    """Add whole minutes since the update (toward zero, negative for future
    times) and ``is_recent`` (strictly under 60 minutes)."""
    minutes = minutes_between(F.col(time_col), ts_lit(as_of))
    return df.withColumn("minutes_since_update", minutes).withColumn(
        "is_recent", F.col("minutes_since_update") < 60
    )


def device_latest(raw: DataFrame, as_of: datetime | str, change: str = "literal") -> DataFrame:
    """The 13-column latest table.

    ``change`` picks the temperature change: ``literal`` (as the original
    model computes it), ``previous`` (from the device's previous reading) or
    ``hour_ago`` (from its newest reading at least an hour older).
    """
    state = latest_state(raw)
    if change == "literal":
        state = change_literal(state)
    else:
        other = change_previous(raw) if change == "previous" else change_hour_ago(raw)
        state = state.join(other.select(*DEVICE, "temperature_change"), DEVICE, "left")
    return with_freshness(state, as_of).select(*schemas.LATEST_COLUMNS)


def freshness(raw: DataFrame, as_of: datetime | str) -> DataFrame:
    """Per device: last update, minutes since it and whether it is recent."""
    newest = latest_rows(raw.select(*DEVICE, *NEWEST_FIRST))
    return with_freshness(newest.select(*DEVICE, F.col("timestamp").alias("last_updated")), as_of)


def stale_devices(raw: DataFrame, as_of: datetime | str, minutes: int = 60) -> DataFrame:
    """Devices silent for ``minutes`` or more; future-dated devices are not stale."""
    return (
        freshness(raw, as_of)
        .where(F.col("minutes_since_update") >= minutes)
        .select(*DEVICE, "last_updated", "minutes_since_update")
    )
