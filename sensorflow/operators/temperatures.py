"""Temperatures out of line with a device's preceding day, and forecasts of the next one."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.time import ts_lit
from sensorflow.operators.devices import DEVICE, reading_identity

HOUR_MICROS = 3_600_000_000
# The preceding day is made of this many blocks of time.
BLOCKS = 4
BLOCK_MICROS = 24 * HOUR_MICROS // BLOCKS
LEAST_BASELINE = 3
# Days of history that a forecast goes by, for devices that reported in them.
HISTORY_DAYS = 28


def weighted_kth(codes: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
    """The ``k``-th smallest code (from 0) in each index range, a code counting as often as its weight.

    A wavelet matrix: from the highest bit down, codes are sorted stably by one bit. Sums
    of weights tell on which side of the sort the wanted code lies, for all ranges at once.
    """
    found = np.zeros(len(k), np.int64)
    for bit in reversed(range(int(codes.max(initial=0)).bit_length())):
        one = codes >> bit & 1
        zeros = np.concatenate([[0], np.cumsum(1 - one)])
        weight = np.concatenate([[0], np.cumsum(weights * (1 - one))])
        below = weight[high] - weight[low]
        upper = k >= below
        k = np.where(upper, k - below, k)
        low = np.where(upper, zeros[-1] + low - zeros[low], zeros[low])
        high = np.where(upper, zeros[-1] + high - zeros[high], zeros[high])
        found |= upper.astype(np.int64) << bit
        order = np.argsort(one, kind="stable")
        codes, weights = codes[order], weights[order]
    return found


def _new_group(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Whether each row but the first belongs to another group than the row before it."""
    one, two = (rows.column(name).to_numpy() for name in ("_group1", "_group2"))
    return (one[1:] != one[:-1]) | (two[1:] != two[:-1])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows, cut between groups only."""
    held = []
    for batch in batches:
        starts = np.flatnonzero(_new_group(batch)) + 1
        if len(starts):
            yield pa.Table.from_batches([*held, batch.slice(0, starts[-1])])
            held, batch = [], batch.slice(starts[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _baselines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and median of the temperatures in the day before each judged reading."""
    for rows in _whole_groups(batches):
        if rows.num_rows == 0:
            continue
        group = np.concatenate([[0], np.cumsum(_new_group(rows))])
        place = group * ((BLOCKS + 1) * BLOCK_MICROS) + rows.column("since").to_numpy()
        weights = rows.column("weight").to_numpy()
        values, codes = np.unique(rows.column("temperature").to_numpy(), return_inverse=True)

        judged = np.flatnonzero(rows.column("judged").to_numpy())
        low = np.searchsorted(place, place[judged] - BLOCKS * BLOCK_MICROS)
        high = np.searchsorted(place, place[judged])
        total = np.concatenate([[0], np.cumsum(weights)])
        count = total[high] - total[low]
        enough = count >= LEAST_BASELINE
        judged, low, high, count = judged[enough], low[enough], high[enough], count[enough]
        middle = [values[weighted_kth(codes, weights, low, high, k)] for k in ((count - 1) // 2, count // 2)]

        kept = rows.select([*DEVICE, "at", "temperature"]).take(pa.array(judged)).combine_chunks()
        kept = kept.append_column("baseline_count", pa.array(count)).append_column("baseline_temperature", pa.array((middle[0] + middle[1]) / 2))
        yield from kept.to_batches()


def anomalies(raw: DataFrame, degrees: float = 10.0) -> DataFrame:
    """Readings that lie ``degrees`` or more from the median of the device's preceding 24 hours.

    Repeated deliveries count once, late readings at their event time. Readings of the
    same instant aren't compared with each other, and fewer than three earlier ones give
    no verdict. Readings without a temperature, or with one that is no number, don't count.

    One device may send a third of all readings, so its history is cut into blocks of six
    hours. A block meets the readings of the block a day before, of which a part
    is in reach, and of the blocks between only how often each temperature occurred.
    """
    known = raw.where("temperature is not null and not isnan(temperature) and timestamp is not null")
    readings = known.groupBy(*DEVICE, "timestamp", "temperature", *reading_identity()).agg(F.lit(1).alias("one"))
    readings = readings.select(*DEVICE, "temperature", F.unix_micros("timestamp").alias("at"))
    readings = readings.withColumn("block", F.floor(F.col("at") / F.lit(BLOCK_MICROS)))
    blocks_on = lambda *steps: F.explode(F.array(*[F.lit(step) for step in steps])).alias("step")
    single = readings.select("*", F.lit(1).cast("long").alias("weight"), blocks_on(0, BLOCKS))
    between = readings.groupBy(*DEVICE, "temperature", "block").agg(F.count("*").alias("weight"))
    between = between.select(*DEVICE, "temperature", (F.col("block") * BLOCK_MICROS).alias("at"), "block", "weight", blocks_on(*range(1, BLOCKS)))

    rows = single.unionByName(between)
    target = F.col("block") + F.col("step")
    keys = [F.col(c).isNull() for c in DEVICE] + [F.col(c) for c in DEVICE] + [target]
    rows = rows.select(
        *DEVICE, "at", "temperature", "weight", (F.col("step") == 0).alias("judged"), (F.col("at") - (target - BLOCKS) * BLOCK_MICROS).alias("since"),
        F.xxhash64(*keys).alias("_group1"), F.xxhash64(F.lit("second"), *keys).alias("_group2"),
    )
    rows = rows.repartition("_group1", "_group2").sortWithinPartitions("_group1", "_group2", "since")
    schema = "device_mac string, device_type string, at long, temperature double, baseline_count long, baseline_temperature double"
    judged = rows.mapInArrow(_baselines, schema).withColumn("deviation", F.round(F.col("temperature") - F.col("baseline_temperature"), 2))
    far = judged.where(F.abs("deviation") >= degrees)
    return far.select(*DEVICE, F.timestamp_micros("at").alias("timestamp"), "temperature", "baseline_count", "baseline_temperature", "deviation")


def forecast(hourly: DataFrame, as_of: datetime | str, hours: int = 24, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Each device's expected temperature in the ``hours`` after ``as_of``.

    ``hourly`` has one row per hour and device; rows after ``as_of`` are not looked at. The
    forecast is the device's median for that hour of the day. Where the device never
    reported in that hour, it is the device's own median, moved by what the hour
    differs on average over all devices. Medians shrug off single faulty readings.
    """
    known = hourly.where(F.col("avg_temperature").isNotNull() & (F.col("hour_timestamp") <= ts_lit(as_of)))
    age = F.unix_micros(ts_lit(as_of)) - F.unix_micros("hour_timestamp")
    recent = F.when(age < history_days * 24 * HOUR_MICROS, F.col("avg_temperature"))
    usual = F.coalesce(F.median(recent), F.median("avg_temperature"))
    hour_of_day = lambda time: F.pmod(F.floor(F.unix_micros(time) / F.lit(HOUR_MICROS)), F.lit(24)).alias("hour")

    levels = known.groupBy(*DEVICE).agg(usual.alias("level"))
    by_hour = known.groupBy(*DEVICE, hour_of_day("hour_timestamp")).agg(usual.alias("usual"))
    same = lambda one, other: one["device_mac"].eqNullSafe(other["device_mac"]) & one["device_type"].eqNullSafe(other["device_type"])
    shifts = by_hour.join(levels, same(by_hour, levels)).groupBy("hour").agg(F.avg(F.col("usual") - F.col("level")).alias("shift"))

    ahead = F.explode(F.sequence(F.lit(1), F.lit(hours)))
    coming = levels.select(*DEVICE, "level", ahead.alias("ahead"))
    coming = coming.withColumn("hour_timestamp", F.timestamp_micros(F.unix_micros(F.date_trunc("hour", ts_lit(as_of))) + F.col("ahead") * HOUR_MICROS))
    coming = coming.withColumn("hour", hour_of_day("hour_timestamp")).join(F.broadcast(shifts), "hour", "left")
    own = by_hour.select(F.col("device_mac").alias("_mac"), F.col("device_type").alias("_type"), F.col("hour").alias("_hour"), "usual")
    matches = F.col("device_mac").eqNullSafe(F.col("_mac")) & F.col("device_type").eqNullSafe(F.col("_type")) & (F.col("hour") == F.col("_hour"))
    predicted = F.coalesce("usual", F.col("level") + F.coalesce("shift", F.lit(0.0)))
    return coming.join(own, matches, "left").select(*DEVICE, "hour_timestamp", predicted.alias("predicted_temperature"))
