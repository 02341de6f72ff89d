"""Each device's history: outages, states, battery drain, and what it is called.

One device may send a third of all readings, so its history is never sorted in one
task. It is first cut into stretches of time. Each stretch is reduced to the few
rows that matter to its neighbours, and only those are ordered per device.
"""

from __future__ import annotations

from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorflow import schemas
from sensorflow.functions import json as J
from sensorflow.functions.time import hour_of, minutes_between, ts_lit

DEVICE = ["device_mac", "device_type"]
STATES = ["lock_state", "detection_state", "open_state", "power_state"]
DAY_MICROS = 86_400_000_000
# Slower drains than this many percentage points a day count as none.
LEAST_DRAIN = 0.01


def reading_identity() -> list[Column]:
    """128 bits that tell readings apart by all columns but their arrival, NULLs included."""
    columns = [part for c in schemas.RAW_COLUMNS if c != "inserted_at" for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*columns).alias("_id1"), F.xxhash64(F.lit("second"), *columns).alias("_id2")]


def outages(raw: DataFrame, minutes: int = 60) -> DataFrame:
    """Every time nothing arrived from a device for ``minutes`` or more.

    A reading that was delivered again arrived the first time. Two arrivals within one
    stretch of ``minutes`` are closer than that, so the first and the last arrival of
    each stretch tell all outages.
    """
    arrivals = raw.groupBy(*DEVICE, *reading_identity()).agg(F.min("inserted_at").alias("at"))
    stretch = F.floor(F.unix_micros("at") / F.lit(minutes * 60_000_000)).alias("stretch")
    stretches = arrivals.groupBy(*DEVICE, stretch).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    before = F.lag("last").over(Window.partitionBy(*DEVICE).orderBy("stretch"))
    gaps = stretches.select(*DEVICE, before.alias("silent_from"), F.col("first").alias("silent_until"))
    gaps = gaps.where(F.unix_micros("silent_until") - F.unix_micros("silent_from") >= minutes * 60_000_000)
    return gaps.withColumn("silent_minutes", minutes_between(F.col("silent_from"), F.col("silent_until")))


def state_reports(raw: DataFrame) -> DataFrame:
    """One row per state that a reading reports: ``state_name`` and ``value``."""
    named = F.array(*[F.struct(F.lit(name).alias("state_name"), F.col(name).alias("value")) for name in STATES])
    reported = F.filter(named, lambda state: F.coalesce(state["value"] != "", F.lit(False)))
    return raw.select(*DEVICE, "timestamp", "inserted_at", "raw_data", F.inline(reported))


REPORT_ORDER = ["timestamp", "inserted_at", "raw_data", "value"]


def telling_reports(raw: DataFrame) -> DataFrame:
    """The reports that tell a device's whole history of states.

    Reports are ordered by event time, so late ones take their own place. Each hour is
    reduced to its first and last report and the changes between them. Whatever is left
    out repeats the report before it.
    """
    hour = Window.partitionBy(*DEVICE, "state_name", "hour").orderBy(*REPORT_ORDER)
    reports = state_reports(raw).withColumn("hour", hour_of("timestamp"))
    reports = reports.withColumns({"before": F.lag("value").over(hour), "after": F.lead("value").over(hour)})
    matters = F.col("before").isNull() | F.col("after").isNull() | (F.col("before") != F.col("value"))
    return reports.where(matters).select(*DEVICE, "state_name", *REPORT_ORDER)


def _by_state() -> WindowSpec:
    return Window.partitionBy(*DEVICE, "state_name").orderBy(*REPORT_ORDER)


def state_changes(raw: DataFrame) -> DataFrame:
    """A log of every change of a device's lock, motion, contact and power state."""
    reports = telling_reports(raw).withColumn("old_value", F.lag("value").over(_by_state()))
    changed = reports.where("old_value != value")
    return changed.select(*DEVICE, "state_name", F.col("timestamp").alias("changed_at"), "old_value", F.col("value").alias("new_value"))


def state_durations(raw: DataFrame, as_of: datetime | str, most_days_late: int = 7) -> DataFrame:
    """Seconds that each device spent in each state, per UTC day.

    A state holds until the device's next report, the last one until ``as_of``. Readings
    dated after their arrival, or more than ``most_days_late`` days before it, come from
    a wrong clock and are left out.
    """
    late = F.unix_micros("inserted_at") - F.unix_micros("timestamp")
    reports = telling_reports(raw.where(late.between(0, most_days_late * DAY_MICROS)))
    until = F.least(F.coalesce(F.lead("timestamp").over(_by_state()), ts_lit(as_of)), ts_lit(as_of))
    periods = reports.select(*DEVICE, "state_name", F.col("value").alias("state_value"), F.unix_micros("timestamp").alias("start"), F.unix_micros(until).alias("end"))
    day = lambda micros: F.floor(micros / F.lit(DAY_MICROS))
    days = periods.where("start < end").withColumn("day", F.explode(F.sequence(day(F.col("start")), day(F.col("end") - 1))))
    spent = F.least("end", (F.col("day") + 1) * DAY_MICROS) - F.greatest("start", F.col("day") * DAY_MICROS)
    sums = days.groupBy(F.date_from_unix_date(F.col("day").cast("int")).alias("date"), *DEVICE, "state_name", "state_value")
    return sums.agg((F.sum(spent) / 1_000_000).alias("seconds"))


def registry(raw: DataFrame) -> DataFrame:
    """Every physical device with the name and firmware its payloads carry.

    Spellings of a MAC that differ in colons or case are one device. Name and firmware
    each come from the reading that arrived last among those that carry them.
    """
    payload = J.parse(F.col("raw_data"))
    readings = raw.where("device_mac != 'unknown'").select(*DEVICE, "timestamp", "inserted_at", "raw_data", payload.alias("payload"))

    def carried(key: str) -> Column:
        value = J.field(F.col("payload"), f"$.context.{key}")
        text = F.when(J.is_object(F.col("payload")) & J.is_string(value), F.try_variant_get(value, "$", "string"))
        return F.nullif(text, F.lit(""))

    readings = readings.withColumns({"name": carried("deviceName"), "firmware": carried("firmwareVersion")})
    newest = lambda column: F.max_by(column, F.when(F.col(column).isNotNull(), F.struct("inserted_at", "timestamp", "raw_data")))
    return readings.groupBy(F.translate("device_mac", f"{ascii_lowercase}:", ascii_uppercase).alias("device_id")).agg(
        F.sort_array(F.collect_set("device_mac")).alias("device_macs"),
        F.sort_array(F.collect_set("device_type")).alias("device_types"),
        newest("name").alias("device_name"),
        newest("firmware").alias("firmware_version"),
        F.min("inserted_at").alias("first_seen"),
        F.max("inserted_at").alias("last_seen"),
    )


def battery_forecast(hourly: DataFrame) -> DataFrame:
    """How fast each device's battery drains and how many days it has left.

    ``hourly`` has one row per hour and device. A straight line is fitted to the hourly
    averages; its sums are added up by task before the shuffle. Equal values drain
    exactly 0. A device with a single hour has no drain.
    """
    hours = F.unix_seconds("hour_timestamp") / 3600
    fit = hourly.where("avg_battery is not null").groupBy(*DEVICE).agg(
        F.count("*").alias("hour_count"),
        F.max("hour_timestamp").alias("last_hour"),
        F.regr_slope("avg_battery", hours).alias("slope"),
        F.avg("avg_battery").alias("mean"),
        F.avg(hours).alias("middle"),
        F.min("avg_battery").alias("lowest"),
        F.max("avg_battery").alias("highest"),
    )
    level = F.col("lowest") == F.col("highest")
    drain = F.when(F.col("hour_count") > 1, F.when(level, F.lit(0.0)).otherwise(-24 * F.col("slope")))
    fitted = F.when(level, F.col("lowest")).otherwise(F.col("mean") + F.col("slope") * (F.unix_seconds("last_hour") / 3600 - F.col("middle")))
    found = fit.select(*DEVICE, "hour_count", "last_hour", drain.alias("drain_per_day"), fitted.alias("fitted_battery"))
    return found.withColumn("days_left", F.when(F.col("drain_per_day") >= LEAST_DRAIN, F.col("fitted_battery") / F.col("drain_per_day")))
