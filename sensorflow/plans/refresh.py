"""The scheduled refresh: land new readings, then keep the hourly, daily and
latest tables current.

Every step is safe to repeat with the same inputs:

- landing writes the batch's own ``(event_date, load_id)`` partitions of the
  raw table with dynamic overwrite;
- the hourly table has only the days the batch touches recomputed, for all
  devices, from all raw readings of those days, and those day partitions are
  replaced, so late readings are never lost and nothing is counted twice;
- the daily table has the same days rebuilt from the hourly table;
- the latest table is rebuilt from all raw readings.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import latest as L
from sensorflow.operators import rollups
from sensorflow.session import configure
from sensorflow.sources import tables as T


@dataclass
class Tables:
    """The four telemetry tables under one root folder."""

    spark: SparkSession
    root: str

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(configure(spark), root.rstrip("/"))

    def path(self, kind: str) -> str:
        return f"{self.root}/{kind}"

    def raw(self) -> DataFrame:
        return T.read_table(self.spark, self.path("raw"), "raw")

    def hourly(self) -> DataFrame:
        return T.read_table(self.spark, self.path("hourly"), "hourly")

    def daily(self) -> DataFrame:
        return T.read_table(self.spark, self.path("daily"), "daily")

    def latest(self) -> DataFrame:
        return T.read_table(self.spark, self.path("latest"), "latest")

    def seed(self, raw: DataFrame, hourly: DataFrame | None = None) -> None:
        """Start the tables from existing raw readings and hourly rows."""
        T.append_table(raw, self.path("raw"), "raw", load_id="initial")
        if hourly is not None:
            T.replace_table(hourly, self.path("hourly"), "hourly")


def land_batch(tables: Tables, batch: DataFrame, load_id: str) -> None:
    """Append newly landed readings to the raw table, once per ``load_id``."""
    T.append_table(batch, tables.path("raw"), "raw", load_id=load_id)


def refresh_hourly(tables: Tables, batch: DataFrame, as_of: datetime | str) -> list[date]:
    """Replace the hourly day partitions that ``batch`` touches; returns those days.

    Days are recomputed from the raw table, which must already hold the batch.
    """
    days = T.days_in(batch, "timestamp")
    if days:
        raw = T.read_table(tables.spark, tables.path("raw"), "raw", days=days)
        fresh = rollups.hourly_stats(raw, as_of).checkpoint(eager=True)
        T.replace_days(fresh, tables.path("hourly"), "hourly", days)
    return days


def refresh_daily(tables: Tables, days: list[date], as_of: datetime | str) -> None:
    """Rebuild the daily rows of ``days`` (all devices) from the hourly table."""
    if days:
        hourly = T.read_table(tables.spark, tables.path("hourly"), "hourly", days=days)
        fresh = rollups.daily_stats(hourly, as_of).checkpoint(eager=True)
        T.replace_days(fresh, tables.path("daily"), "daily", days)


def rebuild_daily(tables: Tables, as_of: datetime | str) -> None:
    daily = rollups.daily_stats(tables.hourly(), as_of).checkpoint(eager=True)
    T.replace_table(daily, tables.path("daily"), "daily")


def rebuild_latest(tables: Tables, as_of: datetime | str) -> None:
    T.replace_table(L.device_latest(tables.raw(), as_of), tables.path("latest"), "latest")


def run_refresh(tables: Tables, batch: DataFrame, as_of: datetime | str, load_id: str) -> None:
    """One scheduled run at one ``as_of``."""
    land_batch(tables, batch, load_id)
    refresh_hourly(tables, batch, as_of)
    rebuild_daily(tables, as_of)
    rebuild_latest(tables, as_of)


def backfill(tables: Tables, readings: DataFrame, days: list[date], as_of: datetime | str, load_id: str = "backfill") -> None:
    """Replace the raw readings of ``days`` with ``readings`` and bring the other tables in line.

    Readings of other days are left out. The hourly rows of the same days are computed
    anew, also for devices that have none any more; other days stay as they are.
    """
    T.replace_raw_days(readings, tables.path("raw"), days, tables.path("backfill"), load_id)
    raw = T.read_table(tables.spark, tables.path("raw"), "raw", days=days)
    hours = rollups.hourly_stats(raw, as_of).checkpoint(eager=True)
    T.replace_days(hours, tables.path("hourly"), "hourly", days)
    rebuild_daily(tables, as_of)
    rebuild_latest(tables, as_of)
