"""Jobs that check and mend the stored tables, and reports on each device's history.

Like :mod:`sensorflow.plans.jobs`, each job takes a session and the folder of
input tables, writes its tables below ``spark.checkpoint.dir`` and returns a DataFrame.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import devices as D
from sensorflow.operators import explores as X
from sensorflow.operators import messages as M
from sensorflow.operators import repair as P
from sensorflow.operators import requests as Q
from sensorflow.operators import rollups
from sensorflow.operators import temperatures
from sensorflow.plans import refresh
from sensorflow.plans.jobs import ROLLUP_AS_OF
from sensorflow.session import configure, new_workspace
from sensorflow.sources import tables as T


FORECAST_AS_OF = "2025-06-28T18:00:00Z"


def _input(spark: SparkSession, root: str, name: str) -> DataFrame:
    return T.read_input(configure(spark), root, name)


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that several outputs share one computation."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def deduplicate_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw table of readings that were stored more than once; returns each
    reading with its number of deliveries."""
    workspace = new_workspace(spark, "deduplicate")
    readings = _stored(P.deduplicated(_input(spark, root, "sensor_raw_data")), f"{workspace}/counted")
    T.append_table(readings, f"{workspace}/raw", "raw", load_id="deduplicated")
    return readings


def reconcile(expected: DataFrame, stored: DataFrame, path: str) -> DataFrame:
    """Compare the raw rows that should be stored with those that are.

    Missing rows are written to ``path/missing``, ready to be loaded again. Returns the
    counts per day of arrival and device type.
    """
    counts = _stored(P.matched(expected, stored), f"{path}/matched")
    P.missing_rows(counts).write.mode("overwrite").parquet(f"{path}/missing")
    return P.reconciliation(counts)


def repair_hourly_table(spark: SparkSession, root: str, as_of=ROLLUP_AS_OF) -> DataFrame:
    """Take hours that were appended again out of the hourly table, and rebuild the daily
    table from it; returns the repaired hourly table."""
    workspace = new_workspace(spark, "repair")
    T.replace_table(P.repaired_hours(_input(spark, root, "sensor_hourly_stats")), f"{workspace}/hourly", "hourly")
    hourly = T.read_table(spark, f"{workspace}/hourly", "hourly")
    T.replace_table(rollups.daily_stats(hourly, as_of), f"{workspace}/daily", "daily")
    return hourly


def redrive(messages: DataFrame, path: str, load_id: str = "redriven") -> DataFrame:
    """Load what rejected queue messages carry into the raw table below ``path``; the rest
    stay dead letters there. The same load again replaces its rows. Returns the raw rows."""
    spark = messages.sparkSession
    rejected = M.dead_letters(M.validate(messages)).withColumn("number", F.monotonically_increasing_id())
    rejected = _stored(rejected, f"{path}/rejected")
    recovered = _stored(P.recovered_events(T.spread(rejected)), f"{path}/recovered")
    T.append_table(recovered, f"{path}/raw", "raw", load_id=load_id)
    remaining = rejected.join(recovered.select("number"), "number", "left_anti").drop("number")
    remaining.write.mode("overwrite").parquet(f"{path}/dead_letters")
    return T.read_table(spark, f"{path}/raw", "raw")


def redrive_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Recover rejected queue messages from the original payload that each one carries."""
    return redrive(T.spread(_input(spark, root, "queue_messages")), new_workspace(spark, "redrive"))


def table_assertions(spark: SparkSession, root: str) -> DataFrame:
    """Check the raw and the hourly table against their rules, and keep the rows that break them."""
    workspace = new_workspace(spark, "assertions")
    checks = {"raw": P.breaking_raw(_input(spark, root, "sensor_raw_data")), "hourly": P.breaking_hours(_input(spark, root, "sensor_hourly_stats"))}
    return P.assertion_results(*[_stored(rows, f"{workspace}/failing_{name}") for name, rows in checks.items()])


def device_outages(spark: SparkSession, root: str, minutes: int = 60) -> DataFrame:
    """The silent periods of every device."""
    return D.outages(_input(spark, root, "sensor_raw_data"), minutes)


def state_changes(spark: SparkSession, root: str) -> DataFrame:
    """When each door, lock, motion sensor and switch changed its state."""
    return D.state_changes(_input(spark, root, "sensor_raw_data"))


def state_durations(spark: SparkSession, root: str, as_of=ROLLUP_AS_OF) -> DataFrame:
    """How long each door stood open, each lock was unlocked and each switch was on per day."""
    return D.state_durations(_input(spark, root, "sensor_raw_data"), as_of)


def device_registry(spark: SparkSession, root: str) -> DataFrame:
    """Write the register of physical devices with their names, and return it."""
    return _stored(D.registry(T.spread(_input(spark, root, "sensor_raw_data"))), new_workspace(spark, "registry") + "/devices")


def battery_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How many days each device's battery has left, from hours counted once."""
    return D.battery_forecast(P.repaired_hours(_input(spark, root, "sensor_hourly_stats")))


def hourly_display_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Hourly statistics per date and device type as the dashboard displays them."""
    dimensions = {"hour_date": X.timeframe("hour_timestamp", "date"), "device_type": F.col("device_type")}
    return X.stats_display(X.exact(_input(spark, root, "sensor_hourly_stats")), dimensions, X.HOURLY_MEASURES)


def daily_display_by_week(spark: SparkSession, root: str, as_of=ROLLUP_AS_OF) -> DataFrame:
    """Daily statistics per week and device type as the dashboard displays them."""
    dimensions = {"date_week": X.timeframe("date", "week"), "device_type": F.col("device_type")}
    return X.stats_display(rollups.daily_stats(X.exact(_input(spark, root, "sensor_hourly_stats")), as_of), dimensions, X.DAILY_MEASURES)


def backfill_days(spark: SparkSession, root: str, first: date = date(2025, 6, 9), days: int = 7, as_of=ROLLUP_AS_OF) -> DataFrame:
    """Load some days of raw readings again from the captured requests, and bring the
    hourly, daily and latest tables in line; returns the daily table."""
    tables = refresh.Tables.create(spark, new_workspace(spark, "backfill"))
    tables.seed(_input(spark, root, "sensor_raw_data"), _input(spark, root, "sensor_hourly_stats"))
    requests = T.spread(_input(spark, root, "webhook_requests"))
    refresh.backfill(tables, Q.raw_rows(Q.ingest(requests)), [first + timedelta(days=k) for k in range(days)], as_of)
    return tables.daily()


def temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Readings far out of line with the device's own preceding day."""
    return temperatures.anomalies(_input(spark, root, "sensor_raw_data"))


def temperature_forecast(spark: SparkSession, root: str, as_of=FORECAST_AS_OF) -> DataFrame:
    """Each device's hourly temperature over the next 24 hours."""
    return temperatures.forecast(P.repaired_hours(_input(spark, root, "sensor_hourly_stats")), as_of)
