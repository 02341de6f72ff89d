"""Anomalies, forecasts and the backfill against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from sensorflow import schemas
from sensorflow.operators import latest, rollups, temperatures
from sensorflow.plans import jobs, maintenance, refresh
from sensorflow.session import new_workspace
from sensorflow.sources import tables as T

START = datetime(2025, 6, 1)
DAY = timedelta(days=1)


def anomalies(readings) -> Counter:
    """Every reading compared with all others of its device."""
    own, found = defaultdict(list), Counter()
    for row in {tuple(row.get(c) for c in schemas.RAW_COLUMNS if c != "inserted_at") for row in readings}:
        row = dict(zip([c for c in schemas.RAW_COLUMNS if c != "inserted_at"], row))
        if row["temperature"] is not None:
            own[row["device_mac"], row["device_type"]].append((row["timestamp"], row["temperature"]))
    for device, rows in own.items():
        for time, value in rows:
            before = [other for at, other in rows if time - DAY <= at < time]
            if len(before) >= 3 and abs(deviation := round(value - median(before), 2)) >= 10:
                found[*device, time, value, len(before), round(median(before), 6), deviation] += 1
    return found


def rounded(df) -> Counter:
    return Counter((*row[:5], round(row[5], 6), row[6]) for row in map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_anomalies_of_stored_readings(spark, data_root, folder):
    readings = [row.asDict() for row in T.read_input(spark, f"{data_root}/{folder}", "sensor_raw_data").collect()]
    expected = anomalies(readings)
    assert expected and rounded(maintenance.temperature_anomalies(spark, f"{data_root}/{folder}")) == expected


def test_anomalies_of_one_dominant_device(spark):
    """Readings at the edges of the day before, several at an instant, late ones and repeated deliveries."""
    random = Random(5)
    reading = lambda minute, value, mac="hub", n=0: {"timestamp": START + timedelta(minutes=minute), "device_mac": mac, "temperature": value, "raw_data": str(n), "inserted_at": START}
    rows = [reading(random.randrange(0, 4000, 30), random.choice([18.0, 20.5, 21.0, 31.0, 35.5]), n=n) for n in range(1500)]
    rows += [reading(minute, 20.0, "edge") for minute in (0, 1, 2)] + [reading(1440, 30.0, "edge"), reading(1441, 30.0, "edge"), reading(1440, 9.99, None)]
    rows += [reading(minute, None, "edge") for minute in (3, 4)]
    again = [row | {"inserted_at": START + DAY} for row in rows[::3]]
    table = spark.createDataFrame([tuple(row.get(c) for c in schemas.RAW_COLUMNS) for row in rows + again], schemas.RAW)
    found = rounded(temperatures.anomalies(table.repartition(5)))
    assert found == anomalies(rows)
    assert [key[2:5] for key in found if key[0] == "edge"] == [(START + DAY, 30.0, 3), (START + DAY + timedelta(minutes=1), 30.0, 3)]
    assert temperatures.anomalies(table.limit(0)).count() == 0


def test_forecast_does_not_look_ahead(spark):
    hour = lambda mac, n, value: (mac, None, START + timedelta(hours=n), value)
    known = [hour("daily", n, 20.0 + n % 24) for n in range(72)] + [hour("single", 3, 5.0), hour(None, 4, 7.0)]
    frame = lambda rows: spark.createDataFrame(rows, "device_mac string, device_type string, hour_timestamp timestamp, avg_temperature double")
    as_of = START + timedelta(hours=71)
    found = Counter(temperatures.forecast(frame(known), as_of).collect())
    later = [hour("daily", 80, 99.0), hour("new", 72, 1.0)]
    assert Counter(temperatures.forecast(frame(known + later), as_of).collect()) == found and len(found) == 72
    assert all(row["predicted_temperature"] == 20 + row["hour_timestamp"].hour for row in found if row["device_mac"] == "daily")
    assert temperatures.forecast(frame(later), as_of).count() == 0


def test_backfill_replaces_its_days_only(spark, data_root):
    folder, as_of = f"{data_root}/sf0.001", datetime(2025, 6, 30)
    days = [date(2025, 6, 9) + k * DAY for k in range(7)]
    tables = refresh.Tables.create(spark, new_workspace(spark, "backfill-test"))
    raw, hourly = T.read_input(spark, folder, "sensor_raw_data"), T.read_input(spark, folder, "sensor_hourly_stats")
    tables.seed(raw, hourly)
    readings = jobs.ingest_requests(spark, folder).where("to_date(timestamp) != '2025-06-11'")  # a day that stays empty
    within = lambda column: F.to_date(column).isin(days)
    expected_raw = Counter(raw.where(~within("timestamp")).collect()) + Counter(readings.where(within("timestamp")).collect())
    fresh = rollups.hourly_stats(readings.where(within("timestamp")), as_of)
    expected_hours = Counter(map(near, hourly.where(~within("hour_timestamp")).collect())) + Counter(map(near, fresh.collect()))
    for _ in range(2):  # a repeated run changes nothing
        refresh.backfill(tables, readings, days, as_of)
        assert Counter(tables.raw().collect()) == expected_raw
        assert Counter(map(near, tables.hourly().collect())) == expected_hours
        assert Counter(map(near, tables.daily().collect())) == Counter(map(near, rollups.daily_stats(tables.hourly(), as_of).collect()))
        assert Counter(tables.latest().collect()) == Counter(latest.device_latest(tables.raw(), as_of).collect())
    assert tables.daily().where("date = '2025-06-11'").isEmpty()


def near(row) -> tuple:
    """A row with its averages rounded, since they depend on the order of addition."""
    return tuple(round(value, 6) if isinstance(value, float) else value for value in row)
