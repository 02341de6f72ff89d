"""Loads that survive each other, refreshed days, streams over folder tables, and strict request bodies."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sensorflow import schemas
from sensorflow.functions import json as J
from sensorflow.operators import latest
from sensorflow.plans import jobs, refresh
from sensorflow.session import new_workspace
from sensorflow.sources import tables as T

AS_OF = "2025-07-01T00:00:00Z"


def readings(spark, rows):
    """Raw rows from (time, mac, temperature)."""
    made = [(datetime.fromisoformat(time), mac, temperature) for time, mac, temperature in rows]
    frame = spark.createDataFrame(made, "timestamp timestamp, device_mac string, temperature double")
    given = frame.columns
    return frame.select(*[
        F.col(f.name) if f.name in given
        else (F.lit("Hub") if f.name == "device_type" else F.col("timestamp") if f.name == "inserted_at" else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schemas.RAW.fields
    ])


def test_loads_survive_each_other_and_a_repeated_load_adds_nothing(spark):
    path = new_workspace(spark, "loads")
    first, second = readings(spark, [("2025-06-01 10:00", "a", 1.0)]), readings(spark, [("2025-06-01 11:00", "b", 2.0)])
    for rows, name in ((first, "one"), (second, "two"), (second, "two")):
        T.append_table(rows, path, "raw", name)
    assert sorted(row["device_mac"] for row in T.read_table(spark, path, "raw").collect()) == ["a", "b"]
    with pytest.raises(ValueError, match="name the load"):
        T.append_table(first, path, "raw")


def test_a_day_without_readings_leaves_the_hourly_and_daily_tables(spark):
    tables = refresh.Tables.create(spark, new_workspace(spark, "emptied"))
    kept = readings(spark, [("2025-06-01 10:00", "a", 1.0), ("2025-06-02 10:00", "a", 2.0)])
    refresh.land_batch(tables, kept, "one")
    days = refresh.refresh_hourly(tables, kept, AS_OF)
    refresh.refresh_daily(tables, days, AS_OF)
    assert (tables.hourly().count(), tables.daily().count()) == (2, 2)

    batch = readings(spark, [("2025-06-02 10:00", "a", None)])  # the load again, its reading withdrawn
    refresh.land_batch(tables, batch, "one")
    days = refresh.refresh_hourly(tables, batch, AS_OF)
    refresh.refresh_daily(tables, days, AS_OF)
    assert [row["hour_timestamp"].day for row in tables.hourly().collect()] == [1]
    assert [row["date"].day for row in tables.daily().collect()] == [1]
    for kind in ("hourly", "daily"):  # other readers find no row for the emptied day either
        assert spark.read.parquet(tables.path(kind)).count() == 1


def test_a_refresh_reads_only_the_days_it_needs(spark):
    path = new_workspace(spark, "pruned")
    T.append_table(readings(spark, [(f"2025-06-{day:02} 10:00", "a", 1.0) for day in range(1, 20)]), path, "raw", "one")
    some = T.read_table(spark, path, "raw", days=[datetime(2025, 6, 3).date()])
    assert some.count() == 1
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "event_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_files_of_the_raw_table_follow_its_size(spark):
    path = new_workspace(spark, "files")
    rows = readings(spark, [(f"2025-06-{day:02} {hour:02}:00", "a", 1.0) for day in range(1, 11) for hour in range(24)])
    T.append_table(rows.repartition(16), path, "raw", "one")
    assert len(spark.read.parquet(path).inputFiles()) == 10


def test_streams_read_tables_stored_as_folders(spark, data_root):
    folder, source = new_workspace(spark, "inputs"), f"{data_root}/sf0.001"
    for name in ("webhook_requests", "queue_messages", "sensor_raw_data", "sensor_raw_batch", "sensor_hourly_stats"):
        T.read_input(spark, source, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    # Sums of doubles depend on the order of the rows in their last digits.
    rounded = lambda table: table.select(*[F.round(name, 9).alias(name) if kind == "double" else name for name, kind in table.dtypes])
    same = lambda a, b: rounded(a).exceptAll(rounded(b)).isEmpty() and rounded(b).exceptAll(rounded(a)).isEmpty()
    assert same(jobs.stream_load_messages(spark, folder), jobs.load_queue_messages(spark, source))
    assert same(jobs.ingest_requests_stream(spark, folder), jobs.ingest_requests(spark, source))
    assert same(jobs.stream_refresh(spark, folder), jobs.hourly_refresh(spark, source))


def test_text_after_a_json_value_is_not_json(spark):
    valid = ["{}", ' {"a": [1, 2]} ', "[1]", "5", '"x"', "null", '{"a": 1, "a": 2}', '{"é": "],["}']
    broken = ["{} junk", "{}{}", "{}}", "1,2", "1],[2", "", "{", "{},", None]
    rows = spark.createDataFrame([(text, text in valid) for text in valid + broken], "text string, valid boolean")
    found = rows.select("text", "valid", J.parse("text").isNotNull().alias("parsed")).collect()
    assert [row for row in found if row["valid"] != row["parsed"]] == []


def test_change_since_an_hour_ago_with_one_dominant_device(spark):
    start = datetime(2025, 6, 1)
    rows = [(str(start + timedelta(minutes=7 * k)), "hub", k / 10) for k in range(3000)] + [(str(start), "quiet", 5.0), (str(start + timedelta(hours=1)), "pair", 9.0), (str(start), "pair", 5.0)]
    found = {row["device_mac"]: row["temperature_change"] for row in latest.change_hour_ago(readings(spark, rows)).collect()}
    assert found == {"hub": pytest.approx(0.9), "quiet": None, "pair": 4.0}
