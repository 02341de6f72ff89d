"""Global positions and the low-battery alert list against hand-built rows and plain Python."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from sensorflow.operators.reports import low_battery_devices, with_position
from sensorflow.plans import jobs

LATEST = "device_mac string, device_type string, last_updated timestamp, current_battery long, minutes_since_update long"


def test_low_battery_keeps_only_known_levels_under_threshold(spark):
    t = datetime(2025, 6, 29, 12, 0)
    rows = [
        ("aa", "meter", t, None, 5),  # no reading: not reported
        ("bb", "meter", t, 20, 5),  # at the threshold: not low
        ("cc", "meter", t, 19, 5),
        ("dd", "meter", t, 5, 700),  # stale but low: reported
        ("ee", "meter", t, 5, 5),
        ("ee", "lock", t, 5, 5),  # same MAC, second type
        ("ff", "bot", t, 0, 5),
    ]
    got = low_battery_devices(spark.createDataFrame(rows, LATEST), 20).orderBy("position").collect()
    assert [(r.device_mac, r.device_type, r.current_battery, r.position) for r in got] == [
        ("ff", "bot", 0, 1),
        ("dd", "meter", 5, 2),
        ("ee", "lock", 5, 3),
        ("ee", "meter", 5, 4),
        ("cc", "meter", 19, 5),
    ]


def test_low_battery_matches_brute_force_on_odd_tables(spark, data_root):
    folder = f"{data_root}/odd"
    latest = jobs._latest(spark, folder).collect()
    want = sorted(
        (r.current_battery, r.device_mac, r.device_type)
        for r in latest
        if r.current_battery is not None and r.current_battery < 60
    )
    got = jobs.low_battery_devices(spark, folder, threshold=60).orderBy("position").collect()
    assert want, "the odd tables should hold some devices under 60%"
    assert [(r.current_battery, r.device_mac, r.device_type) for r in got] == want
    assert [r.position for r in got] == list(range(1, len(want) + 1))


def test_positions_follow_a_total_order_across_many_partitions(spark):
    rows = spark.range(0, 20000, 1, 12).select((F.col("id") * 7919 % 97).alias("k"), F.col("id"))
    got = with_position(rows, [F.col("k").desc(), F.col("id").asc()]).orderBy("position").collect()
    want = sorted(((r.k, r.id) for r in rows.collect()), key=lambda t: (-t[0], t[1]))
    assert [(r.k, r.id) for r in got] == want
    assert [r.position for r in got] == list(range(1, len(want) + 1))
