"""Repairs, checks and device histories against plain Python over small tables
with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow import schemas
from sensorflow.operators import devices, explores, rollups
from sensorflow.plans import maintenance
from sensorflow.session import new_workspace
from sensorflow.sources import tables as T

START = datetime(2025, 6, 1)


def raw_rows(spark, rows):
    """Raw readings from dictionaries; columns left out are NULL."""
    made = [tuple(row.get(c) for c in schemas.RAW_COLUMNS) for row in rows]
    return spark.createDataFrame(made, schemas.RAW)


def counted(df) -> Counter:
    return Counter(tuple(row) for row in df.collect())


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def readings(spark, odd):
    return [row.asDict() for row in T.read_input(spark, odd, "sensor_raw_data").collect()]


@pytest.fixture(scope="module")
def hours(spark, odd):
    return [row.asDict() for row in T.read_input(spark, odd, "sensor_hourly_stats").collect()]


def first_arrivals(readings) -> dict[tuple, list]:
    found = defaultdict(list)
    for row in readings:
        found[tuple(row[c] for c in schemas.RAW_COLUMNS if c != "inserted_at")].append(row["inserted_at"])
    return found


def last_written(hours) -> list[dict]:
    newest = {}
    for row in hours:
        key = (row["hour_timestamp"], row["device_mac"], row["device_type"])
        if key not in newest or row["last_updated"] > newest[key]["last_updated"]:
            newest[key] = row
    return list(newest.values())


def test_outages(spark, odd, readings):
    arrivals = defaultdict(set)
    for key, times in first_arrivals(readings).items():
        arrivals[key[1:3]].add(min(times))
    expected = set()
    for device, times in arrivals.items():
        times = sorted(times)
        expected |= {(*device, a, b, (b - a) // timedelta(minutes=1)) for a, b in zip(times, times[1:]) if b - a >= timedelta(hours=1)}
    assert counted(maintenance.device_outages(spark, odd)) == Counter(expected)


def test_outages_of_one_dominant_device(spark):
    at = lambda minute: {"device_mac": "hub", "device_type": None, "raw_data": str(minute), "inserted_at": START + timedelta(minutes=minute)}
    again = at(5) | {"inserted_at": START + timedelta(minutes=650)}  # delivered again during an outage
    rows = [at(minute) for minute in [*range(0, 600), 660, *range(719, 800)]] + [again, at(860), at(919)]
    found = devices.outages(raw_rows(spark, rows)).collect()
    assert sorted((row["silent_from"], row["silent_minutes"]) for row in found) == [(START + timedelta(minutes=599), 61), (START + timedelta(minutes=799), 61)]


def changes(readings) -> Counter:
    reports = defaultdict(list)
    for row in readings:
        for name in devices.STATES:
            if row.get(name):
                reports[row["device_mac"], row["device_type"], name].append((row["timestamp"], row["inserted_at"], row["raw_data"] or "", row[name]))
    found = Counter()
    for key, own in reports.items():
        own.sort()
        found.update((*key, new[0], old[3], new[3]) for old, new in zip(own, own[1:]) if old[3] != new[3])
    return found


def test_state_changes(spark, odd, readings):
    assert counted(maintenance.state_changes(spark, odd)) == changes(readings)


def test_state_changes_of_one_dominant_device(spark):
    report = lambda minute, lock, door="": {"device_mac": "hub", "device_type": "Lock", "timestamp": START + timedelta(minutes=minute), "inserted_at": START, "raw_data": str(minute), "lock_state": lock, "open_state": door}
    rows = [report(minute, "LOCKED" if minute // 90 % 2 else "UNLOCKED", [None, "", "open", "close"][minute % 4]) for minute in range(1500)]
    rows += [report(30, "JAMMED"), report(3000, ""), report(3001, "JAMMED"), report(3002, "jammed")] + rows[:100]
    assert counted(devices.state_changes(raw_rows(spark, rows).repartition(5))) == changes(rows)


def test_state_durations(spark, odd, readings):
    as_of, reports = datetime(2025, 6, 30), defaultdict(list)
    for row in readings:
        for name in devices.STATES:
            if row[name] and timedelta(0) <= row["inserted_at"] - row["timestamp"] <= timedelta(days=7):
                reports[row["device_mac"], row["device_type"], name].append((row["timestamp"], row["inserted_at"], row["raw_data"], row[name]))
    expected = defaultdict(timedelta)
    for key, own in reports.items():
        own.sort()
        for (start, *_, value), end in zip(own, [*(report[0] for report in own[1:]), as_of]):
            while start < min(end, as_of):
                stop = min(end, as_of, datetime.combine(start.date() + timedelta(days=1), datetime.min.time()))
                expected[start.date(), *key, value] += stop - start
                start = stop
    found = {tuple(row)[:5]: row["seconds"] for row in maintenance.state_durations(spark, odd).collect()}
    assert found == {key: pytest.approx(spent.total_seconds()) for key, spent in expected.items()}


def test_device_registry(spark, odd, readings):
    own = defaultdict(list)
    for row in readings:
        if row["device_mac"] != "unknown":
            own["".join(c.upper() if "a" <= c <= "z" else c for c in row["device_mac"] if c != ":")].append(row)

    def newest(rows, key):
        carrying = []
        for row in rows:
            payload = json.loads(row["raw_data"])
            context = payload.get("context") if isinstance(payload, dict) else None
            value = context.get(key) if isinstance(context, dict) else None
            if isinstance(value, str) and value:
                carrying.append((row["inserted_at"], row["timestamp"], row["raw_data"], value))
        return max(carrying)[3] if carrying else None

    found = maintenance.device_registry(spark, odd).collect()
    assert len(found) == len(own) and any(len(row["device_macs"]) > 1 for row in found)
    for row in found:
        rows = own[row["device_id"]]
        assert row["device_macs"] == sorted({r["device_mac"] for r in rows}) and row["device_types"] == sorted({r["device_type"] for r in rows})
        assert (row["device_name"], row["firmware_version"]) == (newest(rows, "deviceName"), newest(rows, "firmwareVersion"))
        times = [r["inserted_at"] for r in rows]
        assert (row["first_seen"], row["last_seen"]) == (min(times), max(times))


def test_battery_forecast(spark, odd, hours):
    series = defaultdict(list)
    for row in last_written(hours):
        if row["avg_battery"] is not None:
            series[row["device_mac"], row["device_type"]].append((row["hour_timestamp"], row["avg_battery"]))
    found = {(row["device_mac"], row["device_type"]): row for row in maintenance.battery_forecast(spark, odd).collect()}
    assert found.keys() == series.keys()
    for device, own in series.items():
        last, row = max(time for time, _ in own), found[device]
        days, level = np.array([(time - last).total_seconds() / 86400 for time, _ in own]), np.array([value for _, value in own])
        assert (row["hour_count"], row["last_hour"]) == (len(own), last)
        if len(own) > 1 and not np.isnan(level).any():
            slope, fitted = np.polyfit(days, level, 1)
            assert (row["drain_per_day"], row["fitted_battery"]) == (pytest.approx(-slope, abs=1e-8), pytest.approx(fitted))
            assert row["days_left"] == (pytest.approx(fitted / -slope) if -slope >= 0.01 else None)


def test_battery_that_does_not_drain(spark):
    hour = lambda mac, n, level: (mac, "Meter", START + timedelta(hours=n), level)
    rows = [hour("level", n, 0.1) for n in range(7)] + [hour("single", 3, 55.5), hour("none", 1, None)] + [hour("rising", n, 50.0 + n) for n in range(3)]
    found = devices.battery_forecast(spark.createDataFrame(rows, "device_mac string, device_type string, hour_timestamp timestamp, avg_battery double"))
    found = {row["device_mac"]: (row["drain_per_day"], row["fitted_battery"], row["days_left"]) for row in found.collect()}
    assert found == {"level": (0.0, 0.1, None), "single": (None, 55.5, None), "rising": (pytest.approx(-24), pytest.approx(52), None)}


def test_bags_of_rows_are_matched_copy_by_copy(spark):
    row = lambda name, day=0, **more: {"raw_data": name, "device_type": "Meter", "inserted_at": START + timedelta(days=day), **more}
    expected = [row("lost"), row("lost"), row("half"), row("half"), row("kept"), row("twice"), row("nulls", 1, temperature=None), row("zero", 1, temperature=0.0)]
    stored = [row("half"), row("kept"), row("twice"), row("twice"), row("twice"), row("nulls", 1), row("nulls", 1, lock_state=""), row("stranger", 2)]
    path = new_workspace(spark, "bags")
    found = maintenance.reconcile(raw_rows(spark, expected), raw_rows(spark, stored), path)
    day = START.date()
    assert counted(found) == Counter([(day, "Meter", 6, 5, 3, 2), (day + timedelta(days=1), "Meter", 2, 2, 1, 1)])
    missing = T.read_source(spark, f"{path}/missing", schemas.RAW)
    assert Counter(row["raw_data"] for row in missing.collect()) == Counter({"lost": 2, "half": 1, "zero": 1})


def test_rejected_messages_are_recovered_from_their_payload(spark):
    """Made-up messages: each has a fault of its own, some carry a usable payload."""
    event = lambda **more: json.dumps({"eventType": "report", "context": {"deviceMac": "A", "timeOfSample": 1748736000000, "temperature": 20.5, **more}})
    message = lambda payload, **more: json.dumps({"device_mac": None, "raw_data": payload, **more})
    good = [message(event()), message(event(humidity=55), extra=[1]), message(event(), humidity="wet"), message(event())]
    bad = ["{", '{"raw_data": 5}', message("no json"), message("[1]"), message(event(humidity="wet")), message(event(timeOfSample="x")), message('{"eventType": 1}'), message(None)]
    rows = spark.createDataFrame([(value, START) for value in good + bad], "value string, published_at timestamp")
    path = new_workspace(spark, "redrive")
    for _ in range(2):  # a repeated run adds nothing
        found = maintenance.redrive(rows, path)
        assert Counter(row["raw_data"] for row in found.collect()) == Counter(json.loads(value)["raw_data"] for value in good)
        assert {(row["timestamp"], row["device_type"], row["inserted_at"]) for row in found.collect()} == {(datetime(2025, 6, 1), "unknown", START)}
        left = T.read_source(spark, f"{path}/dead_letters", schemas.MESSAGE_DEAD_LETTERS)
        assert Counter(row["value"] for row in left.collect()) == Counter(bad)
        assert left.where("reason is null").count() == 0


def test_assertions(spark, odd, readings, hours):
    given = lambda *values: all(value is not None for value in values)
    copies = Counter((row["hour_timestamp"], row["device_mac"], row["device_type"]) for row in hours)
    outside = lambda row, name: any(given(row[f"avg_{name}"], row[f"{end}_{name}"]) and sign * row[f"avg_{name}"] < sign * row[f"{end}_{name}"] for end, sign in (("min", 1), ("max", -1)))
    expected = {
        "raw_lock_state": sum(given(r["lock_state"]) and r["lock_state"] not in ("", "LOCKED", "UNLOCKED", "JAMMED") for r in readings),
        "raw_power_state": sum(given(r["power_state"]) and r["power_state"] not in ("", "ON", "OFF") for r in readings),
        "raw_percentages": sum(any(given(r[c]) and not 0 <= r[c] <= 100 for c in ("humidity", "battery")) for r in readings),
        "raw_event_time": sum(r["timestamp"] > r["inserted_at"] for r in readings),
        "hourly_unique": sum(n for n in copies.values() if n > 1),
        "hourly_temperature": sum(outside(r, "temperature") for r in hours),
        "hourly_humidity": sum(outside(r, "humidity") for r in hours),
    }
    found = maintenance.table_assertions(spark, odd).collect()
    assert {row["assertion"]: row["failing_rows"] for row in found} == expected
    assert all(row["passed"] == (row["failing_rows"] == 0) for row in found)


def shown(values: list[Fraction], decimals: int) -> str | None:
    if not values:
        return None
    mean = sum(values) / len(values)
    return str((Decimal(mean.numerator) / Decimal(mean.denominator)).quantize(Decimal(1).scaleb(-decimals), ROUND_HALF_UP) + 0)


def test_displayed_averages_are_exact(spark):
    """Averages that lie exactly on a half, which binary numbers miss."""
    hour = lambda day, hour, value: {"hour_timestamp": START + timedelta(days=day, hours=hour), "device_type": "Meter", "avg_temperature": value, "min_temperature": -0.001, "avg_battery": 0.5, "event_count": 2}
    rows = [hour(1, 0, 21.12), hour(1, 1, 21.13), hour(2, 0, 0.1), hour(2, 1, 0.2), hour(2, 2, 0.0), hour(3, 0, 0.005), hour(4, 0, None)]
    table = spark.createDataFrame([tuple(row.get(c) for c in schemas.HOURLY_COLUMNS) for row in rows], schemas.HOURLY)
    found = explores.stats_display(explores.exact(table), {"day": F.dayofmonth("hour_timestamp")}, explores.HOURLY_MEASURES).collect()
    assert {row["day"]: row["avg_temperature_text"] for row in found} == {2: "21.13", 3: "0.10", 4: "0.01", 5: None}
    assert {(row["min_temperature_text"], row["avg_battery_text"], row["max_humidity_text"]) for row in found} == {("0.00", "1", None)}
    days = rollups.daily_stats(explores.exact(table), START)
    (week,) = explores.stats_display(days, {"device_type": F.col("device_type")}, explores.DAILY_MEASURES).collect()
    daily = [Fraction("21.125"), Fraction("0.1"), Fraction("0.005")]
    assert (week["avg_temperature_text"], week["total_events"]) == (shown(daily, 2), 14)


def test_hourly_display(spark, data_root):
    folder = f"{data_root}/sf0.001"
    groups = defaultdict(list)
    for row in T.read_input(spark, folder, "sensor_hourly_stats").collect():
        groups[row["hour_timestamp"].date(), row["device_type"]].append(row)
    found = maintenance.hourly_display_by_day(spark, folder).collect()
    assert len(found) == len(groups)
    for row in found:
        own = groups[row["hour_date"], row["device_type"]]
        for name, decimals in (("avg_temperature", 2), ("avg_humidity", 1), ("avg_battery", 0)):
            assert row[f"{name}_text"] == shown([Fraction(repr(r[name])) for r in own if r[name] is not None], decimals)
        assert row["event_count"] == sum(r["event_count"] for r in own)
