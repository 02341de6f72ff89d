"""Queue-message checks against a plain-Python statement of the rules, over
the sample tables and over small hand-built messages."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from sensorflow import schemas
from sensorflow.plans import jobs

TIME_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z")
STRINGS = set(schemas.RAW_STRING_COLUMNS)
WHOLE = {"humidity", "battery"}


def _reject_constant(name):
    raise ValueError(name)


def _loads(text):
    return json.loads(text, parse_constant=_reject_constant)


def _time_ok(v) -> bool:
    if not isinstance(v, str) or not TIME_TEXT.fullmatch(v):
        return False
    try:
        datetime.strptime(v, "%Y-%m-%dT%H:%M:%S.%fZ")
    except ValueError:
        return False
    return True


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def expected_reason(value: str | None) -> str | None:
    try:
        obj = _loads(value)
    except (TypeError, ValueError):
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    if any(k not in schemas.RAW_COLUMNS for k in obj):
        return "unknown_field"
    if any(obj.get(k) is None for k in schemas.RAW_REQUIRED):
        return "missing_required"
    for k, v in obj.items():
        if v is None:
            continue
        if k in ("timestamp", "inserted_at"):
            ok = _time_ok(v)
        elif k == "raw_data":
            ok = isinstance(v, str)
            if ok:
                try:
                    _loads(v)
                except ValueError:
                    ok = False
        elif k in STRINGS:
            ok = isinstance(v, str)
        elif k in WHOLE:
            ok = _is_number(v) and float(v).is_integer()
        else:
            ok = _is_number(v)
        if not ok:
            return "bad_type"
    return None


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
def test_validation_matches_rules(spark, data_root, scale):
    got = jobs.message_validation(spark, f"{data_root}/{scale}").collect()
    mismatched = [(r["value"], r["reason"]) for r in got if expected_reason(r["value"]) != r["reason"]]
    assert not mismatched, mismatched[:5]
    assert {r["reason"] for r in got} >= {None, "malformed"}


def test_load_splits_every_message(spark, data_root):
    folder = f"{data_root}/sf0.01"
    messages = spark.read.parquet(f"{folder}/queue_messages.parquet").count()
    loaded = jobs.load_queue_messages(spark, folder).count()
    rejected = jobs.message_dead_letters(spark, folder).count()
    assert loaded + rejected == messages
    summary = jobs.dead_letter_summary(spark, folder).agg(F.sum("message_count")).first()[0]
    assert summary == rejected


HAND_BUILT = [
    # Made-up messages for the test: one per rule, and edge cases.
    ('{"timestamp": "2025-06-10T01:02:03.004Z", "device_mac": "AA", "device_type": "Meter", '
     '"event_type": "e", "raw_data": "{\\"a\\": 1}", "inserted_at": "2025-06-10T01:02:04.000Z", '
     '"humidity": 55.0, "temperature": 21, "brightness": "Ünïcode"}', None),
    ('{"timestamp": "2025-06-10T01:02:03.004Z"', "malformed"),
    ("[1]", "malformed"),
    ('{"timestamp": null, "extra": 1}', "unknown_field"),
    ('{"timestamp": "2025-06-10T01:02:03.004Z", "device_mac": "AA", "device_type": null, '
     '"event_type": "e", "raw_data": "{}", "inserted_at": "2025-06-10T01:02:04.000Z"}', "missing_required"),
    ('{"timestamp": "2025-02-30T01:02:03.004Z", "device_mac": "AA", "device_type": "M", '
     '"event_type": "e", "raw_data": "{}", "inserted_at": "2025-06-10T01:02:04.000Z"}', "bad_type"),
    ('{"timestamp": "2025-06-10T01:02:03.004Z", "device_mac": "AA", "device_type": "M", '
     '"event_type": "e", "raw_data": "{}", "inserted_at": "2025-06-10T01:02:04.000Z", "humidity": 65.5}', "bad_type"),
    ('{"timestamp": "2025-06-10T01:02:03.004Z", "device_mac": "AA", "device_type": "M", '
     '"event_type": "e", "raw_data": "not json", "inserted_at": "2025-06-10T01:02:04.000Z"}', "bad_type"),
    ('{"timestamp": "2025-06-10T01:02:03.004Z", "device_mac": 5, "device_type": "M", '
     '"event_type": "e", "raw_data": "{}", "inserted_at": "2025-06-10T01:02:04.000Z"}', "bad_type"),
]
