"""Explicit schemas of every table the library reads or writes."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The 15 columns of the raw readings table, in table order.
RAW = _schema(
    ("timestamp", TimestampType()),
    ("device_mac", StringType()),
    ("device_type", StringType()),
    ("event_type", StringType()),
    ("event_version", StringType()),
    ("temperature", DoubleType()),
    ("humidity", LongType()),
    ("battery", LongType()),
    ("lock_state", StringType()),
    ("detection_state", StringType()),
    ("open_state", StringType()),
    ("power_state", StringType()),
    ("brightness", StringType()),
    ("raw_data", StringType()),
    ("inserted_at", TimestampType()),
)
RAW_COLUMNS = [f.name for f in RAW.fields]
RAW_REQUIRED = ["timestamp", "device_mac", "device_type", "event_type", "raw_data", "inserted_at"]
RAW_STRING_COLUMNS = [f.name for f in RAW.fields if isinstance(f.dataType, StringType)]
RAW_STATE_COLUMNS = ["lock_state", "detection_state", "open_state", "power_state", "brightness"]

_STATS = [
    ("avg_temperature", DoubleType()),
    ("min_temperature", DoubleType()),
    ("max_temperature", DoubleType()),
    ("avg_humidity", DoubleType()),
    ("min_humidity", LongType()),
    ("max_humidity", LongType()),
    ("avg_battery", DoubleType()),
]

HOURLY = _schema(
    ("hour_timestamp", TimestampType()),
    ("device_mac", StringType()),
    ("device_type", StringType()),
    *_STATS,
    ("event_count", LongType()),
    ("last_updated", TimestampType()),
)
HOURLY_COLUMNS = [f.name for f in HOURLY.fields]

DAILY = _schema(
    ("date", DateType()),
    ("device_mac", StringType()),
    ("device_type", StringType()),
    *_STATS,
    ("total_events", LongType()),
    ("last_updated", TimestampType()),
)
DAILY_COLUMNS = [f.name for f in DAILY.fields]

LATEST = _schema(
    ("device_mac", StringType()),
    ("device_type", StringType()),
    ("last_updated", TimestampType()),
    ("current_temperature", DoubleType()),
    ("current_humidity", LongType()),
    ("current_battery", LongType()),
    ("lock_state", StringType()),
    ("detection_state", StringType()),
    ("open_state", StringType()),
    ("power_state", StringType()),
    ("brightness", StringType()),
    ("temperature_change", DoubleType()),
    ("minutes_since_update", LongType()),
)
LATEST_COLUMNS = [f.name for f in LATEST.fields]
LATEST_STATE_COLUMNS = LATEST_COLUMNS[:11]

REQUESTS = _schema(
    ("request_id", LongType()),
    ("received_at", TimestampType()),
    ("method", StringType()),
    ("content_type", StringType()),
    ("user_agent", StringType()),
    ("query_string", StringType()),
    ("body", StringType()),
)

MESSAGES = _schema(("value", StringType()), ("published_at", TimestampType()))

MESSAGE_DEAD_LETTERS = _schema(
    ("value", StringType()), ("published_at", TimestampType()), ("reason", StringType())
)

REQUEST_DEAD_LETTERS = _schema(
    ("request_id", LongType()),
    ("received_at", TimestampType()),
    ("reason", StringType()),
    ("message", StringType()),
)

OUTCOMES = _schema(
    ("request_id", LongType()),
    ("status", StringType()),
    ("status_code", IntegerType()),
    ("method", StringType()),
    ("event_class", StringType()),
    ("reason", StringType()),
)

AUDIT = _schema(
    ("request_id", LongType()),
    ("method", StringType()),
    ("content_type", StringType()),
    ("user_agent", StringType()),
    ("query_args", MapType(StringType(), StringType())),
    ("body_kind", StringType()),
    ("json_body", StringType()),
    ("form_fields", MapType(StringType(), StringType())),
    ("raw_body", StringType()),
)

TABLE_COUNTS = _schema(("table_name", StringType()), ("row_count", LongType()), ("has_rows", BooleanType()))
