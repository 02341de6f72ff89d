"""Time expressions. The session zone is UTC (see :mod:`sensorflow.session`)."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z, the
# range of times a sample clock may carry.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

# Text form of times inside queue messages, always in UTC with a literal Z.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
MESSAGE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"


def utc(value: str | datetime) -> datetime:
    """A timezone-aware UTC datetime from ISO text or a naive datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts_lit(value: str | datetime) -> Column:
    """A timestamp literal for an instant given in UTC."""
    return F.lit(utc(value))


def date_lit(value: str | date) -> Column:
    if isinstance(value, str):
        value = date.fromisoformat(value)
    return F.lit(value)


def hour_of(ts: Column | str) -> Column:
    """The start of the UTC hour holding ``ts``."""
    return F.date_trunc("hour", F.col(ts) if isinstance(ts, str) else ts)


def day_of(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def to_millis(ts: Column) -> Column:
    """Cut a timestamp to whole milliseconds."""
    return F.date_trunc("millisecond", ts)


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.when(micros >= 0, F.floor(micros / 60000000)).otherwise(-F.floor(-micros / 60000000)).cast("bigint")


def message_time_text(ts: Column) -> Column:
    """A timestamp as message text: ``YYYY-MM-DDTHH:MM:SS.sssZ`` in UTC."""
    return F.date_format(ts, MESSAGE_TIME_FORMAT)


def parse_message_time(text: Column) -> Column:
    """Message time text back to a timestamp; NULL unless it is exactly the format."""
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    return F.when(text.rlike(MESSAGE_TIME_PATTERN), parsed)


def weekday_name(ts: Column) -> Column:
    """English weekday name, Monday to Sunday."""
    return F.date_format(ts, "EEEE")


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", d).cast("date")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")
