"""Explores: named dimensions and measures over one table, and the filters,
drills, pivots and histograms the dashboard builds on them.

An explore is ``where -> groupBy(dimensions) -> agg(measures)``; dimensions
and measures are plain ``Column`` expressions, so callers can add their own.
Averages are unweighted averages of the stored averages, as the dashboard
defines them.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.time import day_of, month_start, ts_lit, utc, week_start, weekday_name


def timeframe(ts: Column | str, frame: str) -> Column:
    """One timeframe of a time column: raw, time, minute, hour, date,
    day_of_week, week (Monday start), month or year."""
    c = F.col(ts) if isinstance(ts, str) else ts
    if frame == "raw":
        return c
    if frame == "time":
        return F.date_trunc("second", c)
    if frame in ("minute", "hour"):
        return F.date_trunc(frame, c)
    if frame == "date":
        return day_of(c)
    if frame == "day_of_week":
        return weekday_name(c)
    if frame == "week":
        return week_start(day_of(c))
    if frame == "month":
        return month_start(day_of(c))
    if frame == "year":
        return F.year(c)
    raise ValueError(f"unknown timeframe {frame!r}")


# Measures of the three explores, by field name: (aggregate, input column).
LATEST_MEASURES = {
    "current_temperature": ("avg", "current_temperature"),
    "current_humidity": ("avg", "current_humidity"),
    "current_battery": ("avg", "current_battery"),
}
HOURLY_MEASURES = {
    "avg_temperature": ("avg", "avg_temperature"),
    "min_temperature": ("min", "min_temperature"),
    "max_temperature": ("max", "max_temperature"),
    "avg_humidity": ("avg", "avg_humidity"),
    "min_humidity": ("min", "min_humidity"),
    "max_humidity": ("max", "max_humidity"),
    "avg_battery": ("avg", "avg_battery"),
    "event_count": ("sum", "event_count"),
}
DAILY_MEASURES = {
    "avg_temperature": ("avg", "avg_temperature"),
    "min_temperature": ("min", "min_temperature"),
    "max_temperature": ("max", "max_temperature"),
    "avg_humidity": ("avg", "avg_humidity"),
    "total_events": ("sum", "total_events"),
}
# Each latest measure's display column and its decimals.
LATEST_DISPLAY = {
    "current_temperature": ("temperature_text", 2),
    "current_humidity": ("humidity_text", 1),
    "current_battery": ("battery_text", 0),
}
# Decimals of the hourly and daily measures that are displayed as text.
STATS_DECIMALS = {
    "avg_temperature": 2,
    "min_temperature": 2,
    "max_temperature": 2,
    "avg_humidity": 1,
    "min_humidity": 1,
    "max_humidity": 1,
    "avg_battery": 0,
}


def measure(spec: Column | tuple[str, str]) -> Column:
    if isinstance(spec, tuple):
        fn, col = spec
        return getattr(F, fn)(col)
    return spec


def explore(
    df: DataFrame,
    dimensions: dict[str, Column],
    measures: dict[str, Column | tuple[str, str]],
    where: Column | None = None,
) -> DataFrame:
    """Filter, group by the named dimensions and compute the named measures.

    A measure is a Column or an ``(aggregate, column)`` pair such as
    ``("avg", "avg_temperature")``.
    """
    if where is not None:
        df = df.where(where)
    return df.groupBy(*[c.alias(n) for n, c in dimensions.items()]).agg(
        *[measure(c).alias(n) for n, c in measures.items()]
    )


def pick(measures: dict[str, Column], *names: str) -> dict[str, Column]:
    return {n: measures[n] for n in names}


def drill(df: DataFrame, cell: dict[str, object], dimensions: dict[str, Column], measures: dict[str, Column]) -> DataFrame:
    """Break one result cell down: keep the rows whose cell dimensions equal the
    cell's values (NULL-safe), then regroup by finer dimensions."""
    cond = F.lit(True)
    for name, value in cell.items():
        cond = cond & F.col(name).eqNullSafe(F.lit(value))
    return explore(df, dimensions, measures, cond)


def hour_window(as_of: datetime | str, hours: int = 24) -> tuple[datetime, datetime]:
    """The hour bucket holding ``as_of`` and the ``hours - 1`` before it, half-open."""
    t = utc(as_of)
    end = t.replace(minute=0, second=0, microsecond=0) + timedelta(hours=1)
    return end - timedelta(hours=hours), end


def last_hours(hourly: DataFrame, as_of: datetime | str, hours: int = 24) -> DataFrame:
    start, end = hour_window(as_of, hours)
    return hourly.where((F.col("hour_timestamp") >= ts_lit(start)) & (F.col("hour_timestamp") < ts_lit(end)))


def dashboard_filter(
    df: DataFrame,
    time_col: str,
    device_types: list[str] | None,
    start: datetime | date | str | None,
    end: datetime | date | str | None,
) -> DataFrame:
    """The dashboard's device-type list and half-open time range, applied
    before any aggregation so both reach the Parquet scan."""
    cond = F.lit(True)
    if device_types is not None:
        cond = cond & F.col("device_type").isin(list(device_types))
    lit = (lambda v: F.lit(date.fromisoformat(v) if isinstance(v, str) else v)) if time_col == "date" else ts_lit
    if start is not None:
        cond = cond & (F.col(time_col) >= lit(start))
    if end is not None:
        cond = cond & (F.col(time_col) < lit(end))
    return df.where(cond)


def pivot_by_device(hourly: DataFrame, measure: str = "avg_temperature", macs: list[str] | None = None) -> DataFrame:
    """Hourly means by MAC, the types of one MAC averaged together.

    With ``macs`` each listed MAC becomes a column (a Spark pivot on a known
    value list). Without it the MACs are open-ended and each hour gets a
    ``by_mac`` map built from the per-(hour, MAC) averages.
    """
    if macs is not None:
        return hourly.groupBy("hour_timestamp").pivot("device_mac", macs).agg(F.avg(measure))
    per_mac = hourly.groupBy("hour_timestamp", "device_mac").agg(F.avg(measure).alias("value"))
    return per_mac.groupBy("hour_timestamp").agg(
        F.map_from_entries(F.collect_list(F.struct("device_mac", "value"))).alias("by_mac")
    )


def histogram(df: DataFrame, column: str, width: float) -> DataFrame:
    """Counts per fixed-width bin ``[k*width, (k+1)*width)``; NULLs skipped."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy((F.floor(F.col(column) / width) * width).cast("double").alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def compare_devices(daily: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Per device, statistics over the daily rows of ``[start, end)``."""
    return explore(
        dashboard_filter(daily, "date", None, start, end),
        {"device_mac": F.col("device_mac"), "device_type": F.col("device_type")},
        DAILY_MEASURES,
    )


def display(value: Column, decimals: int) -> Column:
    """A number as text with fixed decimals, rounded half away from zero, with
    no grouping separator; NULL stays NULL. Adding 0.0 turns -0.0 into 0.0."""
    return F.when(value.isNotNull(), F.format_string(f"%.{decimals}f", F.round(value, decimals) + F.lit(0.0)))


def latest_display(latest: DataFrame, by: str) -> DataFrame:
    """Average latest values per ``by``, as text. Averages are taken on decimals:
    a binary average of 0.1 and 0.2 lies just beside the half it is rounded on."""
    exact = {name: F.avg(F.col(name).cast("decimal(24,12)")) for name in LATEST_DISPLAY}
    means = explore(latest, {by: F.col(by)}, exact)
    return means.select(by, *[display(F.col(name), decimals).alias(text) for name, (text, decimals) in LATEST_DISPLAY.items()])


def exact(df: DataFrame) -> DataFrame:
    """The statistics columns as decimals, so that averages of them are exact."""
    return df.withColumns({name: F.col(name).cast("decimal(24,12)") for name in STATS_DECIMALS if name in df.columns})


def stats_display(df: DataFrame, dimensions: dict[str, Column], measures: dict[str, Column | tuple[str, str]]) -> DataFrame:
    """An explore of ``exact`` hourly or daily rows with its measures as text; counts stay numbers.

    Averages of averages carry an error in their last decimals, so they are rounded
    to 12 decimals before they are rounded for display.
    """
    found = explore(df, dimensions, measures)
    shown = lambda name: display(F.round(name, 12), STATS_DECIMALS[name]).alias(f"{name}_text") if name in STATS_DECIMALS else F.col(name)
    return found.select(*dimensions, *[shown(name) for name in measures])
