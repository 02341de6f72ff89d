"""Runnable jobs over a folder of input tables.

Each job takes a session and the folder holding the ``<table>.parquet`` inputs
(``webhook_requests``, ``queue_messages``, ``sensor_raw_data``,
``sensor_raw_batch``, ``sensor_hourly_stats``) and returns a DataFrame. Jobs
that maintain tables write them under a fresh folder below the session's
``spark.checkpoint.dir`` and return what they wrote, read back. Run times
(``as_of``), ranges and cells are keyword arguments; their defaults describe
the run the sample tables were captured for.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow import schemas
from sensorflow.functions.time import ts_lit, utc
from sensorflow.operators import explores as X
from sensorflow.operators import latest as L
from sensorflow.operators import reports as R
from sensorflow.operators import rollups
from sensorflow.session import configure, new_workspace
from sensorflow.sources import tables as T

ROLLUP_AS_OF = "2025-06-30T00:00:00Z"
BATCH_AS_OF = "2025-06-30T06:00:00Z"
TILE_AS_OF = "2025-06-29T18:30:00Z"


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return T.read_input(configure(spark), root, "sensor_raw_data")


def _stored_hourly(spark: SparkSession, root: str) -> DataFrame:
    return T.read_input(configure(spark), root, "sensor_hourly_stats")


def _stored_daily(spark: SparkSession, root: str, as_of=ROLLUP_AS_OF) -> DataFrame:
    return rollups.daily_stats(_stored_hourly(spark, root), as_of)


def _latest(spark: SparkSession, root: str, as_of=ROLLUP_AS_OF) -> DataFrame:
    return L.device_latest(_raw(spark, root), as_of)


# Rollups ---------------------------------------------------------------------


def hourly_stats(spark: SparkSession, root: str, as_of=ROLLUP_AS_OF) -> DataFrame:
    """Rebuild the hourly table from all raw readings, written partitioned by day."""
    path = new_workspace(spark, "hourly") + "/hourly"
    T.replace_table(rollups.hourly_stats(_raw(spark, root), as_of), path, "hourly")
    return T.read_table(spark, path, "hourly")


def daily_stats(spark: SparkSession, root: str, as_of=ROLLUP_AS_OF) -> DataFrame:
    """Rebuild hourly rows from raw readings, then the daily table from them."""
    hourly = rollups.hourly_stats(_raw(spark, root), as_of)
    path = new_workspace(spark, "daily") + "/daily"
    T.replace_table(rollups.daily_stats(hourly, as_of), path, "daily")
    return T.read_table(spark, path, "daily")


def daily_stats_from_store(spark: SparkSession, root: str, as_of=ROLLUP_AS_OF) -> DataFrame:
    """Daily statistics from the stored hourly table, re-appended rows included."""
    return _stored_daily(spark, root, as_of)


def hourly_append(spark: SparkSession, root: str, as_of=BATCH_AS_OF) -> DataFrame:
    """The literal incremental run: append aggregates to a copy of the stored hourly table."""
    configure(spark)
    path = new_workspace(spark, "hourly-append") + "/hourly"
    T.append_table(_stored_hourly(spark, root), path, "hourly")
    stored = T.read_table(spark, path, "hourly")
    raw = _raw(spark, root).unionByName(T.read_input(spark, root, "sensor_raw_batch"))
    new_rows = rollups.appended_rows(raw, stored, as_of).checkpoint(eager=True)
    T.append_table(new_rows, path, "hourly")
    return T.read_table(spark, path, "hourly")


def hourly_refresh(spark: SparkSession, root: str, as_of=BATCH_AS_OF) -> DataFrame:
    """The documented incremental run over copies of the raw and hourly tables:
    land the batch, then replace the day partitions it touches."""
    from sensorflow.plans.refresh import Tables, land_batch, refresh_hourly

    tables = Tables.create(spark, new_workspace(spark, "hourly-refresh"))
    tables.seed(_raw(spark, root), _stored_hourly(spark, root))
    batch = T.read_input(spark, root, "sensor_raw_batch")
    land_batch(tables, batch, "batch")
    refresh_hourly(tables, batch, as_of)
    return tables.hourly()


def scheduled_refresh(spark: SparkSession, root: str, as_of=BATCH_AS_OF) -> DataFrame:
    """One scheduled run: land the batch, refresh hourly days, rebuild daily and latest."""
    from sensorflow.plans.refresh import Tables, run_refresh

    tables = Tables.create(spark, new_workspace(spark, "scheduled"))
    tables.seed(_raw(spark, root), _stored_hourly(spark, root))
    run_refresh(tables, T.read_input(spark, root, "sensor_raw_batch"), as_of, "batch")
    return tables.daily()


def late_batch_rows(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return rollups.late_batch_rows(T.read_input(spark, root, "sensor_raw_batch"), _stored_hourly(spark, root))


def raw_day_range(spark: SparkSession, root: str, start="2025-06-10", end="2025-06-13") -> DataFrame:
    """Raw readings of a half-open event-time range; the range reaches the scan."""
    raw = _raw(spark, root)
    return raw.where((F.col("timestamp") >= ts_lit(start)) & (F.col("timestamp") < ts_lit(end)))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    names = ["webhook_requests", "queue_messages", "sensor_raw_data", "sensor_raw_batch", "sensor_hourly_stats"]
    return R.table_counts(spark, {n: T.read_input(spark, root, n) for n in names})


# Latest state ----------------------------------------------------------------


def device_latest(spark: SparkSession, root: str, as_of=ROLLUP_AS_OF) -> DataFrame:
    """Rebuild the latest table from all raw readings."""
    path = new_workspace(spark, "latest") + "/latest"
    T.replace_table(_latest(spark, root, as_of), path, "latest")
    return T.read_table(spark, path, "latest")


def temperature_change_previous(spark: SparkSession, root: str) -> DataFrame:
    return L.change_previous(_raw(spark, root))


def temperature_change_hour_ago(spark: SparkSession, root: str) -> DataFrame:
    return L.change_hour_ago(_raw(spark, root))


def device_freshness(spark: SparkSession, root: str, as_of=ROLLUP_AS_OF) -> DataFrame:
    return L.freshness(_raw(spark, root), as_of)


def stale_devices(spark: SparkSession, root: str, as_of=ROLLUP_AS_OF) -> DataFrame:
    return L.stale_devices(_raw(spark, root), as_of)


def devices_by_recency(spark: SparkSession, root: str) -> DataFrame:
    return R.devices_by_recency(L.freshness(_raw(spark, root), ROLLUP_AS_OF))


def explore_latest_by_type(spark: SparkSession, root: str, as_of=ROLLUP_AS_OF) -> DataFrame:
    return X.explore(
        _latest(spark, root, as_of),
        {"device_type": F.col("device_type"), "is_recent": F.col("minutes_since_update") < 60},
        X.LATEST_MEASURES,
    )


def drill_latest_by_mac(spark: SparkSession, root: str, device_type="ThermoMeter", as_of=ROLLUP_AS_OF) -> DataFrame:
    return X.drill(
        _latest(spark, root, as_of), {"device_type": device_type}, {"device_mac": F.col("device_mac")}, X.LATEST_MEASURES
    )


def latest_display_by_type(spark: SparkSession, root: str, as_of=ROLLUP_AS_OF) -> DataFrame:
    return X.latest_display(_latest(spark, root, as_of), "device_type")


def current_temperature_tile(spark: SparkSession, root: str, as_of=ROLLUP_AS_OF) -> DataFrame:
    return R.current_value(_latest(spark, root, as_of), "current_temperature")


def current_humidity_tile(spark: SparkSession, root: str, as_of=ROLLUP_AS_OF) -> DataFrame:
    return R.current_value(_latest(spark, root, as_of), "current_humidity")


def battery_by_device(spark: SparkSession, root: str, as_of=ROLLUP_AS_OF) -> DataFrame:
    return R.battery_by_device(_latest(spark, root, as_of))


def low_battery_devices(spark: SparkSession, root: str, as_of=ROLLUP_AS_OF, threshold: float = 20.0) -> DataFrame:
    return R.low_battery_devices(_latest(spark, root, as_of), threshold)


def device_status(spark: SparkSession, root: str, as_of=ROLLUP_AS_OF) -> DataFrame:
    return R.device_status(_latest(spark, root, as_of))


# Hourly and daily explores and tiles -----------------------------------------


def temperature_trend_24h(spark: SparkSession, root: str, as_of=TILE_AS_OF) -> DataFrame:
    return R.trend(_stored_hourly(spark, root), as_of, "avg_temperature")


def humidity_trend_24h(spark: SparkSession, root: str, as_of=TILE_AS_OF) -> DataFrame:
    return R.trend(_stored_hourly(spark, root), as_of, "avg_humidity")


def last_24_hours(spark: SparkSession, root: str, as_of=TILE_AS_OF) -> DataFrame:
    return X.last_hours(_stored_hourly(spark, root), as_of, 24)


def pivot_by_device(spark: SparkSession, root: str) -> DataFrame:
    return X.pivot_by_device(_stored_hourly(spark, root), "avg_temperature")


def dashboard_filter(
    spark: SparkSession, root: str, device_types=("ThermoMeter", "OutdoorMeter"), start="2025-06-10", end="2025-06-17"
) -> DataFrame:
    return X.dashboard_filter(_stored_hourly(spark, root), "hour_timestamp", list(device_types), start, end)


def temperature_histogram(spark: SparkSession, root: str, width: float = 1.0) -> DataFrame:
    return X.histogram(_stored_hourly(spark, root), "avg_temperature", width)


def humidity_histogram(spark: SparkSession, root: str, width: float = 5.0) -> DataFrame:
    return X.histogram(_stored_daily(spark, root), "avg_humidity", width)


def compare_devices(spark: SparkSession, root: str, start="2025-06-09", end="2025-06-16") -> DataFrame:
    return X.compare_devices(_stored_daily(spark, root), start, end)


def explore_hourly_by_day(spark: SparkSession, root: str) -> DataFrame:
    return X.explore(
        _stored_hourly(spark, root),
        {"hour_date": X.timeframe("hour_timestamp", "date"), "device_type": F.col("device_type")},
        X.HOURLY_MEASURES,
    )


def explore_hourly_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return X.explore(
        _stored_hourly(spark, root),
        {"day_of_week": X.timeframe("hour_timestamp", "day_of_week"), "device_mac": F.col("device_mac")},
        X.pick(X.HOURLY_MEASURES, "avg_temperature", "avg_humidity", "event_count"),
    )


def explore_daily_by_week(spark: SparkSession, root: str) -> DataFrame:
    return X.explore(
        _stored_daily(spark, root),
        {"date_week": X.timeframe("date", "week"), "device_type": F.col("device_type")},
        X.DAILY_MEASURES,
    )


def explore_daily_by_month(spark: SparkSession, root: str) -> DataFrame:
    return X.explore(
        _stored_daily(spark, root),
        {"date_month": X.timeframe("date", "month"), "device_mac": F.col("device_mac")},
        X.DAILY_MEASURES,
    )


def drill_hourly_by_mac_hour(
    spark: SparkSession, root: str, device_type="ThermoMeter", day="2025-06-15"
) -> DataFrame:
    start = utc(day)
    hourly = _stored_hourly(spark, root)
    return X.drill(
        hourly.where((F.col("hour_timestamp") >= ts_lit(start)) & (F.col("hour_timestamp") < ts_lit(start + timedelta(days=1)))),
        {"device_type": device_type},
        {"device_mac": F.col("device_mac"), "hour_timestamp": F.col("hour_timestamp")},
        X.pick(X.HOURLY_MEASURES, "avg_temperature", "avg_humidity"),
    )


def recent_readings(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return R.recent_readings(_raw(spark, root), n)


def recent_hours(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return R.recent_hours(_stored_hourly(spark, root).select(*schemas.HOURLY_COLUMNS), n)


def recent_days(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return R.recent_days(_stored_daily(spark, root), n)


def dashboard_refresh(spark: SparkSession, root: str, as_of: datetime | str = ROLLUP_AS_OF) -> DataFrame:
    """Refresh all six tiles for one ``as_of`` and return them as one long
    table: tile name, hour, device and value (the status tile's three
    measures as separate rows)."""
    latest = _latest(spark, root, as_of)
    hourly = _stored_hourly(spark, root)

    def rows(df: DataFrame, tile: str, hour, mac, dtype, measure: str, value) -> DataFrame:
        return df.select(
            F.lit(tile).alias("tile"),
            (hour if hour is not None else F.lit(None).cast("timestamp")).alias("hour_timestamp"),
            (mac if mac is not None else F.lit(None).cast("string")).alias("device_mac"),
            (dtype if dtype is not None else F.lit(None).cast("string")).alias("device_type"),
            F.lit(measure).alias("measure"),
            value.cast("double").alias("value"),
        )

    status = R.device_status(latest)
    parts = [
        rows(R.current_value(latest, "current_temperature"), "current_temperature", None, None, None,
             "current_temperature", F.col("current_temperature")),
        rows(R.current_value(latest, "current_humidity"), "current_humidity", None, None, None,
             "current_humidity", F.col("current_humidity")),
        rows(R.trend(hourly, as_of, "avg_temperature"), "temperature_trend", F.col("hour_timestamp"),
             F.col("device_mac"), None, "avg_temperature", F.col("avg_temperature")),
        rows(R.trend(hourly, as_of, "avg_humidity"), "humidity_trend", F.col("hour_timestamp"),
             F.col("device_mac"), None, "avg_humidity", F.col("avg_humidity")),
        rows(latest.groupBy("device_mac").agg(F.avg("current_battery").alias("v")), "battery", None,
             F.col("device_mac"), None, "current_battery", F.col("v")),
    ] + [
        rows(status, "device_status", F.col("last_updated_time"), F.col("device_mac"), F.col("device_type"), m, F.col(m))
        for m in ("current_temperature", "current_humidity", "current_battery")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Webhook requests ------------------------------------------------------------

REQUESTS_AS_OF = "2025-07-01T00:00:00Z"


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return T.spread(T.read_input(configure(spark), root, "webhook_requests"))


def ingest_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests to raw rows, dead letters, outcomes and audit records, each
    written as a table; returns the raw rows read back.

    Bodies are parsed once: the decoded requests are persisted for the four
    outputs (recomputed from the input if an executor is lost).
    """
    from pyspark import StorageLevel

    from sensorflow.operators import requests as Q

    workspace = new_workspace(spark, "ingest")
    decoded = Q.prepare(_requests(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        normalized = Q.normalize_events(Q.detect_events(decoded))
        T.append_table(Q.raw_rows(normalized), f"{workspace}/raw", "raw", load_id="requests")
        Q.dead_letters(normalized).write.mode("append").parquet(f"{workspace}/dead_letters")
        Q.request_outcomes(decoded).write.mode("append").parquet(f"{workspace}/outcomes")
        Q.request_audit(decoded).write.mode("append").parquet(f"{workspace}/audit")
    finally:
        decoded.unpersist()
    return T.read_table(spark, f"{workspace}/raw", "raw")


def requests_to_hourly(spark: SparkSession, root: str, as_of=REQUESTS_AS_OF) -> DataFrame:
    from sensorflow.operators import requests as Q

    return rollups.hourly_stats(Q.raw_rows(Q.ingest(_requests(spark, root))), as_of)


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    from sensorflow.operators import requests as Q

    return Q.request_outcomes(Q.prepare(_requests(spark, root)))


def request_audit(spark: SparkSession, root: str) -> DataFrame:
    from sensorflow.operators import requests as Q

    return Q.request_audit(Q.prepare(_requests(spark, root)))


def request_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    from sensorflow.operators import requests as Q

    return Q.dead_letters(Q.ingest(_requests(spark, root)))


def classify_devices(spark: SparkSession, root: str) -> DataFrame:
    from sensorflow.operators import requests as Q

    events = Q.detect_events(Q.prepare(_requests(spark, root)))
    return Q.classify_devices(events).select("request_id", "device_class")


def summarize_events(spark: SparkSession, root: str) -> DataFrame:
    from sensorflow.operators import requests as Q

    return Q.summarize_events(Q.classify_devices(Q.detect_events(Q.prepare(_requests(spark, root)))))


# Queue messages --------------------------------------------------------------

MESSAGES_AS_OF = "2025-06-29T12:00:00Z"
DEAD_LETTERS_AS_OF = "2025-06-30T00:00:00Z"


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return T.spread(_stored_messages(spark, root))


def _stored_messages(spark: SparkSession, root: str) -> DataFrame:
    return T.read_input(configure(spark), root, "queue_messages")


def load_queue_messages(spark: SparkSession, root: str) -> DataFrame:
    """Load queue messages: valid ones appended to a raw table partitioned by
    event date, rejected ones written verbatim as dead letters; returns the
    raw rows read back.

    The validated messages are written once to a staging table so the two
    outputs do not parse every message twice, and a lost executor recomputes
    only its own staging files.
    """
    from sensorflow.operators import messages as M

    workspace = new_workspace(spark, "load-messages")
    M.validate(_messages(spark, root)).write.parquet(f"{workspace}/validated")
    validated = T.read_source(spark, f"{workspace}/validated", schemas.MESSAGE_DEAD_LETTERS)
    T.append_table(M.decode(validated), f"{workspace}/raw", "raw", load_id="messages")
    M.dead_letters(validated).write.mode("append").parquet(f"{workspace}/dead_letters")
    return T.read_table(spark, f"{workspace}/raw", "raw")


def message_validation(spark: SparkSession, root: str) -> DataFrame:
    from sensorflow.operators import messages as M

    return M.validate(_messages(spark, root))


def message_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Write the rejected messages to a dead-letter table and return it."""
    from sensorflow.operators import messages as M

    path = new_workspace(spark, "dead-letters") + "/dead_letters"
    M.dead_letters(M.validate(_messages(spark, root))).write.mode("append").parquet(path)
    return T.read_source(spark, path, schemas.MESSAGE_DEAD_LETTERS)


def dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    from sensorflow.operators import messages as M

    return M.dead_letter_summary(M.validate(_messages(spark, root)))


def message_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every raw row as a queue message, write the messages as text
    (one per line), read them back and decode them."""
    from sensorflow.operators import messages as M

    path = new_workspace(spark, "round-trip") + "/messages"
    M.encode(_raw(spark, root)).write.text(path)
    sent = spark.read.text(path).select(F.col("value"), F.lit(None).cast("timestamp").alias("published_at"))
    return M.decode(M.validate(sent))


def retained_messages(spark: SparkSession, root: str, as_of=MESSAGES_AS_OF, retention="24 hours") -> DataFrame:
    from sensorflow.operators import messages as M

    return M.retained(_stored_messages(spark, root), ts_lit(as_of), retention).select("value", "published_at")


def retained_dead_letters(spark: SparkSession, root: str, as_of=DEAD_LETTERS_AS_OF, retention="7 days") -> DataFrame:
    from sensorflow.operators import messages as M

    kept = M.retained(_stored_messages(spark, root), ts_lit(as_of), retention)
    return M.dead_letters(M.validate(T.spread(kept)))


# Streams ---------------------------------------------------------------------
#
# Each stream job runs its stream to the end of the input, stops, and starts
# it again from the same checkpoint, as a scheduler would; the second run
# must find nothing left to do.

STREAM_RUNS = 2


def _run_stream(spark: SparkSession, source: str, schema, handle, checkpoint: str, mode: str = "append",
                shape=None) -> None:
    from sensorflow.streaming import pipelines as S

    for _ in range(STREAM_RUNS):
        stream = S.read_stream(spark, source, schema)
        S.run_available(shape(stream) if shape else stream, handle, checkpoint, mode)


def ingest_requests_stream(spark: SparkSession, root: str) -> DataFrame:
    """The request ingest as a restartable stream; returns the raw rows written."""
    from sensorflow.streaming import pipelines as S

    workspace = new_workspace(configure(spark), "ingest-stream")
    _run_stream(spark, T.input_path(root, "webhook_requests"), schemas.REQUESTS,
                S.request_ingest_handler(workspace), f"{workspace}/checkpoint")
    return T.read_table(spark, f"{workspace}/raw", "raw")


def stream_load_messages(spark: SparkSession, root: str) -> DataFrame:
    """The queue-message load as a restartable stream; returns the raw rows written."""
    from sensorflow.streaming import pipelines as S

    workspace = new_workspace(configure(spark), "load-stream")
    _run_stream(spark, T.input_path(root, "queue_messages"), schemas.MESSAGES,
                S.message_load_handler(workspace), f"{workspace}/checkpoint")
    return T.read_table(spark, f"{workspace}/raw", "raw")


def stream_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Each device's newest reading kept as streaming state; returns the
    latest table that every micro-batch puts its changed devices into."""
    from sensorflow.streaming import pipelines as S

    workspace = new_workspace(configure(spark), "latest-stream")
    _run_stream(spark, T.input_path(root, "sensor_raw_data"), schemas.RAW,
                S.latest_table_handler(f"{workspace}/latest"), f"{workspace}/checkpoint", "update",
                S.newest_per_device)
    return S.latest_table(spark, f"{workspace}/latest")


def stream_hourly_window(spark: SparkSession, root: str, lateness: str = "1 day",
                         as_of=ROLLUP_AS_OF) -> DataFrame:
    """Hourly statistics per device as one-hour tumbling windows over the raw
    stream. Readings dated more than ``lateness`` before or after their insertion
    go to a table of their own, ``set_aside``."""
    from sensorflow.streaming import pipelines as S

    workspace = new_workspace(configure(spark), "window-stream")
    _run_stream(spark, T.input_path(root, "sensor_raw_data"), schemas.RAW,
                S.updates_handler(f"{workspace}/window_updates"), f"{workspace}/checkpoint", "update",
                lambda s: S.hourly_windows(s, lateness))
    _run_stream(spark, T.input_path(root, "sensor_raw_data"), schemas.RAW,
                S.updates_handler(f"{workspace}/set_aside"), f"{workspace}/set_aside_checkpoint", "append",
                lambda s: S.set_aside(s, lateness))
    return S.windows_from_updates(spark, workspace, as_of)


def stream_refresh(spark: SparkSession, root: str, as_of=BATCH_AS_OF) -> DataFrame:
    """Stream the landed batch into the tables seeded from the raw and hourly
    inputs, keeping hourly, daily and latest current; returns the hourly table."""
    from sensorflow.plans.refresh import Tables
    from sensorflow.streaming import pipelines as S

    workspace = new_workspace(configure(spark), "refresh-stream")
    tables = Tables.create(spark, f"{workspace}/tables")
    S.seed_refresh(tables, _raw(spark, root), _stored_hourly(spark, root), as_of)
    _run_stream(spark, T.input_path(root, "sensor_raw_batch"), schemas.RAW,
                S.refresh_handler(tables, as_of), f"{workspace}/checkpoint")
    return tables.hourly()


# Monitoring ------------------------------------------------------------------


def arrival_delays(spark: SparkSession, root: str, late_after_minutes: int = 60) -> DataFrame:
    """How late readings reach the raw table, per event date."""
    return R.arrival_delays(_raw(spark, root), late_after_minutes)


def sender_retries(spark: SparkSession, root: str) -> DataFrame:
    """Webhook events the sender delivered more than once."""
    from sensorflow.operators import requests as Q

    return Q.sender_retries(_requests(spark, root))
