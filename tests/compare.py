"""Compare a Spark result with DuckDB SQL over the same input tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["webhook_requests", "queue_messages", "sensor_raw_data", "sensor_raw_batch", "sensor_hourly_stats"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, sql: str, data_dir: str) -> str | None:
    """None when equal as multisets; otherwise a short description."""
    cols, expected = duck_rows(sql, data_dir)
    got = spark_df.select(*cols).collect()
    a, b = normalize(got), normalize(expected)
    if a == b:
        return None
    extra = list((a - b).items())[:3]
    missing = list((b - a).items())[:3]
    return f"rows spark={len(got)} sql={len(expected)}; only in spark: {extra}; only in sql: {missing}"
