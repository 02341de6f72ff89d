"""sensorflow: smart-home sensor telemetry on Spark.

Webhook requests and queue messages become a validated, day-partitioned table
of raw readings (bad records go to dead letters); hourly and daily statistics
and each device's latest state are kept from it; explores and dashboard tiles
answer questions about temperature, humidity, battery and freshness.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming.
All times are UTC: call :func:`sensorflow.session.configure` on a session
before building queries.
"""

__all__ = ["configure"]

from sensorflow.session import configure
