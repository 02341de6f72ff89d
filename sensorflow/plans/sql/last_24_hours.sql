SELECT hour_timestamp AT TIME ZONE 'UTC' AS hour_timestamp, device_mac, device_type, avg_temperature, min_temperature,
       max_temperature, avg_humidity, min_humidity, max_humidity, avg_battery, event_count,
       last_updated AT TIME ZONE 'UTC' AS last_updated
FROM sensor_hourly_stats
WHERE hour_timestamp AT TIME ZONE 'UTC' >= TIMESTAMP '2025-06-28 19:00:00'
  AND hour_timestamp AT TIME ZONE 'UTC' < TIMESTAMP '2025-06-29 19:00:00'
