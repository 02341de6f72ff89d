SELECT device_mac, device_type, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", inserted_at AT TIME ZONE 'UTC' AS inserted_at,
       temperature, humidity, temperature IS NULL AS lost,
       date_sub('minute', "timestamp" AT TIME ZONE 'UTC', inserted_at AT TIME ZONE 'UTC') AS lateness_minutes
FROM sensor_raw_batch
WHERE (temperature IS NOT NULL OR humidity IS NOT NULL)
  AND "timestamp" <= (SELECT max(hour_timestamp) FROM sensor_hourly_stats)
