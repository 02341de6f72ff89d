SELECT hour_timestamp AT TIME ZONE 'UTC' AS hour_timestamp, device_mac, avg(avg_humidity) AS avg_humidity
FROM sensor_hourly_stats
WHERE hour_timestamp AT TIME ZONE 'UTC' >= TIMESTAMP '2025-06-28 19:00:00'
  AND hour_timestamp AT TIME ZONE 'UTC' < TIMESTAMP '2025-06-29 19:00:00'
GROUP BY 1, 2
