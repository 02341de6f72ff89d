WITH raw AS (SELECT * FROM sensor_raw_data UNION ALL SELECT * FROM sensor_raw_batch),
mark AS (SELECT max(hour_timestamp) AS m FROM sensor_hourly_stats)
SELECT hour_timestamp AT TIME ZONE 'UTC' AS hour_timestamp, device_mac, device_type, avg_temperature, min_temperature,
       max_temperature, avg_humidity, min_humidity, max_humidity, avg_battery, event_count,
       last_updated AT TIME ZONE 'UTC' AS last_updated
FROM sensor_hourly_stats
UNION ALL
SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour_timestamp, device_mac, device_type,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(humidity) AS avg_humidity, min(humidity) AS min_humidity, max(humidity) AS max_humidity,
       avg(battery) AS avg_battery, count(*) AS event_count, TIMESTAMP '2025-06-30 06:00:00' AS last_updated
FROM raw, mark
WHERE temperature IS NOT NULL OR humidity IS NOT NULL AND "timestamp" > mark.m
GROUP BY 1, 2, 3
