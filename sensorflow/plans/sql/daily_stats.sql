WITH hourly AS (
  SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour_timestamp, device_mac, device_type,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(humidity) AS avg_humidity, min(humidity) AS min_humidity, max(humidity) AS max_humidity,
       avg(battery) AS avg_battery, count(*) AS event_count
  FROM sensor_raw_data
  WHERE temperature IS NOT NULL OR humidity IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT CAST(hour_timestamp AS DATE) AS date, device_mac, device_type,
       avg(avg_temperature) AS avg_temperature, min(min_temperature) AS min_temperature, max(max_temperature) AS max_temperature,
       avg(avg_humidity) AS avg_humidity, min(min_humidity) AS min_humidity, max(max_humidity) AS max_humidity,
       avg(avg_battery) AS avg_battery, CAST(sum(event_count) AS BIGINT) AS total_events,
       TIMESTAMP '2025-06-30 00:00:00' AS last_updated
FROM hourly
GROUP BY 1, 2, 3
