SELECT CAST(hour_timestamp AT TIME ZONE 'UTC' AS DATE) AS hour_date, device_type,
       avg(avg_temperature) AS avg_temperature, min(min_temperature) AS min_temperature, max(max_temperature) AS max_temperature,
       avg(avg_humidity) AS avg_humidity, min(min_humidity) AS min_humidity, max(max_humidity) AS max_humidity,
       avg(avg_battery) AS avg_battery, CAST(sum(event_count) AS BIGINT) AS event_count
FROM sensor_hourly_stats GROUP BY 1, 2
