SELECT dayname(hour_timestamp AT TIME ZONE 'UTC') AS day_of_week, device_mac,
       avg(avg_temperature) AS avg_temperature, avg(avg_humidity) AS avg_humidity,
       CAST(sum(event_count) AS BIGINT) AS event_count
FROM sensor_hourly_stats GROUP BY 1, 2
