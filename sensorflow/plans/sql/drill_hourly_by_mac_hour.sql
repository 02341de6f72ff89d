SELECT device_mac, hour_timestamp AT TIME ZONE 'UTC' AS hour_timestamp,
       avg(avg_temperature) AS avg_temperature, avg(avg_humidity) AS avg_humidity
FROM sensor_hourly_stats
WHERE device_type = 'ThermoMeter' AND CAST(hour_timestamp AT TIME ZONE 'UTC' AS DATE) = DATE '2025-06-15'
GROUP BY 1, 2
