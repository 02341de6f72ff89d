SELECT row_number() OVER (ORDER BY hour_timestamp DESC, device_mac, device_type, last_updated DESC) AS position, hour_timestamp AT TIME ZONE 'UTC' AS hour_timestamp, device_mac, device_type, avg_temperature, min_temperature,
       max_temperature, avg_humidity, min_humidity, max_humidity, avg_battery, event_count,
       last_updated AT TIME ZONE 'UTC' AS last_updated
FROM sensor_hourly_stats
QUALIFY position <= 10
