SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS event_date,
       count(*) AS readings,
       count(*) FILTER (WHERE epoch_us(inserted_at) - epoch_us("timestamp") >= 3600000000) AS late_readings,
       floor(max(epoch_us(inserted_at) - epoch_us("timestamp")) / 60000000)::BIGINT AS max_delay_minutes
FROM sensor_raw_data
GROUP BY 1
