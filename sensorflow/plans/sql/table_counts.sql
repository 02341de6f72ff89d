SELECT 'webhook_requests' AS table_name, count(*) AS row_count, count(*) > 0 AS has_rows FROM webhook_requests
UNION ALL SELECT 'queue_messages', count(*), count(*) > 0 FROM queue_messages
UNION ALL SELECT 'sensor_raw_data', count(*), count(*) > 0 FROM sensor_raw_data
UNION ALL SELECT 'sensor_raw_batch', count(*), count(*) > 0 FROM sensor_raw_batch
UNION ALL SELECT 'sensor_hourly_stats', count(*), count(*) > 0 FROM sensor_hourly_stats
