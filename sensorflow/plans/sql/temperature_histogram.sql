SELECT CAST(floor(avg_temperature / 1.0) * 1.0 AS DOUBLE) AS bin_start, count(*) AS row_count
FROM sensor_hourly_stats WHERE avg_temperature IS NOT NULL GROUP BY 1
