WITH ranked AS (
  SELECT device_mac, device_type, "timestamp" AS ts, inserted_at, raw_data, temperature,
         row_number() OVER (PARTITION BY device_mac, device_type ORDER BY "timestamp" DESC, inserted_at DESC, raw_data DESC, event_type DESC NULLS LAST, event_version DESC NULLS LAST,
        temperature DESC NULLS LAST, humidity DESC NULLS LAST, battery DESC NULLS LAST, lock_state DESC NULLS LAST,
        detection_state DESC NULLS LAST, open_state DESC NULLS LAST, power_state DESC NULLS LAST, brightness DESC NULLS LAST) AS rn
  FROM sensor_raw_data
),
newest AS (SELECT * FROM ranked WHERE rn = 1),
base AS (
  SELECT r.device_mac, r.device_type, r.temperature,
         row_number() OVER (PARTITION BY r.device_mac, r.device_type ORDER BY r.rn) AS brn
  FROM ranked r JOIN newest n ON r.device_mac = n.device_mac AND r.device_type = n.device_type
  WHERE r.ts <= n.ts - INTERVAL 1 HOUR
)
SELECT n.device_mac, n.device_type, n.ts AT TIME ZONE 'UTC' AS last_updated, n.temperature AS current_temperature,
       n.temperature - b.temperature AS temperature_change
FROM newest n LEFT JOIN base b ON n.device_mac = b.device_mac AND n.device_type = b.device_type AND b.brn = 1
