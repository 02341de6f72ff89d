WITH ranked AS (
  SELECT device_mac, device_type, "timestamp" AT TIME ZONE 'UTC' AS ts, temperature,
         row_number() OVER (PARTITION BY device_mac, device_type ORDER BY "timestamp" DESC, inserted_at DESC, raw_data DESC, event_type DESC NULLS LAST, event_version DESC NULLS LAST,
        temperature DESC NULLS LAST, humidity DESC NULLS LAST, battery DESC NULLS LAST, lock_state DESC NULLS LAST,
        detection_state DESC NULLS LAST, open_state DESC NULLS LAST, power_state DESC NULLS LAST, brightness DESC NULLS LAST) AS rn
  FROM sensor_raw_data
)
SELECT a.device_mac, a.device_type, a.ts AS last_updated, a.temperature AS current_temperature,
       a.temperature - b.temperature AS temperature_change
FROM ranked a LEFT JOIN ranked b
  ON a.device_mac = b.device_mac AND a.device_type = b.device_type AND b.rn = 2
WHERE a.rn = 1
