SELECT "timestamp" AT TIME ZONE 'UTC' AS "timestamp", device_mac, device_type, event_type, event_version, temperature,
       humidity, battery, lock_state, detection_state, open_state, power_state, brightness, raw_data,
       inserted_at AT TIME ZONE 'UTC' AS inserted_at
FROM sensor_raw_data
WHERE "timestamp" AT TIME ZONE 'UTC' >= TIMESTAMP '2025-06-10 00:00:00'
  AND "timestamp" AT TIME ZONE 'UTC' < TIMESTAMP '2025-06-13 00:00:00'
