SELECT row_number() OVER (ORDER BY "timestamp" DESC, device_mac, device_type, inserted_at DESC, raw_data DESC) AS position,
       "timestamp" AT TIME ZONE 'UTC' AS "timestamp", device_mac, device_type, temperature, humidity, battery
FROM sensor_raw_data
QUALIFY position <= 10
