WITH per_mac AS (SELECT device_mac, avg(current_battery) AS current_battery FROM (SELECT device_mac, device_type, "timestamp" AT TIME ZONE 'UTC' AS last_updated,
       temperature AS current_temperature, humidity AS current_humidity, battery AS current_battery,
       lock_state, detection_state, open_state, power_state, brightness,
       date_sub('minute', "timestamp" AT TIME ZONE 'UTC', TIMESTAMP '2025-06-30 00:00:00') AS minutes_since_update
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device_mac, device_type
        ORDER BY "timestamp" DESC, inserted_at DESC, raw_data DESC, event_type DESC NULLS LAST, event_version DESC NULLS LAST,
        temperature DESC NULLS LAST, humidity DESC NULLS LAST, battery DESC NULLS LAST, lock_state DESC NULLS LAST,
        detection_state DESC NULLS LAST, open_state DESC NULLS LAST, power_state DESC NULLS LAST, brightness DESC NULLS LAST) AS rn FROM sensor_raw_data) WHERE rn = 1)) GROUP BY 1)
SELECT device_mac, current_battery,
       row_number() OVER (ORDER BY current_battery ASC NULLS FIRST, device_mac) AS position
FROM per_mac
