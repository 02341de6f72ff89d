-- Device class of each detected webhook event, by the first context key present.
WITH candidates AS (
    SELECT
        request_id,
        CASE WHEN json_valid(body) THEN body END AS body
    FROM webhook_requests
    WHERE method IN ('POST', 'PUT', 'PATCH')
      AND contains(content_type, 'application/json')
),
events AS (
    SELECT request_id, json_keys(body) AS keys, json_extract(body, '$.context') AS context
    FROM candidates
    WHERE json_type(body) = 'OBJECT'
),
detected AS (
    SELECT request_id, json_keys(context) AS context_keys
    FROM events
    WHERE list_contains(keys, 'eventType')
      AND list_contains(keys, 'context')
      AND json_type(context) = 'OBJECT'
)
SELECT
    request_id,
    CASE
        WHEN list_contains(context_keys, 'lockState') THEN 'lock'
        WHEN list_contains(context_keys, 'detectionState') THEN 'motion'
        WHEN list_contains(context_keys, 'openState') THEN 'contact'
        WHEN list_contains(context_keys, 'temperature') OR list_contains(context_keys, 'humidity') THEN 'meter'
        WHEN list_contains(context_keys, 'powerState') THEN 'bot'
        ELSE 'other'
    END AS device_class
FROM detected
