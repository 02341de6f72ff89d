-- Webhook event bodies delivered more than once, with first id, count and arrival span.
WITH candidates AS (
    SELECT
        request_id,
        received_at,
        body,
        CASE WHEN json_valid(body) THEN body END AS json_body
    FROM webhook_requests
    WHERE method IN ('POST', 'PUT', 'PATCH')
      AND contains(content_type, 'application/json')
),
events AS (
    SELECT request_id, received_at, body, json_keys(json_body) AS keys,
           json_extract(json_body, '$.context') AS context
    FROM candidates
    WHERE json_type(json_body) = 'OBJECT'
)
SELECT
    FIRST(request_id ORDER BY received_at, request_id) AS first_request_id,
    COUNT(*) AS deliveries,
    MIN(received_at) AS first_received_at,
    MAX(received_at) AS last_received_at
FROM events
WHERE list_contains(keys, 'eventType')
  AND list_contains(keys, 'context')
  AND json_type(context) = 'OBJECT'
GROUP BY body
HAVING COUNT(*) > 1
