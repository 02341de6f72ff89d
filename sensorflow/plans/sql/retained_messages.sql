SELECT value, published_at
FROM queue_messages
WHERE published_at BETWEEN TIMESTAMPTZ '2025-06-28 12:00:00+00' AND TIMESTAMPTZ '2025-06-29 12:00:00+00'
