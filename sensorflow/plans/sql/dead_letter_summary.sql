-- Rejected queue messages per UTC publish date and reason.
WITH checked AS (
    WITH typed AS (
        SELECT
            value,
            published_at,
            COALESCE(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', FALSE) AS is_object
        FROM queue_messages
    ),
    checked AS (
        SELECT
            value,
            published_at,
            is_object,
            json_keys(CASE WHEN is_object THEN value END) AS keys,
            json_extract(CASE WHEN is_object THEN value END, [
                '$.timestamp', '$.device_mac', '$.device_type', '$.event_type', '$.event_version',
                '$.temperature', '$.humidity', '$.battery', '$.lock_state', '$.detection_state',
                '$.open_state', '$.power_state', '$.brightness', '$.raw_data', '$.inserted_at'
            ]) AS v
        FROM typed
    ),
    -- v holds the 15 raw fields in table order; 1-based positions below.
    fields AS (
        SELECT
            value, published_at, is_object, keys, v,
            list_transform(v, lambda x: CASE WHEN x IS NULL THEN 'MISSING' ELSE json_type(x) END) AS t
        FROM checked
    )
    SELECT
        value,
        published_at,
        CASE
            WHEN NOT is_object THEN 'malformed'
            WHEN NOT list_bool_and(list_transform(keys, lambda k: k IN (
                'timestamp', 'device_mac', 'device_type', 'event_type', 'event_version',
                'temperature', 'humidity', 'battery', 'lock_state', 'detection_state',
                'open_state', 'power_state', 'brightness', 'raw_data', 'inserted_at'))) THEN 'unknown_field'
            WHEN list_bool_or(list_transform([1, 2, 3, 4, 14, 15], lambda i: t[i] IN ('MISSING', 'NULL'))) THEN 'missing_required'
            -- string columns hold text
            WHEN list_bool_or(list_transform([2, 3, 4, 5, 9, 10, 11, 12, 13, 14],
                     lambda i: t[i] NOT IN ('MISSING', 'NULL', 'VARCHAR'))) THEN 'bad_type'
            -- times are valid YYYY-MM-DDTHH:MM:SS.sssZ text
            WHEN list_bool_or(list_transform([1, 15], lambda i: NOT (
                     regexp_full_match(v[i] ->> '$', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                     AND try_strptime(v[i] ->> '$', '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL))) THEN 'bad_type'
            WHEN t[6] NOT IN ('MISSING', 'NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_type'
            WHEN list_bool_or(list_transform([7, 8], lambda i: NOT (
                     t[i] IN ('MISSING', 'NULL', 'BIGINT', 'UBIGINT')
                     OR (t[i] = 'DOUBLE' AND TRY_CAST(v[i] AS DOUBLE) = floor(TRY_CAST(v[i] AS DOUBLE)))))) THEN 'bad_type'
            WHEN t[14] = 'VARCHAR' AND NOT COALESCE(json_valid(v[14] ->> '$'), FALSE) THEN 'bad_type'
        END AS reason
    FROM fields
)
SELECT CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS published_date, reason, COUNT(*) AS message_count
FROM checked
WHERE reason IS NOT NULL
GROUP BY 1, 2
