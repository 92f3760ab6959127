-- Each poll with its payload as JSON, null if unreadable, and its poll time.
WITH stamped AS (
    SELECT ingest_id, ingested_at, request_stop_id,
        if(json_type(try_cast(payload_json AS JSON)) = 'OBJECT',
            try_cast(payload_json AS JSON), NULL) AS body,
        regexp_extract(trim(body ->> 'datetime', $blanks),
            '^(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(?:\.\d+)?(Z|[+-]\d\d:\d\d)?$',
            ['day', 'clock', 'zone']) AS stamp,
        try_strptime(stamp['day'] || ' ' || stamp['clock'], '%Y-%m-%d %H:%M:%S') AS wall,
        timezone('Europe/Madrid', wall) AS later,
        later - INTERVAL 1 HOUR AS earlier
    FROM bronze_poll_ingest)
SELECT ingest_id, ingested_at, request_stop_id, body,
    CASE WHEN stamp.zone <> '' THEN try_cast(wall::VARCHAR || stamp.zone AS TIMESTAMPTZ)
         WHEN timezone('Europe/Madrid', earlier) = wall THEN earlier
         ELSE later END AS datetime_polling,
    coalesce(len(json_extract(body, '$.data[*].Arrive[*]')), 0)::INTEGER AS arrivals,
    row_number() OVER (PARTITION BY request_stop_id ORDER BY ingested_at DESC, ingest_id DESC) = 1
        AS is_newest
FROM stamped
