-- The type of each date: the operator's, or else the schedule's.
WITH operator AS (
    SELECT try_strptime(entry ->> 'date', '%d/%m/%Y')::DATE AS service_date,
        entry ->> 'dayType' AS day_type
    FROM usable_feed_replies,
        unnest(json_extract(body, '$.data[*]')) WITH ORDINALITY u(entry, position)
    WHERE resource_kind = 'calendar' AND regexp_full_match(entry ->> 'date', '\d\d/\d\d/\d{4}')
        AND service_date IS NOT NULL AND day_type IN ('LA', 'SA', 'FE')
    QUALIFY row_number() OVER (
        PARTITION BY service_date ORDER BY ingested_at DESC, ingest_id DESC, position DESC) = 1),
scheduled AS (
    SELECT day::DATE AS service_date,
        arg_max(service_id, list_position(['LA', 'SA', 'FE'], service_id)) AS day_type
    FROM gtfs_calendar, unnest(generate_series(
        try_strptime(start_date, '%Y%m%d'), try_strptime(end_date, '%Y%m%d'), INTERVAL 1 DAY
    )) u(day)
    WHERE service_id IN ('LA', 'SA', 'FE')
        AND regexp_full_match(start_date, '\d{8}') AND regexp_full_match(end_date, '\d{8}')
        AND [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(day)] = '1'
    GROUP BY day)
SELECT *, 'operator' AS source FROM operator
UNION ALL
SELECT *, 'gtfs' FROM scheduled ANTI JOIN operator USING (service_date)
