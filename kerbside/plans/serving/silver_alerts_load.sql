-- The alerts of each feed's latest snapshot, one row per alert and line.
WITH latest AS (
    SELECT resource_key AS feed_key, ingested_at, body, to_timestamp(coalesce(
        try_cast(regexp_extract(body ->> '$.header.timestamp', $integer, 1) AS BIGINT),
        floor(epoch(ingested_at)))) AS snapshot_at
    FROM usable_feed_replies
    WHERE resource_kind = 'servicealerts'
    QUALIFY row_number() OVER (
        PARTITION BY feed_key ORDER BY snapshot_at DESC, ingested_at DESC, ingest_id DESC) = 1),
entities AS (
    SELECT feed_key, ingested_at, snapshot_at, trim(entity ->> 'id', $blanks) AS alert_id,
        entity -> 'alert' AS alert,
        json_extract(entity, '$.alert.informed_entity[*]') AS informed,
        list_transform(json_extract(entity, '$.alert.active_period[*]'),
            lambda p: try_cast(regexp_extract(p ->> 'start', $integer, 1) AS BIGINT)) AS starts,
        list_transform(json_extract(entity, '$.alert.active_period[*]'),
            lambda p: try_cast(regexp_extract(p ->> 'end', $integer, 1) AS BIGINT)) AS ends
    FROM latest, unnest(json_extract(body, '$.entity[*]')) WITH ORDINALITY u(entity, position)
    WHERE alert_id <> ''
    QUALIFY row_number() OVER (PARTITION BY feed_key, alert_id ORDER BY position DESC) = 1),
named AS (SELECT *, unnest(if(len(informed) = 0, [NULL], informed)) AS selector FROM entities)
SELECT DISTINCT
    sha256(concat(alert_id, '|', line_id, '|',
        strftime(timezone('UTC', snapshot_at), '%Y-%m-%dT%H:%M:%S'))) AS _rk,
    feed_key, alert_id, line_id, alert ->> '$.header_text.translation[0].text' AS alert_header,
    alert ->> 'cause' AS alert_cause, alert ->> 'effect' AS alert_effect,
    alert ->> '$.url.translation[0].text' AS alert_url,
    to_timestamp(list_sort(starts, 'ASC', 'NULLS FIRST')[1]) AS active_period_start,
    to_timestamp(list_sort(ends, 'DESC', 'NULLS FIRST')[1]) AS active_period_end,
    snapshot_at, ingested_at, line_id IS NOT NULL AS map_ok
FROM named LEFT JOIN route_labels ON line_id = trim(selector ->> 'route_id', $blanks)
