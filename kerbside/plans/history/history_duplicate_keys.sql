-- The row keys that the history holds more than once.
SELECT sha256(concat(stop_id, '|', line_id, '|', direction_id, '|', bus_id, '|',
        strftime(timezone('UTC', datetime_polling), '%Y-%m-%dT%H:%M:%S'))) AS _rk,
    count(*) AS copies, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
    count(DISTINCT coalesce(eta_seconds::VARCHAR, 'none')) > 1 AS eta_conflict
FROM arrival_history
GROUP BY _rk
HAVING copies > 1
