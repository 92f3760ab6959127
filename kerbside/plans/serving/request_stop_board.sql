-- The board of each requested stop.
SELECT request_id,
    if(line_id IS NULL, 0, row_number() OVER (
        PARTITION BY request_id ORDER BY line_label, line_id))::INTEGER AS position,
    line_id, line_label, destination, floor(eta_seconds / 60 + 0.5)::INTEGER AS eta_minutes,
    origin_stop_notice, is_stale
FROM rider_requests r
LEFT JOIN gold_eta_rebuild g
    ON g.stop_id = try_cast(regexp_extract(r.stop_id, $integer, 1) AS BIGINT)
WHERE intent = 'board'
