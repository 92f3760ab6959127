-- The age of each stop's last poll.
SELECT stop_id, bool_or(in_scope) IS TRUE AS in_scope, to_timestamp(max(second)) AS last_poll_at,
    epoch($as_of)::BIGINT - max(second) AS age_seconds, (age_seconds <= 180) IS NOT TRUE AS is_stale
FROM distinct_poll_times FULL JOIN (SELECT * FROM catalog_stops_dim WHERE in_scope) USING (stop_id)
GROUP BY stop_id
