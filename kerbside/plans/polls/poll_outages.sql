-- The periods in which a stop's last poll was stale.
SELECT stop_id, to_timestamp(second) AS last_poll_at, to_timestamp(second + 180) AS stale_from,
    to_timestamp(lead(second) OVER (PARTITION BY stop_id ORDER BY second)) AS resumed_at,
    epoch(coalesce(resumed_at, $as_of))::BIGINT - second - 180 AS stale_seconds
FROM distinct_poll_times
WHERE second <= epoch($as_of)
QUALIFY stale_seconds > 0
