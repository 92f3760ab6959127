-- The intervals between each stop's polls.
SELECT stop_id, count(*) AS poll_times, median(gap) AS median_interval_s,
    max(gap) AS max_interval_s, avg((gap <= 60)::INTEGER) AS on_target_share,
    avg((gap <= 180)::INTEGER) AS fresh_share
FROM (
    SELECT stop_id, second - lag(second) OVER (PARTITION BY stop_id ORDER BY second) AS gap
    FROM distinct_poll_times)
GROUP BY stop_id
