-- When each line and window had 20 samples, and how many its first day gave.
SELECT line_id, day_window, len(times) AS observations, times[1] AS first_observed_at,
    times[20] AS gate_reached_at,
    len(list_filter(times, lambda t: epoch_us(t) - epoch_us(times[1]) < 86400e6))
        AS warmup_observations,
    warmup_observations >= 20 AS ready_after_warmup
FROM (
    SELECT line_id, day_window, list(observed_at ORDER BY observed_at) AS times
    FROM headway_gaps GROUP BY ALL)
