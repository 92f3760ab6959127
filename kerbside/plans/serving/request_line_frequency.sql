-- The answer to each request for how often a line runs.
WITH answered AS (
    SELECT DISTINCT request_id, lines, line_id,
        CASE WHEN lines = 1 AND asked_window IN ('weekday', 'weekend') THEN asked_window
             WHEN day_type = 'LA' THEN 'weekday'
             WHEN day_type IN ('SA', 'FE') THEN 'weekend' END AS day_window,
        CASE day_window WHEN 'weekday' THEN freq_observed_weekday_min
             WHEN 'weekend' THEN freq_observed_weekend_min END AS headway_min,
        CASE day_window WHEN 'weekday' THEN freq_sample_size_weekday
             WHEN 'weekend' THEN freq_sample_size_weekend END AS sample_size
    FROM requested_lines LEFT JOIN gold_stop_line_build USING (line_id)
    WHERE intent = 'frequency')
SELECT request_id,
    CASE WHEN lines = 0 THEN 'unknown_line' WHEN lines > 1 THEN 'ask_back'
         WHEN headway_min IS NULL THEN 'not_enough_data' ELSE 'answered' END AS status,
    line_id, day_window, headway_min, sample_size
FROM answered
