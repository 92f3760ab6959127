-- Each line's median gap between samples, given at least 20.
SELECT line_id,
    if(count(*) FILTER (day_window = 'weekday') >= 20,
        median(gap_minutes) FILTER (day_window = 'weekday'), NULL) AS freq_observed_weekday_min,
    if(count(*) FILTER (day_window = 'weekend') >= 20,
        median(gap_minutes) FILTER (day_window = 'weekend'), NULL) AS freq_observed_weekend_min,
    count(*) FILTER (day_window = 'weekday') AS freq_sample_size_weekday,
    count(*) FILTER (day_window = 'weekend') AS freq_sample_size_weekend
FROM headway_gaps
GROUP BY line_id
